"""Single-pass subword segmentation using Viterbi search over an Aho-Corasick automaton."""

import math
from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property, lru_cache, partial

import numpy as np

from flowguard.llm.batches import code_points, counts_to_offsets

# Subtracted from the lowest piece score to score an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0

PAIR_CACHE_SIZE = 1 << 17
_PAIR_CACHE_BITS = 19

# Break-even point: one vectorised step costs about as much as this many scalar steps.
MIN_VECTORIZED_BATCH = 64

# Sentinel for a character that is not the last of its piece.
INSIDE = -1


class AhoCorasickAutomaton:
    """A trie of pieces with failure and output links. State 0 is the root.

    A state's failure link points to its longest proper suffix in the trie, and its output link to
    the longest such suffix that is a complete piece.
    """

    def __init__(self, pieces: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}]
        self.piece = [""]
        self.state_of: dict[str, int] = {}
        for piece in pieces:
            self._insert(piece)
        self.failure, self.output = [0] * len(self.edges), [0] * len(self.edges)
        queue = deque(self.edges[0].values())
        while queue:
            state = queue.popleft()
            for char, child in self.edges[state].items():
                self.failure[child] = suffix = self.step(self.failure[state], char)
                self.output[child] = (
                    suffix if self.piece[suffix] else self.output[suffix]
                )
                queue.append(child)

    def step(self, state: int, char: str) -> int:
        while state and char not in self.edges[state]:
            state = self.failure[state]
        return self.edges[state].get(char, 0)

    def step_all(self, states: np.ndarray, char_codes: np.ndarray) -> np.ndarray:
        """Vectorised `step`: advance each state by its corresponding code point."""
        edges, failure = self._arrays
        next_states = edges.get(states, char_codes)
        rows = np.arange(len(states))
        while (needs_fallback := (next_states[rows] == 0) & (states != 0)).any():
            rows = rows[needs_fallback]
            states = failure[states[needs_fallback]]
            next_states[rows] = edges.get(states, char_codes[rows])
        return next_states

    @cached_property
    def _arrays(self) -> tuple["_PairTable", np.ndarray]:
        transitions = {
            _pack_pair(state, ord(char)): child
            for state, edges in enumerate(self.edges)
            for char, child in edges.items()
        }
        return _PairTable(transitions, 0), np.array(self.failure)

    def _insert(self, piece: str) -> None:
        state = 0
        for char in piece:
            if char not in self.edges[state]:
                self.edges[state][char] = len(self.edges)
                self.edges.append({})
                self.piece.append("")
            state = self.edges[state][char]
        self.piece[state], self.state_of[piece] = piece, state


class Segmenter:
    """Finds the highest-scoring segmentation of a text.

    Unigram scores are log probabilities, and any piece may follow any other. BPE scores
    (`by_merges`) are merge priorities, so maximising their sum does not reproduce the tokenization
    used in training. However, a sequence is a valid BPE encoding if and only if every adjacent pair
    is, so the same search yields the BPE result when restricted to valid pairs.
    """

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        alphabet = {char: self._unknown_score for piece in scores for char in piece}
        self._scores = alphabet | dict(scores)
        self._automaton = AhoCorasickAutomaton(self._scores)
        self._by_merges = by_merges
        self._may_follow = lru_cache(PAIR_CACHE_SIZE)(
            partial(_is_valid_bpe_pair, self._scores)
        )

        self.pieces = self._automaton.piece
        self._piece_scores = np.array(
            [self._scores.get(piece, 0.0) for piece in self.pieces]
        )
        self._lengths = np.array([len(piece) for piece in self.pieces])
        self._outputs = np.array(self._automaton.output)

    def segment(self, text: str) -> list[str]:
        """Split text into pieces, in order. Each out-of-vocabulary character is its own piece."""
        step = self._automaton.step
        pieces = self._automaton.piece
        outputs = self._automaton.output
        scores = self._scores
        is_bpe = self._by_merges
        is_valid_pair = self._may_follow
        # For each prefix: the score of its best path, and that path's last piece.
        best_scores, last_pieces, state = [0.0], [""], 0
        for char in text:
            state = step(state, char)
            max_score, best_piece = -math.inf, char
            match = state if pieces[state] else outputs[state]
            while match:
                piece, match = pieces[match], outputs[match]
                score = best_scores[-len(piece)] + scores[piece]
                if score > max_score and (
                    not is_bpe or is_valid_pair(last_pieces[-len(piece)], piece)
                ):
                    max_score, best_piece = score, piece
                    if is_bpe:
                        break  # The BPE encoding is unique, so no other piece is valid here.
            best_scores.append(
                max_score if state else best_scores[-1] + self._unknown_score
            )
            last_pieces.append(best_piece)

        path, end = [], len(text)
        while end:
            path.append(last_pieces[end])
            end -= len(last_pieces[end])
        return path[::-1]

    def segment_all(self, texts: Sequence[str]) -> np.ndarray:
        """Segment a batch of texts; the vectorised equivalent of `segment`.

        Return one value per character of the concatenated texts: the index in `pieces` of the piece
        that ends there, 0 if no piece covers the character, or `INSIDE` otherwise.
        """
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = counts_to_offsets(lengths)
        order = np.argsort(-lengths)
        piece_indices = np.full(starts[-1], INSIDE)
        # Segment the longest texts individually, as too few rows would remain to vectorise well.
        cutoff = (
            lengths[order[MIN_VECTORIZED_BATCH - 1]]
            if len(texts) >= MIN_VECTORIZED_BATCH
            else 0
        )
        scalar_rows, vectorized_rows = np.split(
            order, [np.count_nonzero(lengths > cutoff)]
        )
        for row in scalar_rows:
            path = self.segment(texts[row])
            ends = starts[row] + np.cumsum([len(piece) for piece in path])
            piece_indices[ends - 1] = [
                self._automaton.state_of.get(piece, 0) for piece in path
            ]

        starts = starts[vectorized_rows]
        lengths = lengths[vectorized_rows]
        last_pieces = self._last_pieces(code_points("".join(texts)), starts, lengths)
        ends = starts + lengths - 1
        while (is_active := ends >= starts).any():
            starts, ends = starts[is_active], ends[is_active]
            piece_indices[ends] = last_pieces[ends]
            ends = ends - np.maximum(self._lengths[last_pieces[ends]], 1)
        return piece_indices

    def _last_pieces(
        self, char_codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the last piece of each prefix's best path. Texts must be ordered longest first."""
        # The extra element at index -1 represents the empty prefix of every text.
        best_scores = np.zeros(len(char_codes) + 1)
        last_pieces = np.zeros(len(char_codes) + 1, np.int64)
        states = np.zeros(len(starts), np.int64)
        for offset in range(lengths.max(initial=0)):
            pos = starts[: np.count_nonzero(lengths > offset)] + offset
            lengths = lengths[: len(pos)]
            states = self._automaton.step_all(states[: len(pos)], char_codes[pos])
            unknown_scores = (
                best_scores[pos - 1] if offset else 0.0
            ) + self._unknown_score
            best_scores[pos] = np.where(states, -math.inf, unknown_scores)
            matches = np.where(self._lengths[states], states, self._outputs[states])
            while len(rows := np.flatnonzero(matches)):
                pos, matches = pos[rows], matches[rows]
                match_lengths = self._lengths[matches]
                prev_pos = np.where(match_lengths > offset, -1, pos - match_lengths)
                scores = best_scores[prev_pos] + self._piece_scores[matches]
                improved = scores > best_scores[pos]
                suffixes = self._outputs[matches]
                if self._by_merges:
                    improved &= self._histories.survive(last_pieces[prev_pos], matches)
                    suffixes[improved] = 0
                idx = pos[improved]
                best_scores[idx], last_pieces[idx], matches = (
                    scores[improved],
                    matches[improved],
                    suffixes,
                )
        return last_pieces

    @cached_property
    def _histories(self) -> "_MergeHistories":
        return _MergeHistories(self._scores, self._automaton)


class _MergeHistories:
    """The BPE merge steps of each piece, used to vectorise `_is_valid_bpe_pair`.

    Two adjacent pieces merge independently unless, at some step, the best merge crosses their
    boundary. Each step therefore stores only its first and last parts and its next merge score.
    """

    def __init__(self, scores: Mapping[str, float], automaton: AhoCorasickAutomaton):
        self._scores, self._automaton = scores, automaton
        get_state = automaton.state_of.get
        merge_scores = {
            _pack_pair(left, right): score
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if (left := get_state(piece[:split]))
            and (right := get_state(piece[split:]))
        }
        self._seam_gains = _PairTable(merge_scores, -math.inf)

        # Steps are recorded lazily, on a piece's first use. State 0 has one step that never merges.
        self._first_stage = counts_to_offsets([1, *map(len, automaton.piece[1:])])
        self._heads, self._tails = np.zeros((2, self._first_stage[-1]), np.int64)
        self._gains = np.full(self._first_stage[-1], -math.inf)
        self._is_recorded = np.arange(len(automaton.piece)) == 0
        self._ends_whole = self._is_recorded.copy()
        # Direct-mapped cache: each slot holds its latest pair, with the result in the lowest bit.
        self._verdicts = np.full(1 << _PAIR_CACHE_BITS, -1)

    def survive(self, left_states: np.ndarray, right_states: np.ndarray) -> np.ndarray:
        pairs = _pack_pair(left_states, right_states)
        slots = _slots(pairs, _PAIR_CACHE_BITS)
        entries = self._verdicts[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            entries[misses] = pairs[misses] << 1 | self._replay(
                left_states[misses], right_states[misses]
            )
            self._verdicts[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _record(self, states: np.ndarray) -> None:
        pieces = self._automaton.piece
        state_by_piece = self._automaton.state_of
        for state in set(states[~self._is_recorded[states]].tolist()):
            steps = _iter_merge_steps(self._scores, pieces[state])
            for i, (parts, score) in enumerate(steps, self._first_stage[state]):
                self._heads[i], self._tails[i] = (
                    state_by_piece[parts[0]],
                    state_by_piece[parts[-1]],
                )
                self._gains[i] = score
            self._is_recorded[state], self._ends_whole[state] = True, len(parts) == 1

    def _replay(self, left_states: np.ndarray, right_states: np.ndarray) -> np.ndarray:
        self._record(np.concatenate([left_states, right_states]))
        is_valid = self._ends_whole[left_states] & self._ends_whole[right_states]
        rows = np.flatnonzero(is_valid)
        left = self._first_stage[left_states[rows]]
        right = self._first_stage[right_states[rows]]
        while len(rows):
            left_score = self._gains[left]
            right_score = self._gains[right]
            boundary_score = self._seam_gains.get(self._tails[left], self._heads[right])
            # Break ties in favour of the leftmost merge.
            merges_across = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            left_first = left_score >= right_score
            is_valid[rows[merges_across]] = False
            active = np.flatnonzero(
                ~merges_across & (np.maximum(left_score, right_score) > -math.inf)
            )
            rows = rows[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return is_valid


class _PairTable:
    """A hash table keyed by `_pack_pair` values, with vectorised lookups."""

    def __init__(self, entries: Mapping[int, float], default: float):
        keys = np.array([*entries, np.iinfo(np.int64).max])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._values = np.array([*entries.values(), default])[order]
        self._default = default
        self._bits = len(keys).bit_length() + 3
        # Each slot holds its key's index. Collisions are marked -1 and resolved by binary search.
        slots = _slots(self._keys, self._bits)
        indices = np.arange(len(keys))
        self._places = np.zeros(1 << self._bits, np.int32)
        self._places[slots] = indices
        self._places[slots[self._places[slots] != indices]] = -1

    def get(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = _pack_pair(first, second)
        indices = self._places[_slots(keys, self._bits)].astype(np.int64)
        is_collision = indices < 0
        indices[is_collision] = self._keys.searchsorted(keys[is_collision])
        return np.where(
            self._keys[indices] == keys, self._values[indices], self._default
        )


def _pack_pair(first: int | np.ndarray, second: int | np.ndarray) -> int | np.ndarray:
    return first << 32 | second


def _slots(keys: np.ndarray, num_bits: int) -> np.ndarray:
    """Map keys to slots using a multiplicative hash of `num_bits` bits."""
    return (keys.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - num_bits).view(np.int64)


def _is_valid_bpe_pair(scores: Mapping[str, float], left: str, right: str) -> bool:
    """Return whether applying BPE merges to `left + right` yields exactly these two pieces."""
    *_, (parts, _) = _iter_merge_steps(scores, left + right)
    return parts == ([left, right] if left else [right])


def _iter_merge_steps(
    scores: Mapping[str, float], text: str
) -> Iterator[tuple[list[str], float]]:
    """Yield `(parts, score)` before each merge, then the result. `parts` is mutated in place."""
    parts, get_score = list(text), scores.get
    pair_scores = [get_score(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
    while pair_scores and (best_score := max(pair_scores)) > -math.inf:
        yield parts, best_score
        i = pair_scores.index(best_score)
        parts[i] += parts[i + 1]
        del parts[i + 1], pair_scores[i]
        if i:
            pair_scores[i - 1] = get_score(parts[i - 1] + parts[i], -math.inf)
        if i < len(pair_scores):
            pair_scores[i] = get_score(parts[i] + parts[i + 1], -math.inf)
    yield parts, -math.inf
