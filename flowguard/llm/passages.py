"""Language-agnostic passage splitting and feature extraction."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from flowguard.llm.batches import counts_to_offsets, concat_ranges, string_bytes
from flowguard.llm.shingles import hash_strings, mix64, split_words

PASSAGE_WORDS = 32
WORD_BUCKETS = 128

# Word shape (10) and repetition (5) features averaged over the passage, plus its log length.
STYLE_FEATURES = 16
NUM_FEATURES = STYLE_FEATURES + WORD_BUCKETS

_LOWER, _UPPER, _DIGIT, _FOREIGN, _STOP, _PAUSE, _SYMBOL = (
    1 << bit for bit in range(7)
)


class Bags(NamedTuple):
    """A feature matrix with one row per passage, in order, and the passage count per document."""

    passages: np.ndarray
    sizes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return counts_to_offsets(self.sizes)[:-1]

    def take(self, doc_indices: np.ndarray) -> "Bags":
        sizes = self.sizes[doc_indices]
        return Bags(
            self.passages[concat_ranges(self.starts[doc_indices], sizes)], sizes
        )


def encode_passages(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of up to `PASSAGE_WORDS` words and extract features.

    Each passage's row contains style features and a hashed bag of words, independent of the other
    texts in the batch. A text that is null or has no words produces a single all-zero row.
    """
    words, word_counts = split_words(texts)
    bag_sizes = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    text_idx = np.repeat(np.arange(len(texts)), word_counts)
    positions = np.arange(len(words)) - counts_to_offsets(word_counts)[text_idx]
    passage_idx = (
        counts_to_offsets(bag_sizes)[text_idx]
        + positions * bag_sizes[text_idx] // word_counts[text_idx]
    )
    num_passages = bag_sizes.sum()

    vocab_idx = words.indices.to_numpy()
    hashes = hash_strings(words.dictionary)[vocab_idx]
    features = [
        *(feature[vocab_idx] for feature in _word_shape_features(words.dictionary)),
        *_repetition_features(hashes, positions),
    ]
    style_sums = np.column_stack(
        [np.bincount(passage_idx, feature, num_passages) for feature in features]
    )
    buckets = passage_idx * WORD_BUCKETS + (hashes % WORD_BUCKETS).astype(np.int64)
    bucket_counts = np.bincount(buckets, minlength=num_passages * WORD_BUCKETS).reshape(
        num_passages, WORD_BUCKETS
    )

    lengths = np.bincount(passage_idx, minlength=num_passages)[:, None]
    divisors = np.maximum(lengths, 1)
    return Bags(
        np.hstack([style_sums / divisors, np.log1p(lengths), bucket_counts / divisors]),
        bag_sizes,
    )


def _build_byte_classes() -> np.ndarray:
    byte_classes = np.full(256, _SYMBOL, np.uint8)
    byte_classes[ord("a") : ord("z") + 1] = _LOWER
    byte_classes[ord("A") : ord("Z") + 1] = _UPPER
    byte_classes[ord("0") : ord("9") + 1] = _DIGIT
    byte_classes[128:] = _FOREIGN
    byte_classes[list(b".!?")] = _STOP
    byte_classes[list(b",;:'\"()-")] = _PAUSE
    return byte_classes


def _word_shape_features(words: pa.Array) -> list[np.ndarray]:
    data, offsets = string_bytes(words)
    byte_classes = _build_byte_classes()[data]
    lengths = np.diff(offsets)
    word_flags = np.bitwise_or.reduceat(byte_classes, offsets[:-1])
    case_flags = word_flags & (_LOWER | _UPPER)
    return [
        np.log(lengths),
        lengths <= 3,
        case_flags == _UPPER,
        case_flags == _LOWER | _UPPER,
        word_flags & (_LOWER | _UPPER | _FOREIGN) == 0,
        *(word_flags & flag > 0 for flag in (_DIGIT, _FOREIGN, _STOP, _PAUSE, _SYMBOL)),
    ]


def _repetition_features(hashes: np.ndarray, positions: np.ndarray) -> list[np.ndarray]:
    """Flag whether each word, or the bigram or 4-gram ending at it, occurs earlier in its text."""
    bigrams = mix64(np.roll(hashes, 1)) + hashes
    fourgrams = mix64(np.roll(bigrams, 2)) + bigrams
    distances = _distance_to_previous_occurrence(hashes)
    return [
        (distances == 1) & (distances <= positions),
        (distances <= PASSAGE_WORDS) & (distances <= positions),
        distances <= positions,
        _distance_to_previous_occurrence(bigrams) <= positions - 1,
        _distance_to_previous_occurrence(fourgrams) <= positions - 3,
    ]


def _distance_to_previous_occurrence(values: np.ndarray) -> np.ndarray:
    """Return the distance to each value's previous occurrence, or `len(values)` if it has none."""
    order = np.argsort(values, kind="stable")
    repeat_idx = np.flatnonzero(values[order[1:]] == values[order[:-1]])
    distances = np.full(len(values), len(values))
    distances[order[repeat_idx + 1]] = order[repeat_idx + 1] - order[repeat_idx]
    return distances
