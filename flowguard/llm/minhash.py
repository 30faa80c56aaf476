"""Task-local b-bit MinHash: compute text sketches and cluster the rows within each tile."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from flowguard.llm.batches import (
    binary_array_to_matrix,
    counts_to_offsets,
    matrix_to_binary_array,
    matrix_to_list_array,
    iter_text_chunks,
)
from flowguard.llm.shingles import SHINGLE_WORDS, mix64, shingle_sets
from flowguard.llm.signatures import BitSignatures

SKETCH_DDL = "n_shingles long, digest binary, signature binary, buckets array<long>"

# Takes a row index and candidate row indices, and returns a boolean mask of the matches.
CandidateVerifier = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings for finding texts with a shingle Jaccard similarity >= `threshold`.

    Each text gets `minima` MinHash values. The first `bands * band_rows` determine its LSH buckets,
    and the lowest `bits` bits of each form its signature. For a pair exactly at the threshold, the
    false negative rate is at most `miss_rate` in each of the bucketing and signature stages, and it
    drops sharply for more similar pairs.
    """

    threshold: float = 0.75
    shingle_words: int = SHINGLE_WORDS
    minima: int = 256
    bits: int = 2
    bands: int = 48
    band_rows: int = 4
    miss_rate: float = 5e-6

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if self.bands * self.band_rows > self.signatures.slots:
            raise ValueError("the bands need more minima than there are")
        if self.min_shared_buckets < 1:
            raise ValueError(
                "too few or too long bands for this threshold and miss rate"
            )

    @property
    def signatures(self) -> BitSignatures:
        return BitSignatures(self.minima, self.bits)

    @property
    def min_shared_buckets(self) -> int:
        """Lower bound on the buckets a similar pair shares, at confidence `1 - miss_rate`."""
        return _binomial_lower_bound(
            self.bands, self.threshold**self.band_rows, self.miss_rate
        )

    @property
    def min_estimate(self) -> float:
        """Lower bound on a similar pair's estimated similarity, at confidence `1 - miss_rate`."""
        match_prob = self.threshold + (1 - self.threshold) * self.signatures.chance
        min_matches = _binomial_lower_bound(self.minima, match_prob, self.miss_rate)
        return self.signatures.similarity(self.minima - min_matches)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute a `SKETCH_DDL` struct per text. Identical shingle sets have the same digest."""
        sets = shingle_sets(texts, self.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        min_hashes = self._minima(np.concatenate(sets), sizes)
        buckets = mix64(np.arange(self.bands))
        for row in range(self.band_rows):
            buckets = mix64(
                buckets ^ min_hashes[:, row * self.bands : (row + 1) * self.bands]
            )
        fields = {
            "n_shingles": sizes,
            "digest": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            "signature": matrix_to_binary_array(self.signatures.pack(min_hashes)),
            "buckets": matrix_to_list_array(buckets.view(np.int64)),
        }
        return pa.record_batch(fields).to_struct_array()

    def cluster_by_signature(self, rows: pa.Table, offsets: np.ndarray) -> np.ndarray:
        """Cluster the rows in each tile whose signatures make them candidate duplicates."""
        signatures = binary_array_to_matrix(rows["signature"], np.uint64)
        min_estimate = self.min_estimate
        sides = rows["side"].to_numpy()
        sizes = np.diff(offsets, append=len(rows))
        # Fast path: most tiles are resolved by comparing each row with the tile's first row.
        first_row = np.repeat(offsets, sizes)
        matches_first = (
            self.signatures.estimate(signatures, signatures[first_row]) >= min_estimate
        )
        roots = np.where(matches_first, first_row, np.arange(len(rows)))
        is_unresolved = (sizes > 2) & ~np.logical_and.reduceat(matches_first, offsets)
        for start, size in zip(offsets[is_unresolved], sizes[is_unresolved]):
            tile = slice(start, start + size)
            self._merge(roots[tile], signatures[tile], sides[tile], min_estimate)
        return roots

    def cluster_by_text(self, rows: pa.Table, offsets: np.ndarray) -> np.ndarray:
        """Cluster the rows in each tile by the exact Jaccard similarity of their shingle sets."""
        signatures = binary_array_to_matrix(rows["signature"], np.uint64)
        min_estimate = self.min_estimate
        sides = rows["side"].to_numpy()
        roots = np.arange(len(rows))
        sets = (
            shingles
            for texts in iter_text_chunks(rows["text"].chunks)
            for shingles in shingle_sets(texts, self.shingle_words)
        )
        for start, end in pairwise([*offsets, len(rows)]):
            verify = self._confirm_on([next(sets) for _ in range(start, end)])
            self._merge(
                roots[start:end],
                signatures[start:end],
                sides[start:end],
                min_estimate,
                verify,
            )
        return roots

    def _minima(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute the MinHash values of each shingle set.

        Multiplying by an odd number permutes the 32-bit hashes. Empty sets get constant values.
        """
        hashes = shingles.astype(np.uint32)
        offsets = counts_to_offsets(sizes)[:-1][sizes > 0]
        factors = mix64(np.arange(self.minima)).astype(np.uint32) | 1
        nonempty_mins = np.array(
            [np.minimum.reduceat(hashes * factor, offsets) for factor in factors]
        )
        min_hashes = np.zeros((len(sizes), self.minima), np.uint32)
        min_hashes[sizes > 0] = nonempty_mins.T
        return mix64(min_hashes)

    def _merge(
        self,
        roots: np.ndarray,
        signatures: np.ndarray,
        sides: np.ndarray,
        min_estimate: float,
        verify: CandidateVerifier | None = None,
    ) -> None:
        """Merge a tile's clusters, updating `roots` in place. Skip pairs already connected."""
        estimates = self.signatures.estimate(signatures[:, None], signatures[None])
        needs_comparison = (sides[:, None] != sides) & (roots[:, None] != roots)
        is_candidate = np.tril(needs_comparison & (estimates >= min_estimate))
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            candidates = np.flatnonzero(is_candidate[row])
            best_index = estimates[row, candidates].argmax()
            # Merging the most similar candidate first usually avoids the remaining comparisons.
            for matches in (
                candidates[[best_index]],
                np.delete(candidates, best_index),
            ):
                matches = matches[roots[matches] != roots[row]]
                if verify and len(matches):
                    matches = matches[verify(row, matches)]
                if len(matches):
                    merged_roots = roots[np.append(matches, row)]
                    roots[np.isin(roots, merged_roots)] = merged_roots.min()

    def _confirm_on(self, sets: list[np.ndarray]) -> CandidateVerifier:
        sizes = np.array([len(shingles) for shingles in sets])

        def verify(row: int, candidates: np.ndarray) -> np.ndarray:
            row_shingles = sets[row]
            other_shingles = np.concatenate([sets[i] for i in candidates])
            is_shared = (
                row_shingles.take(
                    np.searchsorted(row_shingles, other_shingles), mode="clip"
                )
                == other_shingles
            )
            n_shared = np.add.reduceat(
                is_shared, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            return (
                n_shared / (len(row_shingles) + sizes[candidates] - n_shared)
                >= self.threshold
            )

        return verify


def _binomial_lower_bound(trials: int, success_prob: float, alpha: float) -> int:
    """Return the largest k such that P(successes >= k) is at least `1 - alpha`."""
    if success_prob >= 1:
        return trials
    log_p = math.log(success_prob)
    log_q = math.log1p(-success_prob)
    pmf = (
        math.exp(math.log(math.comb(trials, k)) + k * log_p + (trials - k) * log_q)
        for k in range(trials + 1)
    )
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > alpha)
