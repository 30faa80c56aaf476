"""Per-source quota allocation and block-to-shard assignment for a corpus mix."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa

from flowguard.llm.batches import concat_ranges

BLOCKS_DDL = "shard long, source_no long, block long"

# NumPy's hypergeometric sampling requires a population of fewer than 10**9 items.
MAX_BLOCKS = 900_000_000


def allocate_by_weight(
    total: Fraction, weights: Sequence[float], limits: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate `total` by weight up to `limits`, redistributing any excess to uncapped entries."""
    allocations, weights = [Fraction(0)] * len(weights), [
        Fraction(weight) for weight in weights
    ]
    remaining_weight = sum(weights)
    nonzero_indices = (i for i, weight in enumerate(weights) if weight)
    for i in sorted(nonzero_indices, key=lambda i: limits[i] / weights[i]):
        allocations[i] = min(limits[i], total * weights[i] / remaining_weight)
        total = total - allocations[i]
        remaining_weight = remaining_weight - weights[i]
    return allocations


@dataclass(frozen=True)
class QuotaTree:
    """Splits exact per-source block quotas across equally sized shards.

    Each node of a binary tree over the shards splits its blocks between its children with one
    multivariate hypergeometric draw, so a shard's source mix has the same distribution as under a
    global shuffle. Each draw is seeded by the node's shard range, so any task can compute any shard
    from the root without coordinating with other tasks.
    """

    quotas: np.ndarray
    shards: int
    seed: int

    def split(self, shard_range: range) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shard in `shard_range` with its per-source block offsets and counts."""
        total = int(self.quotas.sum())
        stack = [(0, self.shards, np.zeros_like(self.quotas), self.quotas)]
        while stack:
            low, high, offsets, counts = stack.pop()
            if high <= shard_range.start or low >= shard_range.stop:
                continue
            if high - low == 1:
                yield low, offsets, counts
                continue
            mid = (low + high) // 2
            left_capacity = total * mid // self.shards - total * low // self.shards
            rng = np.random.default_rng([self.seed, low, high])
            left = rng.multivariate_hypergeometric(counts, left_capacity)
            stack += [
                (mid, high, offsets + left, counts - left),
                (low, mid, offsets, left),
            ]

    def blocks(self, shard_range: range) -> Iterator[pa.RecordBatch]:
        """Yield each requested shard's blocks as disjoint slices of a per-source permutation."""
        strides, shifts = self._permutations()
        for shard, offsets, counts in self.split(shard_range):
            source = np.repeat(np.arange(len(counts)), counts)
            positions = concat_ranges(offsets, counts)
            block = (positions * strides[source] + shifts[source]) % self.quotas[source]
            shards = np.full(len(block), shard)
            yield pa.record_batch(
                {"shard": shards, "source_no": source, "block": block}
            )

    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return strides and shifts. A stride coprime with its quota visits each block once."""
        sizes = np.maximum(self.quotas, 1)
        starts, shifts = np.random.default_rng(self.seed).integers(
            sizes, size=(2, len(sizes))
        )
        strides = [
            next(stride for stride in count(start) if math.gcd(stride, size) == 1)
            for start, size in zip(starts.tolist(), sizes.tolist())
        ]
        return np.array(strides, np.int64), shifts
