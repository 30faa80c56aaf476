"""b-bit MinHash signatures: the low bits of each MinHash value, packed into 64-bit words.

Based on Li and König, "b-Bit Minwise Hashing" (2010).
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BitSignatures:
    """Signature layout that stores the lowest `bits` bits of each of `slots` MinHash values."""

    slots: int
    bits: int

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.slots < 1
            or self.slots * self.bits % 64
        ):
            raise ValueError(
                "keep 1, 2, 4, 8 or 16 bits of enough minima to fill 64-bit words"
            )

    @property
    def words(self) -> int:
        return self.slots * self.bits // 64

    @property
    def chance(self) -> float:
        """Probability that two different MinHash values collide in the stored bits."""
        return 2.0**-self.bits

    @property
    def lowest_bits(self) -> int:
        """Bitmask with only the lowest bit of each slot set."""
        return sum(1 << offset for offset in range(0, 64, self.bits))

    @property
    def folds(self) -> list[int]:
        """Right shifts needed to OR all bits of a slot into its lowest bit."""
        return [shift for shift in (1, 2, 4, 8) if shift < self.bits]

    def pack(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack each row of 64-bit MinHash values into a row of signature words."""
        low_bits = (minhashes & np.uint64(2**self.bits - 1)).reshape(
            len(minhashes), self.words, -1
        )
        return np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from signatures with packed words along the last axis."""
        mismatches = np.zeros(
            np.broadcast_shapes(left.shape, right.shape)[:-1], np.int32
        )
        for word in range(self.words):
            diff_bits = left[..., word] ^ right[..., word]
            for shift in self.folds:
                diff_bits |= diff_bits >> shift
            mismatches += np.bitwise_count(diff_bits & np.uint64(self.lowest_bits))
        return self.similarity(mismatches)

    def similarity(self, mismatches):
        """Convert a count of mismatched slots to a similarity, corrected for random collisions."""
        return 1 - mismatches / (self.slots * (1 - self.chance))
