"""Document fingerprinting with one-permutation MinHash.

Each shingle is hashed once and assigned to one bin, which keeps its minimum hash. Empty bins are
filled by optimal densification (Shrivastava, 2017), and a few low bits of each bin are packed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from flowguard.llm.batches import matrix_to_list_array, iter_text_chunks
from flowguard.llm.shingles import SHINGLE_WORDS, mix64, shingle_hashes
from flowguard.llm.signatures import BitSignatures

_EMPTY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of `bins * bits` bits without a shuffle."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS

    @property
    def signatures(self) -> BitSignatures:
        return BitSignatures(self.bins, self.bits)

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text, of any length, as a non-null array of longs.

        It depends only on the text's set of shingles, so equal texts have equal fingerprints. Nulls
        and texts without words share one fingerprint, dissimilar to that of any other text.
        """

        @F.arrow_udf("array<long>")
        def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            probe_ranks = self._probing_turns()
            return (
                self._sketch(texts, probe_ranks) for texts in iter_text_chunks(batches)
            )

        return fingerprint(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints, or null if either is null.

        The estimate corrects for random b-bit collisions, so unrelated texts score near 0.
        """
        layout = self.signatures
        low_bit_mask = int(np.uint64(layout.lowest_bits).view(np.int64))

        def count_differing_bins(left_word: Column, right_word: Column) -> Column:
            diff_bits = left_word.bitwiseXOR(right_word)
            for shift in layout.folds:
                diff_bits = diff_bits.bitwiseOR(F.shiftrightunsigned(diff_bits, shift))
            return F.bit_count(diff_bits.bitwiseAND(low_bit_mask))

        mismatch_counts = F.zip_with(left, right, count_differing_bins)
        return F.aggregate(
            mismatch_counts,
            F.lit(0),
            lambda total, count: total + count,
            lambda total: F.greatest(layout.similarity(total), F.lit(0.0)),
        )

    def _probing_turns(self) -> np.ndarray:
        """Return each donor's rank in each bin's fixed probe order, indexed by [donor, bin]."""
        hashes = mix64(np.arange(self.bins**2)).reshape(self.bins, self.bins)
        return hashes.argsort(axis=0).astype(np.min_scalar_type(self.bins - 1))

    def _sketch(self, texts: pa.Array, probe_ranks: np.ndarray) -> pa.Array:
        hashes, counts = shingle_hashes(texts, self.shingle_words)
        bin_indices = ((hashes >> 32) * np.uint64(self.bins) >> 32).astype(np.int64)
        minima = np.full((len(texts), self.bins), _EMPTY, np.uint64)
        flat_indices = (
            np.repeat(np.arange(len(texts)) * self.bins, counts) + bin_indices
        )
        np.minimum.at(minima.ravel(), flat_indices, hashes)
        minima[counts == 0, 0] = 0

        is_empty = minima == _EMPTY
        for row in np.flatnonzero(is_empty.any(axis=1)):
            donors = np.flatnonzero(~is_empty[row])
            empty_bins = np.flatnonzero(is_empty[row])
            minima[row, empty_bins] = minima[
                row, donors[probe_ranks[donors][:, empty_bins].argmin(axis=0)]
            ]
        # Mix in the bin index to avoid correlated collisions among bins that share a donor.
        packed = self.signatures.pack(mix64(minima ^ mix64(np.arange(self.bins))))
        return matrix_to_list_array(packed.view(np.int64))


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(F.transform(fingerprint, lambda w: F.lpad(F.hex(w), 16, "0")), "")
    )
