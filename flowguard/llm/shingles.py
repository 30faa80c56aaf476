"""Vectorized word tokenization and shingle hashing."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from flowguard.llm.batches import counts_to_offsets, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened words in order and the word count per text (0 for null)."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    non_empty = pc.not_equal(words, "")
    text_idx = parts.value_parent_indices().filter(non_empty).to_numpy()
    return words.filter(non_empty).dictionary_encode(), np.bincount(
        text_idx, minlength=len(texts)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which each output bit depends on every input bit."""
    # The shifts and multipliers come from the SplitMix64 generator.
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash for each shingle of `width` words and the shingle count per text.

    ASCII is lowercased. A text shorter than `width` yields one shingle, or none if it has no words.
    """
    words, word_counts = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that short texts still fill a complete shingle.
    offsets = counts_to_offsets(word_counts + width - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = hash_strings(words.dictionary)[
        words.indices.to_numpy()
    ]

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = concat_ranges(offsets[:-1], shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for position, multiplier in enumerate(mix64(np.arange(width)) | 1):
        hashes += padded[starts + position] * multiplier
    return mix64(hashes), shingle_counts


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    hashes, counts = shingle_hashes(texts, width)
    return [
        _sorted_unique(text_hashes)
        for text_hashes in np.split(hashes, np.cumsum(counts)[:-1])
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
