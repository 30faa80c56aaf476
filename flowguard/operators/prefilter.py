"""Bloom filter for prefiltering a large, wide table before a selective join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Four keys per 64-bit word and five bits per key give a false positive rate of about 0.5%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 5

# Caps the filter at 16 MB. Beyond eight million keys, the false positive rate increases.
MAX_WORDS = 1 << 21


def bloom_might_contain(key: Column, join_keys: DataFrame) -> Column:
    """Return a Bloom filter predicate matching every key in `join_keys`, with few false positives.

    `join_keys` must have one column, of the same type as `key`. It is read twice, so materialize it.
    The filter runs in the scan, so rejected rows are never shuffled; an exact join must follow.
    """
    num_words = min(join_keys.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    zero_words = join_keys.sparkSession.range(num_words).select(
        "id", F.lit(0).cast("long")
    )
    bitmap = (
        join_keys.select(*_word_index_and_mask(join_keys[0], num_words))
        .union(zero_words)
        .toDF("word", "bits")
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"])
    )
    word_index, mask = _word_index_and_mask(key, num_words)
    return F.get(bitmap.scalar(), word_index.cast("int")).bitwiseAND(mask) == mask


def _word_index_and_mask(key: Column, num_words: int) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, 58 - 6 * n).bitwiseAND(63) for n in range(BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    return F.pmod(key_hash, num_words), reduce(
        lambda left, right: left.bitwiseOR(right), bit_masks
    )
