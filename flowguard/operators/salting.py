"""Key salting for skewed joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.tasks import shuffle_partition_count

SALT = "_salt"

# A key is hot if it exceeds one task's share of the rows. Clamping that fraction to these bounds
# caps the number of hot keys at between 100 and 10,000.
HOT_KEY_FRACTIONS = (0.0001, 0.01)

# Persisted tables up to this size are broadcast to avoid a shuffle join.
BROADCAST_THRESHOLD_BYTES = 8 << 20


def find_hot_key_hashes(
    df: DataFrame, keys: Sequence[str], tasks: int = 1
) -> list[int]:
    """Return the `xxhash64` of every hot key in one scan. May include false positives.

    Pass `tasks` if the rows may be split across more tasks than there are shuffle partitions.
    """
    tasks = max(tasks, shuffle_partition_count(df.sparkSession))
    support = min(max(1 / tasks, HOT_KEY_FRACTIONS[0]), HOT_KEY_FRACTIONS[1])
    return (
        df.select(F.xxhash64(*keys).alias("key")).freqItems(["key"], support).first()[0]
    )


def has_key_hash(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    """Test whether the key hash is in `hashes`, avoiding the per-value JVM call of `isin`."""
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    return F.expr(
        f"{key_hash} IN ({', '.join(f'{h}L' for h in hashes)})" if hashes else "false"
    )


def salt_hot_keys(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    scatter_by: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a `SALT` column to both sides for use as an additional join key.

    Hot-key rows in `skewed_df` are salted by hashing the `scatter_by` columns (default: all), and
    the few matching rows in `lookup_df` are replicated for each salt. Finding hot keys takes an
    extra scan of the keys, so `skewed_df` should be cached or persisted.
    """
    is_hot = has_key_hash(keys, find_hot_key_hashes(skewed_df, keys))
    num_salts = F.when(
        is_hot, shuffle_partition_count(skewed_df.sparkSession)
    ).otherwise(1)
    # The partition ID spreads exact duplicates too. Unlike a random salt, it is stable on retry.
    row_hash = F.xxhash64(F.spark_partition_id(), *(scatter_by or skewed_df.columns))
    return (
        skewed_df.withColumn(SALT, F.pmod(row_hash, num_salts)),
        lookup_df.withColumn(SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    scatter_by: Sequence[str] | None = None,
) -> DataFrame:
    """Run a many-to-few join with hot keys salted. Right and full joins are not supported."""
    skewed_df, lookup_df = salt_hot_keys(skewed_df, lookup_df, keys, scatter_by)
    return skewed_df.join(lookup_df, [*keys, SALT], how).drop(SALT)


def broadcast_or_salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Use a broadcast join if `lookup_df` is small enough, otherwise `salted_join`.

    `lookup_df` is scanned to measure its size, so it should be persisted.
    """
    [size_bytes] = lookup_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    if (size_bytes or 0) <= BROADCAST_THRESHOLD_BYTES:
        return skewed_df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(skewed_df, lookup_df, keys, how)
