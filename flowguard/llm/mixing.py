"""Mix sources into shuffled shards according to target weights.

Each source's documents form a stream of words, in a seeded random order that repeats every epoch.
The stream is truncated at the source's target and split into equal blocks, which a `QuotaTree`
assigns to shards. Documents are never split: each goes to the shard that contains its midpoint. A
document that would straddle the target is replaced with the shortest remaining documents, so a
source misses its target by at most half the length of one of those. Planning uses only word counts;
document text is not shuffled until the final step.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowguard.llm.quota_tree import (
    BLOCKS_DDL,
    MAX_BLOCKS,
    QuotaTree,
    allocate_by_weight,
)
from flowguard.llm.shingles import word_count
from flowguard.operators.salting import salted_join
from flowguard.sources.storage import materialize
from flowguard.tasks import shuffle_partition_count

# Limits the size of tables with one row per source, since they are collected and broadcast.
MAX_SOURCES = 1_000_000

SLICES_PER_TASK = 8
MAX_SLICE_ROWS = 1_000_000


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a corpus mix.

    A budget of `scale` times the corpus word count is allocated across sources by `weights`, with
    each source capped at `max_epochs` times its own word count. The key None refers to the null
    source. Sources without a weight are not sampled.
    """

    weights: Mapping[str | None, float]
    scale: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 4096
    shard_words: int = 1 << 22
    seed: int = 0

    def __post_init__(self):
        if len(self.weights) > MAX_SOURCES:
            raise ValueError(f"a recipe can weigh {MAX_SOURCES} sources at most")
        if min(self.scale, self.max_epochs, *self.weights.values()) < 0:
            raise ValueError("weights, scale and epochs must not be negative")


class CorpusMix:
    """A sampling and sharding plan for `docs`, with sizes measured in words.

    The plan depends only on the rows and the config, not on row order or partitioning. Texts that
    are null or have no words get size 0 and are never sampled. Null ids and sources are treated as
    regular values. Rows with the same id, source and text are all counted and sampled together.
    Empty input produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        config: MixConfig,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ):
        source = F.col(source_column).cast("string")
        self._docs, self._id_column = docs, id_column
        self._key = F.xxhash64(
            F.lit(config.seed), id_column, source.isNull(), source, text_column
        )
        doc_sizes_df = docs.select(
            self._key, id_column, source, word_count(text_column)
        )
        doc_sizes_df = _with_source_index(
            doc_sizes_df.toDF("key", "id", "source", "size"), config
        )
        self._measured = materialize(doc_sizes_df)
        self._targets, self._draws = _plan_mix(self._measured, config)

    def usage(self) -> DataFrame:
        """Return sampling statistics with one row per document.

        The columns are the document's id and `size`, its source's `source_size` and `target`,
        `taken` (words sampled), `source`, and the `shards` its copies are assigned to.
        """
        shards_df = self._draws.groupBy("key").agg(
            F.sort_array(F.collect_list("shard"))
        )
        usage_df = self._measured.withColumn("origin", F.struct("source"))
        source_sizes_df = usage_df.groupBy("origin").agg(
            F.sum("size").alias("source_size")
        )
        usage_df = salted_join(
            usage_df, shards_df.toDF("key", "shards"), ["key"], "left", ["key"]
        )
        return (
            salted_join(usage_df, source_sizes_df, ["origin"], scatter_by=["key"])
            .join(F.broadcast(self._targets), "source_no", "left")
            .withColumn("shards", F.coalesce("shards", F.array()))
            .select(
                F.col("id").alias(self._id_column),
                "size",
                "source_size",
                F.coalesce("target", F.lit(0.0)).alias("target"),
                (F.col("size") * F.size("shards")).alias("taken"),
                "source",
                "shards",
            )
        )

    def documents(self, shard_column: str | None = "shard") -> DataFrame:
        """Return one full row per sampled copy, grouped by shard and shuffled within each shard.

        The shard number is added as `shard_column`, replacing any existing column of that name.
        """
        sampled_df = (
            self._docs.select(self._key.alias("key"), F.struct("*").alias("row"))
            .join(self._draws, "key")
            .repartitionById(
                shuffle_partition_count(self._docs.sparkSession),
                F.col("shard").cast("int"),
            )
            .sortWithinPartitions("shard", "turn")
        )
        if shard_column:
            sampled_df = sampled_df.withColumn(
                "row", F.col("row").withField(shard_column, F.col("shard"))
            )
        return sampled_df.select("row.*")


def _with_source_index(df: DataFrame, config: MixConfig) -> DataFrame:
    """Add `source_no`, which is null for a source without a weight."""
    names = pa.array(_sorted_sources(config), pa.string())
    lookup_df = _table(df.sparkSession, name=names, source_no=np.arange(len(names)))
    join_condition = F.col("source").eqNullSafe(F.col("name"))
    return df.join(F.broadcast(lookup_df), join_condition, "left").drop("name")


def _sorted_sources(config: MixConfig) -> list[str | None]:
    return sorted(config.weights, key=lambda name: (name is None, name))


def _plan_mix(
    doc_sizes_df: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each source's `target`, and a `shard` and sort key (`turn`) per copy of a `key`."""
    spark = doc_sizes_df.sparkSession
    eligible_df = doc_sizes_df.filter(
        F.col("source_no").isNotNull() & (F.col("size") > 0)
    )
    sizes, row_counts = np.zeros((2, len(config.weights) + 1), np.int64)
    totals_df = doc_sizes_df.groupBy(F.coalesce("source_no", F.lit(-1))).agg(
        F.sum("size"), F.count("*")
    )
    for source_no, size, count in totals_df.collect():
        sizes[source_no], row_counts[source_no] = size, count
    # The last element covers sources without a weight, which count only toward the total budget.
    budget, sizes, row_counts = (
        Fraction(config.scale) * int(sizes.sum()),
        sizes[:-1],
        row_counts[:-1],
    )

    weights = [config.weights[name] for name in _sorted_sources(config)]
    limits = [Fraction(config.max_epochs) * size for size in sizes.tolist()]
    targets = allocate_by_weight(budget, weights, limits)
    end_offsets = np.array([math.ceil(target) for target in targets], np.int64)
    rows_per_slice = np.clip(
        row_counts.sum() / (SLICES_PER_TASK * shuffle_partition_count(spark)),
        1,
        MAX_SLICE_ROWS,
    )
    sources_df = _table(
        spark,
        source_no=np.arange(len(sizes)),
        target=np.array(targets, float),
        epoch_words=sizes,
        end=end_offsets,
        slice_bits=np.ceil(np.log2(np.maximum(row_counts / rows_per_slice, 2))).astype(
            np.int32
        ),
    )

    block_words = max(config.block_words, math.ceil(end_offsets.sum() / MAX_BLOCKS))
    tree = QuotaTree(
        -(-end_offsets // block_words),
        math.ceil(end_offsets.sum() / config.shard_words),
        config.seed,
    )
    assignments_df = (
        _copies(eligible_df.join(F.broadcast(sources_df), "source_no"))
        .withColumn("block", F.expr(f"position div {block_words}"))
        .join(_assign_blocks_to_shards(spark, tree), ["source_no", "block"])
        .select("key", "shard", F.xxhash64("key", "position").alias("turn"))
    )
    return sources_df.select("source_no", "target"), materialize(assignments_df)


def _copies(df: DataFrame) -> DataFrame:
    """Return each sampled copy's `source_no`, `key` and midpoint `position` in the stream."""
    key_sizes_df = (
        df.withColumn("slice", F.expr("shiftright(key, 64 - slice_bits)"))
        .groupBy("source_no", "slice", "key", "epoch_words", "end")
        .agg(F.sum("size").alias("size"))
    )
    epoch_df = materialize(_with_start_offsets(key_sizes_df))
    offsets = F.sequence("start", F.col("end") - F.col("size"), "epoch_words")
    within_target_df = epoch_df.filter("start + size <= end").withColumn(
        "start", F.explode(offsets)
    )
    return within_target_df.unionByName(_select_filler_documents(epoch_df)).selectExpr(
        "source_no", "key", "start + size div 2 AS position"
    )


def _select_filler_documents(epoch_df: DataFrame) -> DataFrame:
    """Select copies to fill the gap between a stream's last complete document and its `end`.

    Candidates are the shortest documents not used in the final epoch, up to the smallest length
    cutoff that covers the gap. The broadcast tables have one row per source.
    """
    remaining_words = F.expr("end % epoch_words - start")
    unused_df = epoch_df.filter(F.col("size") > remaining_words)
    gaps_df = unused_df.filter(remaining_words > 0).select(
        "source_no", remaining_words.alias("gap")
    )
    cutoffs_df = materialize(
        unused_df.groupBy("source_no", F.col("size").alias("length"))
        .agg(F.sum("size").alias("size"))
        .withColumn("shorter", _preceding_word_count(["source_no"], "length"))
        .join(F.broadcast(gaps_df), "source_no")
        .filter("shorter < gap")
        .groupBy("source_no", "gap")
        .agg(F.max("length").alias("longest"))
    )
    candidates_df = unused_df.join(F.broadcast(cutoffs_df), "source_no").filter(
        "size <= longest"
    )
    return (
        _with_start_offsets(candidates_df)
        .withColumn("start", F.expr("end - gap + start"))
        .filter("start + size div 2 < end")
        .drop("gap", "longest")
    )


def _with_start_offsets(df: DataFrame) -> DataFrame:
    """Set `start` to the cumulative word count of rows with smaller keys in the same source.

    Each source is partitioned into slices by the high bits of the key. Slices are summed
    independently, so no single task has to process an entire source.
    """
    slice_keys = ["source_no", "slice"]
    slice_offsets_df = (
        df.groupBy(*slice_keys)
        .agg(F.sum("size").alias("size"))
        .select(
            *slice_keys,
            _preceding_word_count(["source_no"], "slice").alias("slice_start"),
        )
    )
    start = F.col("slice_start") + _preceding_word_count(slice_keys, "key")
    return (
        df.join(slice_offsets_df, slice_keys)
        .withColumn("start", start)
        .drop("slice_start")
    )


def _preceding_word_count(partition_by: list[str], order_by: str) -> Column:
    return F.sum("size").over(
        Window.partitionBy(*partition_by).orderBy(order_by)
    ) - F.col("size")


def _assign_blocks_to_shards(spark: SparkSession, tree: QuotaTree) -> DataFrame:
    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_ids in (batch["id"].to_numpy() for batch in batches):
            yield from tree.blocks(range(shard_ids[0], shard_ids[-1] + 1))

    return spark.range(tree.shards).mapInArrow(assign_blocks, BLOCKS_DDL)


def _table(spark: SparkSession, **columns: np.ndarray | pa.Array) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))
