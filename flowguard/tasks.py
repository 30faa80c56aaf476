"""Helpers for sizing partitions and aggregating per-partition results."""

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_TASKS_PER_SPLIT = 8
MIN_TASK_ROWS = 10_000
MAX_PARTIAL_SUMS = 64
MAX_PARTIAL_BYTES = 256 << 20

PartitionAggregator = Callable[[Iterator[pa.RecordBatch]], np.ndarray]


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions needed to keep the cluster busy."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def partition_count_for_rows(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return a partition count for at most `rows_per_task` rows each, raised to use idle cores."""
    parallelism = min(rows // MIN_TASK_ROWS, spark.sparkContext.defaultParallelism)
    return max(math.ceil(rows / rows_per_task), parallelism, 1)


def partition_count_for_scan(df: DataFrame, min_gain: int = 4) -> int | None:
    """Return a partition count if the scan could use `min_gain` times more cores, else None."""
    splits = df.rdd.getNumPartitions()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        min(splits * MAX_TASKS_PER_SPLIT, cores)
        if 0 < splits * min_gain <= cores
        else None
    )


def spread(df: DataFrame, min_gain: int = 4) -> DataFrame:
    """Repartition a small scan to use idle cores for costly work. Large inputs are not shuffled."""
    num_partitions = partition_count_for_scan(df, min_gain)
    return df.repartition(num_partitions) if num_partitions else df


def ship_module_to_executors(module_name: str) -> None:
    """Register a module to be pickled by value, so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def sum_over_batches(
    rows: DataFrame,
    agg_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `agg_fn` to each Arrow record batch and sum the resulting fixed-shape arrays."""
    return sum_over_partitions(rows, lambda batches: sum(map(agg_fn, batches)), shape)


def sum_over_partitions(
    rows: DataFrame, agg_fn: PartitionAggregator, shape: tuple[int, ...]
) -> np.ndarray:
    """Apply `agg_fn` to each partition's batches and sum the resulting fixed-shape arrays.

    Uses tree aggregation: regardless of the partition count, the driver collects at most
    `MAX_PARTIAL_SUMS` arrays, and fewer if they would exceed `MAX_PARTIAL_BYTES`.
    """

    def make_arrow_mapper(aggregator: PartitionAggregator):
        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {"sum": [(np.zeros(shape) + aggregator(batches)).tobytes()]}
            )

        return aggregate_partition

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        buffers = (value.as_buffer() for batch in batches for value in batch["sum"])
        return sum(
            (np.frombuffer(buffer).reshape(shape) for buffer in buffers),
            np.zeros(shape),
        )

    partial_sums = rows.mapInArrow(make_arrow_mapper(agg_fn), "sum binary")
    max_partitions = min(
        MAX_PARTIAL_SUMS, math.ceil(MAX_PARTIAL_BYTES / (8 * math.prod(shape)))
    )
    if rows.rdd.getNumPartitions() > max_partitions:
        # Shuffle by source partition ID, so a retried task sends its sum to the same partition.
        partial_sums = (
            partial_sums.withColumn("task", F.spark_partition_id())
            .repartition(max_partitions, "task")
            .mapInArrow(make_arrow_mapper(merge_partial_sums), "sum binary")
        )
    return merge_partial_sums(partial_sums.toArrow().to_batches())
