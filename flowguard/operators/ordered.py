"""Window functions for groups that are too large for one task.

`Window.partitionBy("device_id")` sends all rows of a skewed key to one task, and an unpartitioned
window does the same with the whole table. `scan_groups` instead range-partitions the rows by group
and sort key into slices of roughly equal size. It evaluates the window within each slice, then
corrects the result with a summary of the group's other slices. Only groups on a range boundary
span slices, so the summary has at most two rows per slice regardless of data size.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from flowguard.operators.search import bucketize
from flowguard.sources.storage import materialize
from flowguard.tasks import shuffle_partition_count

MIN_SLICE_ROWS_SETTING = "spark.flowguard.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000
MAX_SLICES = 16_384
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum of a non-null value within a group, including the current row."""

    value: Column

    def in_slice(self, rows: WindowSpec) -> Column:
        return F.sum(self.value).over(rows.rowsBetween(Window.unboundedPreceding, 0))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def from_other_slices(self, summary: Column, window: WindowSpec) -> Column:
        return F.sum(summary).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def combine(self, slice_result: Column, correction: Column) -> Column:
        return slice_result + F.coalesce(correction, F.lit(0))


class GroupTotal(RunningSum):
    """Sum of a non-null value over all rows in a group."""

    def in_slice(self, rows: WindowSpec) -> Column:
        return F.sum(self.value).over(_unbounded_frame(rows))

    def from_other_slices(self, summary: Column, window: WindowSpec) -> Column:
        return F.sum(summary).over(_unbounded_frame(window))

    def combine(self, slice_result: Column, correction: Column) -> Column:
        return F.coalesce(correction, slice_result)


class Lag:
    """Struct of columns from the previous row in a group; null for the first row."""

    def __init__(self, *columns: str):
        self.value = F.struct(*columns)

    def in_slice(self, rows: WindowSpec) -> Column:
        return self.from_other_slices(self.value, rows)

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, sort_key)

    def from_other_slices(self, summary: Column, window: WindowSpec) -> Column:
        return F.lag(summary).over(window)

    def combine(self, slice_result: Column, correction: Column) -> Column:
        return F.coalesce(slice_result, correction)


class Lead(Lag):
    """Struct of columns from the next row in a group; null for the last row."""

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)

    def from_other_slices(self, summary: Column, window: WindowSpec) -> Column:
        return F.lead(summary).over(window)


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **outputs: RunningSum | Lag,
) -> DataFrame:
    """Add one column per output, computed per group of `keys` sorted ascending by `order_by`.

    `order_by` must be unique within a group. Nulls are valid keys and sort first.
    With no keys, the whole table is one group. The rows are materialized once and shuffled once,
    so pass only the required columns.
    """
    return scan_materialized_groups(materialize(rows), keys, order_by, **outputs)


def scan_materialized_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **outputs: RunningSum | Lag,
) -> DataFrame:
    """Like `scan_groups`, for a DataFrame that is already cheap to read repeatedly."""
    if not keys:
        single_group = df.withColumn("_all", F.lit(True))
        return scan_materialized_groups(
            single_group, ["_all"], order_by, **outputs
        ).drop("_all")

    boundaries = _sample_range_boundaries(df, keys, order_by)
    sliced = bucketize(
        df,
        "_slice",
        F.struct(*keys, *order_by),
        [json.loads(boundary.position) for boundary in boundaries],
        f"struct<{df.select(*keys, *order_by).schema.toDDL()}>",
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    slice_columns = {
        name: output.in_slice(slice_window) for name, output in outputs.items()
    }
    if not boundaries:
        return sliced.withColumns(slice_columns).drop("_slice")

    # Assigning slices round-robin balances the tasks better than hash partitioning.
    num_partitions = min(len(boundaries) + 1, shuffle_partition_count(df.sparkSession))
    slice_results = sliced.repartitionById(num_partitions, "_slice").withColumns(
        slice_columns
    )

    join_key = F.struct(*keys, "_slice").alias("_part")
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    boundary_hashes = ", ".join(
        f"{group_hash}L"
        for group_hash in sorted({boundary.group for boundary in boundaries})
    )
    corrections = (
        sliced.withColumn("_group", F.xxhash64(*keys))
        .filter(f"_group IN ({boundary_hashes})")
        .groupBy(*keys, "_slice")
        .agg(
            *(
                output.summary(F.struct(*order_by)).alias(name)
                for name, output in outputs.items()
            )
        )
        .select(
            join_key,
            *(
                output.from_other_slices(F.col(name), cross_slice_window).alias(
                    f"_other_{name}"
                )
                for name, output in outputs.items()
            ),
        )
    )
    combined = (
        output.combine(F.col(name), F.col(f"_other_{name}")).alias(name)
        for name, output in outputs.items()
    )
    joined = slice_results.select("*", join_key).join(
        F.broadcast(corrections), "_part", "left"
    )
    return joined.select(*df.columns, *combined)


def add_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, like `row_number`."""
    return scan_groups(rows, keys, order_by, **{name: RunningSum(F.lit(1))})


def rank_values(
    rows: DataFrame, keys: Sequence[str], value_col: str, **outputs: RunningSum | Lag
) -> DataFrame:
    """Return one row per group and distinct value, for exact quantiles with `value_at`.

    `occurrences` is the value's row count, `values_through` the inclusive cumulative count and
    `value_count` the group total. Nulls keep a row but are excluded from the last two counts.
    """
    counts = rows.groupBy(*keys, value_col).agg(F.count("*").alias("occurrences"))
    non_null_count = F.when(
        F.col(value_col).isNotNull(), F.col("occurrences")
    ).otherwise(0)
    return scan_groups(
        counts,
        keys,
        [value_col],
        values_through=RunningSum(non_null_count),
        value_count=GroupTotal(non_null_count),
        **outputs,
    )


def value_at(value_col: str, rank: Column) -> Column:
    """Aggregate `rank_values` output to the group's value at a 1-based `rank`, rounded up."""
    return F.min(F.when(F.col("values_through") >= rank, F.col(value_col)))


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate `rank_values` output to the exact nearest-rank percentile."""
    return value_at(value_col, F.col("value_count") * percent / 100)


def _sample_range_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[Row]:
    """Pick evenly spaced boundaries from a bounded sample. They affect load balance, not results."""
    spark = df.sparkSession
    row_count = df.count()
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    num_slices = min(
        row_count // min_rows,
        SLICES_PER_TASK * shuffle_partition_count(spark),
        MAX_SLICES,
    )
    if num_slices < 2:
        return []
    sample_size = num_slices * SAMPLES_PER_SLICE
    sort_key_json = F.to_json(
        F.struct(*keys, *order_by),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"},
    )
    sample = (
        df.select(*keys, *order_by)
        .sample(fraction=min(1.0, sample_size / row_count), seed=0)
        .orderBy(*keys, *order_by)
        .limit(2 * sample_size)
        .select(sort_key_json.alias("position"), F.xxhash64(*keys).alias("group"))
        .collect()
    )
    return (
        [sample[i * len(sample) // num_slices] for i in range(1, num_slices)]
        if sample
        else []
    )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
