"""Standard scaler for the numeric features.

It divides by the population standard deviation, and by 1 for a constant feature. Spark ML's
scaler does neither, so it is not a drop-in replacement.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from flowguard.functions.costly import isolate_codegen
from flowguard.functions.literals import double_sql, lookup_by_index
from flowguard.models.base import (
    ModelError,
    read_parameters,
    require_entries,
    require_finite,
)
from flowguard.operators.unpivot import (
    feature_name,
    feature_index_table,
    unpivot_numeric,
)
from flowguard.schema import BINARY, CATEGORICAL, MODEL_INPUTS, NUMERIC, require_columns
from flowguard.sources.storage import write_small_table

SCALER_TABLE = "scaler_params.parquet"
MODEL_INPUT_COUNT = 41


@dataclass(frozen=True)
class Scaler:
    means: Mapping[str, float]
    stds: Mapping[str, float]

    def __post_init__(self):
        require_entries(self.means.keys() & self.stds.keys(), NUMERIC, "the scaler")
        require_finite([*self.means.values(), *self.stds.values()], "the scaler")

    @classmethod
    def fit(cls, records: DataFrame) -> Self:
        return cls.from_statistics(compute_feature_statistics(records))

    @classmethod
    def from_statistics(cls, statistics: DataFrame) -> Self:
        return cls.from_rows(statistics.collect())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        schema = "feature string, mean double, std double"
        return cls.from_rows(read_parameters(spark, f"{folder}/{SCALER_TABLE}", schema))

    @classmethod
    def from_rows(cls, rows: Iterable[Row]) -> Self:
        fitted = [row for row in rows if row.mean is not None]
        if not fitted:
            raise ModelError("the scaler is empty; there were no records to fit it on")
        return cls(
            {r.feature: r.mean for r in fitted}, {r.feature: r.std for r in fitted}
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        write_small_table(
            spark,
            f"{folder}/{SCALER_TABLE}",
            feature=NUMERIC,
            mean=[float(self.means[name]) for name in NUMERIC],
            std=[float(self.stds[name]) for name in NUMERIC],
        )

    def divisor(self, feature: str) -> float:
        return self.stds[feature] or 1.0

    def scaling(self) -> dict[str, tuple[float, float]]:
        """Return the mean and divisor of each numeric feature."""
        return {name: (float(self.means[name]), self.divisor(name)) for name in NUMERIC}

    def scaled(self, feature: str) -> Column:
        """Return the scaled feature, or null if its value is null, NaN or infinite."""
        mean = double_sql(self.means[feature])
        divisor = double_sql(self.divisor(feature))
        value = f"double(`{feature}`)"
        return F.expr(
            f"if(abs({value}) < double('inf'), ({value} - {mean}) / {divisor}, NULL)"
        )

    def scaled_value(self) -> Column:
        """Scale the `value` column produced by `unpivot_numeric`."""
        mean = lookup_by_index(
            [self.means[name] for name in NUMERIC], "double", "feature_no"
        )
        return (F.col("value") - mean) / lookup_by_index(
            map(self.divisor, NUMERIC), "double", "feature_no"
        )

    def model_inputs(self) -> list[Column]:
        """Return the scaled numeric features, then the unchanged binary and categorical ones."""
        inputs = [isolate_codegen(self.scaled(NUMERIC[0])).alias(NUMERIC[0])]
        inputs += [self.scaled(name).alias(name) for name in NUMERIC[1:]]
        inputs += [F.col(name) for name in (*BINARY, *CATEGORICAL)]
        if len(inputs) != MODEL_INPUT_COUNT:
            raise ModelError(
                f"models take {MODEL_INPUT_COUNT} inputs, not {len(inputs)}"
            )
        return inputs

    def transform(self, records: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Select `passthrough_columns` and the 41 model inputs, with numeric features scaled."""
        require_columns(
            records, [*passthrough_columns, *MODEL_INPUTS], "the table to scale"
        )
        return records.select(*passthrough_columns, *self.model_inputs())


def compute_feature_statistics(records: DataFrame, *keys: str) -> DataFrame:
    """Compute `value_count`, `mean` and population `std` per key and numeric feature in one pass.

    Missing values are ignored per feature. A feature with no values still gets a row.
    """
    values = unpivot_numeric(records, *keys).unionByName(
        feature_index_table(records.sparkSession), allowMissingColumns=True
    )
    statistics = values.groupBy(*keys, "feature_no").agg(*moments("value"))
    return statistics.select(
        *keys, feature_name().alias("feature"), "value_count", "mean", "std"
    )


def moments(column: str) -> list[Column]:
    """Return the `value_count`, `mean` and population `std` aggregates for a column."""
    # Floating-point error would otherwise give a constant feature a tiny nonzero std to divide by.
    is_constant = F.min(column) == F.max(column)
    return [
        F.count(column).alias("value_count"),
        F.when(is_constant, F.min(column)).otherwise(F.avg(column)).alias("mean"),
        F.when(is_constant, 0.0).otherwise(F.stddev_pop(column)).alias("std"),
    ]


def pool_statistics(
    group_stats: DataFrame, keys: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Merge the `compute_feature_statistics` results of a few groups into overall statistics.

    The total variance is the within-group variance plus the between-group variance. `extra_aggs`
    are additional aggregates to compute over the same rows.
    """
    window = Window.partitionBy(*keys, "feature")
    count, mean = F.col("value_count"), F.col("mean")
    pooled_mean = F.try_divide(
        F.sum(count * mean).over(window), F.sum(count).over(window)
    )
    has_equal_means = F.min(mean).over(window) == F.max(mean).over(window)
    sum_of_squares = F.sum(
        count * (F.col("std") ** 2 + (mean - F.col("pooled_mean")) ** 2)
    )
    return (
        group_stats.withColumn(
            "pooled_mean", F.when(has_equal_means, mean).otherwise(pooled_mean)
        )
        .groupBy(*keys, "feature")
        .agg(
            F.sum(count).alias("value_count"),
            F.max("pooled_mean").alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(count))).alias("std"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )
