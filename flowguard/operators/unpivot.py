"""Unpivot feature columns into rows so that a single aggregation covers every feature.

Features are identified by index rather than name because grouping by an integer is much cheaper.
The unpivoted rows exist only within a task: Spark partially aggregates them before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.functions.literals import lookup_by_index
from flowguard.functions.records import finite
from flowguard.schema import NUMERIC


def unpivot(
    records: DataFrame, features: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    """Return one row per record and feature, with `id_cols`, `feature_no` and `value`."""
    values = ", ".join(f"`{name}`" for name in features)
    return records.select(
        *id_cols, F.expr(f"posexplode(array({values})) AS (feature_no, value)")
    )


def unpivot_numeric(records: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Unpivot the numeric features, replacing non-finite values with null."""
    return unpivot(records, NUMERIC, *id_cols).withColumn(
        "value", finite(F.col("value"))
    )


def feature_index_table(
    spark: SparkSession, features: Sequence[str] = NUMERIC
) -> DataFrame:
    """Return one row per feature, so reports can list every feature even for empty input."""
    return spark.range(0, len(features), 1, 1).select(
        F.col("id").cast("int").alias("feature_no")
    )


def feature_name(
    features: Sequence[str] = NUMERIC, index_col: str = "feature_no"
) -> Column:
    return lookup_by_index(features, "string", index_col)
