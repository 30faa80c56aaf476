"""Summary statistics needed before training starts, computed in a single scan."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.models.scaler import Scaler, moments
from flowguard.operators.unpivot import feature_name, unpivot
from flowguard.schema import CATEGORICAL, NUMERIC
from flowguard.sources.storage import cached


class Summary(NamedTuple):
    records: int
    scaler: Scaler
    category_counts: DataFrame


@contextmanager
def summarised(complete: DataFrame) -> Iterator[Summary]:
    """Yield a summary of complete records. The category counts stay cached inside the context."""
    # Categorical features get a null `number`; numeric features get a null `value`.
    padded = complete.withColumn("no_number", F.lit(None).cast("double"))
    unpivoted = unpivot(
        padded, ["no_number"] * len(CATEGORICAL) + list(NUMERIC), *CATEGORICAL
    )
    category = F.coalesce(
        *(
            F.when(F.col("feature_no") == i, F.col(name))
            for i, name in enumerate(CATEGORICAL)
        )
    )
    totals = (
        unpivoted.withColumnRenamed("value", "number")
        .groupBy("feature_no", category.alias("value"))
        .agg(F.count("*").alias("count"), *moments("number"))
    )
    with cached(totals):
        numeric = totals.filter(F.col("feature_no") >= len(CATEGORICAL))
        statistics = numeric.withColumn(
            "feature", feature_name([*CATEGORICAL, *NUMERIC])
        ).collect()
        scaler = Scaler.from_rows(statistics)
        category_counts = totals.select("feature_no", "value", "count").dropna()
        yield Summary(statistics[0].value_count, scaler, category_counts)
