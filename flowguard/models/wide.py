"""Linear detector for vocabularies too large to serialize with each task.

Weights of frequent categories are inlined in the query plan. The rest are kept in a table that is
joined to the records during training and scoring. The optimum, margins and storage format match
those of `LinearDetector`.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.models.detectors import Detector, LinearDetector
from flowguard.models.scaler import Scaler
from flowguard.schema import CATEGORICAL, MODEL_INPUTS, require_columns
from flowguard.sources.storage import create_small_table

# Salt the join key to spread each category's records over this many buckets and reduce skew.
SALT_BUCKETS = 16


@dataclass(frozen=True)
class WideLinearDetector(Detector):
    """A detector that adds category weights from the `joined` table to the margin of `inline`."""

    inline: LinearDetector
    joined: DataFrame

    name = LinearDetector.name
    table = LinearDetector.table

    @property
    def scaler(self) -> Scaler:
        return self.inline.scaler

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        weights = spark.read.schema("term string, weight double").parquet(
            f"{folder}/{cls.table}"
        )
        is_category = F.col("term").contains("=")
        inline_weights = dict(weights.filter(~is_category).take(len(MODEL_INPUTS)))
        return cls(
            LinearDetector(Scaler.load(spark, folder), inline_weights),
            weights.filter(is_category),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.scaler.save(spark, folder)
        inline = create_small_table(
            spark, term=self.inline.weights, weight=self.inline.weights.values()
        )
        inline.unionByName(self.joined).write.parquet(f"{folder}/{self.table}")

    def raw_margin(self) -> Column:
        return self.inline.raw_margin() + F.col("joined_weight")

    def with_margin(self, records: DataFrame, column: str = "margin") -> DataFrame:
        require_columns(records, MODEL_INPUTS, "the model input")
        records_with_weight = with_joined_weight(records, self.joined)
        return super().with_margin(records_with_weight, column).drop("joined_weight")


def category_term(feature: str) -> Column:
    return F.concat(F.lit(f"{feature}="), feature)


def with_joined_weight(records: DataFrame, weights: DataFrame) -> DataFrame:
    """Add `joined_weight`, the sum of each record's category weights, using salted joins."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    salt = F.pmod(F.hash(*MODEL_INPUTS), F.lit(SALT_BUCKETS))
    records = records.withColumns({"joined_weight": F.lit(0.0), "_salt": salt})
    for feature in CATEGORICAL:
        salted_weights = weights.filter(F.col("term").startswith(f"{feature}=")).select(
            "term", salts, "weight"
        )
        records = (
            records.withColumn("_term", category_term(feature))
            .join(
                salted_weights.toDF("_term", "_salt", "_weight"),
                ["_term", "_salt"],
                "left",
            )
            .withColumn(
                "joined_weight", F.col("joined_weight") + F.zeroifnull("_weight")
            )
            .drop("_term", "_weight")
        )
    return records.drop("_salt")
