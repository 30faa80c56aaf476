"""The two types of persisted detector: a linear model and a neural network.

Both assign weights to terms. A term is `bias` (constant 1), a numeric feature (its scaled value), a
binary feature (its raw value) or a one-hot category such as `service=http` (1 on an exact match,
else 0). Null and unknown categories therefore contribute nothing.

The weights are embedded in the query plan, so scoring needs no join or shuffle and works the same
on batch and streaming DataFrames.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.functions.costly import prevent_filter_pushdown
from flowguard.functions.literals import double_sql, lookup_by_index, index_of
from flowguard.functions.records import finite
from flowguard.models.base import (
    ModelError,
    read_parameters,
    require_entries,
    require_finite,
)
from flowguard.models.matrices import (
    BIAS,
    OUTPUT,
    OUTPUT_BIAS,
    MatrixNetwork,
    TermWeights,
    apply_batch_udf,
    nan_to_null,
    scale_inputs,
)
from flowguard.models.scaler import Scaler
from flowguard.schema import (
    BINARY,
    CATEGORICAL,
    MODEL_INPUTS,
    NUMBER_INPUTS,
    PREDICTION,
    require_columns,
)
from flowguard.sources.storage import write_small_table

# Large literals slow down query planning, so larger linear models are scored in Arrow batches.
MAX_EXPRESSION_TERMS = 500


class Detector(ABC):
    """A binary classifier with a scaler and weights that flags records with a positive margin."""

    name: str
    table: str
    scaler: Scaler
    weights: Mapping

    @abstractmethod
    def raw_margin(self) -> Column:
        """Return the margin, which is null, NaN or infinite if a numeric feature is missing."""

    @abstractmethod
    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the scaler and the weights as two tables in a folder."""

    def with_margin(self, df: DataFrame, output_col: str = "margin") -> DataFrame:
        """Add the margin column, which is null for records with a missing numeric feature."""
        require_columns(df, MODEL_INPUTS, "the model input")
        return (
            df.withColumn(output_col, self.raw_margin())
            .withColumn(output_col, prevent_filter_pushdown(F.col(output_col)))
            .withColumn(output_col, finite(F.col(output_col)))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        return self.with_margin(df).withColumn(
            PREDICTION, (F.col("margin") > 0).cast("int")
        )


@dataclass(frozen=True)
class LinearDetector(Detector):
    """A detector whose margin is the weighted sum of the terms, as a native column expression."""

    scaler: Scaler
    weights: Mapping[str, float]

    name = "linear"
    table = "linear_weights.parquet"

    def __post_init__(self):
        require_entries(self.weights, [BIAS, *NUMBER_INPUTS], "the linear model")
        require_finite(self.weights.values(), "the linear model")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        rows = read_parameters(
            spark, f"{folder}/{cls.table}", "term string, weight double"
        )
        return cls(Scaler.load(spark, folder), dict(rows))

    def save(self, spark: SparkSession, folder: str) -> None:
        self.scaler.save(spark, folder)
        weights = [float(weight) for weight in self.weights.values()]
        write_small_table(
            spark, f"{folder}/{self.table}", term=list(self.weights), weight=weights
        )

    def raw_margin(self) -> Column:
        if len(self.weights) > MAX_EXPRESSION_TERMS:
            weights = TermWeights(self.weights)
            scaling = self.scaler.scaling()
            return apply_batch_udf(
                lambda features: nan_to_null(
                    weights.sums(scale_inputs(features, scaling))[0]
                ),
                "double",
            )
        sql_terms = [double_sql(self.weights[BIAS])]
        sql_terms += [
            f"(`{name}` - {double_sql(mean)}) * {double_sql(self.weights[name] / divisor)}"
            for name, (mean, divisor) in self.scaler.scaling().items()
        ]
        sql_terms += [f"`{name}` * {double_sql(self.weights[name])}" for name in BINARY]
        return sum(
            map(self._category_weight, CATEGORICAL), F.expr(" + ".join(sql_terms))
        )

    def contribution(self, feature: str) -> Column:
        """Return one feature's contribution to the margin of a complete record."""
        if feature in CATEGORICAL:
            return self._category_weight(feature)
        mean, divisor = map(double_sql, self.scaler.scaling().get(feature, (0, 1)))
        return F.expr(
            f"(`{feature}` - {mean}) / {divisor} * {double_sql(self.weights[feature])}"
        )

    def _category_weight(self, feature: str) -> Column:
        prefix = f"{feature}="
        known = {
            t.removeprefix(prefix): w
            for t, w in self.weights.items()
            if t.startswith(prefix)
        }
        weight = lookup_by_index(
            known.values(), "double", index_of(list(known), F.col(feature))
        )
        return F.coalesce(weight, F.lit(0.0))


@dataclass(frozen=True)
class NetworkDetector(Detector):
    """A network with one ReLU layer. Each term, and the `output` layer, has a weight per unit."""

    scaler: Scaler
    weights: Mapping[str, Sequence[float]]

    name = "network"
    table = "network_weights.parquet"

    def __post_init__(self):
        require_entries(
            self.weights, [BIAS, *NUMBER_INPUTS, OUTPUT, OUTPUT_BIAS], "the network"
        )
        num_units = len(self.weights[OUTPUT] or ())
        for term, weights in self.weights.items():
            if not weights or len(weights) != (1 if term == OUTPUT_BIAS else num_units):
                raise ModelError(
                    f"the network has the wrong number of weights for {term}"
                )
            require_finite(weights, "the network")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        rows = read_parameters(
            spark, f"{folder}/{cls.table}", "term string, weights array<double>"
        )
        return cls(Scaler.load(spark, folder), dict(rows))

    def save(self, spark: SparkSession, folder: str) -> None:
        self.scaler.save(spark, folder)
        write_small_table(
            spark,
            f"{folder}/{self.table}",
            term=list(self.weights),
            weights=[
                [float(weight) for weight in row] for row in self.weights.values()
            ],
        )

    def matrices(self) -> MatrixNetwork:
        return MatrixNetwork(self.weights)

    def raw_margin(self) -> Column:
        network = self.matrices()
        scaling = self.scaler.scaling()
        return apply_batch_udf(
            lambda features: nan_to_null(
                network.margins(scale_inputs(features, scaling))
            ),
            "double",
        )
