"""Novelty detection, trained on normal traffic only.

This is Goldstein and Dengel's histogram-based outlier score (HBOS): every feature has a histogram,
and a record's novelty is the sum of its bins' surprisals. Count features use log2-scale bins, so
that one huge byte count cannot outweigh the other forty features.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.functions.costly import isolate_codegen, prevent_filter_pushdown
from flowguard.functions.literals import double_lookup_sql, index_of
from flowguard.functions.records import is_attack, is_complete
from flowguard.models.base import ModelError
from flowguard.models.categories import fit_categories
from flowguard.schema import MODEL_INPUTS, NUMBER_FIELDS, RATES, require_columns
from flowguard.sources.storage import read_json, write_json

# Bin 0 holds negative numbers and unknown categories.
NUMERIC_BINS = 33
_BIN_COLUMNS = [f"_bin_{name}" for name in MODEL_INPUTS]


@dataclass(frozen=True)
class NoveltyModel:
    categories: Mapping[str, Sequence[str]]
    surprises: Mapping[str, Sequence[float]]
    threshold: float

    @classmethod
    def fit(cls, records: DataFrame, outlier_fraction: float = 0.05) -> Self:
        """Fit on the complete normal records; `outlier_fraction` of them exceed the threshold."""
        normal_df = records.filter(is_complete() & ~is_attack())
        categories = fit_categories(normal_df)
        binned_df = (
            _with_bins(normal_df, categories)
            .select(isolate_codegen(F.array(*_BIN_COLUMNS)).alias("bins"))
            .select(F.posexplode_outer("bins").alias("feature_no", "value"))
        )
        histograms = binned_df.groupBy("feature_no", "value").count().collect()
        if not histograms:
            raise ModelError("there are no complete normal records to learn from")

        # Additive smoothing: a pseudocount of 0.5 keeps the surprisal of an empty bin finite.
        counts = {name: [0.5] * NUMERIC_BINS for name in NUMBER_FIELDS}
        counts.update(
            {name: [0.5] * (len(values) + 1) for name, values in categories.items()}
        )
        for feature_index, bin_index, count in histograms:
            counts[MODEL_INPUTS[feature_index]][bin_index] += count
        model = cls(
            categories,
            {name: _compute_surprisals(bins) for name, bins in counts.items()},
            0.0,
        )
        quantile = F.percentile_approx("novelty", 1 - outlier_fraction)
        return replace(model, threshold=model.score(normal_df).agg(quantile).first()[0])

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(**read_json(spark, f"{folder}/novelty.json"))

    def save(self, spark: SparkSession, folder: str) -> None:
        write_json(spark, f"{folder}/novelty.json", asdict(self))

    def score(self, records: DataFrame) -> DataFrame:
        """Add `novelty` (null for incomplete records), `threshold` and `unusual`."""
        require_columns(records, MODEL_INPUTS, "the model input")
        score_sql = " + ".join(
            double_lookup_sql(self.surprises[name], f"_bin_{name}")
            for name in MODEL_INPUTS
        )
        novelty = isolate_codegen(F.when(is_complete(), F.expr(score_sql))).alias(
            "novelty"
        )
        scored_df = _with_bins(records, self.categories).select(
            *records.columns, novelty
        )
        scored_df = scored_df.withColumn(
            "novelty", prevent_filter_pushdown(F.col("novelty"))
        )
        is_outlier = (F.col("novelty") > self.threshold).eqNullSafe(True)
        return scored_df.withColumns(
            {"threshold": F.lit(self.threshold), "unusual": is_outlier}
        )


def _compute_surprisals(bin_counts: Sequence[float]) -> list[float]:
    total = sum(bin_counts)
    return [math.log(total / count) for count in bin_counts]


def _with_bins(
    records: DataFrame, categories: Mapping[str, Sequence[str]]
) -> DataFrame:
    bins = {}
    for name in NUMBER_FIELDS:
        bin_sql = f"`{name}` * 10" if name in RATES else f"log2(`{name}` + 1.5D)"
        bins[name] = F.expr(
            f"if(`{name}` < 0, 0, int(least({bin_sql} + 1, {NUMERIC_BINS - 1})))"
        )
    for name, values in categories.items():
        bins[name] = F.coalesce(index_of(values, F.col(name)) + 1, F.lit(0))
    return records.withColumns(
        {f"_bin_{name}": column for name, column in bins.items()}
    )
