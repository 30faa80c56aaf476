"""Feature profiling: data quality, distributions and drift."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from flowguard.functions.literals import double_sql, lookup_by_index
from flowguard.functions.records import finite, is_complete, record_class
from flowguard.functions.times import utc_day
from flowguard.models.base import collect_parameters
from flowguard.models.scaler import Scaler, compute_feature_statistics
from flowguard.operators.ordered import GroupTotal, rank_values, value_at
from flowguard.operators.unpivot import (
    feature_name,
    feature_index_table,
    unpivot_numeric,
    unpivot,
)
from flowguard.schema import COUNTERS, NORMAL_LABEL, NUMBER_FIELDS, NUMERIC, TEXT_FIELDS
from flowguard.sources.storage import materialize, create_small_table
from flowguard.tasks import sum_over_batches

# Drift compares histograms of scaled values with these bin edges, plus a bin for missing values.
DRIFT_BIN_EDGES = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)
DRIFT_BINS = len(DRIFT_BIN_EDGES) + 2
QUANTILE_PERCENTS = (1, 25, 50, 75, 95, 99)
# A sketch of this size has a rank error below 0.03% with 99% confidence.
SKETCH_SIZE = 10_000
SKETCH_MERGE_GROUPS = 64


def field_quality(records: DataFrame) -> DataFrame:
    """Return null, non-finite, out-of-range and distinct counts, plus min and max, per field."""
    finite_value = finite(F.col("value"))
    is_counter = feature_name(NUMBER_FIELDS).isin(*COUNTERS)
    numeric_stats = _value_counts(records, NUMBER_FIELDS).agg(
        _count_where(F.col("value").isNull()).alias("null_count"),
        _count_where(F.col("value").isNotNull() & finite_value.isNull()).alias(
            "not_finite"
        ),
        _count_where((finite_value < 0) | ((finite_value > 1) & ~is_counter)).alias(
            "out_of_range"
        ),
        F.count(finite_value).alias("distinct_values"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )
    text_stats = _value_counts(records, TEXT_FIELDS).agg(
        _count_where(F.col("value").isNull()).alias("null_count"),
        F.lit(0).alias("not_finite"),
        F.lit(0).alias("out_of_range"),
        F.count("value").alias("distinct_values"),
    )
    return numeric_stats.unionByName(text_stats, allowMissingColumns=True)


def daily_drift(logs: DataFrame, training: DataFrame, scaler: Scaler) -> DataFrame:
    """Measure drift from the training records per arrival day and numeric feature.

    `stability_index` is the population stability index (PSI) of the two histograms, and
    `mean_shift` is the difference of the means in scaled units.
    """
    daily_histograms = _histograms(
        logs.withColumn("arrival_day", utc_day("arrived_at")), scaler, "arrival_day"
    )
    baseline = _histograms(training, scaler).select(
        "feature_no",
        F.col("shares").alias("usual_shares"),
        F.col("mean").alias("usual_mean"),
    )
    baseline_proportions = F.coalesce(
        "usual_shares", F.array_repeat(F.lit(1 / DRIFT_BINS), DRIFT_BINS)
    )
    psi_terms = F.zip_with(
        "shares",
        baseline_proportions,
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    return daily_histograms.join(F.broadcast(baseline), "feature_no", "left").select(
        "arrival_day",
        feature_name().alias("feature"),
        F.col("rows").alias("logs"),
        F.aggregate(psi_terms, F.lit(0.0), lambda total, term: total + term).alias(
            "stability_index"
        ),
        (F.col("mean") - F.col("usual_mean")).alias("mean_shift"),
    )


def label_profiles(records: DataFrame) -> DataFrame:
    """Return mean, std, exact median and shift from normal traffic per label and numeric feature."""
    value = F.col("value")
    occurrences = F.col("occurrences")
    value_count = F.col("value_count")
    ranked = rank_values(
        unpivot_numeric(records, "label"),
        ["label", "feature_no"],
        "value",
        value_sum=GroupTotal(F.zeroifnull(value) * occurrences),
    )
    mean = F.try_divide("value_sum", value_count)
    variance = F.sum((value - mean) ** 2 * F.try_divide(occurrences, value_count))
    is_constant = F.min(value) == F.max(value)
    median = (
        value_at("value", value_count / 2) + value_at("value", (value_count + 1) / 2)
    ) / 2
    profiles = materialize(
        ranked.groupBy("label", feature_name().alias("feature")).agg(
            F.max(value_count).alias("value_count"),
            F.when(is_constant, F.min(value)).otherwise(F.max(mean)).alias("mean"),
            F.when(is_constant, 0.0).otherwise(F.sqrt(variance)).alias("std"),
            median.alias("median_value"),
        )
    )
    baseline = profiles.filter(F.col("label") == NORMAL_LABEL).select(
        "feature",
        F.col("mean").alias("normal_mean"),
        F.when(F.col("std") == 0, 1.0).otherwise(F.col("std")).alias("normal_std"),
    )
    shift = (F.col("mean") - F.col("normal_mean")) / F.col("normal_std")
    return profiles.join(F.broadcast(baseline), "feature", "left").select(
        *profiles.columns, shift.alias("shift_from_normal")
    )


def correlations(records: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the numeric features over the complete records.

    The correlation of two standardised features is the mean of their product. Each task
    accumulates a small Gram matrix, and only those matrices leave the tasks.
    """
    features = sorted(NUMERIC)
    complete_records = records.filter(is_complete()).select(*features)
    statistics = sorted(
        collect_parameters(
            compute_feature_statistics(complete_records), "the statistics"
        )
    )
    record_count = statistics[0].value_count
    means = np.array([row.mean for row in statistics], dtype=float)
    # Correlation is undefined for a constant feature, so let NaN propagate through the sums.
    stds = np.array([row.std or np.nan for row in statistics])

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        z_scores = (np.column_stack(batch.columns) - means) / stds
        return z_scores.T @ z_scores

    gram_matrix = sum_over_batches(
        complete_records, compute_gram_matrix, (len(features), len(features))
    )
    row_indices, col_indices = np.triu_indices(len(features), k=1)
    pairs = create_small_table(
        records.sparkSession,
        feature_a=np.take(features, row_indices).tolist(),
        feature_b=np.take(features, col_indices).tolist(),
        records=[record_count] * len(row_indices),
        correlation=np.clip(
            gram_matrix[row_indices, col_indices] / (record_count or np.nan), -1, 1
        ),
    )
    return pairs.withColumn("correlation", finite(F.col("correlation")))


def class_quantiles(
    records: DataFrame, percents: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Estimate quantiles per class and numeric feature using bounded-size KLL sketches.

    Partial sketches are merged in two stages so that no single task has to merge them all.
    """
    keys = {
        "record_class": record_class(),
        "branch": F.spark_partition_id() % SKETCH_MERGE_GROUPS,
    }
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([p / 100 for p in percents])
    )
    return (
        unpivot_numeric(records.select("label", *NUMERIC).withColumns(keys), *keys)
        .filter(F.col("value").isNotNull())
        .groupBy(*keys, "feature_no")
        .agg(F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))
        .groupBy("record_class", "feature_no")
        .agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
        .select(
            "record_class",
            feature_name().alias("feature"),
            F.kll_sketch_get_n_double("sketch").alias("value_count"),
            F.posexplode(quantiles).alias("index", "estimate"),
        )
        .withColumn("pct", lookup_by_index(percents, "int", "index"))
        .select("record_class", "feature", "pct", "value_count", "estimate")
    )


def _value_counts(records: DataFrame, fields: Sequence[str]) -> GroupedData:
    """Return row counts per distinct value, grouped by field, including fields with no rows."""
    counts = unpivot(records, fields).groupBy("feature_no", "value").count()
    zero_counts = feature_index_table(records.sparkSession, fields).withColumn(
        "count", F.lit(0)
    )
    return counts.unionByName(zero_counts, allowMissingColumns=True).groupBy(
        feature_name(fields).alias("field")
    )


def _count_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def _histograms(records: DataFrame, scaler: Scaler, *keys: str) -> DataFrame:
    """Return the row count, scaled mean and smoothed bin proportions per key and feature."""
    when_clauses = (
        f"WHEN scaled < {double_sql(edge)} THEN {i}"
        for i, edge in enumerate(DRIFT_BIN_EDGES)
    )
    overflow_bin = DRIFT_BINS - 2
    missing_bin = DRIFT_BINS - 1
    bin_sql = f"CASE WHEN scaled IS NULL THEN {missing_bin} {' '.join(when_clauses)} ELSE {overflow_bin} END"
    bins = (
        unpivot_numeric(records, *keys)
        .withColumn("scaled", scaler.scaled_value())
        .groupBy(*keys, "feature_no", F.expr(bin_sql).alias("bin"))
        .agg(F.count("*").alias("count"), F.sum("scaled").alias("total"))
    )
    counts = F.array(
        *(F.expr(f"sum(if(bin = {i}, `count`, 0))") for i in range(DRIFT_BINS))
    )
    total_rows = F.sum("count")
    proportions = F.transform(
        counts, lambda count: (count + 0.5) / (total_rows + 0.5 * DRIFT_BINS)
    )
    return bins.groupBy(*keys, "feature_no").agg(
        total_rows.alias("rows"),
        F.try_divide(F.sum("total"), _count_where(F.col("bin") != missing_bin)).alias(
            "mean"
        ),
        proportions.alias("shares"),
    )
