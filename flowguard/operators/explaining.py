"""Feature attribution and sensitivity analysis for detectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.functions.costly import isolate_codegen
from flowguard.functions.records import is_attack, is_complete, is_predicted_attack
from flowguard.models.detectors import Detector, LinearDetector, NetworkDetector
from flowguard.models.matrices import scale_inputs
from flowguard.operators.archive import deduplicate_logs
from flowguard.operators.augment import augment
from flowguard.operators.unpivot import feature_name
from flowguard.schema import MODEL_INPUTS


def top_contributions(
    logs: DataFrame, detector: LinearDetector, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` features that contribute most to each flagged log's margin.

    Ties are broken by feature name, ascending.
    """
    features = sorted(MODEL_INPUTS)
    # Negate contributions so that an ascending sort puts the largest first, with ties in name order.
    contributions = (
        F.struct(
            (-detector.contribution(name)).alias("negated"),
            F.lit(i).alias("feature_no"),
        )
        for i, name in enumerate(features)
    )
    entries = F.slice(F.sort_array(isolate_codegen(F.array(*contributions))), 1, top_n)
    explained = (
        detector.with_margin(logs)
        .filter(is_predicted_attack())
        .withColumn("entries", entries)
    )
    # Use an outer explode; otherwise Spark infers a filter that evaluates the entries twice.
    return (
        deduplicate_logs(explained, "device_id", "margin", "entries")
        .select("*", F.posexplode_outer("entries").alias("index", "entry"))
        .select(
            "log_id",
            (F.col("index") + 1).alias("place"),
            "device_id",
            feature_name(features, "entry.feature_no").alias("feature"),
            (0 - F.col("entry.negated")).alias("contribution"),
            "margin",
        )
    )


def perturbation_effects(
    records: DataFrame, key_col: str, detector: Detector, seed: int = 0
) -> DataFrame:
    """Count, per label, complete records whose prediction flips after one random perturbation."""
    scored = detector.with_margin(records, "margin_before").dropna(
        subset="margin_before"
    )
    perturbed = augment(
        scored, [key_col], share=1.0, seed=seed, categories_from=records
    )
    was_flagged = is_predicted_attack("margin_before")
    is_flagged = is_predicted_attack("margin_after")
    return (
        detector.with_margin(perturbed, "margin_after")
        .groupBy("label")
        .agg(
            F.count("*").alias("records"),
            F.count_if(was_flagged).alias("flagged_before"),
            F.count_if(is_flagged).alias("flagged_after"),
            F.count_if(was_flagged & ~is_flagged).alias("evaded"),
            F.count_if(~was_flagged & is_flagged).alias("raised"),
        )
    )


def permutation_importance(
    logs: DataFrame, detector: NetworkDetector, seed: int = 0
) -> DataFrame:
    """Compute the accuracy drop when each model input is randomly permuted across logs.

    Logs are rebalanced and randomly sorted within partitions once, so the adjacent row supplies a
    random replacement value. All 41 inputs are then evaluated in a single pass, each by swapping
    only that input's contribution to the hidden layer.
    """
    network = detector.matrices()
    scaling = detector.scaler.scaling()

    def count_correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = scale_inputs(batch, scaling)
            labels = np.asarray(batch["is_attack"])
            sums = network.hidden.sums(inputs)
            baseline = np.sum((network.margins_of_sums(sums) > 0) == labels)
            rows = []
            for name in MODEL_INPUTS:
                contrib = network.hidden.contribution(name, inputs)
                margins = network.margins_of_sums(
                    sums + (np.roll(contrib, 1, axis=1) - contrib)
                )
                correct = np.sum((margins > 0) == labels)
                rows.append(
                    {
                        "feature": name,
                        "logs": len(labels),
                        "base": baseline,
                        "scrambled": correct,
                    }
                )
            yield pa.RecordBatch.from_pylist(rows)

    counts = (
        logs.filter(is_complete() & F.col("label").isNotNull())
        .select(is_attack().alias("is_attack"), *MODEL_INPUTS)
        .hint("rebalance")
        .sortWithinPartitions(F.rand(seed))
        .mapInArrow(
            count_correct, "feature string, logs bigint, base bigint, scrambled bigint"
        )
    )
    baseline_acc = F.sum("base") / F.sum("logs")
    permuted_acc = F.sum("scrambled") / F.sum("logs")
    return counts.groupBy("feature").agg(
        F.sum("logs").alias("logs"),
        baseline_acc.alias("base_accuracy"),
        permuted_acc.alias("scrambled_accuracy"),
        (baseline_acc - permuted_acc).alias("accuracy_drop"),
    )
