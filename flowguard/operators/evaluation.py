"""Evaluate detectors and published verdicts against ground-truth labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.functions.literals import lookup_by_index
from flowguard.functions.records import (
    attack_probability,
    is_attack,
    is_predicted_attack,
    is_attack_status,
)
from flowguard.functions.times import utc_day
from flowguard.models.detectors import Detector
from flowguard.operators.ranking import lowest_thresholds, ranking_quality
from flowguard.operators.search import bucketize
from flowguard.schema import CATEGORICAL, NO_LABEL
from flowguard.sources.storage import materialize, create_small_table

# Round margins to this many decimals so that ties do not depend on floating-point summation order.
SCORE_DECIMALS = 6
SWEEP_THRESHOLDS = tuple(-6 + step / 4 for step in range(49))
CALIBRATION_BINS = 10


def score_labelled_logs(
    logs: DataFrame, detectors: Sequence[Detector], *keep_cols: str
) -> DataFrame:
    """Score each complete, labelled log with each detector.

    Returns `keep_cols`, `is_attack`, `model`, `margin` and `score`.
    """
    scored = logs.filter(F.col("label").isNotNull())
    margins = []
    for index, detector in enumerate(detectors):
        scored = detector.with_margin(scored, f"margin_{index}")
        model = F.lit(detector.name)
        margin = F.col(f"margin_{index}")
        margins.append(F.struct(model.alias("model"), margin.alias("margin")))
    return (
        scored.select(
            *keep_cols, is_attack().alias("is_attack"), F.inline(F.array(*margins))
        )
        .filter(F.col("margin").isNotNull())
        .withColumn("score", F.round("margin", SCORE_DECIMALS))
    )


def daily_quality(detections: DataFrame) -> DataFrame:
    """Compute confusion matrix counts and rates for published verdicts per arrival day."""
    is_labelled = (F.col("original_label") != NO_LABEL).eqNullSafe(True)
    actual = is_attack("original_label")
    predicted = is_attack_status()
    counts = detections.groupBy(utc_day("arrived_at").alias("arrival_day")).agg(
        F.count("*").alias("detections"),
        F.count_if(~is_labelled).alias("unlabelled"),
        *_confusion_counts(actual, predicted, is_labelled.cast("int")),
    )
    correct = F.col("caught") + F.col("passed")
    accuracy = F.try_divide(correct, F.col("detections") - F.col("unlabelled")).alias(
        "accuracy"
    )
    return counts.select("*", accuracy, _precision(), _recall(), _false_alarm_rate())


def detection_rates(detections: DataFrame) -> DataFrame:
    """Compute each label's detection rate and the number of devices where it was never flagged."""
    per_device = detections.groupBy("original_label", "device_id").agg(
        F.count("*").alias("detections"),
        F.count_if(is_attack_status()).alias("flagged"),
    )
    return per_device.groupBy("original_label").agg(
        F.sum("detections").alias("detections"),
        F.sum("flagged").alias("flagged"),
        (F.sum("flagged") / F.sum("detections")).alias("flagged_share"),
        F.count("device_id").alias("devices"),
        F.count(F.when(F.col("flagged") == 0, F.col("device_id"))).alias(
            "unflagged_devices"
        ),
    )


def sweep_thresholds(
    logs: DataFrame, detector: Detector, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute confusion matrix counts and rates for each of the ascending `thresholds`.

    Logs are bucketed by the number of thresholds they exceed, and all results are derived from
    that small histogram.
    """
    margins = score_labelled_logs(logs, [detector])
    bucketed = bucketize(margins, "exceeded", F.col("margin"), thresholds, "double")
    # An empty bin keeps every threshold in the result when there are no logs.
    empty_bin = create_small_table(
        logs.sparkSession, is_attack=[False], exceeded=[0], count=[0]
    )
    histogram = bucketed.groupBy("is_attack", "exceeded").count().unionByName(empty_bin)
    predicted = F.col("threshold_no") < F.col("exceeded")
    counts = (
        histogram.withColumn(
            "threshold_no", F.explode(F.sequence(F.lit(0), F.lit(len(thresholds) - 1)))
        )
        .groupBy(
            "threshold_no",
            lookup_by_index(thresholds, "double", "threshold_no").alias("threshold"),
        )
        .agg(*_confusion_counts(F.col("is_attack"), predicted, F.col("count")))
    )
    return counts.select("*", _recall(), _false_alarm_rate(), _precision())


def compare_rankings(logs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Compute the exact ROC AUC and average precision of each detector."""
    metrics = ranking_quality(score_labelled_logs(logs, detectors), ["model"])
    models = create_small_table(
        logs.sparkSession, model=[detector.name for detector in detectors]
    )
    return models.join(metrics, "model", "left").fillna(0, ["attacks", "normals"])


def protocol_thresholds(
    logs: DataFrame, detector: Detector, false_alarm_percent: float = 1
) -> DataFrame:
    """Find each protocol's lowest threshold within the false-alarm budget, and its recall."""
    scores = score_labelled_logs(logs, [detector], "protocol_type")
    return lowest_thresholds(scores, ["protocol_type"], false_alarm_percent)


def compare_verdicts(logs: DataFrame, first: Detector, second: Detector) -> DataFrame:
    """Count, per label, the logs flagged by both detectors, by only one, or by neither."""
    scored = second.with_margin(
        first.with_margin(logs, "first_margin"), "second_margin"
    )
    first_flagged = F.col("first_margin") > 0
    second_flagged = F.col("second_margin") > 0
    return scored.groupBy("label").agg(
        F.count("*").alias("logs"),
        F.count_if(first_flagged.isNull()).alias("unscored"),
        F.count_if(first_flagged & second_flagged).alias("flagged_by_both"),
        F.count_if(first_flagged & ~second_flagged).alias("first_only"),
        F.count_if(~first_flagged & second_flagged).alias("second_only"),
        F.count_if(~first_flagged & ~second_flagged).alias("flagged_by_neither"),
        F.avg((first_flagged == second_flagged).cast("int")).alias("agreement"),
    )


def calibration(logs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Compare predicted and observed attack rates per detector and equal-width probability bin."""
    probability = F.col("probability")
    actual = F.col("is_attack").cast("int")
    bin_index = F.least(
        F.floor(probability * CALIBRATION_BINS), F.lit(CALIBRATION_BINS - 1)
    )
    return (
        score_labelled_logs(logs, detectors)
        .withColumn("probability", attack_probability(F.col("margin")))
        .groupBy("model", bin_index.cast("int").alias("bin_no"))
        .agg(
            F.count("*").alias("logs"),
            F.sum(actual).alias("attacks"),
            F.avg(actual).alias("attack_share"),
            F.avg(probability).alias("mean_probability"),
            F.avg((probability - actual) ** 2).alias("squared_error"),
        )
    )


def error_hotspots(logs: DataFrame, detector: Detector) -> DataFrame:
    """Find the combinations of protocol, service and flag with misclassified logs.

    Incomplete logs count as unflagged, as they do in live scoring.
    """
    scored = detector.with_margin(logs.filter(F.col("label").isNotNull()))
    counts = scored.groupBy(*CATEGORICAL).agg(
        F.count("*").alias("logs"),
        F.count_if(is_predicted_attack() & ~is_attack()).alias("false_alarms"),
        F.count_if(~is_predicted_attack() & is_attack()).alias("missed"),
    )
    errors = F.col("false_alarms") + F.col("missed")
    hotspots = materialize(counts.filter(errors > 0))
    total_errors = hotspots.agg(F.sum(errors)).scalar()
    return hotspots.withColumns(
        {"error_rate": errors / F.col("logs"), "error_share": errors / total_errors}
    )


def _confusion_counts(
    actual: Column, predicted: Column, weight: Column
) -> list[Column]:
    outcomes = {
        "caught": actual & predicted,
        "missed": actual & ~predicted,
        "false_alarms": ~actual & predicted,
        "passed": ~actual & ~predicted,
    }
    return [
        F.sum(F.when(cond, weight).otherwise(0)).alias(name)
        for name, cond in outcomes.items()
    ]


def _ratio(count_col: str, complement_col: str) -> Column:
    return F.try_divide(count_col, F.col(count_col) + F.col(complement_col))


def _precision() -> Column:
    return _ratio("caught", "false_alarms").alias("attack_precision")


def _recall() -> Column:
    return _ratio("caught", "missed").alias("attack_recall")


def _false_alarm_rate() -> Column:
    return _ratio("false_alarms", "passed").alias("false_alarm_rate")
