"""Queries that evaluate stored models and published verdicts against ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession

from flowguard.functions.records import is_predicted_attack
from flowguard.models.detectors import Detector, LinearDetector, NetworkDetector
from flowguard.operators import delivery, evaluation, explaining
from flowguard.operators.messages import decode_detections
from flowguard.operators.precedents import find_nearest_records
from flowguard.sources.dataset import Dataset


def daily_detection_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision and recall of each day's verdicts.

    Verdicts are compared with their labels and grouped by arrival day to reveal model
    degradation. Unlabelled verdicts are counted but excluded from the metrics.
    """
    return evaluation.daily_quality(
        decode_detections(Dataset(spark, folder).status_messages())
    )


def detection_rate_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each label's detection rate and the number of devices where it was never flagged.

    Returns one row per label. High overall recall can mask an attack type or a group of devices
    that the detector consistently misses.
    """
    return evaluation.detection_rates(
        decode_detections(Dataset(spark, folder).status_messages())
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the neural network's true and false positives at thresholds from -6 to 6.

    Returns one row per step of 0.25, using only complete, labelled logs. Shows the trade-off of
    moving the threshold away from 0.
    """
    network = NetworkDetector.load(spark, folder)
    return evaluation.sweep_thresholds(Dataset(spark, folder).logs(), network)


def model_ranking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well each stored model ranks attacks above normal traffic.

    Uses exact ROC AUC and average precision, so the comparison is independent of the decision
    threshold.
    """
    return evaluation.compare_rankings(
        Dataset(spark, folder).logs(), _load_detectors(spark, folder)
    )


def alert_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Find the lowest threshold per protocol with a false positive rate of at most 1%.

    The neural network's margins on normal traffic vary by protocol, so a global threshold would
    give uneven false positive rates. Each row also includes the recall at its threshold.
    """
    network = NetworkDetector.load(spark, folder)
    return evaluation.protocol_thresholds(Dataset(spark, folder).logs(), network)


def compare_stored_models(spark: SparkSession, folder: str) -> DataFrame:
    """Count disagreements between the linear model and the neural network per label.

    Shows whether the cheaper model could replace the other. Logs with a missing numeric feature
    are counted as `unscored`.
    """
    logs = Dataset(spark, folder).logs()
    comparison = evaluation.compare_verdicts(logs, *_load_detectors(spark, folder))
    return comparison.withColumnsRenamed(
        {"first_only": "linear_only", "second_only": "network_only"}
    )


def model_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the published verdicts that the stored neural network would change, per label.

    Run this before replacing the deployed detector. A log is compared only if it has a verdict
    and no different log shares its device and timestamp.
    """
    dataset = Dataset(spark, folder)
    network = NetworkDetector.load(spark, folder)
    detections = decode_detections(dataset.status_messages())
    return delivery.count_verdict_changes(dataset.logs(), detections, network)


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the stored models' predicted probabilities with observed attack rates.

    Returns one row per model and probability bin of width 0.1. Where `attack_share` is far from
    `mean_probability`, the margin should not be interpreted as a probability.
    """
    return evaluation.calibration(
        Dataset(spark, folder).logs(), _load_detectors(spark, folder)
    )


def error_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the neural network's errors by protocol, service and flag.

    Returns one row per combination with a false positive or false negative, with its share of all
    errors, to show where more training data would help most.
    """
    network = NetworkDetector.load(spark, folder)
    return evaluation.error_hotspots(Dataset(spark, folder).logs(), network)


def explain_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three contributing features for each log flagged by the linear model.

    These give responders a starting point for triage. A feature's `contribution` is its additive
    term in the log's margin.
    """
    linear = LinearDetector.load(spark, folder)
    return explaining.top_contributions(Dataset(spark, folder).logs(), linear)


def nearest_known_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest labelled record for each log flagged by the neural network.

    A small `distance` to a known attack supports the alert, while a normal neighbour suggests a
    false positive. The search is approximate, but the distance to the returned record is exact.
    """
    dataset = Dataset(spark, folder)
    network = NetworkDetector.load(spark, folder)
    flagged = network.with_margin(dataset.logs()).filter(is_predicted_attack())
    return find_nearest_records(flagged, dataset.connections(), network.scaler)


def perturbation_robustness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often a small perturbation flips the neural network's verdict, per label.

    Attacks that go undetected after perturbation are counted as `evaded`. A high count suggests
    the attack type is open to deliberate evasion.
    """
    records = Dataset(spark, folder).connections()
    network = NetworkDetector.load(spark, folder)
    return explaining.perturbation_effects(records, "record_id", network)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the permutation importance of each neural network input, as a drop in accuracy.

    Returns one row per feature. Features with a large drop must be reported reliably, while those
    with none could be removed.
    """
    network = NetworkDetector.load(spark, folder)
    return explaining.permutation_importance(Dataset(spark, folder).logs(), network)


def _load_detectors(spark: SparkSession, folder: str) -> list[Detector]:
    return [LinearDetector.load(spark, folder), NetworkDetector.load(spark, folder)]
