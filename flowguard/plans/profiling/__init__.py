"""Data profiling jobs for records, logs and messages."""

from pyspark.sql import DataFrame, SparkSession

from flowguard.models.detectors import LinearDetector, NetworkDetector
from flowguard.models.scaler import Scaler
from flowguard.operators import archive, message_audit, profiling
from flowguard.sources.dataset import Dataset


def feature_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, invalid values, distinct values and min/max for each archive field.

    Returns one row per field, computed over all archived rows. This helps find broken sensors: a
    single missing numeric value prevents a log from being scored.
    """
    return profiling.field_quality(Dataset(spark, folder).logs())


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the daily drift of numeric features relative to the training records.

    Returns one row per arrival day and feature. A rising `stability_index` signals the need for
    retraining before labels are available.
    """
    dataset = Dataset(spark, folder)
    return profiling.daily_drift(
        dataset.logs(), dataset.connections(), Scaler.load(spark, folder)
    )


def label_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile numeric features by label and compare them with normal traffic.

    Returns one row per label and feature, with mean, dispersion and exact median.
    `shift_from_normal`, in standard deviations of normal traffic, shows which features distinguish
    an attack.
    """
    return profiling.label_profiles(Dataset(spark, folder).connections())


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of the numeric features in the training records.

    Pairs near 1 or -1 are redundant as model inputs. Only complete records are used, and
    correlation is undefined for a constant feature.
    """
    return profiling.correlations(Dataset(spark, folder).connections())


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of each numeric feature for normal and attack logs.

    Byte counts are too skewed for their means to be informative. Every estimate is an observed
    value within 0.1% of the target rank.
    """
    return profiling.class_quantiles(Dataset(spark, folder).logs())


def traffic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up archived traffic and the linear model's detections by protocol, service and flag.

    The result supports drill-down: `depth` 0 is the grand total, and each further level adds one
    of the three grouping columns.
    """
    return archive.traffic_rollup(
        Dataset(spark, folder).logs(), LinearDetector.load(spark, folder)
    )


def unseen_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Find protocols, services and flags in live traffic that have no neural network weights.

    They contribute nothing to the margin, so a frequent one indicates a gap in model coverage.
    Returns one row per feature and value, with message and device counts.
    """
    weights = spark.read.schema("term string").parquet(
        f"{folder}/{NetworkDetector.table}"
    )
    return message_audit.unseen_categories(
        Dataset(spark, folder).log_messages(), weights
    )


def message_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report differences between the devices' JSON messages and the declared schema.

    Decoding silently ignores fields whose name or type has changed. Returns one row per field and
    issue, with the offset of its first occurrence.
    """
    return message_audit.schema_drift(Dataset(spark, folder).log_messages())
