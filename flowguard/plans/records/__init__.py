"""Preprocessing jobs for labelled records: class splits, sampling, augmentation and scaling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.functions.records import record_class
from flowguard.models.scaler import SCALER_TABLE, Scaler, compute_feature_statistics
from flowguard.operators import archive
from flowguard.operators.augment import augment, list_categories
from flowguard.operators.sampling import sample_balanced, split_classes
from flowguard.schema import FIELDS
from flowguard.sources.dataset import Dataset
from flowguard.sources.storage import create_scratch_folder, write_table


def category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """List the protocols, services and flags in the training records by first occurrence.

    Returns one row per feature and value, including null. Perturbation samples from these values,
    and rare spellings among them indicate dirty input.
    """
    return list_categories(Dataset(spark, folder).connections(), "record_id")


def split_by_class(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the training records as separate normal and attack splits.

    Jobs that need only one class can read its split independently. Any record not labelled
    exactly 'normal' is an attack.
    """
    output = output or f"{create_scratch_folder(spark, 'split')}/records"
    splits = split_classes(Dataset(spark, folder).connections(), output)
    return splits.select("record_id", "label", "record_class")


def balanced_resample(
    spark: SparkSession,
    folder: str,
    size: int | None = None,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Write a class-balanced sample of the training records, drawn with replacement.

    Returns approximately `size` rows, half of them attacks. Balancing prevents the majority class
    from dominating training or published traffic.
    """
    resampled = sample_balanced(
        Dataset(spark, folder).connections(), "record_id", size, seed
    )
    sample = write_table(
        resampled, output or f"{create_scratch_folder(spark, 'resample')}/records"
    )
    return sample.select(
        "record_id", "copy_no", "label", record_class().alias("record_class")
    )


def augment_records(
    spark: SparkSession, folder: str, share: float = 0.5, seed: int = 0
) -> DataFrame:
    """Replace a fraction (`share`) of the training records with synthetic variants.

    A variant has slightly perturbed counters and rates, sometimes a different category, and the
    same label. It simulates traffic that is similar but not identical to the original.
    """
    augmented = augment(
        Dataset(spark, folder).connections(), ["record_id"], share, seed
    )
    return augmented.select("record_id", "synthetic", *FIELDS)


def fit_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a scaler on the training records and save it in the format that `Scaler.load` reads.

    Returns one row per numeric feature with its mean and population standard deviation.
    Standardization makes byte counts and rates comparable as model inputs.
    """
    statistics = compute_feature_statistics(Dataset(spark, folder).connections())
    divisor = F.when(F.col("std") > 0, F.col("std")).otherwise(1.0)
    output = f"{create_scratch_folder(spark, 'scaler')}/{SCALER_TABLE}"
    return write_table(statistics.withColumn("divisor", divisor), output)


def scale_model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 41 model inputs for every archived row using the saved scaler.

    Returns exactly what a model receives, for inspection or downstream use. A missing numeric
    value produces a null only in its own column.
    """
    return Scaler.load(spark, folder).transform(Dataset(spark, folder).logs(), "log_id")


def running_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fleet-wide running counts of normal and attack logs for every archived log.

    This shows how the class distribution changed in arrival order. Duplicate stored rows count
    once, while redelivered logs count once per delivery.
    """
    return archive.running_class_counts(Dataset(spark, folder).logs())
