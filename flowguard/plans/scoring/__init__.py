"""Streaming and batch jobs that score logs with the saved neural network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.models.base import Model
from flowguard.models.detectors import NetworkDetector
from flowguard.models.plugin import PluginModel
from flowguard.models.registry import ModelRegistry
from flowguard.operators.archive import rescore_archive
from flowguard.operators.delivery import (
    backfill_verdicts,
    store_live_verdicts,
    open_verdict_history,
)
from flowguard.operators.messages import decode_detections
from flowguard.schema import VERDICT_FIELDS
from flowguard.sources.dataset import Dataset
from flowguard.sources.storage import create_scratch_folder
from flowguard.sources.topics import FolderTopic
from flowguard.streaming.repair import LogRepair
from flowguard.streaming.runs import StreamRun, await_termination
from flowguard.streaming.scoring import VERDICT_COLUMNS, read_verdicts, start_scoring


def score_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main scoring job, publishing one verdict per message in the log stream.

    A log is an 'ATTACK' if the saved network's margin is above 0. Logs that are malformed or
    missing a numeric value default to 'NORMAL', so the stream never stalls on bad data.
    """
    verdicts = score_whole_stream(
        Dataset(spark, folder), NetworkDetector.load(spark, folder)
    )
    return verdicts.select("log_offset", *VERDICT_FIELDS)


def score_with_plugin_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score the log stream with a Python plugin model: a NumPy version of the saved network.

    This shows how to deploy a model from another library: the model receives the 41 inputs as a
    pandas DataFrame and returns `attack_prediction`. The result has one row per message.
    """
    detector = NetworkDetector.load(spark, folder)
    plugin = PluginModel(detector.scaler, detector.matrices())
    verdicts = score_whole_stream(Dataset(spark, folder), plugin)
    return verdicts.select("log_offset", "prediction", *VERDICT_FIELDS)


def repair_incomplete_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and rescore messages with missing numeric values, which otherwise default to normal.

    Returns one row per repaired message, with counts of values `recovered` from an incorrect type
    and values `filled` by imputing a typical value.
    """
    work_dir = create_scratch_folder(spark, "repair")
    corrected_topic = FolderTopic(spark, f"{work_dir}/verdicts", beside=VERDICT_COLUMNS)
    repair = LogRepair(spark, f"{work_dir}/mended")
    detector = NetworkDetector.load(spark, folder)
    log_topic = Dataset(spark, folder).log_topic()
    await_termination(
        repair.start(
            log_topic, detector, corrected_topic, StreamRun(f"{work_dir}/progress")
        )
    )
    repair_counts = repair.read().select(
        "offset", F.size("recovered"), F.size("filled")
    )
    return (
        read_verdicts(corrected_topic)
        .join(repair_counts.toDF("log_offset", "recovered", "filled"), "log_offset")
        .select(
            "log_offset",
            "device_id",
            "timestamp",
            "original_label",
            "recovered",
            "filled",
            "margin",
            "status",
        )
    )


def rescore_log_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore every archived log and write the verdicts partitioned by arrival day.

    Run this after a model change to apply the new model to historical traffic. Duplicate stored
    rows count once. Use `rescore_archive` to reprocess individual days.
    """
    detector = NetworkDetector.load(spark, folder)
    return rescore_archive(
        Dataset(spark, folder).logs(), detector, create_scratch_folder(spark, "rescore")
    )


def backfill_missing_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the verdict history by scoring archived logs that have no verdict.

    This fills gaps left by an outage. Returns one row per device and timestamp, with `origin` set
    to 'live' or 'backfill'. Live verdicts are never overwritten.
    """
    dataset = Dataset(spark, folder)
    history = open_verdict_history(spark, create_scratch_folder(spark, "history"))
    store_live_verdicts(decode_detections(dataset.status_messages()), history)
    backfill_verdicts(dataset.logs(), NetworkDetector.load(spark, folder), history)
    return history.read()


def score_whole_stream(dataset: Dataset, model: Model | ModelRegistry) -> DataFrame:
    """Score the log stream from the earliest offset and return the published verdicts."""
    work_dir = create_scratch_folder(dataset.spark, "scoring")
    verdict_topic = FolderTopic(
        dataset.spark, f"{work_dir}/verdicts", beside=VERDICT_COLUMNS
    )
    run = StreamRun(f"{work_dir}/progress")
    await_termination(
        start_scoring(dataset.log_topic(), model, verdict_topic, run, "earliest")
    )
    return read_verdicts(verdict_topic)
