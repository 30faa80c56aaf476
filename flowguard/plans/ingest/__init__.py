"""Ingestion, publishing and archive maintenance jobs for records and messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.operators.archive import (
    REPLAY_COLUMNS,
    compact_archive,
    build_replay_messages,
)
from flowguard.operators.ordered import RunningSum, scan_materialized_groups
from flowguard.operators.publishing import (
    SEQUENCE_COLUMNS,
    TRACE_COLUMNS,
    publish_records,
    publish_sequence,
)
from flowguard.operators.retention import RetainedArchive
from flowguard.sources.dataset import Dataset
from flowguard.sources.record_files import load_records, validate_files
from flowguard.sources.storage import create_scratch_folder
from flowguard.sources.topics import FolderTopic
from flowguard.streaming.landing import LogTable, LogValidator, VerdictTable
from flowguard.streaming.runs import StreamRun, await_termination
from flowguard.tasks import spread


def load_connection_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load typed records from all CSV files that have no invalid lines.

    A header row, concatenated lines or an invalid number makes a file unreliable, so the whole file
    is rejected. Blank lines are skipped, short lines are padded with nulls, and duplicates are kept.
    """
    lines = Dataset(spark, folder).connection_lines()
    return load_records(lines, create_scratch_folder(spark, "load")).records.drop(
        "line_id"
    )


def validate_connection_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each CSV file and quarantine its invalid lines.

    Returns one row per file, with counts of blank, short, long and invalid-number lines and the
    position of the first error, so that a rejected file can be repaired.
    """
    lines = Dataset(spark, folder).connection_lines()
    return validate_files(
        lines, f"{create_scratch_folder(spark, 'validate')}/quarantine"
    )


def publish_log_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a class-balanced sample of the CSV records as log messages from ten devices.

    This supplies the scoring job with labelled traffic, half of it perturbed. Returns one row per
    message with its source `line_id`. The message count roughly equals the record count.
    """
    topic = FolderTopic(
        spark, create_scratch_folder(spark, "logs"), beside=TRACE_COLUMNS
    )
    publish_records(Dataset(spark, folder).connection_lines(), topic)
    return topic.read().select(
        "line_id", "device_id", "synthetic", F.col("payload").cast("string")
    )


def publish_timed_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a live fleet by publishing the training records in random order, 0.5 seconds apart.

    Returns one row per message with the running count of each class. The message count exactly
    equals the record count.
    """
    topic = FolderTopic(
        spark, create_scratch_folder(spark, "sequence"), beside=SEQUENCE_COLUMNS
    )
    publish_sequence(Dataset(spark, folder).connections(), topic)
    running_counts = {
        f"{name}_count": RunningSum((F.col("record_class") == name).cast("int"))
        for name in ("normal", "attack")
    }
    payload = F.col("payload").cast("string")
    return scan_materialized_groups(
        topic.read(), [], ["offset"], **running_counts
    ).select(
        (F.col("normal_count") + F.col("attack_count")).alias("message_no"),
        "record_id",
        "record_class",
        "device_id",
        "synthetic",
        F.get_json_object(payload, "$.timestamp").alias("timestamp"),
        *running_counts,
        payload,
    )


def parse_log_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the log stream into a flat, typed table.

    Stores one row per message so that downstream jobs do not have to parse the JSON again. A
    malformed message keeps its offset and has nulls in the other columns.
    """
    work_dir = create_scratch_folder(spark, "log-table")
    table = LogTable(spark, f"{work_dir}/logs")
    await_termination(
        table.start(
            Dataset(spark, folder).log_topic(), StreamRun(f"{work_dir}/progress")
        )
    )
    return table.read()


def quarantine_log_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine log messages that cannot be scored or attributed.

    Scoring would silently accept them. Each row has the raw payload and the first matching reason:
    'empty', 'unreadable', 'no_device', 'no_event_time' or 'incomplete'.
    """
    work_dir = create_scratch_folder(spark, "quarantine")
    validator = LogValidator(spark, work_dir)
    await_termination(
        validator.start(
            Dataset(spark, folder).log_topic(), StreamRun(f"{work_dir}/progress")
        )
    )
    return validator.read()


def parse_status_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the verdict stream into a typed history table with event times.

    Returns one row per message, including duplicate and malformed messages. Unlike the `timestamp`
    string, `event_time` can be compared across time zones.
    """
    work_dir = create_scratch_folder(spark, "verdict-table")
    table = VerdictTable(spark, f"{work_dir}/verdicts")
    await_termination(
        table.start(
            Dataset(spark, folder).status_topic(), StreamRun(f"{work_dir}/progress")
        )
    )
    return table.read()


def replay_log_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the archive as log messages for the scoring job.

    Use this to test a new deployment on historical traffic. Returns one row per archived row, with
    the timestamp normalized to UTC and all record fields unchanged.
    """
    topic = FolderTopic(
        spark, create_scratch_folder(spark, "replay"), beside=REPLAY_COLUMNS
    )
    topic.send(build_replay_messages(spread(Dataset(spark, folder).archive())))
    return topic.read().select(
        "log_id", "device_id", "timestamp", F.col("payload").cast("string")
    )


def compact_log_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write a deduplicated archive with delivery and stored row counts for each log.

    Rows are duplicates if their device, timestamp string and all record fields match. Only the
    first delivery is kept, so that retries do not inflate counts or storage.
    """
    output = f"{create_scratch_folder(spark, 'compact')}/archive"
    return compact_archive(Dataset(spark, folder).logs(), output).select(
        "log_id",
        "arrived_at",
        "device_id",
        "timestamp",
        "features.label",
        "deliveries",
        "stored_rows",
    )


def expire_old_logs(
    spark: SparkSession, folder: str, retention_days: int = 7, output: str | None = None
) -> DataFrame:
    """Roll up logs older than the retention period into daily totals.

    This limits archive growth while preserving counts. Returns log and byte totals per day, device
    and label. `tier` is 'summary' for rolled-up days and 'detail' for days that retain their logs.
    """
    archive = RetainedArchive(
        spark, output or create_scratch_folder(spark, "retention")
    )
    archive.create(Dataset(spark, folder).archive())
    archive.expire(retention_days)
    return archive.read()
