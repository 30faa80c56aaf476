"""Log archive maintenance jobs: compaction, replay, rescoring and aggregation.

In the archive, rows that share a `log_id` are exact duplicates of one delivery. A log resent by a
device has the same content under a new `log_id`.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.functions.records import class_name, is_attack, is_predicted_attack
from flowguard.functions.times import (
    event_time,
    format_iso_timestamp,
    utc_day,
    utc_midnight,
)
from flowguard.models.base import Model
from flowguard.models.detectors import Detector
from flowguard.operators.messages import encode_log_payload
from flowguard.operators.ordered import RunningSum, scan_groups
from flowguard.operators.salting import has_key_hash, find_hot_key_hashes
from flowguard.operators.scoring import score_records
from flowguard.schema import CATEGORICAL, FIELDS, require_columns
from flowguard.sources.result_tables import DailyTable
from flowguard.sources.storage import write_table
from flowguard.tasks import partition_count_for_rows

# Metadata columns that a folder-backed topic can store alongside each replayed payload.
REPLAY_COLUMNS = "log_id bigint, device_id string, timestamp string"

_LOG_HEADER_COLUMNS = ("log_id", "arrived_at", "device_id", "timestamp")
_DEVICE_TIME_KEYS = ("device_id", "timestamp")

# A (device, timestamp) key with more rows than this is treated as too skewed for one task.
CROWDED_PAIR_ROWS = 100_000
# A task buffers its rows three times: in two aggregations, and in the sort by day before writing.
COMPACTION_TASK_ROWS = 100_000


def deduplicate_logs(rows: DataFrame, *columns: str) -> DataFrame:
    """Select `log_id` and `columns`, and drop duplicate rows.

    Call this after scoring: duplicates are rare, and scoring them is far cheaper than shuffling
    full records. Since duplicates are exact, whole rows are compared, which avoids a sort.
    """
    return rows.select("log_id", *columns).distinct()


def compact_archive(logs: DataFrame, output: str) -> DataFrame:
    """Write the result of `compact_logs`, partitioned by arrival day."""
    return write_table(compact_logs(logs), output, ["arrival_day"])


def compact_logs(logs: DataFrame) -> DataFrame:
    """Deduplicate the archive by content, keeping the first delivery of each log.

    `deliveries` counts the log's distinct IDs and `stored_rows` counts all its rows. Non-skewed
    rows are shuffled once by device and timestamp, with a partition count that scales with the
    archive. Rows with a hot key are instead partially aggregated before each of two shuffles, so a
    log can be duplicated or resent any number of times without overloading a task.
    """
    num_partitions = partition_count_for_rows(
        logs.sparkSession, logs.count(), COMPACTION_TASK_ROWS
    )
    nested = logs.select(*_LOG_HEADER_COLUMNS, F.struct(*FIELDS).alias("features"))
    is_hot_key = has_key_hash(
        _DEVICE_TIME_KEYS, _find_skewed_keys(logs, num_partitions)
    )
    compacted = _get_first_deliveries(
        nested.filter(~is_hot_key).repartition(num_partitions, *_DEVICE_TIME_KEYS)
    ).union(_get_first_deliveries(nested.filter(is_hot_key)))
    return compacted.select(
        *_LOG_HEADER_COLUMNS,
        "features",
        "deliveries",
        "stored_rows",
        utc_day("arrived_at").alias("arrival_day"),
    )


def _find_skewed_keys(logs: DataFrame, tasks: int) -> list[int]:
    """Return the hashes of skewed (device, timestamp) keys, reading only the key columns."""
    candidates = logs.filter(
        has_key_hash(
            _DEVICE_TIME_KEYS, find_hot_key_hashes(logs, _DEVICE_TIME_KEYS, tasks)
        )
    )
    counts = candidates.groupBy(F.xxhash64(*_DEVICE_TIME_KEYS)).count()
    return [
        key_hash
        for key_hash, _ in counts.filter(F.col("count") > CROWDED_PAIR_ROWS).collect()
    ]


def _get_first_deliveries(logs: DataFrame) -> DataFrame:
    dedup_keys = [*_DEVICE_TIME_KEYS, "features"]
    deliveries = logs.groupBy("log_id", "arrived_at", *dedup_keys).agg(
        F.count("*").alias("copies")
    )
    return deliveries.groupBy(*dedup_keys).agg(
        F.min("log_id").alias("log_id"),
        F.min_by("arrived_at", "log_id").alias("arrived_at"),
        F.count("*").alias("deliveries"),
        F.sum("copies").alias("stored_rows"),
    )


def build_replay_messages(archive: DataFrame) -> DataFrame:
    """Encode every archived row as a log message, with its timestamp normalised to UTC.

    Unparseable timestamps are passed through unchanged.
    """
    utc_timestamp = F.coalesce(format_iso_timestamp(F.col("event_time")), "timestamp")
    payload = encode_log_payload(
        F.col("timestamp"), F.col("device_id"), F.col("features")
    )
    return (
        archive.withColumn("event_time", event_time(F.col("timestamp")))
        .withColumn("timestamp", utc_timestamp)
        .select("log_id", "device_id", "timestamp", payload.alias("payload"))
    )


def rescored_table(spark: SparkSession, path: str) -> DailyTable:
    return DailyTable(
        spark,
        path,
        "log_id bigint, arrival_day date, device_id string, timestamp string, margin double, "
        "prediction int, status string, original_label string",
    )


def rescore_archive(
    logs: DataFrame, model: Model, output: str, days: Sequence[date] = ()
) -> DataFrame:
    """Score the archive, or only the given arrival days, and overwrite those days' verdicts."""
    require_columns(logs, _LOG_HEADER_COLUMNS, "the archive")
    logs = logs.withColumn("arrival_day", utc_day("arrived_at"))
    if days:
        # A range filter on `arrived_at` enables file skipping; one on the derived day does not.
        bounds = utc_midnight(min(days)), utc_midnight(max(days) + timedelta(days=1))
        logs = logs.filter(
            F.col("arrived_at").between(*bounds) & F.col("arrival_day").isin(*days)
        )
    table = rescored_table(logs.sparkSession, output)
    table.append(
        compute_daily_verdicts(logs, model, table.schema.names[1:]), table.next_batch()
    )
    return table.read()


def compute_daily_verdicts(
    logs: DataFrame, model: Model, columns: Sequence[str]
) -> DataFrame:
    """Score and deduplicate logs, then rebalance by `arrival_day` so each task writes few files."""
    return deduplicate_logs(score_records(logs, model), *columns).hint(
        "rebalance", "arrival_day"
    )


def running_class_counts(logs: DataFrame) -> DataFrame:
    """Compute fleet-wide running counts of normal and attack deliveries, ordered by `log_id`."""
    classes = deduplicate_logs(logs.withColumn("is_attack", is_attack()), "is_attack")
    attack_flag = F.col("is_attack")
    running_counts = scan_groups(
        classes,
        [],
        ["log_id"],
        normal_count=RunningSum((~attack_flag).cast("int")),
        attack_count=RunningSum(attack_flag.cast("int")),
    )
    return running_counts.select(
        "log_id",
        class_name(attack_flag).alias("record_class"),
        "normal_count",
        "attack_count",
    )


def traffic_rollup(logs: DataFrame, detector: Detector) -> DataFrame:
    """Roll up counts of logs, devices, flagged logs and bytes by protocol, service and flag.

    `depth` is the number of those three columns that a row is grouped by. It distinguishes a null
    in the data from a null that marks a subtotal.
    """
    scored = detector.with_margin(logs).withColumn("flagged", is_predicted_attack())
    byte_columns = ("src_bytes", "dst_bytes")
    per_device = (
        deduplicate_logs(scored, *CATEGORICAL, "device_id", "flagged", *byte_columns)
        .groupBy(*CATEGORICAL, "device_id")
        .agg(
            F.count("*").alias("logs"),
            F.count_if("flagged").alias("flagged"),
            *(F.sum(F.greatest(name, F.lit(0))).alias(name) for name in byte_columns),
        )
    )
    # A rollup over empty input has no grand total, so add an all-zero row to guarantee one.
    zero_row = logs.sparkSession.range(1).select(
        *(F.lit(0).alias(name) for name in ("logs", "flagged", *byte_columns))
    )
    totals = (
        per_device.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*CATEGORICAL)
        .agg(
            (len(CATEGORICAL) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("logs").alias("logs"),
            F.count_distinct("device_id").alias("devices"),
            *(F.sum(name).alias(name) for name in ("flagged", *byte_columns)),
        )
    )
    return totals.filter((F.col("logs") > 0) | (F.col("depth") == 0)).select(
        "depth", *CATEGORICAL, "logs", "devices", "flagged", *byte_columns
    )
