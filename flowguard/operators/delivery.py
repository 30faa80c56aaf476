"""Reconcile logs with verdicts and measure delivery latency.

The only join key between logs and verdicts is `device_id` plus the raw `timestamp` string. This
key is not unique, so both sides are aggregated to one row per key before they are matched.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.functions.records import is_attack_status
from flowguard.functions.times import (
    HOUR_MICROS,
    MINUTE_MICROS,
    event_micros,
    period_index,
    utc_hour,
)
from flowguard.models.base import Model
from flowguard.operators.archive import deduplicate_logs
from flowguard.operators.ordered import RunningSum, percentile, rank_values, scan_groups
from flowguard.operators.prefilter import bloom_might_contain
from flowguard.operators.scoring import score_records
from flowguard.schema import FIELDS, VERDICT_DDL
from flowguard.sources.result_tables import BatchTable
from flowguard.sources.storage import materialize

LOG_KEY = ["device_id", "timestamp"]


def audit_deliveries(logs: DataFrame, detections: DataFrame) -> DataFrame:
    """Find keys with fewer verdicts than logs ('lost'), more ('repeated') or no log ('orphan')."""
    combined = logs.select(*LOG_KEY, "log_id").unionByName(
        detections.select(*LOG_KEY, "offset"), allowMissingColumns=True
    )
    counts = (
        combined.dropna(subset=LOG_KEY)
        .groupBy(*LOG_KEY)
        .agg(
            F.count_distinct("log_id").alias("logs"),
            F.count("offset").alias("detections"),
        )
    )
    finding = (
        F.when(F.col("logs") == 0, "orphan")
        .when(F.col("detections") < F.col("logs"), "lost")
        .otherwise("repeated")
    )
    return counts.filter(F.col("logs") != F.col("detections")).withColumn(
        "finding", finding
    )


def find_conflicting_verdicts(logs: DataFrame, detections: DataFrame) -> DataFrame:
    """Find keys with both attack and non-attack verdicts.

    `finding` is 'contradiction' if the key matches exactly one distinct log, ignoring resends. It
    is 'ambiguous' if the key matches several, since each verdict may be correct for its own log,
    and 'orphan' if it matches none.
    """
    conflicts = materialize(
        detections.dropna(subset=LOG_KEY)
        .groupBy(*LOG_KEY)
        .agg(
            F.count("*").alias("detections"),
            F.count_if(is_attack_status()).alias("attacks"),
            F.max_by("status", "arrival").alias("last_status"),
        )
        .filter(F.col("attacks").between(1, F.col("detections") - 1))
    )
    log_counts = (
        logs.filter(
            bloom_might_contain(
                F.struct(*LOG_KEY), conflicts.select(F.struct(*LOG_KEY))
            )
        )
        .groupBy(*LOG_KEY)
        .agg(F.count_distinct(_record_hash()).alias("logs"))
    )
    finding = F.when(F.col("logs") == 1, "contradiction").when(
        F.col("logs") > 1, "ambiguous"
    )
    joined = conflicts.join(log_counts, LOG_KEY, "left").fillna(0, "logs")
    return joined.withColumn("finding", finding.otherwise("orphan"))


def _record_hash() -> Column:
    """Hash a log's record fields, including null indicators because xxhash64 skips nulls."""
    return F.expr(
        f"xxhash64({', '.join(f'`{name}`, isnull(`{name}`)' for name in FIELDS)})"
    )


def find_verdict_outages(
    logs: DataFrame, detections: DataFrame, min_minutes: int = 30
) -> DataFrame:
    """Find intervals of at least `min_minutes` in which logs arrived but no verdicts did.

    Arrivals are bucketed by minute; a minute with any verdict ends an outage.
    """
    minute = period_index(F.unix_micros("arrived_at"), MINUTE_MICROS).alias("minute")
    per_minute = (
        deduplicate_logs(logs, "arrived_at")
        .unionByName(detections.select("arrived_at"), allowMissingColumns=True)
        .groupBy(minute)
        .agg(
            F.count("log_id").alias("logs"),
            F.bool_or(F.col("log_id").isNull()).alias("live"),
            F.min("arrived_at").alias("first_log_at"),
            F.max("arrived_at").alias("last_log_at"),
        )
    )
    duration_micros = F.unix_micros("last_log_at") - F.unix_micros("first_log_at")
    return (
        scan_groups(
            per_minute,
            [],
            ["minute"],
            live_minutes=RunningSum(F.col("live").cast("int")),
        )
        .filter(~F.col("live"))
        .groupBy("live_minutes")
        .agg(
            F.min("first_log_at").alias("first_log_at"),
            F.max("last_log_at").alias("last_log_at"),
            F.sum("logs").alias("logs"),
        )
        .filter(duration_micros >= min_minutes * MINUTE_MICROS)
        .drop("live_minutes")
    )


def count_verdict_changes(
    logs: DataFrame, detections: DataFrame, model: Model
) -> DataFrame:
    """Count, per label, the published verdicts that would change if rescored with `model`.

    Each log is compared with the latest verdict for its key. Keys shared by different logs are
    excluded because their verdicts cannot be attributed to a single log.
    """
    rescored = score_records(logs, model).withColumn("content", _record_hash())
    comparisons = (
        rescored.select(*LOG_KEY, "log_id", "content", "label", "status")
        .unionByName(
            detections.select(*LOG_KEY, "arrival", "status"), allowMissingColumns=True
        )
        .dropna(subset=LOG_KEY)
        .groupBy(*LOG_KEY)
        .agg(
            (F.min("content") == F.max("content")).alias("has_one_log"),
            F.min_by("label", "log_id").alias("label"),
            F.min_by(is_attack_status(), "log_id").alias("now"),
            F.max_by(is_attack_status(), "arrival").alias("before"),
        )
        .filter(F.col("has_one_log") & F.col("before").isNotNull())
    )
    is_flagged = F.col("now")
    was_flagged = F.col("before")
    return comparisons.groupBy("label").agg(
        F.count("*").alias("verdicts"),
        F.count_if(was_flagged).alias("flagged_before"),
        F.count_if(is_flagged & ~was_flagged).alias("newly_flagged"),
        F.count_if(was_flagged & ~is_flagged).alias("no_longer_flagged"),
        F.avg((is_flagged != was_flagged).cast("int")).alias("changed_share"),
    )


def open_verdict_history(spark: SparkSession, path: str) -> BatchTable:
    """Open the history table, which has one verdict per key; `origin` is 'live' or 'backfill'."""
    return BatchTable(spark, path, f"{VERDICT_DDL}, origin string")


def store_live_verdicts(detections: DataFrame, history: BatchTable) -> None:
    """Append the latest detection for each key not yet in the history."""
    latest = F.max_by(F.struct("status", "original_label"), "arrival").alias("last")
    verdicts = detections.dropna(subset=LOG_KEY).groupBy(*LOG_KEY).agg(latest)
    new_verdicts = verdicts.join(history.read(), LOG_KEY, "left_anti").select(
        *LOG_KEY, "last.*"
    )
    history.append(
        new_verdicts.withColumn("origin", F.lit("live")), history.next_batch()
    )


def backfill_verdicts(logs: DataFrame, model: Model, history: BatchTable) -> None:
    """Score the first log for each key not yet in the history and append the verdicts."""
    new_verdicts = score_records(logs_without_verdict(logs, history.read()), model)
    history.append(
        new_verdicts.withColumn("origin", F.lit("backfill")), history.next_batch()
    )


def logs_without_verdict(logs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the first log for each key with no verdict, prefiltering to limit the shuffle."""
    first_logs = (
        logs.dropna(subset=LOG_KEY)
        .groupBy(*LOG_KEY)
        .agg(F.min("log_id").alias("log_id"))
    )
    unmatched_ids = materialize(
        first_logs.join(verdicts, LOG_KEY, "left_anti").select("log_id")
    )
    # Deduplicate before the exact join so that duplicates of one log cannot skew a single task.
    candidates = logs.filter(
        bloom_might_contain(F.col("log_id"), unmatched_ids)
    ).distinct()
    return candidates.join(unmatched_ids, "log_id")


def hourly_delays(detections: DataFrame) -> DataFrame:
    """Compute exact percentiles of log-to-verdict latency per arrival hour."""
    delay = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    delays = detections.select(
        utc_hour("arrived_at").alias("hour_start"), delay.alias("delay")
    )
    return (
        rank_values(delays, ["hour_start"], "delay")
        .groupBy("hour_start")
        .agg(
            F.sum("occurrences").alias("detections"),
            (F.sum("occurrences") - F.max("value_count")).alias("untimed"),
            *(percentile("delay", p).alias(f"p{p}_micros") for p in (50, 95, 99)),
            F.max("delay").alias("max_micros"),
        )
    )


def clock_report(logs: DataFrame, late_micros: int = HOUR_MICROS) -> DataFrame:
    """Summarise the lag between event time and arrival time per device."""
    lags = logs.filter(F.col("device_id").isNotNull()).withColumn(
        "lag", F.unix_micros("arrived_at") - event_micros(F.col("timestamp"))
    )
    lag = F.col("lag")
    occurrences = F.col("occurrences")
    return (
        rank_values(deduplicate_logs(lags, "device_id", "lag"), ["device_id"], "lag")
        .groupBy("device_id")
        .agg(
            F.sum(occurrences).alias("logs"),
            (F.sum(occurrences) - F.max("value_count")).alias("untimed"),
            F.sum(F.when(lag < 0, occurrences).otherwise(0)).alias("ahead"),
            F.sum(F.when(lag > late_micros, occurrences).otherwise(0)).alias("late"),
            percentile("lag", 50).alias("median_lag_micros"),
            F.min(lag).alias("min_lag_micros"),
            F.max(lag).alias("max_lag_micros"),
        )
    )
