"""Sessionize each device's events into episodes separated by an inactivity gap.

Events are pre-aggregated into one interval per time slot. A slot is as long as the gap, so it
cannot contain two sessions. This bounds a device's row count by its time span, not its volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flowguard.functions.records import is_attack, is_attack_status
from flowguard.functions.times import (
    DAY_MICROS,
    MINUTE_MICROS,
    event_time,
    period_index,
)
from flowguard.operators.delivery import LOG_KEY
from flowguard.operators.salting import salted_join
from flowguard.sources.storage import materialize

SESSION_GAP_MINUTES = 5


def session_slot(gap_minutes: int) -> Column:
    """Return the index of the `gap_minutes`-long time slot containing `event_time`."""
    return period_index(F.unix_micros("event_time"), gap_minutes * MINUTE_MICROS).alias(
        "slot"
    )


def aggregate_attack_intervals(detections: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate attack verdicts per device, label and slot, skipping null devices and event times."""
    return (
        detections.filter(is_attack_status())
        .dropna(subset=["device_id", "event_time"])
        .groupBy("device_id", "original_label", session_slot(gap_minutes))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("attacks"),
        )
        .drop("slot")
    )


def find_incidents(
    detections: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return `device_id`, `started_at` and `ended_at` for each session of attack verdicts."""
    sessions = sessionize_intervals(
        aggregate_attack_intervals(detections, gap_minutes), gap_minutes
    )
    return sessions.select("device_id", "started_at", "ended_at").distinct()


def sessionize_intervals(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Replace each interval's `started_at` and `ended_at` with the bounds of its device's session.

    Intervals are first merged within each day. Only sessions that could cross a day boundary are
    then merged across days, so no single task processes all of a device's intervals.
    """
    gap = gap_minutes * MINUTE_MICROS
    day_keys = ["device_id", "day"]
    start = F.unix_micros("started_at")
    end = F.unix_micros("ended_at")
    merged = _merge_intervals(
        intervals.withColumn("day", period_index(start, DAY_MICROS)), day_keys, gap
    )
    merged = materialize(merged)
    days = merged.groupBy(*day_keys).agg(
        F.max("started_at").alias("last_start"), F.max("ended_at").alias("last_end")
    )
    # A session from an earlier day absorbs any session that starts by its end time plus the gap.
    earlier_days = _preceding_rows(Window.partitionBy("device_id").orderBy("day"))
    days = days.withColumn(
        "reach", F.max(F.unix_micros("last_end")).over(earlier_days) + gap
    )
    is_continuation = (start <= F.col("reach")).eqNullSafe(True)
    boundary = F.when(is_continuation, 0).when(
        F.col("started_at") == F.col("last_start"), 1
    )
    tagged = merged.join(days, day_keys).withColumn("edge", boundary)
    boundary_sessions = (
        tagged.dropna(subset="edge")
        .groupBy(*day_keys, "edge")
        .agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
        )
    )
    cross_day_sessions = _merge_intervals(boundary_sessions, ["device_id"], gap).select(
        *day_keys, "edge", start.alias("wide_start"), end.alias("wide_end")
    )
    session_bounds = {
        "started_at": F.coalesce(F.timestamp_micros("wide_start"), "started_at"),
        "ended_at": F.coalesce(F.timestamp_micros("wide_end"), "ended_at"),
    }
    joined = tagged.join(cross_day_sessions, [*day_keys, "edge"], "left")
    return joined.withColumns(session_bounds).select(*intervals.columns)


def _merge_intervals(
    intervals: DataFrame, keys: list[str], gap_micros: int
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("started_at")
    idle_micros = F.unix_micros("started_at") - F.unix_micros(
        F.max("ended_at").over(_preceding_rows(window))
    )
    is_session_start = idle_micros.isNull() | (idle_micros > gap_micros)
    return (
        intervals.withColumn("opening", F.when(is_session_start, F.col("started_at")))
        .withColumn("started_at", F.max("opening").over(window))
        .withColumn(
            "ended_at", F.max("ended_at").over(Window.partitionBy(*keys, "started_at"))
        )
        .drop("opening")
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def time_to_detect(
    logs: DataFrame, detections: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Compute the time to first detection for each session of attack-labelled logs.

    An attack is detected as soon as any of its logs is flagged, so this reflects what responders
    experience better than per-log recall. Event time is only used for sessionization; the delay is
    measured in server time, from `first_log_at` to `detected_at` (null for a missed session).
    An alarm that arrived before its matching log belongs to a different log and is ignored.
    """
    attacks = logs.filter(is_attack() & F.col("label").isNotNull())
    attacks = attacks.groupBy(*LOG_KEY).agg(F.min("arrived_at").alias("log_at"))
    alarms = materialize(
        detections.filter(is_attack_status()).select(*LOG_KEY, "arrived_at")
    )
    matched = salted_join(alarms, attacks, LOG_KEY).filter(
        F.col("arrived_at") >= F.col("log_at")
    )
    intervals = (
        attacks.unionByName(matched, allowMissingColumns=True)
        .withColumn("event_time", event_time(F.col("timestamp")))
        .dropna(subset=["device_id", "event_time"])
        .groupBy("device_id", session_slot(gap_minutes))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.min("log_at").alias("log_at"),
            F.min("arrived_at").alias("alarm_at"),
        )
    )
    return (
        sessionize_intervals(intervals, gap_minutes)
        .groupBy("device_id", "started_at", "ended_at")
        .agg(
            F.min("log_at").alias("first_log_at"),
            F.min("alarm_at").alias("detected_at"),
        )
        .withColumn(
            "delay_micros", F.unix_micros("detected_at") - F.unix_micros("first_log_at")
        )
    )
