"""Status board history, reconstructed from verdict messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowguard.functions.records import is_attack_status
from flowguard.functions.times import DAY_MICROS, HOUR_MICROS, period_index, utc_hour
from flowguard.operators.messages import decode_device_detections
from flowguard.operators.ordered import Lead, Lag, RunningSum, GroupTotal, scan_groups


def status_periods(messages: DataFrame) -> DataFrame:
    """Collapse each device's detections into periods of unchanged status, by event time.

    A period starts at a status change. Its detection count is the difference between the row
    numbers of that change and the next.
    """
    detections = decode_device_detections(messages).filter(
        F.col("event_time").isNotNull()
    )
    numbered = scan_groups(
        detections.select(
            "device_id", "event_time", "offset", "status", "original_label"
        ),
        ["device_id"],
        ["event_time", "offset"],
        before=Lag("status"),
        place=RunningSum(F.lit(1)),
        places=GroupTotal(F.lit(1)),
    )
    period_starts = numbered.filter(~F.col("status").eqNullSafe(F.col("before.status")))
    periods = scan_groups(
        period_starts.drop("before", "offset"),
        ["device_id"],
        ["place"],
        period_no=RunningSum(F.lit(1)),
        after=Lead("event_time", "place"),
    )
    return periods.select(
        "device_id",
        "period_no",
        "status",
        F.col("event_time").alias("valid_from"),
        F.col("after.event_time").alias("valid_to"),
        F.col("original_label").alias("first_label"),
        (F.coalesce("after.place", F.col("places") + 1) - F.col("place")).alias(
            "detections"
        ),
    )


def fleet_timeline(messages: DataFrame, saved_states: DataFrame) -> DataFrame:
    """Count known, attacked and reporting devices for each hour with detections.

    Totals are running sums of each device's hourly state deltas. Saved states have a null hour,
    so they sort first and act as the initial state. Each device is aggregated to one row per hour
    regardless of message volume, so a plain window is safe from skew.
    """
    state = F.struct("offset", is_attack_status().cast("int").alias("attacked"))
    detections = decode_device_detections(messages).select(
        "device_id", "status", "offset", utc_hour("arrived_at").alias("hour_start")
    )
    hourly_states = (
        detections.unionByName(
            saved_states.select("device_id", "status"), allowMissingColumns=True
        )
        .groupBy("device_id", "hour_start")
        .agg(F.max(state).alias("card"))
    )
    window = Window.partitionBy("device_id").orderBy("hour_start")
    current = F.max("card").over(window.rowsBetween(Window.unboundedPreceding, 0))
    previous = F.max("card").over(window.rowsBetween(Window.unboundedPreceding, -1))
    deltas = (
        hourly_states.withColumns(
            {"now": current["attacked"], "before": previous["attacked"]}
        )
        .groupBy("hour_start")
        .agg(
            F.count_if(F.col("before").isNull()).alias("new_cards"),
            F.sum(F.col("now") - F.zeroifnull("before")).alias("attack_change"),
            F.count("*").alias("reporting_devices"),
        )
    )
    totals = scan_groups(
        deltas,
        [],
        ["hour_start"],
        known_devices=RunningSum(F.col("new_cards")),
        attacked_devices=RunningSum(F.col("attack_change")),
    )
    return totals.filter(F.col("hour_start").isNotNull()).select(
        "hour_start", "known_devices", "attacked_devices", "reporting_devices"
    )


def time_under_attack(messages: DataFrame) -> DataFrame:
    """Return the microseconds spent in an attack status per device and UTC day.

    A status lasts until the device's next detection arrives or, if there is none, until the last
    message in the input arrives.
    """
    statuses = decode_device_detections(messages).select(
        "device_id",
        F.unix_micros("arrived_at").alias("since"),
        "offset",
        is_attack_status().alias("attacked"),
    )
    since = F.col("since")
    until = F.col("until")
    day = F.col("day")
    days = F.sequence(
        period_index(since, DAY_MICROS), period_index(until - 1, DAY_MICROS)
    )
    overlap = F.least(until, (day + 1) * DAY_MICROS) - F.greatest(
        since, day * DAY_MICROS
    )
    return (
        scan_groups(statuses, ["device_id"], ["since", "offset"], after=Lead("since"))
        .withColumn("until", F.coalesce("after.since", _last_arrival_micros(messages)))
        .filter(F.col("attacked") & (until > since))
        .withColumn("day", F.explode(days))
        .groupBy("device_id", F.date_from_unix_date(day.cast("int")).alias("board_day"))
        .agg(F.sum(overlap).alias("attack_micros"))
    )


def find_stale_updates(messages: DataFrame) -> DataFrame:
    """Find out-of-order detections that overwrote a newer status, and whether they hid an attack."""
    statuses = decode_device_detections(messages).select(
        "device_id", "offset", "status", F.unix_micros("event_time").alias("micros")
    )
    updates = scan_groups(
        statuses, ["device_id"], ["offset"], replaced=Lag("offset", "status", "micros")
    )
    return updates.filter(F.col("micros") < F.col("replaced.micros")).select(
        F.col("offset").alias("status_offset"),
        "device_id",
        "status",
        F.col("replaced.offset").alias("replaced_offset"),
        F.col("replaced.status").alias("replaced_status"),
        (F.col("replaced.micros") - F.col("micros")).alias("behind_micros"),
        (is_attack_status("replaced.status") & ~is_attack_status()).alias(
            "hides_attack"
        ),
    )


def silent_devices(
    messages: DataFrame, saved_states: DataFrame, hours: int = 72
) -> DataFrame:
    """Return known devices with no detection in the `hours` before the last message."""
    detections = decode_device_detections(messages).select(
        "device_id", "status", "offset", "arrived_at"
    )
    # Saved states have a null offset, so any detection takes precedence.
    latest_states = (
        detections.unionByName(
            saved_states.select("device_id", "status"), allowMissingColumns=True
        )
        .groupBy("device_id")
        .agg(
            F.max("arrived_at").alias("last_arrival"),
            F.max(F.struct("offset", "status"))["status"].alias("shown_status"),
        )
        .withColumn(
            "silence", _last_arrival_micros(messages) - F.unix_micros("last_arrival")
        )
    )
    idle_micros = F.col("silence")
    return latest_states.filter(
        idle_micros.isNull() | (idle_micros > hours * HOUR_MICROS)
    ).select(
        "device_id",
        "last_arrival",
        period_index(idle_micros, HOUR_MICROS).alias("silent_hours"),
        "shown_status",
    )


def _last_arrival_micros(messages: DataFrame) -> Column:
    return messages.agg(F.unix_micros(F.max("arrived_at"))).scalar()
