"""Attack reports by device, label and time. Every report takes decoded detections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowguard.functions.records import is_attack_status
from flowguard.functions.times import HOUR_MICROS, utc_day, utc_hour
from flowguard.operators.ordered import Lag, RunningSum, GroupTotal, scan_groups
from flowguard.schema import NO_LABEL, NORMAL_LABEL
from flowguard.sources.storage import materialize

# Theta sketches are exact up to 2**14 distinct devices, with a standard error of 0.8% beyond that.
SKETCH_SIZE_BITS = 14


def summarise_devices(detections: DataFrame) -> DataFrame:
    """Summarise each device's attack rate, first and last seen times, last attack and top label."""
    attack_label = F.when(is_attack_status(), F.col("original_label")).alias(
        "attack_label"
    )
    per_label = (
        detections.filter(F.col("device_id").isNotNull())
        .groupBy("device_id", attack_label)
        .agg(
            F.count("*").alias("detections"),
            F.count_if(is_attack_status()).alias("attacks"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.max(F.when(is_attack_status(), F.col("event_time"))).alias("last_attack"),
        )
    )
    frequency_sort_key = F.when(
        F.col("attack_label").isNotNull(), F.struct(-F.col("attacks"), "attack_label")
    )
    return per_label.groupBy("device_id").agg(
        F.sum("detections").alias("detections"),
        F.sum("attacks").alias("attacks"),
        (F.sum("attacks") / F.sum("detections")).alias("attack_share"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("last_attack").alias("last_attack"),
        F.min_by("attack_label", frequency_sort_key).alias("top_label"),
    )


def rank_most_attacked_devices(detections: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` most attacked devices, with their overall rank the previous day."""
    counts = (
        _filter_device_attacks(detections).groupBy("arrival_day", "device_id").count()
    )
    ranked = scan_groups(
        counts.withColumn("negated_count", -F.col("count")),
        ["arrival_day"],
        ["negated_count", "device_id"],
        place=RunningSum(F.lit(1)),
        day_attacks=GroupTotal(F.col("count")),
    )
    ranking = materialize(
        ranked.select(
            "arrival_day",
            F.col("place").cast("int"),
            "device_id",
            F.col("count").alias("attacks"),
            (F.col("count") / F.col("day_attacks")).alias("day_share"),
        )
    )
    previous_ranking = ranking.select(
        F.date_add("arrival_day", 1).alias("arrival_day"),
        "device_id",
        F.col("place").alias("previous_place"),
    )
    top_devices = ranking.filter(F.col("place") <= top_n)
    return top_devices.join(
        previous_ranking, ["arrival_day", "device_id"], "left"
    ).select(*ranking.columns, "previous_place")


def detect_attack_surges(
    detections: DataFrame,
    min_attacks: int = 10,
    factor: int = 3,
    baseline_hours: int = 24,
) -> DataFrame:
    """Find event-time hours where a label's attack count exceeds `factor` times its trailing mean.

    The window runs over hourly counts, so a frequent label does not skew its partition.
    """
    hourly_counts = (
        detections.filter(is_attack_status() & F.col("event_time").isNotNull())
        .groupBy("original_label", utc_hour("event_time").alias("hour_start"))
        .agg(
            F.count("*").alias("attacks"),
            F.count_distinct("device_id").alias("devices"),
        )
    )
    baseline_window = (
        Window.partitionBy("original_label")
        .orderBy(F.unix_micros("hour_start"))
        .rangeBetween(-baseline_hours * HOUR_MICROS, -HOUR_MICROS)
    )
    attacks = F.col("attacks")
    baseline_total = F.col("earlier")
    return (
        hourly_counts.withColumn(
            "earlier", F.zeroifnull(F.sum(attacks).over(baseline_window))
        )
        .filter(
            (attacks >= min_attacks)
            & (attacks * baseline_hours > factor * baseline_total)
        )
        .withColumn("baseline", baseline_total / baseline_hours)
        .select("original_label", "hour_start", "attacks", "baseline", "devices")
    )


def count_attack_transitions(
    detections: DataFrame, max_gap_micros: int = HOUR_MICROS
) -> DataFrame:
    """Count transitions between different attack labels on a device within `max_gap_micros`.

    Only consecutive attack verdicts with an attack label are compared, per device in event-time
    order. False positives and unlabelled verdicts are ignored and do not break a sequence.
    """
    has_attack_label = ~F.col("original_label").isin(NORMAL_LABEL, NO_LABEL)
    attacks = _filter_device_attacks(detections).filter(
        has_attack_label & F.col("event_time").isNotNull()
    )
    transitions = scan_groups(
        attacks.select(
            "device_id",
            F.unix_micros("event_time").alias("micros"),
            "offset",
            "original_label",
        ),
        ["device_id"],
        ["micros", "offset"],
        before=Lag("original_label", "micros"),
    ).select(
        "device_id",
        F.col("before.original_label").alias("first_label"),
        F.col("original_label").alias("next_label"),
        (F.col("micros") - F.col("before.micros")).alias("gap"),
    )
    return (
        transitions.filter(
            (F.col("first_label") != F.col("next_label"))
            & (F.col("gap") <= max_gap_micros)
        )
        .groupBy("first_label", "next_label")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("device_id").alias("devices"),
            F.avg("gap").alias("mean_gap_micros"),
        )
    )


def estimate_attack_reach(detections: DataFrame) -> DataFrame:
    """Estimate distinct attacked devices per label, for each day and its trailing 7-day window.

    The detections are scanned once to build daily sketches. Each weekly count unions seven of them.
    """
    # Sketches ignore empty strings, so hash the ID first.
    daily_sketch = F.theta_sketch_agg(F.xxhash64("device_id"), SKETCH_SIZE_BITS)
    per_day = (
        _filter_device_attacks(detections)
        .groupBy("original_label", "arrival_day")
        .agg(F.count("*").alias("attacks"), daily_sketch.alias("sketch"))
    )
    is_same_day = F.col("days_later") == 0
    weekly_sketch = F.theta_union_agg("sketch", SKETCH_SIZE_BITS)
    return (
        per_day.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(
            "original_label",
            F.date_add("arrival_day", "days_later").alias("arrival_day"),
        )
        .agg(
            F.max(F.when(is_same_day, F.col("attacks"))).alias("attacks"),
            F.max(F.when(is_same_day, F.theta_sketch_estimate("sketch"))).alias(
                "day_devices"
            ),
            F.theta_sketch_estimate(weekly_sketch).alias("week_devices"),
        )
        .filter(F.col("attacks").isNotNull())
    )


def _filter_device_attacks(detections: DataFrame) -> DataFrame:
    attacks = detections.filter(is_attack_status() & F.col("device_id").isNotNull())
    return attacks.withColumn("arrival_day", utc_day("arrived_at"))
