"""Export and read incident evidence: a device's logs in a time window around each incident."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.functions.costly import prevent_filter_pushdown
from flowguard.functions.times import MINUTE_MICROS, event_time, period_index, utc_day
from flowguard.operators.prefilter import bloom_might_contain
from flowguard.operators.salting import salted_join
from flowguard.sources.storage import materialize, write_table

_INCIDENT_KEY = ["device_id", "started_at", "ended_at"]
_SUM_COLUMNS = ("logs_before", "logs_during", "logs_after", "src_bytes", "dst_bytes")


def export_evidence(
    incidents: DataFrame, logs: DataFrame, output_dir: str, margin_minutes: int = 10
) -> DataFrame:
    """Write `<output_dir>/evidence` and `<output_dir>/incidents`, and return the latter.

    Evidence is every log from the device with an event time within `margin_minutes` of the
    incident. The incidents table has log counts before, during and after each incident, along with
    service statistics and byte totals.
    """
    evidence = _join_incident_logs(
        incidents := materialize(incidents), logs, margin_minutes * MINUTE_MICROS
    )
    with_date = evidence.withColumn("started_on", utc_day("started_at"))
    ordered = with_date.sortWithinPartitions("started_on", "device_id", "started_at")
    stats = _summarise_evidence(
        write_table(ordered, f"{output_dir}/evidence", ["started_on"])
    )
    summary = incidents.join(stats, _INCIDENT_KEY, "left").select(
        *_INCIDENT_KEY, *_SUM_COLUMNS[:3], "services", "top_service", *_SUM_COLUMNS[3:]
    )
    return write_table(summary.fillna(0), f"{output_dir}/incidents")


def read_incident_evidence(
    spark: SparkSession, output_dir: str, device_id: str, started_at: datetime
) -> DataFrame:
    """Read the evidence for one incident, scanning only the partition for its start date."""
    return spark.read.parquet(f"{output_dir}/evidence").filter(
        (F.col("started_on") == started_at.astimezone(UTC).date())
        & (F.col("device_id") == device_id)
        & (F.col("started_at") == started_at)
    )


def _join_incident_logs(
    incidents: DataFrame, logs: DataFrame, margin: int
) -> DataFrame:
    """Run the range join as an equi-join by exploding each incident window into time slots.

    A device with a stopped clock puts all its logs into one slot, so skewed slots are salted.
    """
    start = F.unix_micros("started_at") - margin
    end = F.unix_micros("ended_at") + margin
    slot_micros = max(margin, MINUTE_MICROS)
    event_micros = F.unix_micros("event_time")
    slots = F.sequence(period_index(start, slot_micros), period_index(end, slot_micros))
    incident_slots = incidents.select(*_INCIDENT_KEY, F.explode(slots).alias("slot"))
    join_key = F.struct("device_id", "slot")
    candidates = materialize(
        logs.withColumn(
            "event_time", prevent_filter_pushdown(event_time(F.col("timestamp")))
        )
        .withColumn("slot", period_index(event_micros, slot_micros))
        .filter(bloom_might_contain(join_key, incident_slots.select(join_key)))
        .distinct()
    )
    matched = salted_join(
        candidates, incident_slots, ["device_id", "slot"], scatter_by=["log_id"]
    )
    return matched.filter(event_micros.between(start, end)).drop("slot")


def _summarise_evidence(evidence: DataFrame) -> DataFrame:
    event_ts, start, end = map(F.col, ("event_time", "started_at", "ended_at"))
    per_service = evidence.groupBy(*_INCIDENT_KEY, "service").agg(
        F.count("*").alias("logs"),
        F.count_if(event_ts < start).alias("logs_before"),
        F.count_if(event_ts.between(start, end)).alias("logs_during"),
        F.count_if(event_ts > end).alias("logs_after"),
        *(F.sum(F.greatest(name, F.lit(0))).alias(name) for name in _SUM_COLUMNS[3:]),
    )
    sort_key = F.when(F.col("service").isNotNull(), F.struct(-F.col("logs"), "service"))
    return per_service.groupBy(*_INCIDENT_KEY).agg(
        F.count("service").alias("services"),
        F.min(sort_key)["service"].alias("top_service"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )
