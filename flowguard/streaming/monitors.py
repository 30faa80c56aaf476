"""Streaming jobs that maintain running metrics over the log and verdict streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowguard.functions.records import (
    is_predicted_attack,
    record_class,
    is_attack_status,
)
from flowguard.functions.times import HOUR_MICROS, period_index, utc_hour
from flowguard.models.detectors import Detector
from flowguard.models.scaler import Scaler, compute_feature_statistics, pool_statistics
from flowguard.operators.messages import decode_detections, decode_logs
from flowguard.schema import NUMERIC, VERDICT_DDL
from flowguard.sources.result_tables import BatchTable, KeyedTable, SlottedTable
from flowguard.sources.storage import cached
from flowguard.sources.topics import Topic
from flowguard.streaming.runs import StreamRun


class ClassTotals:
    """Running counts of normal and attack logs. Malformed logs count as attacks."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "record_class string, messages bigint, unlabelled bigint, last_offset bigint"
        self.table = BatchTable(spark, path, schema)

    def start(self, logs: Topic, run: StreamRun) -> StreamingQuery:
        totals = (
            decode_logs(run.follow(logs), ["label"])
            .groupBy(record_class().alias("record_class"))
            .agg(
                F.count("*").alias("messages"),
                F.count_if(F.col("label").isNull()).alias("unlabelled"),
                F.max("offset").alias("last_offset"),
            )
        )
        return run.start(totals, self.table.append, [self.table], "complete")

    def read(self) -> DataFrame:
        return self.table.read_last()


class ScoringMetrics:
    """Counts log messages by scoring outcome, per micro-batch and arrival hour."""

    FIGURES = (
        "messages",
        "unreadable",
        "incomplete",
        "flagged",
        "passed",
        "payload_bytes",
    )

    def __init__(self, spark: SparkSession, path: str):
        metrics_ddl = ", ".join(f"{name} bigint" for name in self.FIGURES)
        self.table = BatchTable(
            spark, path, f"batch_id bigint, hour_start timestamp, {metrics_ddl}"
        )

    def start(self, logs: Topic, detector: Detector, run: StreamRun) -> StreamingQuery:
        def write_metrics(messages: DataFrame, batch_id: int) -> None:
            margin = F.col("margin")
            hourly_metrics = (
                detector.with_margin(decode_logs(messages))
                .groupBy(utc_hour("arrived_at").alias("hour_start"))
                .agg(
                    F.lit(batch_id).cast("long").alias("batch_id"),
                    F.count("*").alias("messages"),
                    F.count_if(~F.col("readable")).alias("unreadable"),
                    F.count_if(F.col("readable") & margin.isNull()).alias("incomplete"),
                    F.count_if(margin > 0).alias("flagged"),
                    F.count_if(margin <= 0).alias("passed"),
                    F.sum(F.zeroifnull(F.octet_length("payload"))).alias(
                        "payload_bytes"
                    ),
                )
            )
            self.table.append(hourly_metrics, batch_id)

        return run.start(run.follow(logs), write_metrics, [self.table])

    def read(self) -> DataFrame:
        """Return the hourly metrics, summed across all batches."""
        sums = (F.sum(name).alias(name) for name in self.FIGURES)
        return self.table.read().groupBy("hour_start").agg(*sums)


class HourlyAttacks:
    """Counts detections, attacks and distinct attacked devices per event-time hour.

    A detection is quarantined if its event time is too far from its own arrival time. A watermark
    would depend on other devices' clocks, so one skewed clock could drop the whole fleet's events.

    For an exact distinct count, the job records each device on its first attack in an hour. Each
    batch reads that state only for the hours it covers.
    """

    FIGURES = ("detections", "attacks", "attacked_devices")

    def __init__(
        self, spark: SparkSession, path: str, tolerance_micros: int = HOUR_MICROS
    ):
        self.tolerance_micros = tolerance_micros
        metrics_ddl = ", ".join(f"{name} bigint" for name in self.FIGURES)
        self.hours = KeyedTable(
            spark,
            f"{path}/hours",
            f"window_start timestamp, {metrics_ddl}",
            ["window_start"],
        )
        self.attacked = SlottedTable(spark, f"{path}/attacked", "device_id string")
        self.set_aside = BatchTable(
            spark,
            f"{path}/set_aside",
            f"offset bigint, arrived_at timestamp, {VERDICT_DDL}",
        )

    def start(self, verdicts: Topic, run: StreamRun) -> StreamingQuery:
        outputs = [self.hours, self.attacked, self.set_aside]
        return run.start(run.follow(verdicts), self._count, outputs)

    def read(self) -> DataFrame:
        return self.hours.read()

    def _count(self, messages: DataFrame, batch_id: int) -> None:
        lag = F.unix_micros("arrived_at") - F.unix_micros("event_time")
        is_on_time = (F.abs(lag) <= self.tolerance_micros).eqNullSafe(True)
        with cached(decode_detections(messages).drop("payload")) as detections:
            self.set_aside.append(detections.filter(~is_on_time), batch_id)
            on_time = detections.filter(is_on_time).withColumn(
                "window_start", utc_hour("event_time")
            )
            self.attacked.append(self._newly_attacked(on_time, batch_id), batch_id)
            counts = on_time.groupBy("window_start").agg(
                F.count("*").alias("detections"),
                F.count_if(is_attack_status()).alias("attacks"),
            )
            new_devices = self.attacked.read_batch(batch_id).select(
                F.timestamp_micros(F.col("slot") * HOUR_MICROS).alias("window_start"),
                F.lit(1).alias("attacked_devices"),
            )
            prev_totals = self.hours.read(
                before=batch_id, matching=counts.select("window_start")
            )
            totals = (
                prev_totals.unionByName(counts, allowMissingColumns=True)
                .unionByName(new_devices, allowMissingColumns=True)
                .groupBy("window_start")
                .agg(*(F.sum(F.zeroifnull(name)).alias(name) for name in self.FIGURES))
            )
            self.hours.upsert(totals, batch_id)

    def _newly_attacked(self, detections: DataFrame, batch_id: int) -> DataFrame:
        hour_slot = period_index(F.unix_micros("window_start"), HOUR_MICROS).alias(
            "slot"
        )
        attacked = (
            detections.filter(is_attack_status())
            .select(hour_slot, "device_id")
            .dropna()
        )
        min_slot, max_slot = attacked.agg(F.min("slot"), F.max("slot")).first()
        existing = self.attacked.read_slots(min_slot, max_slot, before=batch_id)
        return attacked.distinct().join(existing, attacked.columns, "left_anti")


class RefreshedScaler:
    """Updates scaler statistics incrementally from the stream, saving a new version per batch."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "feature string, value_count bigint, stream_count bigint, mean double, std double"
        self.table = BatchTable(spark, path, schema)

    def create(self, training: DataFrame) -> None:
        """Initialize the table with the training statistics, unless already initialized."""
        self.table.create(
            compute_feature_statistics(training).withColumn("stream_count", F.lit(0))
        )

    def start(self, logs: Topic, run: StreamRun) -> StreamingQuery:
        if self.read().isEmpty():
            raise ValueError(
                f"{self.table.path} has no statistics to begin with; create it first"
            )
        return run.start(run.follow(logs), self._fold_in, [self.table])

    def read(self) -> DataFrame:
        return self.table.read_last()

    def scaler(self) -> Scaler:
        return Scaler.from_statistics(self.read())

    def _fold_in(self, messages: DataFrame, batch_id: int) -> None:
        batch_stats = compute_feature_statistics(decode_logs(messages, NUMERIC))
        all_stats = self.table.read_last(before=batch_id).unionByName(
            batch_stats.withColumn("stream_count", F.col("value_count"))
        )
        self.table.append(
            pool_statistics(all_stats, stream_count=F.sum("stream_count")), batch_id
        )


class HeavyTargets:
    """Tracks the (device, service) pairs with the most flagged logs.

    The only state between batches is a Misra-Gries summary of `counters` targets. Each batch's
    exact counts are merged in; if the summary is full, its smallest count is subtracted from all.
    The total subtracted, `undercount`, is bounded by the flagged log count divided by `counters`.
    """

    TARGET = ("device_id", "service")

    def __init__(self, spark: SparkSession, path: str, counters: int = 2000):
        self.counters = counters
        schema = (
            "device_id string, service string, attacks bigint, total_attacks bigint, "
            "undercount bigint"
        )
        self.table = BatchTable(spark, path, schema)

    def start(self, logs: Topic, detector: Detector, run: StreamRun) -> StreamingQuery:
        def update_summary(messages: DataFrame, batch_id: int) -> None:
            flagged = detector.with_margin(decode_logs(messages)).filter(
                is_predicted_attack()
            )
            by_target = flagged.dropna(subset=self.TARGET).groupBy(*self.TARGET)
            with cached(by_target.agg(F.count("*").alias("attacks"))) as counts:
                self._add_counts(counts, batch_id)

        return run.start(run.follow(logs), update_summary, [self.table])

    def read(self, min_share: float = 0.005) -> DataFrame:
        """Return every target that may account for at least `min_share` of the flagged logs."""
        upper_bound = F.col("attacks") + F.col("undercount")
        candidates = self.table.read_last().filter(
            upper_bound / F.col("total_attacks") >= min_share
        )
        return candidates.drop("undercount")

    def _add_counts(self, counts: DataFrame, batch_id: int) -> None:
        summary = self.table.read_last(before=batch_id)
        total, undercount = summary.select("total_attacks", "undercount").first() or (
            0,
            0,
        )
        total += counts.agg(F.sum("attacks")).first()[0] or 0
        top_targets = (
            counts.unionByName(summary.select(*counts.columns))
            .groupBy(*self.TARGET)
            .agg(F.sum("attacks").alias("attacks"))
            .orderBy(F.desc("attacks"), *self.TARGET)
            .limit(self.counters)
        )
        num_targets, min_count = top_targets.agg(F.count("*"), F.min("attacks")).first()
        decrement = min_count if num_targets == self.counters else 0
        updates = {
            "attacks": F.col("attacks") - decrement,
            "total_attacks": F.lit(total),
            "undercount": F.lit(undercount + decrement),
        }
        self.table.append(top_targets.withColumns(updates), batch_id)
