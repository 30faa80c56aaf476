"""Streaming alert jobs: verdict deduplication, status changes and attack bursts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowguard.functions.records import is_predicted_attack, is_attack_status
from flowguard.functions.times import event_time
from flowguard.models.detectors import Detector
from flowguard.operators.messages import (
    decode_detections,
    decode_device_detections,
    decode_logs,
    encode_verdict_payload,
)
from flowguard.operators.ordered import Lag, scan_groups
from flowguard.operators.salting import salted_join
from flowguard.schema import VERDICT_DDL, VERDICT_FIELDS
from flowguard.sources.result_tables import KeyedTable, SlottedTable
from flowguard.sources.storage import cached
from flowguard.sources.topics import ARRIVAL_TYPE, Topic
from flowguard.streaming.runs import StreamRun

_LAST_SEEN_TYPE = f"struct<arrival: {ARRIVAL_TYPE}, status: string>"


def start_deduplication(source: Topic, output: Topic, run: StreamRun) -> StreamingQuery:
    """Publish each distinct verdict once, with the offset of its first occurrence.

    Duplicates can be arbitrarily far apart, so every verdict stays in the state store. Unlike
    `dropDuplicates`, an aggregate combines duplicates before the shuffle, so a hot key that makes
    up a third of the stream reaches the state store as one row per task.
    """
    # In a streaming query, current_timestamp() is the batch timestamp and is stable across retries.
    is_new = F.min("batch_time") == F.max("batch_time")
    verdicts = (
        decode_detections(run.follow(source))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*VERDICT_FIELDS)
        .agg(
            is_new.alias("is_new"), F.min(F.struct("arrival", "offset")).alias("first")
        )
    )
    new_verdicts = verdicts.filter("is_new").select(
        "first.*",
        F.col("device_id").alias("key"),
        encode_verdict_payload().alias("payload"),
    )
    output.create()
    return run.start(new_verdicts, output.publish, [output], "update")


class StatusChanges:
    """Emits an alert when a device's status changes or its first status is an attack.

    Batches may deliver detections out of order, e.g. when one partition is read ahead of another.
    If a detection precedes some that were already processed, those are reprocessed, which can add
    or retract an alert. An unchanged alert is never written twice.

    Each batch is compared using a sliced window. A row-by-row state function would cause skew by
    sending all of the busiest device's messages to one task. Detections without a device ID are
    ignored or, with `unnamed_device`, treated as belonging to one additional device.
    """

    def __init__(self, spark: SparkSession, path: str, unnamed_device: bool = False):
        self.decode = decode_detections if unnamed_device else decode_device_detections
        # Wrap the ID in a struct to make the join key null-safe.
        device_ddl = "device struct<device_id: string>"
        detection_ddl = (
            f"{device_ddl}, arrival {ARRIVAL_TYPE}, status_offset bigint, {VERDICT_DDL}"
        )
        self.detections = SlottedTable(spark, f"{path}/detections", detection_ddl)
        # Status transitions: each device's first detection and every one that changes its status.
        self.turns = KeyedTable(
            spark,
            f"{path}/turns",
            f"slot bigint, {detection_ddl}, previous_status string",
            ["slot", "device", "status_offset"],
            sorted_by=["slot", "status_offset"],
        )
        self.last_seen = KeyedTable(
            spark,
            f"{path}/last_seen",
            f"{device_ddl}, last {_LAST_SEEN_TYPE}",
            ["device"],
        )

    def start(self, verdicts: Topic, run: StreamRun) -> StreamingQuery:
        outputs = [self.detections, self.turns, self.last_seen]
        return run.start(run.follow(verdicts), self._compare, outputs)

    def read(self) -> DataFrame:
        alerts = self.turns.read().filter(
            F.col("previous_status").isNotNull() | is_attack_status()
        )
        return alerts.select(
            "status_offset",
            "device_id",
            "previous_status",
            "status",
            "timestamp",
            "original_label",
        )

    def _compare(self, messages: DataFrame, batch_id: int) -> None:
        key_columns = {
            "slot": _arrival_slot(F.col("arrival")),
            "device": F.struct("device_id"),
            "status_offset": F.col("offset"),
        }
        self.detections.append(self.decode(messages).withColumns(key_columns), batch_id)
        if not self.detections.has_batch(batch_id):
            return
        new_detections = self.detections.read_batch(batch_id)
        with cached(self._devices(new_detections, batch_id)) as devices:
            to_reprocess, old_transitions = self._overtaken(devices, batch_id)
            transitions = _find_status_transitions(
                _get_prior_statuses(devices, old_transitions),
                new_detections.unionByName(to_reprocess),
            )
            self.turns.replace(old_transitions, transitions, batch_id)
            self.last_seen.upsert(
                devices.withColumn("last", F.greatest("last", "newest")), batch_id
            )

    def _devices(self, new_detections: DataFrame, batch_id: int) -> DataFrame:
        """Return each device's `first` and `newest` arrival in this batch and `last` before it."""
        latest = F.max(F.struct("arrival", "status")).alias("newest")
        devices = new_detections.groupBy("device").agg(
            F.min("arrival").alias("first"), latest
        )
        last_seen = self.last_seen.read(
            before=batch_id, matching=devices.select("device")
        )
        return devices.join(last_seen, "device", "left")

    def _overtaken(
        self, devices: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return stored detections and transitions later than their device's first new arrival."""
        late_devices = devices.filter(F.col("last.arrival") > F.col("first"))
        slot_bounds = F.min(_arrival_slot(F.col("first"))), F.max(
            _arrival_slot(F.col("last.arrival"))
        )
        min_slot, max_slot = late_devices.agg(*slot_bounds).first()
        stored_dfs = (
            self.detections.read_slots(min_slot, max_slot, before=batch_id),
            self.turns.read(before=batch_id).filter(
                F.col("slot").between(min_slot, max_slot)
            ),
        )
        if min_slot is None:
            return stored_dfs
        return tuple(
            salted_join(df, late_devices.select("device", "first"), ["device"])
            .filter(F.col("arrival") > F.col("first"))
            .drop("first")
            for df in stored_dfs
        )


def _arrival_slot(arrival: Column) -> Column:
    """Return a slot number that is non-decreasing in arrival order."""
    return F.when(arrival["micros"] == 0, arrival["offset"]).otherwise(
        arrival["micros"]
    )


def _get_prior_statuses(devices: DataFrame, old_transitions: DataFrame) -> DataFrame:
    """Return each device's status just before its first new detection, or null if it had none."""
    next_transition = F.min(F.struct("arrival", "previous_status")).alias("turn")
    status = F.nvl2("turn", "turn.previous_status", "last.status").alias("status")
    with_transitions = devices.join(
        old_transitions.groupBy("device").agg(next_transition), "device", "left"
    )
    return with_transitions.select("device", status)


def _find_status_transitions(
    prior_statuses: DataFrame, detections: DataFrame
) -> DataFrame:
    # Prior statuses have a null arrival, so they sort first.
    combined = detections.unionByName(prior_statuses, allowMissingColumns=True)
    with_previous = scan_groups(
        combined, ["device"], ["arrival"], previous=Lag("status")
    )
    status_changed = ~F.col("status").eqNullSafe(F.col("previous.status"))
    transitions = with_previous.filter(F.col("arrival").isNotNull() & status_changed)
    return transitions.withColumn("previous_status", F.col("previous.status")).drop(
        "previous"
    )


class AttackBursts:
    """Detects devices with at least `min_attacks` flagged logs in a sliding event-time window.

    There is no watermark: one device with a clock years ahead would advance it past the logs of
    all other devices.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_attacks: int = 5,
        length: str = "10 minutes",
        slide: str = "5 minutes",
    ):
        self.min_attacks = min_attacks
        self.length = length
        self.slide = slide
        schema = (
            "device_id string, window_start timestamp, messages bigint, attacks bigint, "
            "max_margin double"
        )
        self.table = KeyedTable(spark, path, schema, ["device_id", "window_start"])

    def start(self, logs: Topic, detector: Detector, run: StreamRun) -> StreamingQuery:
        window_stats = (
            detector.with_margin(decode_logs(run.follow(logs)))
            .withColumn("event_time", event_time(F.col("timestamp")))
            .dropna(subset=["device_id", "event_time"])
            .groupBy("device_id", F.window("event_time", self.length, self.slide))
            .agg(
                F.count("*").alias("messages"),
                F.count_if(is_predicted_attack()).alias("attacks"),
                F.max("margin").alias("max_margin"),
            )
            .withColumn("window_start", F.col("window.start"))
        )
        bursts = window_stats.filter(F.col("attacks") >= self.min_attacks)
        return run.start(bursts, self.table.upsert, [self.table], "update")

    def read(self) -> DataFrame:
        return self.table.read()
