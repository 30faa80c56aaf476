"""Reconcile the log and verdict streams to find logs with no verdict before the deadline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowguard.functions.times import MINUTE_MICROS, period_index
from flowguard.operators.delivery import LOG_KEY
from flowguard.operators.messages import decode_detections
from flowguard.operators.salting import SALT, salt_hot_keys
from flowguard.sources.result_tables import KeyedTable, SlottedTable
from flowguard.sources.storage import cached
from flowguard.sources.topics import Topic
from flowguard.streaming.runs import StreamRun

_SLOT_KEY = [*LOG_KEY, "slot"]


class UnansweredLogs:
    """Tracks each log until it is matched to a verdict.

    A verdict matches a log with the same device and timestamp that arrived up to `wait_minutes`
    before it. Spark's stream-stream join would pair all logs and verdicts that share a key, drop
    rows behind the watermark, and never emit the final unmatched logs. This job instead aggregates
    verdicts to one row per key and time slot, then matches logs with an equi-join, regardless of
    which stream is ahead.
    """

    def __init__(self, spark: SparkSession, path: str, wait_minutes: int = 10):
        self.wait_micros = wait_minutes * MINUTE_MICROS
        self.unanswered = KeyedTable(
            spark,
            f"{path}/unanswered",
            "log_id bigint, device_id string, timestamp string, arrived_at timestamp, slot bigint",
            # Including the slot in the key lets slot filters push down below the version merge.
            ["log_id", "slot"],
            sorted_by=["slot", "log_id"],
        )
        self.answers = SlottedTable(
            spark,
            f"{path}/answers",
            "device_id string, timestamp string, answered_until bigint, answered_from bigint",
        )

    def start(
        self, log_stream: DataFrame, verdicts: Topic, run: StreamRun
    ) -> StreamingQuery:
        """Start matching logs to verdicts.

        `log_stream` must be a stream with `log_id`, `arrived_at`, `device_id` and `timestamp`.
        """
        detections = decode_detections(run.follow(verdicts)).select(
            *LOG_KEY, "arrived_at"
        )
        events = log_stream.select("log_id", *LOG_KEY, "arrived_at").unionByName(
            detections, allowMissingColumns=True
        )
        slot = period_index(F.unix_micros("arrived_at"), self.wait_micros)
        slotted_events = events.dropna(subset=LOG_KEY).withColumn("slot", slot)
        return run.start(slotted_events, self._match, [self.unanswered, self.answers])

    def read(self) -> DataFrame:
        """Return the currently unmatched logs, each with its verdict `deadline`."""
        deadline = F.timestamp_micros(F.unix_micros("arrived_at") + self.wait_micros)
        return self.unanswered.read().drop("slot").withColumn("deadline", deadline)

    def _match(self, events: DataFrame, batch_id: int) -> None:
        is_log = F.col("log_id").isNotNull()
        log_slot = F.when(is_log, F.col("slot"))
        verdict_slot = F.when(~is_log, F.col("slot"))
        with cached(events):
            min_log_slot, max_log_slot, min_verdict_slot, max_verdict_slot = events.agg(
                F.min(log_slot),
                F.max(log_slot),
                F.min(verdict_slot),
                F.max(verdict_slot),
            ).first()
            self.answers.append(self._answer_slots(events.filter(~is_log)), batch_id)

            verdicts = self.answers.read_slots(
                min_log_slot, max_log_slot, before=batch_id + 1
            )
            unmatched = _join_verdicts(
                events.filter(is_log), verdicts, "left_anti"
            ).distinct()
            is_in_range = F.col("slot").between(
                F.lit(min_verdict_slot) - 1, max_verdict_slot
            )
            pending = self.unanswered.read(before=batch_id).filter(is_in_range)
            matched = _join_verdicts(
                pending, self.answers.read_batch(batch_id), "left_semi"
            )
            self.unanswered.replace(matched, unmatched, batch_id)

    def _answer_slots(self, detections: DataFrame) -> DataFrame:
        """Aggregate verdicts into bounds on matching log arrival times, per key and slot.

        A verdict covers its own slot up to its arrival, and the part of the previous slot that
        falls within the wait interval.
        """
        arrival = F.unix_micros("arrived_at")
        is_same_slot = F.col("slots_back") == 0
        return (
            detections.withColumn("slots_back", F.explode(F.lit([0, 1])))
            .groupBy(*LOG_KEY, (F.col("slot") - F.col("slots_back")).alias("slot"))
            .agg(
                F.max(F.when(is_same_slot, arrival)).alias("answered_until"),
                F.min(F.when(~is_same_slot, arrival - self.wait_micros)).alias(
                    "answered_from"
                ),
            )
        )


def _join_verdicts(logs: DataFrame, verdicts: DataFrame, how: str) -> DataFrame:
    logs, verdicts = salt_hot_keys(logs, verdicts, _SLOT_KEY)
    arrival = F.unix_micros("arrived_at")
    time_condition = (arrival <= F.col("answered_until")) | (
        arrival >= F.col("answered_from")
    )
    key_conditions = [logs[name] == verdicts[name] for name in (*_SLOT_KEY, SALT)]
    return logs.join(verdicts, [*key_conditions, time_condition], how).drop(SALT)
