"""Attack incidents: each device's attack verdicts, sessionized by an inactivity gap."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowguard.functions.times import DAY_MICROS, MINUTE_MICROS, period_index
from flowguard.operators.episodes import (
    SESSION_GAP_MINUTES,
    aggregate_attack_intervals,
    sessionize_intervals,
)
from flowguard.operators.messages import decode_device_detections
from flowguard.sources.result_tables import KeyedTable
from flowguard.sources.storage import cached
from flowguard.sources.topics import Topic
from flowguard.streaming.runs import StreamRun

# Including the slots in the key lets Spark push slot filters down to the scan, before deduplication.
_KEY = ["device_id", "first_slot", "last_slot", "original_label"]

# Maximum number of ranges covering a batch's event times, which clock skew can put years apart.
MAX_RANGES = 32


class Incidents:
    """Maintains incidents incrementally, handling arbitrarily late verdicts.

    A late verdict can merge two incidents, but Spark's session windows cannot be retracted once
    emitted, so each batch is merged with the adjacent stored incidents instead. The table has
    one row per incident and label, which keeps the distinct label count exact across merges.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap_minutes: int = SESSION_GAP_MINUTES
    ):
        self.quiet_minutes = gap_minutes
        schema = (
            "device_id string, started_at timestamp, original_label string, ended_at timestamp, "
            "attacks bigint, first_slot bigint, last_slot bigint"
        )
        self.table = KeyedTable(
            spark, path, schema, _KEY, sorted_by=["last_slot", "device_id"]
        )

    def start(self, verdicts: Topic, run: StreamRun) -> StreamingQuery:
        return run.start(run.follow(verdicts), self._merge_batch, [self.table])

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .groupBy("device_id", "started_at", "ended_at")
            .agg(
                F.sum("attacks").alias("attacks"),
                F.count("original_label").alias("label_count"),
            )
        )

    def _merge_batch(self, messages: DataFrame, batch_id: int) -> None:
        with cached(self._stretches(messages)) as new_intervals:
            if not (ranges := _slot_ranges(new_intervals)):
                return
            with cached(
                self._neighbours(new_intervals, ranges, batch_id)
            ) as stored_incidents:
                merged = (
                    sessionize_intervals(
                        stored_incidents.unionByName(new_intervals), self.quiet_minutes
                    )
                    .groupBy("device_id", "started_at", "ended_at", "original_label")
                    .agg(F.sum("attacks").alias("attacks"))
                )
                self.table.replace(
                    stored_incidents, merged.withColumns(self._slots()), batch_id
                )

    def _neighbours(
        self, new_intervals: DataFrame, ranges: list[tuple[int, int]], batch_id: int
    ) -> DataFrame:
        """Return the stored incidents within one slot of a new interval for the same device."""
        first_slot = F.col("first_slot")
        last_slot = F.col("last_slot")
        in_range = reduce(
            or_,
            ((last_slot >= low - 1) & (first_slot <= high + 1) for low, high in ranges),
        )
        affected_slots = new_intervals.select("device_id", first_slot.alias("slot"))
        return (
            self.table.read(before=batch_id, matching=new_intervals.select("device_id"))
            .filter(in_range)
            .withColumn("slot", F.explode(F.sequence(first_slot - 1, last_slot + 1)))
            .join(affected_slots, ["device_id", "slot"], "left_semi")
            .drop("slot")
            .distinct()
        )

    def _slots(self) -> dict[str, Column]:
        slot_micros = self.quiet_minutes * MINUTE_MICROS
        time_columns = {"first_slot": "started_at", "last_slot": "ended_at"}
        return {
            name: period_index(F.unix_micros(column), slot_micros)
            for name, column in time_columns.items()
        }

    def _stretches(self, messages: DataFrame) -> DataFrame:
        detections = decode_device_detections(messages)
        return aggregate_attack_intervals(detections, self.quiet_minutes).withColumns(
            self._slots()
        )


def _slot_ranges(intervals: DataFrame) -> list[tuple[int, int]]:
    """Return slot ranges covering all intervals, split at the widest gaps between their days."""
    day = period_index(F.unix_micros("started_at"), DAY_MICROS)
    # The collect is bounded: one row per day, and four-digit years span under four million days.
    daily_ranges = sorted(
        r[1:]
        for r in intervals.groupBy(day)
        .agg(F.min("first_slot"), F.max("last_slot"))
        .collect()
    )
    if not daily_ranges:
        return []
    gaps = [(previous[1], current[0]) for previous, current in pairwise(daily_ranges)]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    bounds = sorted(
        [
            daily_ranges[0][0],
            daily_ranges[-1][1],
            *(bound for gap in widest_gaps for bound in gap),
        ]
    )
    return list(zip(bounds[::2], bounds[1::2]))
