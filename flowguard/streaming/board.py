"""Jobs that consume the verdict stream and maintain one row per device.

Each job pre-aggregates a batch by device before the shuffle and upserts only the devices in that
batch. All of them tolerate messages delivered out of order across batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowguard.functions.records import is_attack_status
from flowguard.functions.times import format_card_timestamp, event_time
from flowguard.operators.messages import decode_device_detections, decode_verdicts
from flowguard.operators.ordered import add_row_number
from flowguard.sources.result_tables import KeyedTable
from flowguard.sources.storage import cached
from flowguard.sources.topics import ARRIVAL_TYPE, StartPosition, Topic
from flowguard.streaming.runs import StreamRun
from flowguard.streaming.trace import VerdictTrace, format_trace_line

_CARD_COLUMNS = ("status", "timestamp", "original_label")
_CARD_DDL = "status string, timestamp string, original_label string"


class StatusBoard:
    """Maintains one status card per device, showing its latest detection by arrival order.

    Detections without a device ID share a separate card, so that they are not overlooked.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"device_id string, first_arrival {ARRIVAL_TYPE}, arrival {ARRIVAL_TYPE}, "
            f"offset bigint, {_CARD_DDL}, messages bigint, attacks bigint"
        )
        self.table = KeyedTable(spark, path, schema, ["device_id"])

    def start(
        self,
        verdicts: Topic,
        run: StreamRun,
        start: StartPosition = "earliest",
        trace: VerdictTrace | None = None,
    ) -> StreamingQuery:
        """Start the query. If `trace` is given, also log every received message to it."""
        decoded_verdicts = decode_verdicts(run.follow(verdicts, start))
        cards = (
            decoded_verdicts.filter(F.col("status").isNotNull())
            .groupBy("device_id")
            .agg(
                F.min("arrival").alias("first_arrival"),
                F.max(F.struct("arrival", "offset", *_CARD_COLUMNS)).alias("last"),
                F.count("*").alias("messages"),
                F.count_if(is_attack_status()).alias("attacks"),
            )
            .select("*", "last.*")
        )
        if not trace:
            return run.start(cards, self.table.upsert, [self.table], "update")

        def write_cards_and_trace(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                trace.add_lines(batch_df.filter(F.col("line").isNotNull()), batch_id)
                self.table.upsert(batch_df.filter(F.col("line").isNull()), batch_id)

        cards_and_trace = cards.unionByName(
            decoded_verdicts.select("offset", format_trace_line()),
            allowMissingColumns=True,
        )
        return run.start(
            cards_and_trace, write_cards_and_trace, [self.table, trace.table], "update"
        )

    def read(self) -> DataFrame:
        """Return the cards with `card_no` (by first arrival), `severity` and `time_text`."""
        return (
            add_row_number(self.table.read(), [], ["first_arrival"], "card_no")
            .withColumn("severity", F.lower("status"))
            .withColumn("event_time", event_time(F.col("timestamp")))
            .withColumn("time_text", format_card_timestamp(F.col("event_time")))
        )


class NewestStatus:
    """Tracks each device's latest detection by event time; older, late data never overwrites it.

    Ties go to the later arrival, and detections without an event time rank below all others.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "device_id string, status_offset bigint, status string, original_label string, "
            "event_time timestamp"
        )
        self.table = KeyedTable(spark, path, schema, ["device_id"])

    def start(self, verdicts: Topic, run: StreamRun) -> StreamingQuery:
        sort_keys = "event_time", "arrival", F.col("offset").alias("status_offset")
        latest = (
            decode_device_detections(run.follow(verdicts))
            .groupBy("device_id")
            .agg(
                F.max(F.struct(*sort_keys, "status", "original_label")).alias("newest")
            )
        )
        return run.start(
            latest.select("*", "newest.*"), self.table.upsert, [self.table], "update"
        )

    def read(self) -> DataFrame:
        return self.table.read()


class DeviceStates:
    """Upserts detections into a saved table of device states.

    `outcome` records whether a device's row was 'kept' as saved, 'updated' or 'inserted'.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"device_id string, {_CARD_DDL}, status_offset bigint, outcome string"
        self.table = KeyedTable(
            spark, path, f"{schema}, arrival {ARRIVAL_TYPE}", ["device_id"]
        )

    def create(self, saved_states: DataFrame) -> None:
        initial_columns = {
            "status_offset": F.lit(None).cast("long"),
            "arrival": F.lit(None).cast(ARRIVAL_TYPE),
            "outcome": F.lit("kept"),
        }
        self.table.create(saved_states.withColumns(initial_columns))

    def start(self, verdicts: Topic, run: StreamRun) -> StreamingQuery:
        return run.start(run.follow(verdicts), self.merge, [self.table])

    def merge(self, messages: DataFrame, batch_id: int) -> None:
        offset = F.col("offset").alias("status_offset")
        latest = F.max(F.struct("arrival", offset, *_CARD_COLUMNS)).alias("last")
        outcome = F.when(F.col("outcome") != "inserted", "updated").otherwise(
            "inserted"
        )
        with cached(
            decode_device_detections(messages).groupBy("device_id").agg(latest)
        ) as updates:
            if not updates.count():
                return
            stored_states = self.table.read(
                before=batch_id, matching=updates.select("device_id")
            )
            changes = (
                updates.join(stored_states.drop(*_CARD_COLUMNS), "device_id", "left")
                .filter(
                    F.col("arrival").isNull()
                    | (F.col("last.arrival") > F.col("arrival"))
                )
                .select("device_id", "last.*", outcome.alias("outcome"))
            )
            self.table.upsert(changes, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("arrival")
