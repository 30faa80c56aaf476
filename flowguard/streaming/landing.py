"""Streaming jobs that decode messages and land them in typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowguard.functions.costly import isolate_codegen, prevent_filter_pushdown
from flowguard.functions.records import is_complete, missing_features
from flowguard.functions.times import event_time
from flowguard.operators.messages import decode_logs, decode_verdicts
from flowguard.schema import RECORD_DDL, VERDICT_DDL
from flowguard.sources.result_tables import BatchTable
from flowguard.sources.storage import cached
from flowguard.sources.topics import Topic
from flowguard.streaming.runs import StreamRun

FLAT_LOG_DDL = f"log_offset bigint, timestamp string, device_id string, {RECORD_DDL}"


class LogTable:
    """Stores each log message as a flattened row; malformed ones have an offset and null fields.

    The table is a record of what was sent, so decoding is lenient and preserves infinite rates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, FLAT_LOG_DDL)

    def start(self, logs: Topic, run: StreamRun) -> StreamingQuery:
        df = decode_logs(run.follow(logs), lenient=True).withColumnRenamed(
            "offset", "log_offset"
        )
        return run.start(df.drop("payload"), self.table.append, [self.table])

    def read(self) -> DataFrame:
        return self.table.read()


class VerdictTable:
    """Stores each verdict message as a row, with its timestamp parsed into `event_time`."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"status_offset bigint, readable boolean, {VERDICT_DDL}, event_time timestamp"
        self.table = BatchTable(spark, path, schema)

    def start(self, verdicts: Topic, run: StreamRun) -> StreamingQuery:
        df = decode_verdicts(run.follow(verdicts)).withColumnRenamed(
            "offset", "status_offset"
        )
        return run.start(df.drop("payload"), self.table.append, [self.table])

    def read(self) -> DataFrame:
        return self.table.read()


class LogValidator:
    """Stores valid log messages as decoded rows and quarantines the rest with their raw payload."""

    def __init__(self, spark: SparkSession, path: str):
        self.sound = BatchTable(spark, f"{path}/sound", FLAT_LOG_DDL)
        self.quarantine = BatchTable(
            spark,
            f"{path}/quarantine",
            "log_offset bigint, reason string, missing_features string, payload binary",
        )

    def start(self, logs: Topic, run: StreamRun) -> StreamingQuery:
        return run.start(run.follow(logs), self._divide, [self.sound, self.quarantine])

    def read(self) -> DataFrame:
        """Return the quarantined messages."""
        return self.quarantine.read()

    def _divide(self, messages: DataFrame, batch_id: int) -> None:
        is_invalid = F.col("reason").isNotNull()
        validated = validate_logs(messages).withColumnRenamed("offset", "log_offset")
        with cached(
            validated.withColumn("payload", F.when(is_invalid, F.col("payload")))
        ) as batch:
            self.sound.append(batch.filter(~is_invalid), batch_id)
            self.quarantine.append(batch.filter(is_invalid), batch_id)


def validate_logs(messages: DataFrame) -> DataFrame:
    """Decode log messages and check that each can be scored and attributed.

    `reason` holds the first failed check, or null for a valid message. When it is 'incomplete',
    `missing_features` lists the missing numeric features.
    """
    reason = (
        F.when(F.zeroifnull(F.octet_length("payload")) == 0, "empty")
        .when(~F.col("readable"), "unreadable")
        .when(F.col("device_id").isNull() | (F.col("device_id") == ""), "no_device")
        .when(event_time(F.col("timestamp")).isNull(), "no_event_time")
        .when(~is_complete(), "incomplete")
    )
    missing = isolate_codegen(
        F.when(F.col("reason") == "incomplete", missing_features())
    )
    validated = decode_logs(messages).withColumn(
        "reason", prevent_filter_pushdown(reason)
    )
    return validated.withColumn("missing_features", missing)
