"""Message topics: the durable streams that connect the jobs.

Regardless of the backend, jobs read messages as `offset` (a unique number), `arrival` (the sort
key for arrival order), `arrived_at` and `payload`. They publish `offset` and `payload`, optionally
with a partitioning `key` that keeps related messages together. Any extra columns are published as
metadata alongside the payload.

Offsets order messages only within a partition, so `arrival` sorts by broker timestamp, then
partition, then offset. A folder topic has one partition and needs no timestamp. Jobs propagate
`arrival` from their input messages to their output, which preserves the input order.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from flowguard.sources.result_tables import BatchTable
from flowguard.sources.storage import exists, make_folder, read_json, write_json

StartPosition = Literal["earliest", "latest"]
START_POSITIONS = ("earliest", "latest")

ARRIVAL_TYPE = "struct<micros: bigint, partition: int, offset: bigint>"
MESSAGE_COLUMNS = ("offset", "arrival", "arrived_at", "payload")


class Topic(Protocol):
    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def follow(self, progress_dir: str, start: StartPosition = "earliest") -> DataFrame:
        """Stream the messages. `start` applies only to the first run with this `progress_dir`."""

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of a streaming job."""

    def send(self, messages: DataFrame) -> None:
        """Append messages that have no offsets yet."""

    def create(self) -> None:
        """Ensure the topic can be read as a stream before it has any messages."""

    def batches(self) -> list[int]:
        """Return the batch IDs that `publish` would skip as duplicates."""


@dataclass(frozen=True)
class FolderTopic:
    """A single-writer topic backed by Parquet files. Each batch is published exactly once.

    `beside` is the DDL for extra metadata columns, such as "model string". `tasks` repartitions
    the messages into that many partitions, for when there are too few files to use all cores.
    """

    spark: SparkSession
    path: str
    offset_column: str = "log_offset"
    beside: str = ""
    options: Mapping[str, str] = field(default_factory=dict)
    tasks: int | None = None

    def read(self) -> DataFrame:
        return self._messages(self._files(self.spark.read))

    def follow(self, progress_dir: str, start: StartPosition = "earliest") -> DataFrame:
        records = self._files(self.spark.readStream.options(**self.options))
        if backlog := self._fix_start(progress_dir, _validate_start_position(start)):
            in_backlog_batch = _batch_id_from_path() <= F.lit(
                backlog["last_batch"]
            ).cast("long")
            records = records.filter(
                ~F.coalesce(
                    in_backlog_batch, _file_path_hash().isin(backlog["other_files"])
                )
            )
        return self._messages(records).select(*MESSAGE_COLUMNS)

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        defaults = {
            "arrived_at": F.current_timestamp(),
            "arrival": F.lit(None).cast(ARRIVAL_TYPE),
        }
        messages = messages.withColumns(
            {
                name: column
                for name, column in defaults.items()
                if name not in messages.columns
            }
        )
        self._table().append(
            messages.withColumnRenamed("offset", self.offset_column), batch_id
        )

    def send(self, messages: DataFrame) -> None:
        self.create()
        offset = F.monotonically_increasing_id() + (self.end_offset() or 0) + 1
        self.publish(messages.withColumn("offset", offset), self._table().next_batch())

    def create(self) -> None:
        make_folder(self.spark, self.path)

    def batches(self) -> list[int]:
        return self._table().batches()

    def end_offset(self) -> int | None:
        return self.read().agg(F.max("offset")).first()[0]

    def _fix_start(self, progress_dir: str, start: StartPosition) -> dict:
        """File sources have no start position, so the first start records which files to skip."""
        backlog_path = f"{progress_dir}/backlog-{self.offset_column}.json"
        if not exists(self.spark, backlog_path):
            write_json(
                self.spark, backlog_path, self._backlog() if start == "latest" else {}
            )
        return read_json(self.spark, backlog_path)

    def _backlog(self) -> dict:
        """Return the latest batch ID and the path hashes of any files outside batch folders."""
        unbatched = self._files(self.spark.read).filter(_batch_id_from_path().isNull())
        return {
            "last_batch": max(self.batches(), default=None),
            "other_files": [
                path_hash
                for (path_hash,) in unbatched.select(_file_path_hash())
                .distinct()
                .collect()
            ],
        }

    def _schema(self) -> str:
        message_ddl = (
            f"`{self.offset_column}` bigint, arrived_at timestamp, payload binary"
        )
        message_ddl += f", arrival {ARRIVAL_TYPE}"
        return f"{message_ddl}, {self.beside}" if self.beside else message_ddl

    def _table(self) -> BatchTable:
        return BatchTable(self.spark, self.path, self._schema())

    def _files(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return (
            reader.schema(self._schema())
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def _messages(self, records: DataFrame) -> DataFrame:
        default_arrival = _arrival_struct(F.lit(0), F.lit(0), F.col("offset"))
        messages = records.withColumnRenamed(self.offset_column, "offset")
        messages = messages.withColumn(
            "arrival", F.coalesce("arrival", default_arrival)
        )
        return messages.repartition(self.tasks, "offset") if self.tasks else messages


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; needs Spark's Kafka connector. Messages are published at least once."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    MAX_PARTITIONS = 65_536
    PRODUCER_OPTIONS = {"kafka.retries": "5", "kafka.retry.backoff.ms": "1000"}

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.read_options("earliest")
        )
        return self.from_records(reader.load())

    def follow(self, progress_dir: str, start: StartPosition = "earliest") -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(start)
        )
        return self.from_records(reader.load())

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        self.send(messages)

    def send(self, messages: DataFrame) -> None:
        self.to_records(messages).write.format("kafka").options(
            **self.write_options()
        ).save()

    def create(self) -> None:
        """No-op: Kafka topics are created by the brokers or their administrators."""

    def batches(self) -> list[int]:
        return []

    def read_options(self, start: StartPosition) -> dict[str, str]:
        defaults = {
            "subscribe": self.name,
            "startingOffsets": _validate_start_position(start),
            "includeHeaders": "true",
        }
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def write_options(self) -> dict[str, str]:
        defaults = {"topic": self.name, **self.PRODUCER_OPTIONS}
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    @classmethod
    def from_records(cls, records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages. An `arrival` header overrides the derived value."""
        arrival = _arrival_struct(
            F.unix_micros("timestamp"), F.col("partition"), F.col("offset")
        )
        if "headers" in records.columns:
            header = F.get(
                F.filter("headers", lambda header: header["key"] == "arrival"), 0
            )
            arrival = F.coalesce(
                F.from_json(header["value"].cast("string"), ARRIVAL_TYPE), arrival
            )
        return records.select(
            (F.col("offset") * cls.MAX_PARTITIONS + F.col("partition")).alias("offset"),
            arrival.alias("arrival"),
            F.col("timestamp").alias("arrived_at"),
            F.col("value").alias("payload"),
        )

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka records; columns other than key and payload become headers."""
        columns = [F.col("payload").alias("value")]
        if "arrival" in messages.columns:
            messages = messages.withColumn("arrival", F.to_json("arrival"))
        if "key" in messages.columns:
            columns.append(F.col("key"))
        headers = [
            F.struct(
                F.lit(name).alias("key"), F.expr(f"binary(string(`{name}`)) AS value")
            )
            for name in messages.columns
            if name not in ("key", "payload")
        ]
        if headers:
            columns.append(F.array(*headers).alias("headers"))
        return messages.select(*columns)


def open_topic(spark: SparkSession, location: str, metadata_ddl: str = "") -> Topic:
    """Open the topic at `kafka://host:9092,host2:9092/name` or at a folder path.

    A query string holds options for Spark's source, like `?maxOffsetsPerTrigger=1000000`. For a
    folder it may also set the `offset_column` and the number of `tasks`.
    """
    address, _, query = location.partition("?")
    options = dict(parse_qsl(query))
    url = urlsplit(address)
    if url.scheme != "kafka":
        offset_column = options.pop("offset_column", FolderTopic.offset_column)
        tasks = int(options.pop("tasks", 0)) or None
        return FolderTopic(spark, address, offset_column, metadata_ddl, options, tasks)
    if not url.netloc or not url.path.strip("/"):
        raise ValueError(f"expected kafka://servers/topic, got {address}")
    return KafkaTopic(spark, url.netloc, url.path.strip("/"), options)


def _arrival_struct(micros: Column, partition: Column, offset: Column) -> Column:
    return F.struct(micros, partition, offset).cast(ARRIVAL_TYPE)


def _batch_id_from_path() -> Column:
    return F.regexp_extract(
        "_metadata.file_path", r"/batch=(-?[0-9]+)/[^/]*\z", 1
    ).try_cast("long")


def _file_path_hash() -> Column:
    return F.xxhash64("_metadata.file_path")


def _validate_start_position(start: str) -> str:
    if start not in START_POSITIONS:
        raise ValueError(
            f"the start position must be one of {START_POSITIONS}, got {start!r}"
        )
    return start
