"""Readers for a folder of input tables, each a Parquet file or folder named `<table>.parquet`."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowguard.schema import RECORD_DDL, require_columns
from flowguard.sources.topics import FolderTopic
from flowguard.tasks import spread, partition_count_for_scan

LINES_DDL = "line_id bigint, file_name string, line string"
LOG_HEADER_DDL = (
    "log_id bigint, arrived_at timestamp, timestamp string, device_id string"
)
ARCHIVE_DDL = f"{LOG_HEADER_DDL}, features struct<{RECORD_DDL}>"
STATES_DDL = "device_id string, status string, timestamp string, original_label string"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived logs, with each log's record nested in `features`.

    The record schema is inferred from the files. An explicit schema would read a missing feature
    as nulls, and every log would be scored as normal instead of the job failing.
    """
    archive = spark.read.parquet(path)
    header_schema = StructType.fromDDL(LOG_HEADER_DDL)
    require_columns(archive, [*header_schema.names, "features"], f"the archive {path}")
    return spark.read.schema(header_schema.add(archive.schema["features"])).parquet(
        path
    )


def read_archive_stream(spark: SparkSession, path: str) -> DataFrame:
    """Read the log archive as a streaming file source."""
    return (
        spark.readStream.schema(ARCHIVE_DDL)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def flatten_logs(archive: DataFrame) -> DataFrame:
    """Flatten the `features` struct into top-level columns, which are all null for a null struct."""
    return archive.select("*", "features.*").drop("features")


@dataclass(frozen=True)
class Dataset:
    """Input tables for the built-in queries."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def connection_lines(self) -> DataFrame:
        """Read the raw CSV lines of labelled records."""
        return spread(
            self.spark.read.schema(LINES_DDL).parquet(self.path("connection_lines"))
        )

    def connections(self) -> DataFrame:
        """Read the typed, labelled training records."""
        return self.spark.read.parquet(self.path("connections")).drop("level")

    def archive(self) -> DataFrame:
        """Read the log archive as stored. Rows with the same `log_id` are duplicates."""
        return read_archive(self.spark, self.path("device_logs"))

    def logs(self) -> DataFrame:
        """Read the log archive, flattened to one column per field."""
        return flatten_logs(self.archive())

    def archive_stream(self) -> DataFrame:
        return read_archive_stream(self.spark, self.path("device_logs"))

    def device_states(self) -> DataFrame:
        """Read the latest saved snapshot of device statuses."""
        return self.spark.read.schema(STATES_DDL).parquet(self.path("device_states"))

    def log_topic(self) -> FolderTopic:
        """Return the topic for live log messages."""
        return self._topic("log_messages", "log_offset")

    def status_topic(self) -> FolderTopic:
        """Return the topic for live verdict messages."""
        return self._topic("status_messages", "status_offset")

    def log_messages(self) -> DataFrame:
        return self.log_topic().read()

    def status_messages(self) -> DataFrame:
        return self.status_topic().read()

    def _topic(self, table: str, offset_column: str) -> FolderTopic:
        topic = FolderTopic(self.spark, self.path(table), offset_column)
        return replace(topic, tasks=partition_count_for_scan(topic.read()))
