"""Helpers for starting and stopping streaming queries."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowguard.sources.result_tables import INITIAL_BATCH
from flowguard.sources.storage import list_names
from flowguard.sources.topics import StartPosition, Topic

# State grows with the fleet, so keep it off-heap in RocksDB unless the session overrides this.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Starting a query temporarily changes the session config, so queries must start one at a time.
_START_LOCK = threading.Lock()


class BatchOutput(Protocol):
    def batches(self) -> list[int]:
        """Return the batch IDs that this sink would skip as already written."""


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    With an `interval` such as "5 seconds", the query runs until it is stopped. Without one, it
    processes the available messages and then terminates.
    """

    progress: str
    interval: str | None = None

    def part(self, name: str) -> Self:
        """Return a copy that checkpoints to the `name` subdirectory, for one of several queries."""
        return replace(self, progress=f"{self.progress}/{name}")

    def follow(self, topic: Topic, start: StartPosition = "earliest") -> DataFrame:
        return topic.follow(self.progress, start)

    def start(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        outputs: Sequence[BatchOutput],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that writes each micro-batch of `df` to `outputs` using `write_batch`.

        Spark replays an uncommitted batch under the same batch ID, and the outputs stay idempotent
        by skipping IDs they already have. An exception in `write_batch` terminates the query and
        propagates to the caller awaiting it.
        """
        spark = df.sparkSession
        written_ids = {batch_id for out in outputs for batch_id in out.batches()} - {
            INITIAL_BATCH
        }
        if written_ids and not list_names(spark, f"{self.progress}/offsets"):
            raise ValueError(
                f"{self.progress} records no progress, but the output already has batches; "
                "new batches would be taken for repeats of them"
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if output_mode != "append" and batch_id in written_ids:
                # The sink skips replayed batches, so force evaluation to update aggregation state.
                batch.write.format("noop").mode("append").save()
            write_batch(batch, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.progress
        )
        with _START_LOCK, _temporary_defaults(spark, STATE_SETTINGS):
            return writer.trigger(**trigger).foreachBatch(process_batch).start()


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield the query and stop it on exit, even if an exception is raised."""
    try:
        yield query
    finally:
        query.stop()


def catch_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all messages published so far.

    Waits twice because a poll that started before the last message can end the first wait early.
    """
    query.processAllAvailable()
    query.processAllAvailable()


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, and raise its exception if it failed."""
    with running(query):
        query.awaitTermination()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` to config keys that are not already set.

    A query copies the session config on startup, so the defaults are only needed while it starts.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
