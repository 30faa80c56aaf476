"""Parquet tables that jobs append to in numbered batches.

Each batch is one folder, `batch=N`, committed by an atomic rename. Readers never see a partial
batch, and writes are idempotent: a batch that Spark retries is skipped if its folder exists.
"""

from collections.abc import Iterator, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowguard.schema import require_columns
from flowguard.sources.storage import (
    commit_folder,
    exists,
    folder_bytes,
    make_folder,
    partition_values,
    read_json,
    write_json,
)

# ID of the batch that holds a table's initial rows, written before any job appends to it.
INITIAL_BATCH = -1

# Limits how many versions of a key must be merged when reading a keyed table.
MAX_PENDING_BATCHES = 200


class BatchTable:
    """An append-only table; any Parquet reader can read its folder."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._newest: list[int] | None = None

    def batches(self) -> list[int]:
        return sorted(map(int, partition_values(self.spark, self.path, "batch")))

    def last_batch(self, before: int | None = None) -> list[int]:
        """Return the latest batch ID (below `before`, if given) as a list of at most one item.

        The table's single writer lists the folder once and then caches the latest IDs, so the
        cost per batch does not grow with the table's history.
        """
        if before is None:
            return self.batches()[-1:]
        if self._newest is None:
            self._newest = self.batches()[-2:]
        return (
            _batch_ids_before(self._newest, before)[-1:]
            or _batch_ids_before(self.batches(), before)[-1:]
        )

    def next_batch(self) -> int:
        return max(self.batches(), default=INITIAL_BATCH) + 1

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def has_batch(self, batch_id: int) -> bool:
        return exists(self.spark, self.folder(batch_id))

    def create(self, rows: DataFrame) -> None:
        """Write the initial batch, unless it already exists."""
        self.append(rows, INITIAL_BATCH)

    def append(self, rows: DataFrame, batch_id: int) -> bool:
        """Append a batch, unless it is empty or already exists. Return whether it was committed."""
        require_columns(rows, self.schema.names, f"a batch for {self.path}")

        def write_batch(staging_dir: str) -> bool:
            rows.to(self.schema).write.partitionBy(*self.partition_by).parquet(
                staging_dir
            )
            return self._seal(staging_dir, batch_id)

        if self.has_batch(batch_id) or not commit_folder(
            self.spark, self.folder(batch_id), write_batch
        ):
            return False
        if self._newest is not None:
            self._newest = sorted([*self._newest, batch_id])[-2:]
        return True

    def read(self) -> DataFrame:
        return self.read_batches(self.batches()).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch` partition column."""
        return self._read_folders([self.folder(batch_id) for batch_id in batch_ids])

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch. Return an empty DataFrame if nothing was committed for it."""
        return self.read_batches([batch_id] if self.has_batch(batch_id) else []).drop(
            "batch"
        )

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, for tables in which each batch is a full snapshot."""
        return self.read_batches(self.last_batch(before)).drop("batch")

    def _seal(self, staging_dir: str, batch_id: int) -> bool:
        """Finalize a staged batch and return whether it should be committed."""
        return not self.spark.read.schema(self.schema).parquet(staging_dir).isEmpty()

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add("batch", "long")
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in schema
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*schema.names)


class DailyTable(BatchTable):
    """A table partitioned by `arrival_day`; a batch replaces only the partitions it contains."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, partition_by=["arrival_day"])

    def read(self) -> DataFrame:
        latest_path_by_day = {
            day: f"{folder}/arrival_day={day}"
            for folder in map(self.folder, self.batches())
            for day in partition_values(self.spark, folder, "arrival_day")
        }
        return self._read_folders(list(latest_path_by_day.values())).drop("batch")

    def drop_days(self, days: Sequence[date]) -> None:
        """Drop the given days atomically by committing a batch of empty partitions."""

        def write_empty_partitions(staging_dir: str) -> bool:
            for day in days:
                make_folder(self.spark, f"{staging_dir}/arrival_day={day}")
            return bool(days)

        commit_folder(
            self.spark, self.folder(self.next_batch()), write_empty_partitions
        )


class _SlotRange(NamedTuple):
    """The slot range covered by `count` consecutive batches."""

    first_batch: int
    last_batch: int
    count: int
    low: int
    high: int


class SlottedTable(BatchTable):
    """A table with an integer time `slot` column, in which each batch covers few slots.

    Reading a slot range opens only the overlapping batches, however long the table's history.
    To support this, each batch stores a min/max index of the slot ranges so far, merging earlier
    entries that cover equal numbers of batches. The index size is logarithmic in the batch count,
    and the last batch of a merged entry holds a finer-grained index for that entry.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, f"slot bigint, {schema}")

    def read_slots(
        self, first_slot: int | None, last_slot: int | None, before: int | None = None
    ) -> DataFrame:
        """Read an inclusive slot range from batches below `before`. None bounds match no rows."""
        latest_batch_ids = [] if first_slot is None else self.last_batch(before)
        batch_ids = [
            batch_id
            for latest_id in latest_batch_ids
            for batch_id in self._overlapping(latest_id, first_slot, last_slot)
        ]
        return (
            self.read_batches(batch_ids)
            .filter(F.col("slot").between(first_slot, last_slot))
            .drop("batch")
        )

    def _overlapping(
        self,
        max_batch_id: int,
        first_slot: int,
        last_slot: int,
        min_batch_id: int = INITIAL_BATCH,
    ) -> Iterator[int]:
        for span in self._index(max_batch_id):
            if (
                span.first_batch >= min_batch_id
                and span.low <= last_slot
                and first_slot <= span.high
            ):
                if span.count == 1:
                    yield span.last_batch
                else:
                    yield from self._overlapping(
                        span.last_batch, first_slot, last_slot, span.first_batch
                    )

    def _index(self, batch_id: int) -> list[_SlotRange]:
        index = read_json(self.spark, f"{self.folder(batch_id)}/_index.json")
        return [_SlotRange(*span) for span in index["spans"]]

    def _seal(self, staging_dir: str, batch_id: int) -> bool:
        slots = self.spark.read.schema("slot bigint").parquet(staging_dir)
        min_slot, max_slot = slots.agg(F.min("slot"), F.max("slot")).first()
        if min_slot is None:
            return False
        spans = [
            span
            for previous_id in self.last_batch(batch_id)
            for span in self._index(previous_id)
        ]
        while len(spans) > 1 and spans[-2].count == spans[-1].count:
            older, newer = spans[-2:]
            bounds = min(older.low, newer.low), max(older.high, newer.high)
            spans[-2:] = [
                _SlotRange(
                    older.first_batch, newer.last_batch, 2 * older.count, *bounds
                )
            ]
        spans.append(_SlotRange(batch_id, batch_id, 1, min_slot, max_slot))
        write_json(self.spark, f"{staging_dir}/_index.json", {"spans": spans})
        return True


class KeyedTable:
    """A merge-on-read table with one row per key, in which a batch writes only changed rows.

    Reads merge the changes into the latest snapshot. Changes are stored under the snapshot they
    follow, so older ones are never listed. Every `snapshot_every` batches they are compacted into
    a new snapshot if they have outgrown the last one, so small batches seldom rewrite a large table.
    With `sorted_by`, snapshots are sorted to enable data skipping for filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 20,
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.snapshot_every = snapshot_every
        self.sorted_by = sorted_by
        self._snapshots = BatchTable(spark, f"{path}/snapshots", schema)
        self._change_schema = f"{schema}, removed boolean"

    def batches(self) -> list[int]:
        """Return the batch IDs of the latest snapshot and the changes since."""
        snapshot_ids = self._snapshots.last_batch()
        return snapshot_ids + self._changes_after(snapshot_ids).batches()

    def create(self, rows: DataFrame) -> None:
        """Write the initial snapshot, unless it already exists."""
        self._snapshots.create(rows)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or update rows. Keys must be unique within a batch."""
        self._apply(rows.withColumn("removed", F.lit(False)), batch_id)

    def replace(self, old_rows: DataFrame, new_rows: DataFrame, batch_id: int) -> None:
        """Replace the stored `old_rows` with `new_rows`. Unchanged rows are not rewritten."""
        combined = old_rows.withColumn("removed", F.lit(True)).unionByName(
            new_rows.withColumn("removed", F.lit(False))
        )
        row = F.struct(*self._snapshots.schema.names)
        diff_by_key = combined.groupBy(*self.keys).agg(
            F.min_by(row, "removed").alias("row"),
            F.min("removed").alias("removed"),
            ((F.count("*") == 1) | (F.min(row) != F.max(row))).alias("differs"),
        )
        self._apply(diff_by_key.filter("differs").select("row.*", "removed"), batch_id)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as they were prior to batch `before`.

        `matching` holds a subset of the key columns and filters the result with a semi join.
        If it is small enough to broadcast, non-matching rows are scanned but not shuffled.
        """
        snapshot_ids = self._snapshots.last_batch(before)
        changes = self._changes_after(snapshot_ids)
        pending_ids = _batch_ids_before(changes.batches(), before)
        rows = self._snapshots.read_batches(snapshot_ids).withColumn(
            "removed", F.lit(False)
        )
        rows = rows.unionByName(changes.read_batches(pending_ids))
        if matching is not None:
            rows = rows.join(matching, matching.columns, "left_semi")
        if len(snapshot_ids) + len(pending_ids) > 1:
            version_window = Window.partitionBy(*self.keys).orderBy(F.desc("batch"))
            rows = rows.withColumn("age", F.row_number().over(version_window)).filter(
                "age = 1"
            )
        return rows.filter(~F.col("removed")).select(*self._snapshots.schema.names)

    def _apply(self, rows: DataFrame, batch_id: int) -> None:
        snapshot_ids = self._snapshots.last_batch(before=batch_id)
        changes = self._changes_after(snapshot_ids)
        if not changes.append(rows, batch_id):
            return
        pending_count = len(changes.batches())
        if pending_count % self.snapshot_every == 0:
            snapshot_bytes = sum(
                folder_bytes(self.spark, self._snapshots.folder(n))
                for n in snapshot_ids
            )
            if (
                pending_count >= MAX_PENDING_BATCHES
                or folder_bytes(self.spark, changes.path) >= snapshot_bytes
            ):
                rows = (
                    self.read().orderBy(*self.sorted_by)
                    if self.sorted_by
                    else self.read()
                )
                self._snapshots.append(rows, batch_id)

    def _changes_after(self, snapshot_ids: list[int]) -> BatchTable:
        folder = f"{self.path}/changes/after={snapshot_ids[0] if snapshot_ids else INITIAL_BATCH}"
        return BatchTable(self.spark, folder, self._change_schema)


def _batch_ids_before(batch_ids: list[int], before: int | None) -> list[int]:
    return [batch_id for batch_id in batch_ids if before is None or batch_id < before]
