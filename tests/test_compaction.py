"""Compaction scales the number of tasks with the archive, keeping the rows per task bounded."""

import pytest
from pyspark.sql import functions as F

from flowguard.operators import archive
from flowguard.operators.salting import has_key_hash, find_hot_key_hashes
from flowguard.sources.storage import materialize
from tests.rows import at, record


@pytest.mark.parametrize("rows", [2_000, 8_000])
def test_rows_per_task_do_not_grow_with_archive_size(spark, monkeypatch, rows):
    monkeypatch.setattr(archive, "COMPACTION_TASK_ROWS", 500)
    values = record() | {"arrived_at": at(), "timestamp": "noon"}
    logs = materialize(
        spark.range(rows)
        .selectExpr("id div 2 AS log_id", "string(id div 4) AS device_id")
        .withColumns({name: F.lit(value) for name, value in values.items()})
    )
    compacted_df = archive.compact_logs(logs).withColumn("task", F.spark_partition_id())
    task_counts = (
        compacted_df.groupBy("task", "deliveries", "stored_rows").count().collect()
    )
    assert {(row.deliveries, row.stored_rows) for row in task_counts} == {(2, 4)}
    assert sum(4 * row["count"] for row in task_counts) == rows
    assert max(4 * row["count"] for row in task_counts) < 700


def test_more_tasks_lower_the_hot_key_threshold(spark):
    df = spark.range(0, 20_000, 1, 1).selectExpr("if(id < 60, 0, id) AS key")
    hot_df = df.filter(
        has_key_hash(["key"], find_hot_key_hashes(df, ["key"], tasks=500))
    )
    assert hot_df.filter("key = 0").count() == 60
