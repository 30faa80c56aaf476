"""Partitioned operators return the same results as their unpartitioned equivalents."""

import bisect
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowguard import tasks
from flowguard.operators.ordered import (
    Lead,
    Lag,
    RunningSum,
    GroupTotal,
    add_row_number,
    scan_groups,
)
from flowguard.operators.salting import SALT, salt_hot_keys
from flowguard.operators.search import bucketize
from tests.rows import collect_rows


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, None, "", "𝒳", "\uffff"]
    rows = [
        (
            rng.choice([*keys, f"rare{row_id}"]),
            rng.choice([None, -0.5, 1.0, 2.5]),
            row_id,
        )
        for row_id in range(900)
    ]
    return spark.createDataFrame(rows, "key string, rank double, id bigint")


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
def test_scan_groups_matches_native_window_functions(skewed, keys):
    actual_df = scan_groups(
        skewed,
        keys,
        ["rank", "id"],
        so_far=RunningSum(F.col("id")),
        total=GroupTotal(F.col("id")),
        before=Lag("rank"),
        after=Lead("rank", "id"),
    )
    ordered_window = Window.partitionBy(*keys).orderBy("rank", "id")
    expected_df = skewed.withColumns(
        {
            "so_far": F.sum("id").over(ordered_window),
            "total": F.sum("id").over(Window.partitionBy(*keys)),
            "before": F.lag(F.struct("rank")).over(ordered_window),
            "after": F.lead(F.struct("rank", "id")).over(ordered_window),
        }
    )
    assert collect_rows(actual_df, "id") == collect_rows(expected_df, "id")


def test_hot_key_is_split_across_partitions(skewed):
    numbered_df = add_row_number(skewed, ["key"], ["id"], "place")
    rows = collect_rows(numbered_df.withColumn("task", F.spark_partition_id()))
    partition_ids = [row["task"] for row in rows if row["key"] == "hot"]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


def test_salting_splits_hot_key_and_preserves_join_matches(skewed):
    left, right = salt_hot_keys(
        skewed.repartition(8), skewed.select("key").distinct(), ["key"]
    )
    joined = collect_rows(left.join(right, ["key", SALT]), "id")
    expected = collect_rows(skewed.dropna(subset="key"), "id")
    assert [row["id"] for row in joined] == [row["id"] for row in expected]
    assert len({row[SALT] for row in joined if row["key"] == "hot"}) == 8


@pytest.mark.parametrize("count", [0, 1, 6, 8])
def test_bucketize_matches_bisect_left(spark, count):
    splits = [2 * i for i in range(count)]
    rows = collect_rows(
        bucketize(spark.range(-1, 18), "below", F.col("id"), splits, "bigint")
    )
    assert all(row["below"] == bisect.bisect_left(splits, row["id"]) for row in rows)


def test_tree_aggregation_combines_partial_sums(spark, monkeypatch):
    def count_and_sum(batch):
        return np.array([len(batch), batch["id"].to_numpy().sum()])

    monkeypatch.setattr(tasks, "MAX_PARTIAL_SUMS", 2)
    total = tasks.sum_over_batches(spark.range(0, 100, 1, 7), count_and_sum, (2,))
    assert total.tolist() == [100, 4950]


def test_input_with_enough_partitions_is_not_shuffled(spark):
    df = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism)
    assert tasks.spread(df) is df
