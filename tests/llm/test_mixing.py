"""Tests for corpus mixing: target allocation, quota tree sharding and document sampling."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowguard.llm.mixing import CorpusMix, MixConfig
from flowguard.llm.quota_tree import QuotaTree, allocate_by_weight
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    make_rng,
    split_words,
)
from tests.rows import collect_rows

RECIPE = MixConfig(
    {"web": 1, "books": 5, "code": 1, None: 1, "absent": 3},
    scale=1.0,
    max_epochs=2,
    block_words=100,
    shard_words=4000,
)


@pytest.fixture(scope="module")
def docs(spark):
    rng = make_rng()
    sources = (
        ["web"] * 400
        + ["books"] * 30
        + ["code"] * 120
        + [None] * 60
        + ["unweighted"] * 20
    )
    texts = [random_prose(rng, rng.randint(1, 80)) for _ in sources]
    conflicting_columns = {
        name: [name] * len(texts) for name in ("key", "row", "size", "shard", "turn")
    }
    return documents(spark, texts, source=sources, **conflicting_columns)


@pytest.fixture(scope="module")
def mix(docs):
    return CorpusMix(docs, RECIPE)


@pytest.fixture(scope="module")
def usage(mix):
    return collect_rows(mix.usage(), "doc_id")


def test_allocation_redistributes_excess_above_limits():
    assert allocate_by_weight(Fraction(90), [5, 2, 1], [10, 30, 500]) == [10, 30, 50]
    assert allocate_by_weight(Fraction(70), [5, 2, 1], [10, 500, 500]) == [10, 40, 20]
    assert allocate_by_weight(Fraction(70), [5, 0, 1], [10, 500, 20]) == [10, 0, 20]


def test_blocks_are_assigned_once_and_balanced_across_shards():
    tree = QuotaTree(np.array([700, 0, 1, 120, 36]), shards=7, seed=3)
    assignments = pa.Table.from_batches(tree.blocks(range(7))).to_pylist()
    blocks = sorted((row["source_no"], row["block"]) for row in assignments)
    assert blocks == [
        (source, n) for source, quota in enumerate(tree.quotas) for n in range(quota)
    ]
    assert set(Counter(row["shard"] for row in assignments).values()) == {122, 123}
    single_shard = pa.Table.from_batches(tree.blocks(range(4, 5))).to_pylist()
    assert single_shard == [row for row in assignments if row["shard"] == 4]


def test_shard_counts_have_hypergeometric_mean_and_variance():
    trees = (QuotaTree(np.array([300, 700]), 5, seed) for seed in range(1500))
    counts = [next(tree.split(range(3, 4)))[2][0] for tree in trees]
    assert np.mean(counts) == pytest.approx(60, abs=0.6)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.12)


def test_each_source_is_within_half_a_document_of_target(usage):
    sizes, sampled_words = Counter(), Counter()
    for row in usage:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
        assert row["taken"] in (0, row["size"], 2 * row["size"])
    uncapped_target = (sizes.total() - 2 * sizes["books"] - 2 * sizes[None]) / 2
    targets = {
        "books": 2 * sizes["books"],
        None: 2 * sizes[None],
        "web": uncapped_target,
        "code": uncapped_target,
    }
    for row in usage:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == targets.get(row["source"], 0)
        assert abs(sampled_words[row["source"]] - row["target"]) <= 41


@pytest.mark.parametrize("scale", [0.5, 1.5])
def test_short_documents_fill_remaining_quota(spark, scale):
    sources = [f"source {n}" for n in range(6)]
    texts = ["long " * 1000] * 9 + ["two words"] * 2000
    docs = documents(spark, texts * len(sources), source=np.repeat(sources, len(texts)))
    config = MixConfig(dict.fromkeys(sources, 1), scale=scale, max_epochs=2)
    sampled_words = Counter()
    for row in collect_rows(CorpusMix(docs, config).usage()):
        sampled_words[row["source"]] += row["taken"]
        assert abs(row["taken"] / row["size"] - scale) == 0.5
    assert sampled_words == dict.fromkeys(sources, 13_000 * scale)


def test_single_document_source_rounds_to_nearest_copy_count(spark):
    docs = documents(spark, ["word " * 100] * 2, source=["less", "more"])
    usage_df = CorpusMix(docs, MixConfig({"less": 1, "more": 4}, max_epochs=2)).usage()
    assert [(r["target"], r["taken"]) for r in collect_rows(usage_df, "source")] == [
        (40, 0),
        (160, 200),
    ]


def test_sampling_depends_on_seed_but_not_order_or_partitioning(docs, usage):
    assert (
        collect_rows(CorpusMix(docs.repartition(3), RECIPE).usage(), "doc_id") == usage
    )
    reseeded = collect_rows(
        CorpusMix(docs, MixConfig(**vars(RECIPE) | {"seed": 1})).usage(), "doc_id"
    )
    assert [row["taken"] for row in reseeded] != [row["taken"] for row in usage]


def test_documents_match_plan_and_are_shuffled_and_partitioned_by_shard(
    docs, mix, usage
):
    mixed_df = mix.documents()
    assert mixed_df.columns == docs.columns
    rows = collect_rows(mixed_df.withColumn("task", F.spark_partition_id()))
    expected = [(row["doc_id"], shard) for row in usage for shard in row["shards"]]
    assert sorted((row["doc_id"], row["shard"]) for row in rows) == expected
    assert (
        len({(row["shard"], row["task"]) for row in rows})
        == len({s for _, s in expected})
        > 4
    )
    assert (
        sum(a["source"] != b["source"] for a, b in zip(rows, rows[1:])) > len(rows) / 2
    )


def test_counts_words_and_samples_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "same row", "same row"]
    docs = documents(spark, texts, [None] * len(texts), source=["s"] * len(texts))
    mix = CorpusMix(docs, MixConfig({"s": 1}, scale=3, max_epochs=2))
    sizes = sorted(len(split_words(text)) for text in texts)
    assert [(r["size"], r["taken"]) for r in collect_rows(mix.usage(), "size")] == [
        (size, 2 * size) for size in sizes
    ]
    sample_counts = Counter(row["text"] for row in collect_rows(mix.documents()))
    assert sample_counts == Counter(2 * [text for text in texts if split_words(text)])


def test_empty_input_returns_empty_mix(spark):
    mix = CorpusMix(
        documents(spark, [], source=pa.array([], pa.string())), MixConfig({})
    )
    assert mix.usage().isEmpty() and mix.documents().isEmpty()
