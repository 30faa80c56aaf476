"""Tests for b-bit MinHash deduplication against a brute-force baseline."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowguard.llm.batches import binary_array_to_matrix
from flowguard.llm.minhash import MinHash
from flowguard.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from flowguard.llm.tiles import find_components_within_groups
from flowguard.sources.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    jaccard,
    random_prose,
    make_rng,
    shingles_of,
    find_connected_components,
)
from tests.rows import collect_rows


def numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def make_edge_case_corpus():
    rng = make_rng()
    original = random_prose(rng, 120)
    passage = random_prose(rng, 70)
    long_text = random_prose(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "Two  Words",
        "É",
        "é",
        "again " * 9,
    ]
    texts += [long_text, replace_random_words(rng, long_text, 300)]
    texts += [original] * 30 + [
        replace_random_words(rng, original, rng.randint(1, 6)) for _ in range(120)
    ]
    texts += [f"{passage} {random_prose(rng, rng.randint(5, 60))}" for _ in range(80)]
    # A transitive chain: only adjacent texts meet the similarity threshold.
    texts += [numbered_words("c", start, start + 104) for start in range(0, 200, 10)]
    # Jaccard similarities exactly at the threshold (75 / 100) and just below it (74 / 99).
    texts += [numbered_words("a", 0, 104), numbered_words("a", 0, 79)]
    texts += [numbered_words("b", 0, 103), numbered_words("b", 0, 78)]
    texts += [random_prose(rng, rng.randint(1, 80)) for _ in range(40)]
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force_with_small_blocks(spark):
    texts = make_edge_case_corpus()
    shingle_sets = [shingles_of(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.75
    ]
    expected = [
        {
            "doc_id": n,
            "n_shingles": len(shingle_sets[n]),
            "component_id": root,
            "kept": n == root,
        }
        for n, root in find_connected_components(range(len(texts)), edges).items()
    ]
    result_df = find_near_duplicates(documents(spark, texts), block_rows=12)
    assert collect_rows(result_df, "doc_id") == expected


def test_keeps_one_row_per_component_regardless_of_ids_and_column_names(spark):
    rng = make_rng()
    first, second, third = (random_prose(rng, 100) for _ in range(3))
    rows = [
        (5, first),
        (5, first),
        (None, first),
        (9, replace_random_words(rng, first, 1)),
        (5, second),
        (None, third),
        (None, replace_random_words(rng, third, 1)),
        (1, None),
        (2, None),
    ]
    ids, texts = zip(*rows)
    conflicting_columns = {
        name: [name] * len(rows) for name in ("identity", "row", "node", "kept", "a.b")
    }
    docs = documents(spark, texts, ids, **conflicting_columns)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    *rows_with_id, null_id_row = collect_rows(deduplicated_df, "doc_id", "text")
    assert [(row["doc_id"], row["text"]) for row in rows_with_id] == [
        (1, None),
        (2, None),
        *sorted([(5, first), (5, second)]),
    ]
    assert null_id_row["doc_id"] is None and null_id_row["row"] == "row"


def test_bloom_filter_false_positives_are_not_dropped(spark):
    texts = [f"text number {n}" for n in range(4000)]
    deduplicated_df = drop_near_duplicates(documents(spark, texts * 2))
    assert [row["doc_id"] for row in collect_rows(deduplicated_df, "doc_id")] == list(
        range(len(texts))
    )


@pytest.mark.parametrize("operator", [find_near_duplicates, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_skewed_group_processes_at_most_two_rows_per_member_in_bounded_tiles(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def match_all(rows, group_starts):
        group_sizes = np.diff(group_starts, append=len(rows))
        if group_sizes.max() > 200:
            raise ValueError("a tile is too large")
        rows_processed.add(len(rows))
        return np.repeat(group_starts, group_sizes)

    load_columns = {"group": F.lit(0), "load": F.lit(0.01), "group_load": F.lit(200.0)}
    members_df = materialize(spark.range(20_000).toDF("node").withColumns(load_columns))
    components_df = find_components_within_groups(members_df, match_all)
    assert components_df.groupBy("root").count().collect() == [(0, 19_999)]
    assert rows_processed.value <= 40_000


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_similarity_estimates_correct_for_hash_collisions(bits):
    rng, minhash = make_rng(), MinHash(bits=bits)
    for num_edits in (3, 20, 200):
        originals = [random_prose(rng, 200) for _ in range(60)]
        variants = [replace_random_words(rng, text, num_edits) for text in originals]
        left, right = (
            binary_array_to_matrix(
                minhash.sketch(pa.array(texts)).field("signature"), np.uint64
            )
            for texts in (originals, variants)
        )
        exact = [
            jaccard(shingles_of(a), shingles_of(b)) for a, b in zip(originals, variants)
        ]
        assert left.shape == (60, 4 * bits)
        assert abs(np.mean(minhash.signatures.estimate(left, right) - exact)) <= 0.02


def test_pairs_at_threshold_pass_lsh_bucket_and_signature_filters():
    minhash = MinHash()
    long_sketches, short_sketches = (
        minhash.sketch(
            pa.array([numbered_words(f"p{n}-", 0, end) for n in range(2000)])
        )
        for end in (104, 79)
    )
    buckets = [
        np.array(sketch.field("buckets").to_pylist())
        for sketch in (long_sketches, short_sketches)
    ]
    signatures = [
        binary_array_to_matrix(s.field("signature"), np.uint64)
        for s in (long_sketches, short_sketches)
    ]
    shared_bucket_counts = (buckets[0] == buckets[1]).sum(axis=1)
    assert shared_bucket_counts.mean() == pytest.approx(48 * 0.75**4, rel=0.02)
    assert shared_bucket_counts.min() >= minhash.min_shared_buckets
    assert minhash.signatures.estimate(*signatures).min() >= minhash.min_estimate


@pytest.mark.parametrize("settings", [{"threshold": 0.3}, {"bits": 3}, {"bands": 100}])
def test_rejects_settings_that_cause_false_negatives(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)
