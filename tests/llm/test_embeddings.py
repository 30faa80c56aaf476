"""Tests for cover trees and vector similarity search against a brute-force baseline."""

import math

import numpy as np
import pyarrow as pa
import pytest

from flowguard.llm.cover_tree import (
    MAX_LEVEL,
    CoverTree,
    build_tree_layout,
    find_similar_pairs,
    unit_vectors,
)
from flowguard.llm.embedding_duplicates import VectorSearch
from tests.llm.corpus import find_connected_components
from tests.rows import collect_rows


def make_clustered_vectors(rng, count, dimension):
    """Generate vectors around six centres, with noise ranging from zero to dominant."""
    centres = rng.normal(size=(6, dimension))[rng.integers(6, size=count)]
    scales = rng.choice([0, 1e-7, 0.01, 0.1, 0.25, 0.4, 3], size=(count, 1))
    return centres + scales * rng.normal(size=(count, dimension))


def tree_of(points):
    order, first_level = build_tree_layout(points)
    return CoverTree(points[order], first_level)


def expand_range_pairs(range_pairs):
    return [
        (a, b)
        for left_ranges, right_ranges in range_pairs
        for a_start, a_end, b_start, b_end in zip(*left_ranges, *right_ranges)
        for a in range(a_start, a_end)
        for b in range(b_start, b_end)
    ]


def make_embeddings_df(spark, ids, vectors, labels):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        "label": pa.array(labels, pa.int32()),
        **{
            name: pa.array(ids, pa.int64()) for name in ("id", "node", "digest", "kept")
        },
    }
    return spark.createDataFrame(pa.table(columns))


def test_tree_levels_are_nested_and_radius_bound_halves():
    tree = tree_of(
        unit_vectors(make_clustered_vectors(np.random.default_rng(0), 400, 8))
    )
    for level in range(1, MAX_LEVEL):
        assert set(tree.nodes[level - 1].starts) <= set(tree.nodes[level].starts)
        assert tree.radii[level].max() <= 2.0 ** (1 - level) + 1e-7
    assert len(tree.nodes[0].starts) == 1 and len(tree.nodes[MAX_LEVEL].starts) == 400


@pytest.mark.parametrize("dimension", [2, 8, 64])
@pytest.mark.parametrize("threshold", [0.2, 0.93, 0.9999])
def test_similar_pairs_match_brute_force(dimension, threshold):
    points = unit_vectors(
        make_clustered_vectors(np.random.default_rng(dimension), 700, dimension)
    )
    left = tree_of(points[:400])
    right = tree_of(points[400:])
    expected_across = np.argwhere(left.points @ right.points.T >= threshold)
    expected_within = np.argwhere(np.triu(left.points @ left.points.T >= threshold, 1))
    assert sorted(
        expand_range_pairs(find_similar_pairs(left, right, threshold))
    ) == list(map(tuple, expected_across))
    assert sorted(
        expand_range_pairs(find_similar_pairs(left, left, threshold))
    ) == list(map(tuple, expected_within))


def test_tight_clusters_are_matched_or_pruned_at_root():
    noise = 0.002 * np.random.default_rng(0).normal(size=(3, 300, 16))
    tree, near_tree, far_tree = map(
        tree_of, map(unit_vectors, noise + np.eye(16)[[0, 0, 1], None])
    )
    [(left_ranges, right_ranges)] = find_similar_pairs(tree, near_tree, 0.93)
    assert (*left_ranges, *right_ranges) == ([0], [300], [0], [300])
    assert not list(find_similar_pairs(tree, far_tree, 0.93))


def test_pairs_and_components_match_brute_force_with_small_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = make_clustered_vectors(rng, 500, 6).astype(np.float32)
    labels = rng.choice([1, 1, 1, 2, 3], 500)
    points = unit_vectors(vectors)
    adjacency = (
        (points @ points.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(500, dtype=bool)
    )
    embeddings_df = make_embeddings_df(spark, range(500), vectors.tolist(), labels)
    search = VectorSearch(block_points=30)

    roots = find_connected_components(range(500), np.argwhere(adjacency).tolist())
    assert collect_rows(search.duplicates(embeddings_df), "vec_id") == [
        {
            "vec_id": n,
            "n_links": adjacency[n].sum(),
            "component_id": root,
            "kept": n == root,
        }
        for n, root in roots.items()
    ]
    representative_ids = set(
        np.unique(np.column_stack([labels, vectors]), axis=0, return_index=True)[1]
    )
    expected_pairs = [
        pair
        for pair in np.argwhere(np.triu(adjacency)).tolist()
        if representative_ids.issuperset(pair)
    ]
    assert sorted(map(sorted, search.pairs(embeddings_df).collect())) == expected_pairs


def test_empty_blocks_add_no_edges(spark):
    vectors = [[1, n / 1000] for n in range(90)]
    embeddings_df = make_embeddings_df(
        spark, range(90), vectors, [n % 3 for n in range(90)]
    )
    result_df = VectorSearch(block_points=1).duplicates(embeddings_df)
    assert {row.n_links for row in result_df.collect()} == {29}


def test_invalid_vectors_are_unmatched_and_duplicate_rows_match(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1, 1], None),
        (21, [1, 1], None),
        (22, [1, 1, 0], 1),
        (23, [1, 1], 2),
    ]
    rows += [
        (30, [1, 1], 1),
        (30, [1, 1], 1),
        (31, [3e38, 3e38], 1),
        (None, [1e-40, 1e-40], 1),
    ]
    actual = collect_rows(
        VectorSearch().duplicates(make_embeddings_df(spark, *zip(*rows))), "vec_id"
    )
    assert [tuple(row.values()) for row in actual] == [
        *((n, 0, n, True) for n, _, _ in rows[:16]),
        *[(30, 3, 30, True)] * 2,
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        VectorSearch().duplicates(make_embeddings_df(spark, [], [], [])).collect() == []
    )
