"""Nearest-neighbour search does bounded work per log and prunes only cells with no closer match."""

import numpy as np
import pytest

from flowguard.operators import precedents
from flowguard.schema import NUMBER_INPUTS, RATES
from tests.rows import (
    UNIT_SCALER,
    at,
    make_logs_df,
    record,
    make_records_df,
    collect_rows,
)


def test_comparisons_per_query_stay_bounded_as_index_grows(monkeypatch):
    comparison_counts = []
    brute_force = precedents._nearest
    rng = np.random.default_rng(0)

    def spy_nearest(points, candidates, count):
        comparison_counts.append(len(points) * len(candidates))
        return brute_force(points, candidates, count)

    def count_comparisons(index_size, k):
        points = rng.normal(size=(index_size, 4))
        queries = rng.normal(size=(200, 4))
        index = precedents._NearestNeighbourIndex(points)
        comparison_counts.clear()
        actual, _ = index.nearest(queries, k)
        expected = [
            np.linalg.norm(points - query, axis=1).argsort()[:k] for query in queries
        ]
        assert np.mean(actual == expected) >= 0.97
        return sum(comparison_counts)

    monkeypatch.setattr(precedents, "_nearest", spy_nearest)
    for k in (1, 8):
        assert count_comparisons(20_000, k) < 2 * count_comparisons(2_500, k)


def test_pruning_distant_and_empty_cells_preserves_nearest_neighbours(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    points = rng.random((300, 3))
    queries = np.tile(rng.random((100, 3)) * [4, 1, 1], (2, 1))
    # Many logs are closest to the last centroid, but its cell contains no records.
    centroids = np.zeros((8, len(NUMBER_INPUTS)))
    centroids[:, [NUMBER_INPUTS.index(name) for name in RATES[:3]]] = [
        *points[:7],
        [4, 0.5, 0.5],
    ]
    monkeypatch.setattr(precedents, "_fit_centres", lambda reference_df: centroids)
    monkeypatch.setattr(precedents, "BLOCK_ROWS", 15)
    records = make_records_df(
        spark, [record(**dict(zip(RATES, point))) for point in points.tolist()]
    )
    logs = make_logs_df(
        spark,
        *((at(), "a", None, dict(zip(RATES, query))) for query in queries.tolist()),
    )
    rows = collect_rows(
        precedents.find_nearest_records(logs.union(logs), records, UNIT_SCALER),
        "log_id",
    )
    distances = [row["distance"] for row in rows]
    assert distances == pytest.approx(
        np.linalg.norm(queries[:, None] - points, axis=2).min(axis=1)
    )
    assert distances[:100] == distances[100:]
