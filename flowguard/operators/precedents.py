"""Approximate nearest-neighbour search over labelled records with an inverted file (IVF) index.

Records are assigned to cells around k-means centroids. Each log is queried against its own cell
first, then against nearby cells whose boundary is closer than the best match so far. Large sets of
centroids or of records in a cell get a second-level index of the same kind, which bounds the
comparisons per log. Records and logs are deduplicated by feature vector before the search. Skewed
cells are split into blocks on both sides, so a task holds at most one block of each at a time.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.functions.records import is_complete
from flowguard.models.matrices import (
    serialize_matrix,
    deserialize_matrix,
    to_fixed_length_lists,
)
from flowguard.models.scaler import Scaler
from flowguard.operators.archive import deduplicate_logs
from flowguard.operators.salting import salted_join
from flowguard.schema import NUMBER_INPUTS
from flowguard.sources.storage import materialize
from flowguard.tasks import ship_module_to_executors, partition_count_for_rows

ship_module_to_executors(__name__)

# Centroids are shipped with each task and fitted on at most MAX_CELLS * SAMPLES_PER_CELL rows.
MAX_CELLS = 8192
SAMPLES_PER_CELL = 24
K_MEANS_ITERATIONS = 6

BLOCK_ROWS = 20_000
ROWS_PER_TASK = 500_000
# Small enough to fit in the CPU cache.
DISTANCE_BATCH_SIZE = 1 << 16

# Above this many points, a search probes only the nearest few groups.
MAX_BRUTE_FORCE_POINTS = 1_536
POINTS_PER_GROUP = 128
GROUP_PROBES = 8

# Allow for rounding error: a cell or group at most this far outside the radius is still searched.
BOUNDARY_TOLERANCE = 1e-6

_TILE_KEY = ("cell", "row", "column")
_NEIGHBOUR_COLUMNS = ("distance", "record_id", "label")


def find_nearest_records(
    logs: DataFrame, records: DataFrame, scaler: Scaler, num_probes: int = 8
) -> DataFrame:
    """Return the `record_id`, `known_label` and `distance` of each complete log's best match.

    Distance is Euclidean over the scaled numeric and the binary features. Candidates are the
    complete, labelled records. The match is the true nearest neighbour unless that lies outside
    the log's `num_probes` nearest cells or, in a large cell, outside its nearest groups.
    """
    features = F.array(*scaler.model_inputs()[: len(NUMBER_INPUTS)]).alias("numbers")
    point = _as_point("numbers").alias("point")
    known = materialize(
        records.filter(is_complete() & F.col("label").isNotNull())
        .select(features, "record_id", "label")
        .select(F.xxhash64("numbers").alias("draw"), point, "record_id", "label")
        .groupBy("draw", "point")
        .agg(
            F.min("record_id").alias("record_id"),
            F.min_by("label", "record_id").alias("label"),
        )
    )
    log_points = materialize(
        logs.filter(is_complete())
        .select("log_id", "device_id", features)
        .select("log_id", "device_id", point)
        .withColumn("digest", F.unhex(F.sha2("point", 256)))
    )
    queries = log_points.select("digest", "point").distinct()
    queries = queries.withColumn("question", F.monotonically_increasing_id())

    centroid_index = _NearestNeighbourIndex(_fit_centres(known))
    queries = _assign_nearest_cells(queries, centroid_index, num_probes)
    known = _assign_nearest_cells(known, centroid_index, 1)
    best_matches = (
        _find_candidates(queries, known.withColumn("cell", F.col("cells")[0]))
        .groupBy("question")
        .agg(F.min(F.struct(*_NEIGHBOUR_COLUMNS)).alias("best"))
        .join(queries.select("question", "digest"), "question")
    )
    log_points = materialize(deduplicate_logs(log_points, "device_id", "digest"))
    return salted_join(
        log_points, best_matches, ["digest"], scatter_by=["log_id"]
    ).select(
        "log_id",
        "device_id",
        "best.record_id",
        F.col("best.label").alias("known_label"),
        "best.distance",
    )


def _as_point(features_col: str) -> Column:
    @F.arrow_udf("binary")
    def serialize_points(vectors: pa.Array) -> pa.Array:
        # Adding zero converts -0.0 to 0.0, so equal points serialize to identical bytes.
        return serialize_matrix(
            vectors.flatten().to_numpy().reshape(-1, len(NUMBER_INPUTS)) + 0.0
        )

    return serialize_points(features_col)


def _fit_centres(known: DataFrame) -> np.ndarray:
    record_count = known.count()
    num_cells = min(math.isqrt(record_count), MAX_CELLS)
    if not num_cells:
        return np.zeros((1, len(NUMBER_INPUTS)))
    sample_size = num_cells * SAMPLES_PER_CELL
    # About 2 * sample_size hashes fall below this threshold, so only those rows need sorting.
    hash_threshold = min(2**64 * 2 * sample_size // record_count, 2**64 - 1) - 2**63
    sample = (
        known.filter(F.col("draw") <= hash_threshold).orderBy("draw").limit(sample_size)
    )
    return _fit_k_means(
        _to_matrix(sample.select("point").toArrow()["point"].combine_chunks()),
        num_cells,
    )


def _fit_k_means(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit `count` centroids to `sample`, which must be in random order."""
    centroids = sample[:count].copy()
    for _ in range(K_MEANS_ITERATIONS):
        assignments = _NearestNeighbourIndex(centroids).nearest(sample, 1)[0].ravel()
        sums = np.column_stack(
            [np.bincount(assignments, values, count) for values in sample.T]
        )
        sizes = np.bincount(assignments, minlength=count)[:, None]
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


class _NearestNeighbourIndex:
    """In-memory nearest-neighbour index over the centroids or the records of one tile."""

    def __init__(self, points: np.ndarray):
        self.points, self.groups = points, []
        if len(points) > MAX_BRUTE_FORCE_POINTS:
            num_groups = len(points) // POINTS_PER_GROUP
            sample_indices = np.random.default_rng(0).permutation(len(points))[
                : num_groups * SAMPLES_PER_CELL
            ]
            centroids = _fit_k_means(points[sample_indices], num_groups)
            non_empty, group_ids = np.unique(
                _nearest(points, centroids, 1)[0].ravel(), return_inverse=True
            )
            self.centres = centroids[non_empty]
            self.groups = _group_indices_by_value(group_ids, len(non_empty))
            self.spans = np.linalg.norm(self.centres[:, None] - self.centres, axis=2)

    def nearest(self, queries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Like `_nearest`, but search only the groups closest to each query point."""
        num_probes = max(GROUP_PROBES, count)
        if len(self.groups) <= num_probes:
            return _nearest(queries, self.points, count)
        probed_groups, centroid_scores = _nearest(queries, self.centres, num_probes)
        indices = np.zeros((len(queries), num_probes, count), int)
        scores = np.full(indices.shape, np.inf)

        def search_groups(rows: np.ndarray, ranks: np.ndarray) -> None:
            probes_by_group = _group_indices_by_value(
                probed_groups[rows, ranks], len(self.groups)
            )
            for members, probe_indices in zip(self.groups, probes_by_group):
                row = rows[probe_indices]
                rank = ranks[probe_indices]
                k = min(count, len(members))
                local_indices, scores[row, rank, :k] = _nearest(
                    queries[row], self.points[members], k
                )
                indices[row, rank, :k] = members[local_indices]

        search_groups(np.arange(len(queries)), np.zeros(len(queries), int))
        search_radius = np.sqrt(
            np.maximum(2 * scores[:, 0, -1] + (queries**2).sum(axis=1), 0)
        )
        lower_bounds = _cell_distance_bounds(
            centroid_scores, self.spans[probed_groups[:, :1], probed_groups]
        )
        rows, ranks = np.nonzero(lower_bounds[:, 1:] <= search_radius[:, None])
        search_groups(rows, ranks + 1)
        best_indices, best_scores = _smallest_k(
            scores.reshape(-1, num_probes * count), count
        )
        return (
            np.take_along_axis(
                indices.reshape(-1, num_probes * count), best_indices, axis=1
            ),
            best_scores,
        )


def _assign_nearest_cells(
    rows: DataFrame, centroid_index: _NearestNeighbourIndex, count: int
) -> DataFrame:
    """Materialize rows with their `count` nearest `cells`, in order, and distance bounds (`borders`)."""
    count = min(count, len(centroid_index.points))

    @F.arrow_udf("cells array<long>, borders array<double>")
    def find_cells(points: pa.Array) -> pa.Array:
        cells, scores = centroid_index.nearest(_to_matrix(points), count)
        nearest_centroids = centroid_index.points[cells[:, 0]]
        centroid_distances = np.column_stack(
            [
                np.linalg.norm(centroid_index.points[c] - nearest_centroids, axis=1)
                for c in cells.T
            ]
        )
        list_arrays = [
            to_fixed_length_lists(pa.array(matrix.ravel()), count)
            for matrix in (cells, _cell_distance_bounds(scores, centroid_distances))
        ]
        return pa.StructArray.from_arrays(list_arrays, ["cells", "borders"])

    return materialize(
        rows.withColumn("near", find_cells("point")).select(*rows.columns, "near.*")
    )


def _find_candidates(queries: DataFrame, known: DataFrame) -> DataFrame:
    """Find each query's best matches in its own cell and in cells that may hold a closer record."""
    primary_probes = queries.select(
        "question", "point", "cells", "borders", F.expr("cells[0] AS cell")
    )
    first_pass = materialize(
        _search(
            primary_probes, known, ["question", "point", "cells", "borders", "column"]
        )
    )
    # Any block's match is an upper bound on the distance, so the first block of a split cell suffices.
    secondary_probes = (
        first_pass.filter(F.col("column") == 0)
        .select("*", F.posexplode("cells").alias("rank", "cell"))
        .filter("rank > 0 AND borders[rank] <= distance")
        .select("question", "point", "cell")
    )
    second_pass = _search(secondary_probes, known, ["question"])
    return (
        first_pass.select(*second_pass.columns)
        .union(second_pass)
        .filter(F.col("label").isNotNull())
    )


def _search(queries: DataFrame, known: DataFrame, query_cols: list[str]) -> DataFrame:
    """Return each query's `query_cols` with the best match from each record block in its `cell`."""

    def search_tile(rows: pa.Table) -> pa.Table:
        return _nearest_in_tile(rows).select([*query_cols, *_NEIGHBOUR_COLUMNS])

    tiles = _assign_tiles(queries, known.select("cell", "point", "record_id", "label"))
    schema = f"{tiles.select(*query_cols).schema.toDDL()}, distance double, record_id long, label string"
    return tiles.groupBy(*_TILE_KEY).applyInArrow(search_tile, schema)


def _assign_tiles(queries: DataFrame, known: DataFrame) -> DataFrame:
    """Assign rows to tiles, one per pair of query block and record block within a cell."""

    def count_blocks(
        rows: DataFrame, block_count_col: str, row_count_col: str
    ) -> DataFrame:
        counts = rows.groupBy("cell").agg(F.count("*").alias(row_count_col))
        return counts.withColumn(
            block_count_col, F.ceil(F.col(row_count_col) / BLOCK_ROWS)
        )

    def hash_to_block(count: str) -> Column:
        return F.array(F.pmod(F.xxhash64("question", "record_id"), count))

    def list_all_blocks(count: str) -> Column:
        return F.sequence(F.lit(0), F.col(count) - 1)

    # One row per cell, so at most `MAX_CELLS` rows.
    cell_sizes = materialize(
        count_blocks(queries, "rows", "asked")
        .join(count_blocks(known, "columns", "known"), "cell", "left")
        .fillna({"columns": 1, "known": 0})
    )
    [total_rows] = cell_sizes.selectExpr(
        "sum(asked * `columns` + known * `rows`)"
    ).first()
    is_query = F.col("question").isNotNull()
    return (
        queries.unionByName(known, allowMissingColumns=True)
        .join(F.broadcast(cell_sizes), "cell")
        .withColumn(
            "row",
            F.explode(
                F.when(is_query, hash_to_block("rows")).otherwise(
                    list_all_blocks("rows")
                )
            ),
        )
        .withColumn(
            "column",
            F.explode(
                F.when(is_query, list_all_blocks("columns")).otherwise(
                    hash_to_block("columns")
                )
            ),
        )
        .drop("asked", "known", "rows", "columns")
        .repartition(
            partition_count_for_rows(
                known.sparkSession, total_rows or 0, ROWS_PER_TASK
            ),
            *_TILE_KEY,
        )
    )


def _nearest_in_tile(rows: pa.Table) -> pa.Table:
    """Return each query's best match, or nulls and infinite distance if the tile has no records."""
    # Sort so that grouping and tie-breaking do not depend on shuffle order.
    known = rows.filter(rows["question"].is_null()).sort_by("record_id")
    queries = rows.filter(rows["question"].is_valid())
    if not len(known) or not len(queries):
        return queries.append_column(
            "distance", pa.array(np.full(len(queries), np.inf))
        )
    query_points, record_points = (
        _to_matrix(table["point"].combine_chunks()) for table in (queries, known)
    )
    best_indices = (
        _NearestNeighbourIndex(record_points).nearest(query_points, 1)[0].ravel()
    )
    matches = queries.drop_columns(["record_id", "label"])
    for name in ("record_id", "label"):
        matches = matches.append_column(name, known[name].take(best_indices))
    return matches.append_column(
        "distance",
        pa.array(np.linalg.norm(query_points - record_points[best_indices], axis=1)),
    )


def _nearest(
    points: np.ndarray, others: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of each point's `count` nearest `others`, nearest first.

    A score is half the squared distance minus half the query point's squared norm.
    """
    half_squared_norms = (others**2).sum(axis=1) / 2
    others_transposed = others.T.copy()

    def search_batch(batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = batch @ others_transposed
        return _smallest_k(np.subtract(half_squared_norms, scores, out=scores), count)

    batches = np.array_split(
        points, len(points) * len(others) // DISTANCE_BATCH_SIZE + 1
    )
    indices, scores = zip(*map(search_batch, batches))
    return np.vstack(indices), np.vstack(scores)


def _smallest_k(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    if count == 1:
        indices = scores.argmin(axis=1, keepdims=True)
    else:
        indices = scores.argpartition(count - 1)[:, :count]
        order = np.take_along_axis(scores, indices, axis=1).argsort()
        indices = np.take_along_axis(indices, order, axis=1)
    return indices, np.take_along_axis(scores, indices, axis=1)


def _cell_distance_bounds(scores: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return lower bounds on the distance from each point to the cells of its nearest centroids.

    `spans` holds the distance from each of these centroids to the nearest one. A cell cannot be
    closer than the hyperplane halfway between the two centroids.
    """
    plane_distances = np.divide(
        scores - scores[:, :1], spans, out=np.zeros(scores.shape), where=spans > 0
    )
    return plane_distances - BOUNDARY_TOLERANCE


def _group_indices_by_value(values: np.ndarray, count: int) -> list[np.ndarray]:
    """Return the indices at which each integer in `range(count)` occurs in `values`."""
    end_offsets = np.cumsum(np.bincount(values, minlength=count))
    return np.split(values.argsort(kind="stable"), end_offsets[:-1])


def _to_matrix(points: pa.Array) -> np.ndarray:
    return deserialize_matrix(points, len(NUMBER_INPUTS))
