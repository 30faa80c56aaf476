"""Exact near-duplicate detection for vectors using dual-tree traversal of cover trees.

Identical vectors are deduplicated into one point. The points in each space (one label and
dimension) are partitioned into cells around sampled centres, and large cells are split into blocks,
with one cover tree per block. The cells act as a shared top level for the trees: cell pairs pruned
by their covering radii are never shuffled. Trees are batched into groups of bounded size ("groves"
in column names), and one call traverses all candidate pairs between two groups, so a tree is
shuffled once per group rather than once per candidate tree.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowguard.llm.batches import (
    binary_array_to_matrix,
    counts_to_offsets,
    concat_ranges,
    matrix_to_binary_array,
)
from flowguard.llm.components import (
    connected_components,
    find_component_roots,
    with_roots,
)
from flowguard.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    Spans,
    build_tree_layout,
    find_similar_pairs,
    distance,
    unit_vectors,
)
from flowguard.operators.salting import salted_join
from flowguard.sources.storage import materialize
from flowguard.tasks import shuffle_partition_count

# Approximate maximum number of cells per space. Larger spaces get more blocks per cell.
MAX_CELLS = 1024

BLOCKS_PER_ROUTING_TASK = 4

# Approximate maximum bytes of point data per tree group, unless a single tree exceeds it.
TREE_GROUP_BYTES = 32 << 20

_TREE_GROUP_PAIR_KEYS = ["space", "left_grove", "right_grove"]
_CELL_PAIRS_DDL = """space long, grove_trees long,
    left_first long, left_blocks long, right_first long, right_blocks long"""


@dataclass(frozen=True)
class VectorSearch:
    """Matches vectors with the same label and a cosine similarity of at least `threshold`.

    Similarity is computed in double precision. A vector never matches if its label is null, if it
    is null, empty or all zeros, or if it contains a null or non-finite element. Vectors of
    different dimensions are not compared. Without a `label_column`, all vectors are compared. Other
    columns are ignored, and empty input produces an empty result.
    """

    threshold: float = 0.93
    id_column: str = "vec_id"
    vector_column: str = "embedding"
    label_column: str | None = "label"
    block_points: int = 2048

    def __post_init__(self):
        if not -1 <= self.threshold <= 1:
            raise ValueError("a cosine lies between -1 and 1")

    def duplicates(self, vectors: DataFrame) -> DataFrame:
        """Return one row per vector with its id, `n_links`, `component_id` and `kept`.

        `n_links` counts the other rows that match directly, including exact duplicates.
        `component_id` is the smallest id in the connected component, and is null only if all its
        ids are null. `kept` is true for rows with that id.
        """
        rows = self._rows(vectors)
        points = _deduplicate_points(rows)
        summaries = materialize(
            self._traverse(
                points, _summarise_matches, "node long, root long, links long"
            )
        )
        link_counts = summaries.groupBy("node").agg(F.sum("links").alias("links"))
        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        points = materialize(
            with_roots(points, connected_components(summaries.select("node", "root")))
            .join(link_counts, "node", "left")
            .select("digest", "root", "first_id", n_links.alias("n_links"))
        )
        component_ids = points.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        assignments = salted_join(points, component_ids, ["root"])
        component_id = F.coalesce("component_id", "id")
        return salted_join(
            rows.select("id", "digest"), assignments, ["digest"], "left"
        ).select(
            F.col("id").alias(self.id_column),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("id")).alias("kept"),
        )

    def pairs(self, vectors: DataFrame) -> DataFrame:
        """Return each matching pair of distinct vectors once, as `left_id` and `right_id`.

        Identical vectors are deduplicated and represented by their smallest id.
        """
        points = _deduplicate_points(self._rows(vectors))
        edges = self._traverse(points, _expand_pairs, "left long, right long")
        for side in ("left", "right"):
            edges = edges.join(
                points.select("node", "first_id").toDF(side, f"{side}_id"), side
            )
        return edges.select("left_id", "right_id")

    def _rows(self, vectors: DataFrame) -> DataFrame:
        """Select `id`, `label` and `vector`, and add a 128-bit `digest` (null for invalid rows)."""
        label = F.col(self.label_column) if self.label_column else F.lit(0)
        rows = vectors.select(self.id_column, label, self.vector_column)
        is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
        is_valid = (
            F.isnotnull("label") & is_finite & F.exists("vector", lambda x: x != 0)
        )
        digest = F.array(
            *(F.xxhash64(F.lit(seed), "label", "vector") for seed in range(2))
        )
        return rows.toDF("id", "label", "vector").withColumn(
            "digest", F.when(is_valid, digest)
        )

    def _traverse(
        self, points: DataFrame, report_fn: "Report", schema: str
    ) -> DataFrame:
        threshold = self.threshold

        def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for matches in _match(pa.Table.from_batches(batches), threshold):
                yield from report_fn(matches).to_batches()

        def find_neighbours(cells: pa.Table) -> pa.Table:
            return _find_neighbouring_cells(cells, threshold)

        assigned_points = materialize(_assign_cells(points, self.block_points))
        cells = materialize(_cells(assigned_points, self.block_points))
        blocks = cells.select("cell", "first_tree", "blocks")
        trees = (
            salted_join(assigned_points, blocks, ["cell"], scatter_by=["node"])
            .withColumn(
                "tree_no", F.expr("first_tree + pmod(xxhash64(node, cell), blocks)")
            )
            .groupBy("space", "tree_no")
            .applyInArrow(_build_tree, "space long, tree_no long, tree binary")
        )
        cell_pairs = cells.groupBy("space").applyInArrow(
            find_neighbours, _CELL_PAIRS_DDL
        )
        return (
            _partners_by_tree_group(cell_pairs)
            .join(trees, ["space", "tree_no"])
            .repartition(
                shuffle_partition_count(points.sparkSession), *_TREE_GROUP_PAIR_KEYS
            )
            .groupBy(*_TREE_GROUP_PAIR_KEYS)
            .applyInArrow(traverse, schema)
        )


class _Matches(NamedTuple):
    """The concatenated points of one or two trees, and the matching pairs among them."""

    nodes: np.ndarray
    copies: np.ndarray
    pairs: Iterator[tuple[Spans, Spans]]


Report = Callable[[_Matches], pa.Table]


def _deduplicate_points(rows: DataFrame) -> DataFrame:
    return materialize(
        rows.filter(F.isnotnull("digest"))
        .groupBy("digest", "label", "vector")
        .agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
        .withColumns(
            {"dimension": F.size("vector"), "node": F.monotonically_increasing_id()}
        )
    )


def _assign_cells(points: DataFrame, block_points: int) -> DataFrame:
    """Assign each point to its nearest centre's `cell`, replicating only centres across tasks."""
    space_keys = ["label", "dimension"]
    spaces = points.groupBy(*space_keys).agg(
        F.min("node").alias("space"), F.count("*").alias("size")
    )
    size = F.col("size")
    num_extra_centres = F.least(F.floor(size / block_points), F.lit(MAX_CELLS))
    is_sampled = F.pmod(F.xxhash64("node", "space"), size) < num_extra_centres
    num_shards = F.ceil(size / (block_points * BLOCKS_PER_ROUTING_TASK))
    target_shards = F.when(F.col("is_centre"), _index_sequence(num_shards)).otherwise(
        F.array("own_share")
    )
    return (
        salted_join(
            points.drop("digest", "first_id"), spaces, space_keys, scatter_by=["node"]
        )
        .withColumn("is_centre", is_sampled | (F.col("node") == F.col("space")))
        .withColumn("own_share", F.pmod(F.xxhash64("node"), num_shards))
        .withColumn("share", F.explode(target_shards))
        .drop("label")
        .groupBy("space", "share")
        .applyInArrow(
            _find_nearest_centres,
            "space long, node long, copies long, point binary, cell long, distance double",
        )
    )


def _find_nearest_centres(rows: pa.Table) -> pa.Table:
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    points = unit_vectors(vectors)
    nodes = rows["node"].to_numpy()
    centres = np.flatnonzero(rows["is_centre"].to_numpy())
    nearest = centres[(points @ points[centres].T).argmax(axis=1)]
    nearest[centres] = centres
    assigned_points = {
        "space": rows["space"],
        "node": nodes,
        "copies": rows["copies"],
        "point": matrix_to_binary_array(points),
        "cell": nodes[nearest],
        "distance": np.linalg.norm(points - points[nearest], axis=1),
    }
    return pa.table(assigned_points).filter(
        rows["share"].to_numpy() == rows["own_share"].to_numpy()
    )


def _cells(assigned_points: DataFrame, block_points: int) -> DataFrame:
    """Compute each cell's `centre`, `radius` and count of `blocks`, numbered from `first_tree`.

    A tree group consists of `grove_trees` consecutive trees. Its size is capped at about the square
    root of the space's tree count, so that a small space is still spread over many tasks.
    """
    space_window = Window.partitionBy("space")
    max_group_size = F.ceil(TREE_GROUP_BYTES / block_points / F.length("centre"))
    return (
        assigned_points.groupBy("space", "cell")
        .agg(
            F.ceil(F.count("*") / block_points).alias("blocks"),
            F.max("distance").alias("radius"),
            F.max(F.when(F.col("node") == F.col("cell"), F.col("point"))).alias(
                "centre"
            ),
        )
        .withColumn(
            "first_tree",
            F.sum("blocks").over(space_window.orderBy("cell")) - F.col("blocks"),
        )
        .withColumn(
            "grove_trees",
            F.least(max_group_size, F.ceil(F.sqrt(F.sum("blocks").over(space_window)))),
        )
    )


def _find_neighbouring_cells(cells: pa.Table, threshold: float) -> pa.Table:
    cells = cells.sort_by("first_tree")
    centres = binary_array_to_matrix(cells["centre"], np.float64)
    radii = cells["radius"].to_numpy()
    lower_bounds = distance(centres @ centres.T) - radii[:, None] - radii
    left, right = np.nonzero(np.triu(lower_bounds <= distance(threshold) + TOLERANCE))
    pairs = {name: cells[name].take(left) for name in ("space", "grove_trees")}
    for side, indices in (("left", left), ("right", right)):
        pairs[f"{side}_first"] = cells["first_tree"].take(indices)
        pairs[f"{side}_blocks"] = cells["blocks"].take(indices)
    return pa.table(pairs)


def _partners_by_tree_group(cell_pairs: DataFrame) -> DataFrame:
    """List each `tree_no` needed by each pair of tree groups.

    `partners` holds the candidate trees to compare it with, all numbered `tree_no` or higher.
    """

    def explode_tree_ids(side: str) -> Column:
        first = F.col(f"{side}_first")
        return F.explode(F.sequence(first, first + F.col(f"{side}_blocks") - 1))

    return (
        cell_pairs.withColumn("left", explode_tree_ids("left"))
        .withColumn("left_grove", F.expr("left div grove_trees"))
        .repartition(
            shuffle_partition_count(cell_pairs.sparkSession), "space", "left_grove"
        )
        .withColumn("right", explode_tree_ids("right"))
        .filter("left <= right")
        .withColumn("right_grove", F.expr("right div grove_trees"))
        .withColumn("tree_no", F.explode(F.array_distinct(F.array("left", "right"))))
        .groupBy(*_TREE_GROUP_PAIR_KEYS, "tree_no")
        .agg(F.expr("collect_list(right) FILTER (WHERE tree_no = left) AS partners"))
    )


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _build_tree(rows: pa.Table) -> pa.Table:
    order, first_level = build_tree_layout(
        binary_array_to_matrix(rows["point"], np.float64)
    )
    tree = rows.select(["node", "copies", "point"]).take(order)
    tree = tree.append_column("first_level", pa.array(first_level))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, tree.schema) as writer:
        writer.write_table(tree)
    key = rows.select(["space", "tree_no"]).slice(0, 1)
    return key.append_column("tree", pa.array([sink.getvalue().to_pybytes()]))


def _match(tree_groups: pa.Table, threshold: float) -> Iterator[_Matches]:
    """Compare each tree with its candidate trees, skipping empty blocks, which have no tree."""
    tree_ids = tree_groups["tree_no"].to_pylist()
    tables = {}
    trees = {}
    for tree_id, serialized in zip(tree_ids, tree_groups["tree"]):
        table = pa.ipc.open_stream(serialized.as_py()).read_all()
        points = binary_array_to_matrix(table["point"], np.float64)
        trees[tree_id] = CoverTree(points, table["first_level"].to_numpy())
        tables[tree_id] = table.select(["node", "copies"])

    def match_trees(left: int, right: int) -> _Matches:
        rows = (
            tables[left]
            if left == right
            else pa.concat_tables([tables[left], tables[right]])
        )
        offset = len(rows) - len(tables[right])
        pairs = (
            (left_spans, Spans(right_spans.starts + offset, right_spans.ends + offset))
            for left_spans, right_spans in find_similar_pairs(
                trees[left], trees[right], threshold
            )
        )
        return _Matches(rows["node"].to_numpy(), rows["copies"].to_numpy(), pairs)

    for left, candidates in zip(tree_ids, tree_groups["partners"].to_pylist()):
        yield from (match_trees(left, right) for right in candidates if right in trees)


def _summarise_matches(matches: _Matches) -> pa.Table:
    """Return the match count and component root of each matched point.

    Spans are never expanded into pairs: counts are accumulated in a difference array, and the
    points in a span are connected by edges between consecutive points.
    """
    num_nodes = len(matches.nodes)
    copy_offsets = counts_to_offsets(matches.copies)
    link_deltas, chain_deltas = np.zeros((2, num_nodes + 1), np.int64)
    root = np.arange(num_nodes)
    for left_spans, right_spans in matches.pairs:
        for source, target in ((left_spans, right_spans), (right_spans, left_spans)):
            target_counts = copy_offsets[target.ends] - copy_offsets[target.starts]
            np.add.at(link_deltas, source.starts, target_counts)
            np.add.at(link_deltas, source.ends, -target_counts)
            np.add.at(chain_deltas, source.starts, 1)
            np.add.at(chain_deltas, source.ends - 1, -1)
        root = find_component_roots(
            num_nodes, root[left_spans.starts], root[right_spans.starts]
        )[root]
    linked_to_next = np.flatnonzero(np.cumsum(chain_deltas))
    root = find_component_roots(
        num_nodes, root[linked_to_next], root[linked_to_next + 1]
    )[root]
    link_counts = np.cumsum(link_deltas)[:-1]
    summary = {"node": matches.nodes, "root": matches.nodes[root], "links": link_counts}
    return pa.table(summary).filter(link_counts > 0)


def _expand_pairs(matches: _Matches) -> pa.Table:
    left = [matches.nodes[:0]]
    right = [matches.nodes[:0]]
    for left_spans, right_spans in matches.pairs:
        left_sizes = left_spans.ends - left_spans.starts
        right_sizes = np.repeat(right_spans.ends - right_spans.starts, left_sizes)
        left.append(
            matches.nodes[
                np.repeat(concat_ranges(left_spans.starts, left_sizes), right_sizes)
            ]
        )
        right.append(
            matches.nodes[
                concat_ranges(np.repeat(right_spans.starts, left_sizes), right_sizes)
            ]
        )
    return pa.table({"left": np.concatenate(left), "right": np.concatenate(right)})
