"""Distributed connected components for graphs that do not fit on a single machine."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.operators.salting import salted_join
from flowguard.sources.storage import materialize

EDGES_DDL = "node long, root long"
EDGES_PER_TASK = 2_000_000


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots are omitted.

    `links` is an edge list with two non-null long columns, in any order and possibly with
    duplicates. Each iteration splits it into partitions of about `links_per_task` edges, contracts
    each partition to stars, and applies path compression, as in the alternating algorithm of
    Kiveris et al. (2014). Iterations are materialized to shared storage, so losing an executor
    costs at most one iteration.
    """
    endpoints = F.greatest(links[0], links[1]).alias("node"), F.least(
        links[0], links[1]
    ).alias("root")
    links = materialize(links.select(*endpoints).filter("node <> root").distinct())
    # Partition by both endpoints first, which reduces even a high-degree node to one edge per
    # partition.
    partition_keys = ["node", "root"]
    while num_edges := links.count():
        num_partitions = math.ceil(num_edges / links_per_task)
        partitioned = links.groupBy(
            F.pmod(F.xxhash64(*partition_keys), num_partitions).alias("part")
        )
        stars = materialize(partitioned.applyInArrow(_contract_to_stars, EDGES_DDL))
        if num_partitions == 1 or _are_stars_disjoint(stars):
            return stars
        links = materialize(_compress_paths(stars))
        partition_keys = ["node"]
    return links


def with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component `root` of each row's `node`, defaulting to the node itself."""
    return df.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's component, given edges `(left[i], right[i])`."""
    root = np.arange(num_nodes)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    return root


def build_star_edges(nodes: np.ndarray, root_indices: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each node to its root in `nodes[root_indices]`, omitting self-loops."""
    is_leaf = nodes != nodes[root_indices]
    return pa.record_batch(
        {"node": nodes[is_leaf], "root": nodes[root_indices][is_leaf]}
    )


def _contract_to_stars(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    return pa.table(
        build_star_edges(
            nodes, find_component_roots(len(nodes), *indices.reshape(2, -1))
        )
    )


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Return whether every node belongs to only one star, as either a leaf or the root."""
    memberships = stars.select("node").union(stars.select("root").distinct())
    return memberships.groupBy("node").count().filter(F.col("count") > 1).isEmpty()


def _compress_paths(stars: DataFrame) -> DataFrame:
    grandparents = stars.groupBy("node").agg(F.min("root")).toDF("root", "onward")
    joined = salted_join(stars, grandparents, ["root"], "left")
    return joined.select("node", F.coalesce("onward", "root").alias("root"))
