"""Connected components within groups of any size, using tiled pairwise comparison.

A tile is a bounded set of rows compared pairwise in one call. A small group fits in a single tile.
An oversized group is split into overlapping blocks by assigning each member to two at random, so a
large cluster of near-duplicates merges into one component at linear cost. Only unmatched members,
those outside the group's largest component, are then compared with all others, block by block.
No pair that could merge two components is skipped, and candidate pairs are never shuffled.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.llm.batches import iter_complete_groups
from flowguard.llm.components import (
    EDGES_DDL,
    connected_components,
    build_star_edges,
    with_roots,
)
from flowguard.operators.salting import salted_join
from flowguard.sources.storage import materialize
from flowguard.tasks import shuffle_partition_count

# Takes the rows of several tiles and each tile's start offset. Returns, for each row, the row
# index of its component's representative within its tile. Rows with the same `side` do not need
# to be compared.
ClusterFn = Callable[[pa.Table, np.ndarray], np.ndarray]

_TILE_KEYS = ["group", "first_block", "second_block"]


def find_components_within_groups(
    members: DataFrame, cluster_fn: ClusterFn
) -> DataFrame:
    """Return connected components (`node`, `root`) of the edges `cluster_fn` finds within groups.

    `members` must be materialized and contain `group`, `node`, `load` (the row's size as a fraction
    of a block), `group_load` (at least the group's total load) and any columns `cluster_fn` reads.
    """
    components = connected_components(
        _links(_assign_overlapping_blocks(members), cluster_fn)
    )
    oversized = members.filter(F.col("group_load") > 1)
    if oversized.isEmpty():
        return components
    remaining_edges = _links(
        _pair_unmatched_blocks(materialize(with_roots(oversized, components))),
        cluster_fn,
    )
    return connected_components(components.union(remaining_edges))


def _assign_overlapping_blocks(members: DataFrame) -> DataFrame:
    group_load = F.col("group_load")
    num_blocks = F.when(group_load > 1, F.ceil(2 * group_load)).otherwise(1)
    block_ids = F.array_distinct(
        F.array(_random_block(num_blocks, 0), _random_block(num_blocks, 1))
    )
    return members.withColumn("first_block", F.explode(block_ids)).withColumns(
        {"second_block": F.col("first_block"), "side": F.col("node")}
    )


def _pair_unmatched_blocks(members: DataFrame) -> DataFrame:
    """Number a group's unmatched blocks first, then pair each with itself and all later blocks."""
    layouts = (
        members.groupBy("group", "root")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            F.max_by("root", "load").alias("core"),
            F.ceil(F.max("load")).alias("core_blocks"),
            F.ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
        )
        .filter(F.col("stray_blocks") > 0)
    )
    side = F.col("side")
    unmatched_blocks = F.col("stray_blocks")
    core_blocks = F.col("core_blocks")
    in_core = F.col("root") == F.col("core")
    block_id = F.when(
        in_core, unmatched_blocks + _random_block(core_blocks, 2)
    ).otherwise(_random_block(unmatched_blocks, 2))
    num_partners = F.when(in_core, unmatched_blocks).otherwise(
        unmatched_blocks + core_blocks
    )
    return (
        salted_join(members, materialize(layouts), ["group"], scatter_by=["node"])
        .withColumn("side", block_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .withColumn("first_block", F.least(side, "partner"))
        .withColumn("second_block", F.greatest(side, "partner"))
        .withColumn(
            "side", F.when(side == F.col("partner"), F.col("node")).otherwise(side)
        )
        .drop("root", "core", "core_blocks", "stray_blocks", "partner")
    )


def _random_block(num_blocks: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("group", "node", F.lit(seed)), num_blocks)


def _links(tiled: DataFrame, cluster_fn: ClusterFn) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in iter_complete_groups(batches, _TILE_KEYS):
            yield build_star_edges(rows["node"].to_numpy(), cluster_fn(rows, starts))

    return (
        tiled.drop("load", "group_load")
        .repartition(shuffle_partition_count(tiled.sparkSession), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "node")
        .mapInArrow(find_edges, EDGES_DDL)
    )
