"""Cover trees and dual-tree traversal for unit vectors.

Based on Beygelzimer, Kakade and Langford (2006) and Curtin et al. (2013). Distances are Euclidean:
for unit vectors, a cosine similarity of at least t means a distance of at most sqrt(2 - 2t).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Level 0 covers the unit sphere with a radius of 2, and each level halves the radius. At the last
# level every node holds a single point.
MAX_LEVEL = 12

# Safety margin for distance bounds. Borderline cases fall back to pointwise cosine similarity.
TOLERANCE = 1e-6

NODES_PER_STEP = 256


class Spans(NamedTuple):
    """Half-open index ranges `[start, end)` into a tree's points."""

    starts: np.ndarray
    ends: np.ndarray


def distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, avoiding overflow and underflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_tree_layout(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the points' depth-first order and the first level at which each is a centre."""
    cosines = points @ points.T
    order = []
    first_level = np.full(len(points), MAX_LEVEL, np.int8)

    def split_node(members: np.ndarray, level: int) -> None:
        """Split a node into children with centres over one radius apart, its own centre first."""
        if level == MAX_LEVEL:
            order.extend(members)
            return
        while len(members):
            centre = members[0]
            in_radius = distance(cosines[centre, members]) <= 2.0 ** (1 - level)
            child = members[in_radius]
            members = members[~in_radius]
            first_level[centre] = min(first_level[centre], level)
            split_node(child, level + 1 if len(child) > 1 else MAX_LEVEL)

    first_level[0] = 0
    split_node(np.arange(len(points)), 1)
    return np.array(order), first_level[order]


class CoverTree:
    """A cover tree over points ordered by `build_tree_layout`.

    Each node is a contiguous range of points that starts with its centre.
    """

    def __init__(self, points: np.ndarray, first_level: np.ndarray):
        self.points = points
        self.nodes: list[Spans] = []
        self.radii: list[np.ndarray] = []
        self.parents: list[np.ndarray] = []
        point_to_node = np.zeros(len(points), np.int64)
        for level in range(first_level.max() + 1):
            is_centre = first_level <= level
            starts = np.flatnonzero(is_centre)
            self.nodes.append(Spans(starts, np.append(starts[1:], len(points))))
            self.parents.append(point_to_node[starts])
            point_to_node = np.cumsum(is_centre) - 1
            centre_distances = np.linalg.norm(
                points - points[starts[point_to_node]], axis=1
            )
            self.radii.append(np.maximum.reduceat(centre_distances, starts))
        # Pad the levels below the deepest split, where each node has itself as its only child.
        for _ in range(first_level.max(), MAX_LEVEL):
            self.nodes.append(self.nodes[-1])
            self.radii.append(self.radii[-1])
            self.parents.append(point_to_node)

    def spans(self, level: int, nodes: np.ndarray) -> Spans:
        return Spans(self.nodes[level].starts[nodes], self.nodes[level].ends[nodes])

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        is_selected = np.zeros(len(self.radii[level]), bool)
        is_selected[nodes] = True
        return np.flatnonzero(is_selected[self.parents[level + 1]])


def find_similar_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[Spans, Spans]]:
    """Yield exactly the point pairs with cosine similarity of at least `threshold`, once each.

    Results are pairs of spans: every point in a left span matches every point in the corresponding
    right span. A node pair is pruned if its centres and covering radii rule out any match, accepted
    if they guarantee that all points match, and expanded otherwise. If `left` is `right`,
    self-pairs are excluded.
    """
    max_distance = distance(threshold)
    root = np.zeros(1, np.int64)
    stack = [(0, root, root)]
    while stack:
        level, queries, references = stack.pop()
        if len(queries) > NODES_PER_STEP:
            stack += [(level, half, references) for half in np.array_split(queries, 2)]
            continue
        left_spans = left.spans(level, queries)
        right_spans = right.spans(level, references)
        cosines = left.points[left_spans.starts] @ right.points[right_spans.starts].T
        margin = distance(cosines) - max_distance
        slack = (
            left.radii[level][queries, None]
            + right.radii[level][references]
            + TOLERANCE
        )
        is_query_leaf = (left_spans.ends - left_spans.starts == 1)[:, None]
        both_leaves = is_query_leaf & (right_spans.ends - right_spans.starts == 1)
        is_match = np.where(both_leaves, cosines >= threshold, margin < -slack)
        undecided = ~both_leaves & ~is_match & (margin <= slack)
        if left is right:
            upper_triangle = queries[:, None] < references
            diagonal = queries[:, None] == references
            is_match = is_match & upper_triangle
            undecided = undecided & upper_triangle | diagonal & ~both_leaves

        rows, columns = np.nonzero(is_match)
        if len(rows):
            yield left.spans(level, queries[rows]), right.spans(
                level, references[columns]
            )
        for row in np.flatnonzero((undecided & ~is_query_leaf).any(axis=1)):
            children = right.children(level, references[undecided[row]])
            stack.append((level + 1, left.children(level, queries[row]), children))
        # Batch the query leaves that need the same reference node expanded.
        pending_leaves = undecided & is_query_leaf
        for column in np.flatnonzero(pending_leaves.any(axis=0)):
            children = left.children(level, queries[pending_leaves[:, column]])
            stack.append(
                (level + 1, children, right.children(level, references[column]))
            )
