"""Tests for local and distributed connected components."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from flowguard.llm.components import connected_components, find_component_roots
from tests.llm.corpus import make_rng, find_connected_components


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_component_root_is_smallest_connected_node(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(
        enumerate(find_component_roots(30, left, right))
    ) == find_connected_components(range(30), edges)


def test_merges_components_spanning_multiple_tasks(spark):
    rng = make_rng()
    path = rng.sample(range(-60, 60), 120)
    edges = [*zip(path, path[1:]), (7, 7), (900, 901), (901, 900)]
    edges += [(500, leaf) for leaf in range(200, 400)]
    nodes = {node for edge in edges for node in edge}
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=110
    )
    expected = {
        n: root
        for n, root in find_connected_components(nodes, edges).items()
        if n != root
    }
    assert sorted(result_df.collect()) == sorted(expected.items())
