"""Tests for graph operators, checked against brute-force reference implementations."""

from __future__ import annotations

from random import Random

import pytest

from claimhouse.operators.graph import find_chain_roots, connected_components
from tests.support import make_df, rows_of


def components_by_brute_force(edges: list[tuple]) -> list[tuple]:
    components: list[set] = []
    for edge in edges:
        if None not in edge and edge[0] != edge[1]:
            overlapping = [
                component for component in components if component & set(edge)
            ]
            components = [
                component for component in components if component not in overlapping
            ] + [set(edge).union(*overlapping)]
    return sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


def test_connected_components_on_long_path_hub_and_random_edges(spark, at_any_size):
    rng = Random(3)
    path_edges = [(node, node + 1) for node in range(200)]
    hub_edges = [(1000, node) for node in range(900, 1100)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    edges = (
        path_edges
        + hub_edges
        + random_edges
        + [(1, 0), (0, 1), (5000, 5000), (5001, None), (None, None)]
    )
    components_df = connected_components(make_df(spark, "one int, other int", *edges))
    assert rows_of(
        components_df, "node", "component", "size"
    ) == components_by_brute_force(edges)


def test_find_chain_roots_on_long_chain_wide_tree_and_isolated_node(spark, at_any_size):
    parents = {0: None, 500: None, 999: None} | {
        node: node - 1 for node in range(1, 70)
    }
    parents |= {501: 500} | dict.fromkeys(range(502, 700), 501)

    def find_root_and_depth(node: int) -> tuple[int, int]:
        depth = 0
        while parents[node] is not None:
            node, depth = parents[node], depth + 1
        return node, depth

    roots_df = find_chain_roots(
        make_df(spark, "id int, parent int", *parents.items()), "id", "parent"
    )
    assert rows_of(roots_df, "id", "root.id", "depth") == sorted(
        (node, *find_root_and_depth(node)) for node in parents
    )


@pytest.mark.parametrize(
    "nodes", [[(1, 2), (2, 1)], [(1, 404)]], ids=["cycle", "missing parent"]
)
def test_find_chain_roots_raises_on_cycle_or_missing_parent(spark, nodes):
    with pytest.raises(ValueError, match="cycle or to a parent that does not exist"):
        find_chain_roots(
            make_df(spark, "id int, parent int", (0, None), *nodes), "id", "parent"
        )
