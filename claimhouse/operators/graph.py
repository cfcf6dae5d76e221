"""Iterative graph algorithms: connected components and root resolution for parent chains.

Both algorithms run to convergence in a number of iterations logarithmic in the longest path. Each iteration is
materialized to shared storage, which truncates lineage and limits the cost of a lost executor to one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from claimhouse.operators.joins import lookup_join
from claimhouse.operators.shaping import union_by_name
from claimhouse.session import materialize, materialize_with_metric


def _deduplicate_edges(
    edges: DataFrame, src_col: str, dst_col: str
) -> tuple[DataFrame, int]:
    """Return the distinct undirected edges, excluding self-loops, and their count."""
    non_loop_edges = edges.where(col(src_col) != col(dst_col))
    canonical_edges = non_loop_edges.select(
        least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
    )
    return materialize_with_metric(canonical_edges.distinct(), "edges", count("*"))


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the minimum hash among itself and its neighbours."""
    a, b = (
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("id"))
        for endpoint in "ab"
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(a, b).alias("candidate")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("candidate")["id"].alias("leader")),
        "leaders",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph given as a two-column edge list.

    Returns `node`, `component` (the component's minimum node ID) and `size` for every node connected to another.

    Each iteration contracts every node into a pseudo-randomly chosen neighbour, which shrinks the graph by a
    constant factor (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges, edge_count = _deduplicate_edges(edges, *edges.columns)
    leader_mappings = [_find_min_hash_neighbours(edges, 0)]
    while edge_count:
        for endpoint, other_endpoint in ("ab", "ba"):
            edges = lookup_join(
                edges,
                leader_mappings[-1].toDF(endpoint, f"{endpoint}_leader"),
                endpoint,
                other_endpoint,
            )
        edges, edge_count = _deduplicate_edges(edges, "a_leader", "b_leader")
        if edge_count:
            leader_mappings.append(
                _find_min_hash_neighbours(edges, len(leader_mappings))
            )

    labels = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        joined = lookup_join(mapping, labels.toDF("leader", "final"), "leader", "node")
        labels = joined.select("node", coalesce("final", "leader").alias("leader"))
    labels = materialize(labels, "labels")
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(labels, components, "leader", "node").drop("leader")


def find_chain_roots(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Resolve each node's root by following `parent_col`. Every parent must exist in `nodes`.

    Returns both columns, `depth` (0 for a root) and `root`, a struct of the root's full row. Uses pointer jumping:
    each iteration replaces a node's ancestor with that ancestor's ancestor and rewrites only unresolved nodes.
    """
    is_root = col(parent_col).isNull()
    is_unresolved = col("root").isNull()
    initial = nodes.select(
        node_col,
        parent_col,
        (~is_root).cast("long").alias("depth"),
        when(is_root, struct("*")).alias("root"),
        col(parent_col).alias("_ancestor"),
    )
    current, unresolved_count = materialize_with_metric(
        initial, "chains", count_if(is_unresolved)
    )
    resolved_dfs: list[DataFrame] = []
    while unresolved_count:
        ancestors = union_by_name([*resolved_dfs, current]).select(
            col(node_col).alias("_ancestor"),
            struct("depth", "root", "_ancestor").alias("_jump"),
        )
        updated = lookup_join(
            current.where(is_unresolved), ancestors, "_ancestor", node_col
        ).select(
            node_col,
            parent_col,
            (col("depth") + col("_jump.depth")).alias("depth"),
            "_jump.root",
            "_jump._ancestor",
        )
        resolved_dfs.append(current.where(~is_unresolved))
        previous_count = unresolved_count
        current, unresolved_count = materialize_with_metric(
            updated, "chains", count_if(is_unresolved)
        )
        if unresolved_count == previous_count:
            raise ValueError(
                f"{unresolved_count} nodes lead to a cycle or to a parent that does not exist."
            )
    return union_by_name([*resolved_dfs, current]).drop("_ancestor")
