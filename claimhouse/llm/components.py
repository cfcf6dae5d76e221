"""Group duplicates by computing connected components over verified links.

Instead of emitting every verified pair, a task emits each node once, with its link count and its root in a spanning
forest. A thousand near-duplicates therefore produce a thousand rows rather than half a million.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    struct,
)

from claimhouse.llm.arrays import label_components
from claimhouse.llm.batches import column_to_numpy
from claimhouse.operators.graph import connected_components
from claimhouse.operators.joins import lookup_join
from claimhouse.session import materialize, materialize_with_metric

LINKS_SCHEMA = "key long, root long, links long"

# Maximum number of remaining edges (1.6 MB) to process in a single task. Larger graphs use distributed contraction.
LAST_EDGES = 100_000


class SpanningForest:
    """Tracks the root and link count of each row in a task's table. Row `i` represents `copies[i]` identical inputs."""

    def __init__(self, keys: np.ndarray, copies: np.ndarray):
        self.keys, self.copies = keys, copies
        self.root = np.arange(len(keys))
        self.links = np.zeros(len(keys), np.int64)

    def add_tile(
        self, start: int, end: int, one: np.ndarray, other: np.ndarray
    ) -> None:
        """Record all links among rows `start..end - 1`. Pass each link once, with endpoints relative to `start`."""
        num_rows = end - start
        copies = self.copies[start:end]
        self.root[start:end] = start + label_components(num_rows, one, other)
        self.links[start:end] = np.bincount(one, copies[other], num_rows) + np.bincount(
            other, copies[one], num_rows
        )

    def to_batch(self) -> pa.RecordBatch:
        has_links = self.links > 0
        return pa.record_batch(
            {
                "key": self.keys[has_links],
                "root": self.keys[self.root[has_links]],
                "links": self.links[has_links],
            }
        )


def _find_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := [
        np.stack([column_to_numpy(batch, "a"), column_to_numpy(batch, "b")])
        for batch in batches
    ]:
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[
                    label_components(len(nodes), *endpoints.reshape(2, -1))
                ],
            }
        )


def components(edges: DataFrame) -> DataFrame:
    """Return each linked `node` with its `component`, the minimum node ID in its connected component.

    `edges` must be a materialized two-column edge list. The graph consists mostly of stars, so contracting each node
    into its minimum neighbour leaves few edges.
    """
    edges = edges.toDF("a", "b").where("a != b")
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), least("a", "b").alias("leader")
    )
    leaders = materialize(
        endpoints.groupBy("node").agg(F.min("leader").alias("leader")), "leaders"
    )
    for endpoint, other_endpoint in ("ab", "ba"):
        edges = lookup_join(
            edges,
            leaders.toDF(endpoint, f"{endpoint}_leader"),
            endpoint,
            other_endpoint,
        )
    contracted_edges = (
        edges.select("a_leader", "b_leader").toDF("a", "b").where("a != b").distinct()
    )
    contracted_edges, num_edges = materialize_with_metric(
        contracted_edges, "edges", count("*")
    )
    if not num_edges:
        return leaders.toDF("node", "component")

    if num_edges > LAST_EDGES:
        merged = connected_components(contracted_edges).drop("size")
    else:
        merged = contracted_edges.coalesce(1).mapInArrow(
            _find_local_components, "node long, component long"
        )
    labelled = lookup_join(
        leaders,
        materialize(merged, "merged").toDF("leader", "component"),
        "leader",
        "node",
    )
    return labelled.select("node", coalesce("component", "leader").alias("component"))


def assign_duplicate_groups(distinct_inputs: DataFrame, links: DataFrame) -> DataFrame:
    """Add `n_links`, `component_id` and `component_key` to each distinct input and materialize the result.

    `distinct_inputs` has each input's `key`, number of `copies` and `first_id`; `links` is the `SpanningForest` output.
    Link counts include exact duplicates, both of linked inputs and of the input itself. Each component is identified
    by its minimum ID and that ID's key.
    """
    link_counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    labelled = (
        components(links.select("key", "root"))
        .toDF("key", "component")
        .join(link_counts, "key")
    )
    linked = materialize(
        labelled.join(distinct_inputs.select("key", "first_id"), "key"), "linked"
    )
    canonical = F.min(struct(isnull("first_id"), "first_id", "key")).alias("first")
    assignments = lookup_join(
        linked, linked.groupBy("component").agg(canonical), "component", "key"
    ).select("key", "links", "first")
    groups = distinct_inputs.join(assignments, "key", "left").select(
        *distinct_inputs.columns,
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        coalesce("first.first_id", "first_id").alias("component_id"),
        coalesce("first.key", "key").alias("component_key"),
    )
    return materialize(groups, "groups")
