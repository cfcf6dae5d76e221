import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from claimhouse.llm import components as module
from claimhouse.llm.batches import assign_all_pairs_slices, map_tiles
from tests.llm.support import brute_force_neighbors_and_components
from tests.support import make_df, rows_of, settings


@pytest.mark.parametrize("last_edges", [2, 1000])
def test_connected_components_of_path_and_star_graphs(spark, monkeypatch, last_edges):
    monkeypatch.setattr(module, "LAST_EDGES", last_edges)
    nodes = random.Random(0).sample(range(30), 30)
    edges = [*pairwise(nodes[:14]), *((nodes[14], node) for node in nodes[14:])]
    _, components = brute_force_neighbors_and_components(
        range(30), lambda u, v: (u, v) in edges or (v, u) in edges
    )
    result_df = module.components(make_df(spark, "x long, y long", *edges, *edges))
    assert rows_of(result_df) == [
        (node, min(component)) for node, component in enumerate(components)
    ]


def test_each_pair_in_bucket_is_compared_in_exactly_one_small_tile(spark):
    def emit_pairs(table, bounds):
        for start, end in pairwise(bounds):
            for left, right in combinations(
                table[start:end].sort_by("id").to_pylist(), 2
            ):
                if left["side"] == -right["side"]:
                    yield pa.record_batch(
                        {
                            "one": [left["id"]],
                            "other": [right["id"]],
                            "size": [end - start],
                        }
                    )

    large_bucket = range(60)
    small_bucket = range(60, 64)
    df = make_df(
        spark,
        "id long, bucket long, slices long",
        *((n, 0, 6) for n in large_bucket),
        *((n, 1, 1) for n in small_bucket)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        pairs = map_tiles(
            assign_all_pairs_slices(df, "id"),
            emit_pairs,
            "one long, other long, size long",
        ).collect()
    assert Counter(row[:2] for row in pairs) == Counter(
        [*combinations(large_bucket, 2), *combinations(small_bucket, 2)]
    )
    assert max(row.size for row in pairs) < 35
