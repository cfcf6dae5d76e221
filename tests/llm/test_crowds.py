import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from claimhouse.llm import crowds
from claimhouse.llm.batches import map_tiles
from claimhouse.llm.components import components
from tests.llm.support import brute_force_neighbors_and_components
from tests.support import make_df

SLICE_ROWS = 40


def cluster_bucket(spark, positions: list[int]) -> tuple[list[int], int]:
    """Cluster one bucket by linking positions at most 1 apart. Return each row's component ID and the comparison count."""

    def compare_pairs(table, bounds):
        for start, end in pairwise(bounds):
            pairs = [
                (a, b)
                for a, b in combinations(table[start:end].to_pylist(), 2)
                if a["side"] + b["side"] == 0
            ]
            edges = [
                (a["key"], (b if abs(a["place"] - b["place"]) <= 1 else a)["key"])
                for a, b in pairs
            ]
            yield pa.record_batch(
                [
                    pa.array([edge[endpoint] for edge in edges], pa.int64())
                    for endpoint in (0, 1)
                ],
                ["a", "b"],
            )

    rows = [
        (7, -(-len(positions) // SLICE_ROWS), key, position)
        for key, position in enumerate(positions)
    ]
    rows = make_df(spark, "bucket long, slices long, key long, place long", *rows)
    load_per_row = lit(1 / SLICE_ROWS)
    edges_df = crowds.find_spanning_links(
        rows,
        "key",
        load_per_row,
        lambda sliced_df: map_tiles(sliced_df, compare_pairs, "a long, b long"),
    )
    component_by_key = dict(components(edges_df).collect())
    return [
        component_by_key.get(key, key) for key in range(len(positions))
    ], edges_df.count()


def test_dense_cluster_with_few_outliers_needs_linear_comparisons(spark):
    component_ids, num_comparisons = cluster_bucket(spark, [0] * 3000 + [1, 2, 9])
    assert component_ids == [0] * 3002 + [3002]
    assert num_comparisons < 20 * 3000


@pytest.mark.parametrize("scouts_one_in", [8, 10**9])
def test_chains_and_dense_clusters_match_brute_force_with_or_without_sampling(
    spark, monkeypatch, scouts_one_in
):
    monkeypatch.setattr(crowds, "SCOUTS_ONE_IN", scouts_one_in)
    positions = [0] * 90 + [30] * 90 + [70] * 40 + [*range(31)] + [*range(100, 160, 2)]
    random.Random(3).shuffle(positions)
    expected = brute_force_neighbors_and_components(
        positions, lambda a, b: abs(a - b) <= 1
    )[1]
    assert cluster_bucket(spark, positions)[0] == list(map(min, expected))
