import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from claimhouse.llm.mixing import (
    allocate_capped_targets,
    mix_sources,
    explode_copies,
    round_robin_weights,
    word_count,
)
from claimhouse.llm.queries import source_mix
from tests.llm.support import run_with_empty_input_check
from tests.support import make_df, rows_of


def group_by_source(rows) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def test_redistributes_excess_until_no_source_exceeds_cap():
    assert allocate_capped_targets([100, 100], [1, 3], 200, 3) == [50, 150]
    assert allocate_capped_targets([880, 110, 10, 0], [1, 1, 2, 3], 1000, 3) == [
        640,
        330,
        30,
        0,
    ]
    assert allocate_capped_targets([10, 10], [0, 1], 100, 3) == [0, 30]


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, "a b\tc\n", "B")] * 2,
        *((doc_id, "w " * 50, "a") for doc_id in range(10, 20)),
        (None, "x y " * 94, None),
        (2, None, "é"),
        (3, "", "a"),
    ]

    def transform(docs):
        conflicting_df = docs.withColumns({"size": lit("?"), "lot": lit(7)})
        return mix_sources(
            conflicting_df, round_robin_weights(1, 2, 3), word_count("text")
        )

    groups = group_by_source(
        run_with_empty_input_check(
            spark, "doc_id long, text string, source string", rows, transform
        )
    )
    summary = {
        source: (group[0].source_size, group[0].target, sum(row.taken for row in group))
        for source, group in groups.items()
    }
    assert summary == {
        "B": (6, 18, 18),
        "a": (500, 388, 400),
        "é": (0, 0, 0),
        None: (94, 194, 188),
    }
    assert {row.lot for rows in groups.values() for row in rows} == {7}


def test_copy_counts_follow_exponential_tilt_regardless_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(0)
    rows = [
        (doc_id, "hot" if doc_id % 3 else "rare", rng.choice([1, 20, 20, 20, 50, 300]))
        for doc_id in range(9000)
    ]
    docs = make_df(
        spark,
        "doc_id long, source string, tokens long",
        *rows,
        (-1, "hot", 200_000),
        (-2, "unwanted", 5),
    )
    mixed_df, repartitioned_df = (
        mix_sources(df, {"hot": 1, "rare": 1}, col("tokens"))
        for df in (docs, docs.repartition(5))
    )
    assert rows_of(mixed_df) == rows_of(repartitioned_df)

    groups = group_by_source(mixed_df.collect())
    assert groups.pop("unwanted")[0].copies == 0
    for group in groups.values():
        counts, low, high = Counter(row.size for row in group), -1.0, 1.0

        def sampling_rate(size: int) -> float:
            return math.exp(min((low + high) / 2 * size, math.log(3)))

        for _ in range(60):
            is_below_target = (
                sum(
                    count * size * sampling_rate(size) for size, count in counts.items()
                )
                < group[0].target
            )
            low, high = (
                ((low + high) / 2, high) if is_below_target else (low, (low + high) / 2)
            )
        assert sum(row.taken for row in group) == pytest.approx(
            group[0].target, rel=0.003
        )
        for size, count in counts.items():
            assert sum(
                row.copies for row in group if row.size == size
            ) / count == pytest.approx(sampling_rate(size), abs=0.05)


def test_explode_copies_emits_one_row_per_copy(spark):
    assert rows_of(
        explode_copies(make_df(spark, "id int, copies long", (1, 0), (2, 2)))
    ) == [(2, 2, 1), (2, 2, 2)]


def test_each_source_is_within_tolerance_of_target_on_sample_data(
    spark, sample_archive
):
    for group in group_by_source(source_mix(spark, sample_archive).collect()).values():
        assert group[0].source_size == sum(row.size for row in group)
        assert sum(row.taken for row in group) == pytest.approx(
            group[0].target, rel=0.01
        )
        assert all(0 <= row.taken <= 3 * row.size for row in group)
