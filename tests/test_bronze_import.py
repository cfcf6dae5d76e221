"""Tests that importing externally landed batches avoids unnecessary shuffles."""

from __future__ import annotations

from pathlib import Path

import pytest

from claimhouse.entities import CLAIMS
from claimhouse.plans.bronze import import_landings
from tests.support import bronze, landed, get_executed_plan, recorded_writes, rows_of


@pytest.mark.parametrize(("count", "is_shuffled"), [(12, True), (9000, False)])
def test_shuffles_only_to_avoid_small_files(spark, warehouse, count, is_shuffled):
    dates = ("2024-01-05", "2024-02-05")
    original_conf = spark.conf.getAll
    df = bronze(
        spark,
        CLAIMS,
        *(landed(CLAIMS, f"C{n}", dates[0], dates[n % 2]) for n in range(count)),
    )
    with recorded_writes() as writes:
        assert import_landings(warehouse, CLAIMS, df) == count
    assert ("Exchange" in get_executed_plan(writes["bronze/claims"])) == is_shuffled
    assert len(list(Path(warehouse.path).rglob("part-*"))) == (
        2 if is_shuffled else 2 * df.rdd.getNumPartitions()
    )
    assert rows_of(warehouse.bronze(CLAIMS), "claim_id", "landed_at") == rows_of(
        df, "claim_id", "landed_at"
    )
    assert spark.conf.getAll == original_conf
