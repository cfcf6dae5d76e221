"""Query plan tests that loads shuffle only keys and leave full rows in their buckets."""

from __future__ import annotations

from datetime import date

import pytest

from claimhouse.entities import CLAIMS, POLICY
from claimhouse.plans.gold import load_gold
from claimhouse.plans.silver import load_silver
from claimhouse.plans.surrogate_keys import get_surrogate_key_table, load_keyed_star
from claimhouse.sources import bucketed
from tests.support import bronze, get_operator_inputs, landed, recorded_writes, rows_of


def load_month(warehouse, month: int) -> None:
    run_date = date(2024, month, 28)
    spark = warehouse.spark
    feeds = {
        POLICY: [
            landed(POLICY, f"P{n}", str(run_date), annual_premium=str(month))
            for n in range(12)
        ],
        CLAIMS: [
            landed(
                CLAIMS,
                f"C{n}",
                str(run_date),
                policy_id=f"P{n}",
                reserve_amount=str(month),
            )
            for n in range(12)
        ],
    }
    for entity, rows in feeds.items():
        load_silver(warehouse, entity, bronze(spark, entity, *rows), run_date)
        load_gold(warehouse, entity, run_date)


def test_surrogate_key_load_does_not_shuffle_full_rows(spark, warehouse, as_if_large):
    load_month(warehouse, 1)
    load_keyed_star(warehouse)
    load_month(warehouse, 2)
    with recorded_writes() as write_plans:
        load_keyed_star(warehouse)
    assert "policy_number" not in get_operator_inputs(
        "Exchange", write_plans["keyed/dim_policy"]
    )
    shuffled_columns = get_operator_inputs("Exchange", write_plans["keyed/fact_claims"])
    assert "policy_key" in shuffled_columns and "claim_number" not in shuffled_columns

    fact_df, policies_df = (
        get_surrogate_key_table(warehouse, entity).read() for entity in (CLAIMS, POLICY)
    )
    key_columns = "policy_id", "scd_start_date", "policy_key"
    assert (
        rows_of(fact_df, *key_columns) == rows_of(policies_df, *key_columns)
        and fact_df.select("policy_key").distinct().count() == 24
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bucketed, "SCANS_BY_BUCKET", 1)
        assert rows_of(warehouse.gold(CLAIMS).read_aligned()) == rows_of(
            warehouse.gold(CLAIMS).read()
        )
