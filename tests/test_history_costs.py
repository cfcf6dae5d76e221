"""Query plan tests that rebuilding and streaming history avoid unnecessary sorts and shuffles."""

from __future__ import annotations

from claimhouse.entities import CLAIMS, POLICY
from claimhouse.plans.backfill import rebuild_and_publish
from tests.support import bronze, get_operator_inputs, landed, recorded_writes, rows_of


def test_claims_rebuild_shuffles_twice_and_packs_payload_columns(spark, warehouse):
    days = "2024-01-05", "2024-02-05"
    feeds = {
        POLICY: [landed(POLICY, "P1", day, day, agent_id=day) for day in days],
        CLAIMS: [
            landed(
                CLAIMS,
                "C1",
                day,
                day,
                policy_id="P1",
                claim_status=day,
                peril_type="Hail",
            )
            for day in days
        ],
    }
    with recorded_writes() as write_plans:
        rebuild_and_publish(
            warehouse, lambda entity: bronze(spark, entity, *feeds[entity])
        )
    fact_plan = write_plans["gold/fact_claims"]
    assert get_operator_inputs("Exchange", fact_plan).count(
        "claim_id"
    ) == 2 and "peril_type" not in get_operator_inputs("Window", fact_plan)
    gold_rows = rows_of(
        warehouse.gold(CLAIMS).read(), "claim_status", "agent_id", "peril_type"
    )
    assert gold_rows == [(day, day, "Hail") for day in days]
