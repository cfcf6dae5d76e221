"""Tests for detecting fraud rings and anomalies injected into a baseline portfolio. All data is synthetic."""

from __future__ import annotations

import math
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import lit, pmod, when, xxhash64

from claimhouse.entities import CLAIMS, CUSTOMER, POLICY
from claimhouse.models.investigation import fraud_rings
from claimhouse.models.queries import claim_anomaly_ranking, fraud_ring_detection
from claimhouse.session import map_in_parallel
from claimhouse.sources.archive import Archive
from tests.support import make_df, landed, rows_of, write_archive


def make_policy(key: str, customer: str | None, agent: str | None) -> dict:
    return landed(
        POLICY,
        key,
        "2024-01-01",
        customer_id=customer,
        agent_id=agent,
        coverage_limit="100000",
    )


def make_claim(
    key: str, policy_id: str | None, modified: str = "2024-03-05", **overrides
) -> dict:
    defaults = {
        "peril_type": "Fire",
        "loss_date": "2024-03-01",
        "fnol_date": "2024-03-03",
        "settlement_amount": "1000",
    }
    return landed(CLAIMS, key, modified, policy_id=policy_id, **defaults | overrides)


@pytest.fixture
def ordinary() -> dict[str, list[dict]]:
    """Return baseline data with one agent for all policies and a 2% fraud rate spread across adjusters."""
    rng = Random(5)
    claims = [
        make_claim(
            f"C{n}",
            f"P{n}",
            adjuster_id=f"J{n % 3}",
            fraud_flag="Y" if n % 50 == 0 else "N",
            settlement_amount=str(rng.randrange(500, 2000)),
        )
        for n in range(600)
    ]
    claims += [
        make_claim("orphan", None, fraud_flag="Y", adjuster_id=" "),
        landed(CLAIMS, "bare", "2024-03-05"),
    ]
    return {
        "bronze_claims": claims,
        "bronze_policy": [make_policy(f"P{n}", f"K{n}", "house") for n in range(600)],
    }


def test_detects_fraud_ring_across_customer_aliases(
    spark, tmp_path, ordinary, as_if_large
):
    aliases = ["X1", "X2", "X3"]
    shared_attributes = {
        "email": "x@mail.test",
        "meta": {"modified_date": "2024-01-01"},
    }
    ordinary["bronze_customer"] = [
        landed(CUSTOMER, alias, None, **shared_attributes) for alias in aliases
    ]
    ordinary["bronze_policy"] += [
        make_policy(f"P{alias}", alias, "crooked") for alias in aliases
    ]
    ordinary["bronze_claims"] += [
        make_claim(f"C{x}", f"P{x}", adjuster_id="bribed", fraud_flag="Y")
        for x in aliases * 2
    ]

    rings_df = fraud_ring_detection(spark, write_archive(tmp_path, **ordinary))
    expected_members = [
        ("adjuster", "bribed"),
        ("agent", "crooked"),
        ("customer", "X1"),
    ]
    assert rows_of(rings_df, "member_role", "member_id") == expected_members

    expected_score = (
        3 * 2 * 3 * math.log(605 / 16)
    )  # Three edges with three fraudulent claims each
    expected_p_value = 6 * (16 / 605) ** 3  # Adjusted for six candidate pairs
    assert rows_of(rings_df.drop("member_role", "member_id").distinct()) == [
        (
            *("adjuster:bribed", 3, 3, Decimal(3000)),
            pytest.approx(expected_score, abs=0.001),
            pytest.approx(expected_p_value),
        )
    ]


def test_single_flagged_customer_of_high_volume_agent_is_not_a_ring(
    spark, tmp_path, ordinary
):
    ordinary["bronze_claims"] += [
        make_claim(f"again {n}", f"P{n}", fraud_flag="N" if n else "Y")
        for n in range(600)
    ]
    assert (
        rows_of(fraud_ring_detection(spark, write_archive(tmp_path, **ordinary))) == []
    )


def test_anomalous_claims_rank_first_with_main_reason(
    spark, tmp_path, ordinary, at_any_size
):
    ordinary["bronze_claims"] += [
        make_claim("huge", "P1", settlement_amount="95000"),
        make_claim("slow", "P2", loss_date="2021-03-01"),
        *(
            make_claim("restless", "P3", f"2024-04-{day:02}", claim_status="Open")
            for day in range(1, 29)
        ),
        *(
            make_claim(
                f"usual for its peril {n}",
                "P4",
                peril_type="Quake",
                settlement_amount="95000",
            )
            for n in range(9)
        ),
    ]
    ranking = (
        claim_anomaly_ranking(spark, write_archive(tmp_path, **ordinary))
        .toPandas()
        .set_index("claim_id")
    )
    assert len(ranking) == len({row["claim_id"] for row in ordinary["bronze_claims"]})
    assert (
        ranking.anomaly_rank
        == ranking.anomaly_score.rank(method="min", ascending=False)
    ).all()

    reasons = ranking[ranking.anomaly_rank <= 3].main_reason.to_dict()
    assert reasons.pop("huge") in ("high incurred", "high percent_of_limit")
    assert reasons == {"slow": "high notice_lag", "restless": "high edits"}


def test_random_fraud_flags_produce_few_false_positives(spark, data_root):
    archive = Archive(spark, str(data_root / "sf0.1"))
    clusters_df = make_df(spark, "customer_id string, cluster_id string")

    def count_ring_members(seed: int) -> int:
        random_flag = when(pmod(xxhash64("claim_id", lit(seed)), lit(40)) == 0, "Y")
        claims_df = archive.current(CLAIMS).withColumn("fraud_flag", random_flag)
        return fraud_rings(claims_df, archive.current(POLICY), clusters_df).count()

    assert sum(map_in_parallel(spark, count_ring_members, range(4))) <= 2
