"""Tests that approximate queries stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from claimhouse.quality.queries import approx_hot_keys, approx_key_profile
from claimhouse.reports.queries import (
    approx_claiming_policies_rolling,
    approx_settlement_quantiles,
)
from tests.support import run_sql


@pytest.fixture(params=["large", "messy", "empty"])
def archive(request, data_root) -> str:
    return (
        str(data_root / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(f"{request.param}_archive")
    )


def read_bronze_column(archive: str, table: str, column: str) -> list[str | None]:
    return pq.read_table(f"{archive}/bronze_{table}.parquet", columns=[column])[
        column
    ].to_pylist()


def is_filled(text: str | None) -> bool:
    return bool(text and text.strip(" "))


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def current_claims(archive: str, columns: str) -> list[dict]:
    return run_sql(
        archive, "current_claims", f"SELECT {columns} FROM result"
    ).to_pylist()


def test_key_profile(spark, archive):
    profile = approx_key_profile(spark, archive).collect()
    assert len(profile) == 8
    for row in profile:
        values = read_bronze_column(archive, row.table_name, row.column_name)
        non_blank_values = list(filter(is_filled, values))
        assert row[2:] == (
            len(values),
            len(values) - len(non_blank_values),
            approx_count(len(set(non_blank_values))),
        )


def test_hot_keys(spark, archive):
    hot_keys = approx_hot_keys(spark, archive).collect()
    for table, column in (("claims", "policy_id"), ("policy", "agent_id")):
        counts = Counter(filter(is_filled, read_bronze_column(archive, table, column)))
        total, reported = counts.total(), {
            row.key_value: row for row in hot_keys if row.table_name == table
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * total
        } <= set(reported)
        for value, row in reported.items():
            assert counts[value] >= 0.005 * total
            assert row[2:] == (
                column,
                pytest.approx(counts[value], abs=0.005 * total),
                total,
            )


def test_settlement_quantiles(spark, archive):
    settlements_by_peril: dict[str | None, list] = {}
    for claim in current_claims(archive, "peril_type, claim_status, settlement_amount"):
        if claim["claim_status"] == "Closed" and claim["settlement_amount"] is not None:
            settlements_by_peril.setdefault(claim["peril_type"], []).append(
                claim["settlement_amount"]
            )

    estimates = approx_settlement_quantiles(spark, archive).collect()
    assert len(estimates) == len(settlements_by_peril)
    for row in estimates:
        amounts = sorted(settlements_by_peril[row.peril_type])
        assert row.claim_count == len(amounts)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert any(
                abs(rank - quantile * len(amounts)) <= 0.001 * len(amounts) + 1
                for rank in ranks
            )


def test_claiming_policies(spark, archive):
    policies_by_month: dict[pd.Period, list] = {}
    for claim in current_claims(archive, "policy_id, loss_date"):
        if claim["loss_date"] and is_filled(claim["policy_id"]):
            policies_by_month.setdefault(pd.Period(claim["loss_date"], "M"), []).append(
                claim["policy_id"]
            )

    estimates = approx_claiming_policies_rolling(spark, archive).collect()
    assert len(estimates) == len(policies_by_month)
    for row in estimates:
        month = pd.Period(row.loss_month, "M")
        rolling_policies = {
            policy
            for lag in range(12)
            for policy in policies_by_month.get(month - lag, [])
        }
        assert row[1:] == (
            len(policies_by_month[month]),
            approx_count(len(set(policies_by_month[month]))),
            approx_count(len(rolling_policies)),
        )
