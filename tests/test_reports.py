"""Tests for the reports, using datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest

from claimhouse.entities import CLAIMS, POLICY
from claimhouse.operators.records import build_daily_history, get_latest_records
from claimhouse.reports import dashboard, lifecycle, profitability, renewals, reserving
from tests.support import bronze, make_df, landed, rows_of


def current(spark, entity, columns: str, *rows: tuple):
    """Build cleansed records from tuples of a key and the raw values for the space-separated `columns`."""
    records = [
        landed(entity, key, "2024-01-01", **dict(zip(columns.split(), values)))
        for key, *values in rows
    ]
    return get_latest_records(entity, bronze(spark, entity, *records))


@pytest.fixture
def history(spark):
    """Daily claim history: C1 is paid in installments, closed and reopened; C2 first appears the year after its loss."""
    columns = ("loss_date", "claim_status", "reserve_amount", "settlement_amount")
    updates = [
        ("C1", "2022-03-01", "2022-02-01", "Open", "100", None),
        ("C1", "2022-09-01", "2022-02-01", "Open", "60", "40"),
        ("C1", "2024-01-10", "2022-02-01", "Closed", "0", "90"),
        ("C1", "2024-02-09", "2022-02-01", "Reopened", "30", "95"),
        ("C2", "2023-01-05", "2022-12-30", "Open", "10", None),
        ("C2", "2023-01-25", "2022-12-30", "Closed", "0", "25"),
    ]
    records = [
        landed(CLAIMS, key, day, day, **dict(zip(columns, values)))
        for key, day, *values in updates
    ]
    return build_daily_history(CLAIMS, bronze(spark, CLAIMS, *records))


def test_premium_is_counted_once_and_orphan_claims_count_only_in_portfolio_totals(
    spark,
):
    policy_rows = [("P1", "Home", "400"), ("P2", "Home", "600"), ("P3", "Farm", None)]
    policies = current(spark, POLICY, "line_of_business annual_premium", *policy_rows)
    claim_rows = [
        ("C1", "P1", "100"),
        ("C2", "P1", "150"),
        ("C3", "P3", "N/A"),
        ("C4", "gone", "500"),
    ]
    claims = current(spark, CLAIMS, "policy_id settlement_amount", *claim_rows)
    assert rows_of(profitability.loss_ratio(claims, policies, "line_of_business")) == [
        ("Farm", 1, 1, 0, 0, None),
        ("Home", 2, 2, 1000, 250, 0.25),
    ]
    assert rows_of(dashboard.build_executive_summary(claims, policies)) == [
        (1000, 3, 4, 0.75, 0, None)
    ]


def test_premium_is_earned_daily_until_cancellation(spark):
    columns = "effective_date expiration_date cancellation_date annual_premium"
    policies = current(
        spark, POLICY, columns, ("P1", "2024-01-22", "2025-01-22", "2024-03-06", "730")
    )
    assert rows_of(
        profitability.compute_earned_premium(policies, date(2024, 12, 31)).drop(
            "line_of_business"
        )
    ) == [
        (date(2024, 1, 1), 1, 1, 10, 20.0),
        (date(2024, 2, 1), 1, 1, 29, 58.0),
        (date(2024, 3, 1), 1, 0, 5, 10.0),
    ]


def test_development_triangle_forward_fills_balances_without_double_counting(history):
    triangle = reserving.build_development_triangle(history, last_year=2024)
    assert rows_of(triangle) == [
        (2022, 0, 1, 40, 60),
        (2022, 1, 2, 65, 60),
        (2022, 2, 2, 120, 30),
    ]


def test_chain_ladder_uses_volume_weighted_factors(spark):
    cells = [
        (2021, 0, 100),
        (2021, 1, 200),
        (2021, 2, 250),
        (2022, 0, 300),
        (2022, 1, 400),
        (2023, 0, 80),
    ]
    triangle = make_df(
        spark, "loss_year int, development_year int, settled_total int", *cells
    )
    assert rows_of(reserving.project_chain_ladder(triangle)) == [
        (2021, 2, 250, 1.0, 250.0),
        (2022, 1, 400, 1.25, 500.0),
        (2023, 0, 80, 1.5 * 1.25, 150.0),
    ]


def test_month_end_reserves_include_only_unresolved_claims(history):
    assert rows_of(
        reserving.compute_month_end_inventory(
            history, date(2023, 12, 1), date(2024, 2, 1)
        )
    ) == [
        (date(2023, 12, 31), 2, 1, 60, 65),
        (date(2024, 1, 31), 2, 0, 0, 115),
        (date(2024, 2, 29), 2, 1, 30, 120),
    ]


def test_status_duration_is_measured_from_first_day_in_status(history):
    assert rows_of(lifecycle.summarize_status_transitions(history)) == [
        ("Closed", "Reopened", 1, 1, 30.0, 30),
        ("Open", "Closed", 2, 2, (680 + 20) / 2, 680),
    ]
    assert rows_of(lifecycle.find_reopenings(history)) == [
        ("C1", 1, date(2024, 1, 10), date(2024, 2, 9), 30, 90, 95)
    ]


def test_closure_curve_treats_open_claims_as_censored(spark):
    claim_rows = [
        ("closed after 10 days", "2024-01-01", "2024-01-11"),
        ("open for 15 days", "2024-01-16", None),
        ("closed after 20 days", "2024-01-01", "2024-01-21"),
        ("open for 30 days", "2024-01-01", None),
        ("closed before its loss", "2024-01-05", "2024-01-01"),
    ]
    claims = current(spark, CLAIMS, "loss_date close_date", *claim_rows)
    curve = lifecycle.compute_closure_curve(claims, date(2024, 1, 31), ages=(5, 10, 25))
    assert rows_of(curve.drop("peril_type")) == [
        (5, 4, 0, 1.0),
        (10, 4, 1, 3 / 4),
        (25, 1, 2, 3 / 4 * 1 / 2),
    ]


def test_renewals_require_continuous_customer_coverage(spark):
    policy_rows = [
        ("P1", "K1", "V1", "2021-06-01", "2022-06-01"),
        ("P2", "K1", "V1", "2022-06-01", "2023-06-01"),
        ("P3", "K1", "V1", "2022-06-01", "2023-01-01"),
        ("P4", "K1", "V1", "2023-06-01", "2024-06-01"),
        ("P5", "K1", "V1", "2024-06-02", "2024-06-02"),
    ]
    policies = current(
        spark,
        POLICY,
        "customer_id coverage_id effective_date expiration_date",
        *policy_rows,
    )
    retention = renewals.compute_retention(policies, date(2024, 12, 31))
    assert rows_of(retention.drop("line_of_business")) == [
        (2022, 1, 1, 1.0),
        (2023, 2, 1, 0.5),
        (2024, 2, 0, 0.0),
    ]
    assert rows_of(renewals.build_renewal_chains(policies).drop("first_premium")) == [
        ("P1", None, "P1", 1),
        ("P2", "P1", "P1", 2),
        ("P3", "P1", "P1", 2),
        ("P4", "P2", "P1", 3),
        ("P5", None, "P5", 1),
    ]
