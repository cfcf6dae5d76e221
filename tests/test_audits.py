"""Tests for audit queries, using synthetic records and hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from claimhouse.entities import CLAIMS, CUSTOMER, POLICY
from claimhouse.periods import YEAR_END_RUN_DATES
from claimhouse.plans import queries as loads
from claimhouse.plans.master import migrate
from claimhouse.quality import queries as quality
from claimhouse.reports import queries as reports
from claimhouse.sources.archive import Archive
from claimhouse.sources.warehouse import Warehouse
from tests.support import landed, rows_of, write_archive

FIRST, SECOND, THIRD = YEAR_END_RUN_DATES
POLICY_TERM_FIELDS = {
    "effective_date": "2023-01-01",
    "expiration_date": "2024-01-01",
    "customer_id": "K1",
    "coverage_limit": "1000",
}
POLICY_FOREIGN_KEYS = {"agent_id": "A1", "coverage_id": "V1"}
CANCELLED_POLICY_FIELDS = {
    "policy_status": "Cancelled",
    "cancellation_date": "2023-06-01",
    "deductible": "5",
    "risk_state": "NM",
}

BRONZE_POLICIES = [
    landed(
        POLICY,
        "P1",
        "2023-01-01",
        "2023-01-31",
        annual_premium="100",
        risk_state=" tx",
        **POLICY_TERM_FIELDS,
        **POLICY_FOREIGN_KEYS,
    ),
    landed(
        POLICY,
        "POL9",
        "2023-06-01",
        "2023-06-30",
        **POLICY_TERM_FIELDS | {"coverage_limit": "9000"},
        **POLICY_FOREIGN_KEYS,
        **CANCELLED_POLICY_FIELDS,
    ),
    landed(
        POLICY,
        "undated",
        None,
        "2023-06-30",
        underwriting_score=" n/a",
        **POLICY_TERM_FIELDS,
    ),
]
BRONZE_CLAIMS = [
    landed(
        CLAIMS, "C1", "2023-07-01", "2023-07-31", policy_id="P1", claim_status="Open"
    ),
    landed(
        CLAIMS,
        "C2",
        "2023-07-05",
        "2023-07-31",
        policy_id="POL9",
        loss_date="2023-06-02",
    ),
    landed(CLAIMS, "C3", "2023-07-02", "2023-07-31", policy_id="undated"),
    # An update, an untracked-column correction with the same modified date, a late update and a late-arriving claim.
    landed(
        CLAIMS,
        "C1",
        "2024-02-01",
        "2024-02-29",
        policy_id="P1",
        loss_date="2024-01-01",
        settlement_amount="1001",
    ),
    landed(
        CLAIMS,
        "C2",
        "2023-07-05",
        "2024-02-29",
        policy_id="POL9",
        loss_date="2023-06-02",
        fnol_date="2023-06-01",
    ),
    landed(CLAIMS, "C3", "2023-07-03", "2024-02-29", policy_id="undated"),
    *[
        landed(
            CLAIMS,
            "C4",
            "2023-07-01",
            "2024-02-29",
            policy_id="POL99",
            reserve_amount="Unknown",
        )
    ]
    * 2,
]


@pytest.fixture(scope="module")
def archive(tmp_path_factory) -> str:
    customer = landed(
        CUSTOMER,
        "K1",
        None,
        "2023-01-31",
        phone="1",
        meta={"modified_date": "2023-01-01"},
    )
    return write_archive(
        tmp_path_factory.mktemp("by_hand"),
        bronze_policy=BRONZE_POLICIES,
        bronze_claims=BRONZE_CLAIMS,
        bronze_customer=[
            customer,
            customer | {"phone": " ", "profile": {"credit_score": "null"}},
        ],
        bronze_agent=[
            {
                "agent_id": "A1",
                "licensed_states": "OK, TX",
                "termination_date": "2023-01-01",
            },
            {},
        ],
        coverages=[
            {
                "coverage_id": "V1",
                "max_limit": Decimal(1000),
                "min_deductible": Decimal(10),
            }
        ],
        source_claims=[
            {
                "claim_id": "C1",
                "modified_date": date(2024, 2, 1),
                "settlement_amount": "1002",
            },
            {
                "claim_id": "C2",
                "modified_date": date(2023, 7, 5),
                "reserve_amount": "0",
                "peril_type": "untracked",
            },
            {"claim_id": "C3", "modified_date": date(2023, 7, 4)},
            {"claim_id": "C9"},
        ],
    )


@pytest.fixture(scope="module")
def stored(spark, archive) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    migrate(warehouse, Archive(spark, archive), YEAR_END_RUN_DATES)
    return warehouse


def test_detects_orphan_claims_and_claims_on_cancelled_policies(spark, archive):
    assert rows_of(
        quality.orphan_claims(spark, archive), "claim_id", "is_orphaned_claim"
    ) == [("C3", "N"), ("C4", "Y")]
    assert rows_of(quality.claims_on_cancelled_policies(spark, archive)) == [
        ("C2", "POL9", date(2023, 6, 2), None, None, date(2023, 6, 1), True)
    ]


def test_issue_counts(spark, archive):
    assert dict(
        rows_of(quality.quality_issue_counts(spark, archive), "issue", "issue_count")
    ) == {
        "duplicate_record": 1,
        "missing_phone": 1,
        "missing_zip": 2,
        "invalid_credit_score": 1,
        "invalid_underwriting_score": 1,
        "missing_reserve": 2,
        "orphan_claim": 2,
        "cancelled_policy": 1,
    }


def test_counts_rows_behind_watermark(spark, archive):
    assert rows_of(quality.rows_behind_mark(spark, archive)) == [
        ("claims", datetime(2023, 7, 31), date(1900, 1, 1), 3, 0, 0, 0, 0, None),
        ("claims", datetime(2024, 2, 29), date(2023, 7, 5), 4, 0, 3, 1, 2, 4),
        ("policy", datetime(2023, 1, 31), date(1900, 1, 1), 1, 0, 0, 0, 0, None),
        ("policy", datetime(2023, 6, 30), date(2023, 1, 1), 2, 1, 0, 0, 0, None),
    ]


def test_rule_violations(spark, archive):
    claims_df = quality.claim_rule_violations(spark, archive)
    policies_df = quality.policy_rule_violations(spark, archive)
    assert rows_of(claims_df, "claim_id", "rule") == [
        ("C1", "loss_after_term"),
        ("C1", "over_limit"),
        ("C2", "notice_before_loss"),
    ]
    assert rows_of(policies_df, "policy_id", "rule") == [
        ("POL9", "agent_unlicensed"),
        ("POL9", "deductible_out_of_range"),
        ("POL9", "limit_out_of_range"),
    ]


def test_source_reconciliation_compares_only_tracked_columns(spark, archive):
    verdicts = rows_of(
        quality.source_warehouse_reconciliation(spark, archive), "record_id", "verdict"
    )
    assert verdicts == [("C1", "differs"), ("C3", "stale"), ("C9", "missing")]


def test_silver_drift_audit_compares_all_columns(spark, stored):
    verdicts = rows_of(
        loads.silver_drift_audit(spark, stored.path), "record_id", "verdict"
    )
    assert verdicts == [("C2", "differs"), ("C3", "stale"), ("C4", "missing")]


def test_failure_log_records_all_columns_for_both_layers(spark, archive):
    log_rows = sorted(loads.validation_failure_log(spark, archive).collect())
    failure_fields = ("FAIL", None, "check_status = FAIL")
    blank_key_message = "Bronze agent failed its check with 2 rows and 1 blank keys; its Silver load was skipped."
    empty_table_message = "Silver agent failed its check with 0 rows and 0 blank keys; its Gold load was skipped."
    run_ids = {row.run_date: row.run_id for row in log_rows}
    assert [tuple(row) for row in log_rows] == [
        record
        for run_date in YEAR_END_RUN_DATES
        for record in (
            (
                run_date,
                "BRONZE",
                "agent",
                run_ids[run_date],
                "Bronze Validation",
                *failure_fields,
                blank_key_message,
            ),
            (
                run_date,
                "GOLD",
                "dim_agent",
                run_ids[run_date],
                "Silver Validation",
                *failure_fields,
                empty_table_message,
            ),
        )
    ]
    assert len(set(run_ids.values()) - {None}) == 3


def test_warehouse_row_counts_kpis_and_audit(spark, stored):
    counts = dict(rows_of(quality.table_row_counts(spark, stored.path)))
    assert [
        counts[name]
        for name in ("bronze_claims", "silver_claims", "fact_claims", "dim_agent")
    ] == [8, 3, 4, 0]
    assert rows_of(loads.gold_stale_dimension_keys(spark, stored.path)) == []
    assert rows_of(loads.gold_kpis_by_load(spark, stored.path)) == [
        (FIRST, 100, 2, 3, 0.0, 1, None),
        (SECOND, 100, 2, 3, 10.01, 0, None),
        (THIRD, 100, 2, 3, 10.01, 0, None),
    ]
    assert rows_of(loads.warehouse_audit(spark, stored.path)) == [
        ("agent", 2, 0, 0, 0, 1, 0, 0, 0),
        ("claims", 8, 3, 4, 3, 1, 1, 0, 0),
        ("coverage", 1, 1, 1, 1, 0, 0, 0, 0),
        ("customer", 2, 1, 1, 1, 0, 0, 0, 0),
        ("policy", 3, 2, 2, 2, 1, 0, 0, 0),
    ]


def test_detects_corrupted_scd_history(spark, stored, warehouse):
    # Corrupt the history: end a claim's first version a day early and leave one policy with no current version.
    fact_df = stored.gold(CLAIMS).read()
    policies_df = stored.gold(POLICY).read()
    warehouse.gold(CLAIMS).replace(
        fact_df.withColumn("scd_end_date", expr("scd_end_date - (1 - is_current)"))
    )
    warehouse.gold(POLICY).replace(
        policies_df.withColumn("is_current", expr("int(policy_id = 'P1')"))
    )
    warehouse.silver(POLICY).replace(stored.silver(POLICY).read())

    violations = rows_of(
        loads.gold_history_audit(spark, warehouse.path),
        "table_name",
        "gaps",
        "badly_ended_keys",
    )
    assert violations == [("dim_policy", 0, 1), ("fact_claims", 1, 0)]
    audit_df = loads.warehouse_audit(spark, warehouse.path).where(
        "broken_histories > 0"
    )
    assert rows_of(audit_df, "entity", "missing_in_gold", "broken_histories") == [
        ("claims", 0, 1),
        ("policy", 1, 1),
    ]


def test_loss_before_reporting_period_adds_triangle_columns(spark, tmp_path):
    old_claim = landed(
        CLAIMS, "C1", "2024-05-01", loss_date="2018-03-01", settlement_amount="900"
    )
    triangle_df = reports.loss_triangle_table(
        spark, write_archive(tmp_path, bronze_claims=[old_claim])
    )
    assert triangle_df.columns[-1] == "year_7" and rows_of(triangle_df) == [
        (2018, *[None] * 6, 900, 900)
    ]


def test_ledger_carries_balance_forward_when_amount_is_unknown(spark, tmp_path):
    amounts = [("100", None), ("N/A", "30"), ("TBD", " "), ("", "-5")]
    records = [
        landed(
            CLAIMS,
            "C1",
            f"2024-01-0{day}",
            f"2024-02-0{day}",
            reserve_amount=reserve,
            settlement_amount=paid,
        )
        for day, (reserve, paid) in enumerate(amounts, start=1)
    ]
    ledger_df = reports.claim_transaction_ledger(
        spark, write_archive(tmp_path, bronze_claims=records * 2)
    )
    assert rows_of(ledger_df, "transaction_no", *ledger_df.columns[-5:]) == [
        (1, 0, 100, 100, 0, 100),
        (2, 30, 0, 30, 30, 100),
        (3, -35, -100, -135, -5, 0),
    ]
