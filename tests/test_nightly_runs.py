"""Tests for nightly runs with little or no new data. All records are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

from claimhouse.entities import AGENT, CLAIMS, CUSTOMER, POLICY
from claimhouse.periods import INITIAL_WATERMARK
from claimhouse.plans import queries
from claimhouse.plans.bronze import ingest_changes
from claimhouse.plans.gold import load_gold
from claimhouse.plans.quarantine import load_with_quarantine
from claimhouse.plans.silver import SilverOptions, load_silver, run_silver_layer
from claimhouse.plans.surrogate_keys import get_surrogate_key_table, load_keyed_star
from claimhouse.session import map_in_parallel
from claimhouse.sources.archive import Archive
from tests.support import bronze, landed, rows_of, write_archive


def test_retry_with_empty_source_removes_its_batch(spark, warehouse, tmp_path):
    claim = {"claim_id": "C1", "modified_date": date(2024, 1, 5)}
    for attempt, rows in (("first", [claim]), ("retry", [])):
        source = Archive(spark, write_archive(tmp_path / attempt, source_claims=rows))
        assert ingest_changes(
            warehouse, source, CLAIMS, datetime(2024, 1, 31)
        ).rows == len(rows)
        assert warehouse.bronze(CLAIMS).count() == len(rows)


def test_empty_increment_passes_unless_never_loaded_and_files_without_timestamp_are_always_read(
    spark, warehouse
):
    feeds = {
        CLAIMS: [landed(CLAIMS, "C1", "2024-01-05", "2024-01-31")],
        CUSTOMER: [landed(CUSTOMER, "K1", "2024-01-05", INITIAL_WATERMARK.isoformat())],
    }
    for run_date in (date(2024, 1, 31), date(2024, 2, 29)):
        options = SilverOptions(landed_since=run_date)
        runs = run_silver_layer(
            warehouse,
            run_date,
            lambda entity: bronze(spark, entity, *feeds.get(entity, [])),
            options,
        )
        assert [
            (run.table_name, run.check_status, run.silver_rows) for run in runs[2:]
        ] == [
            ("customer", "PASS", 1),
            ("policy", "FAIL", 0),
            ("claims", "PASS", 1),
        ]
    assert ("claims",) not in rows_of(warehouse.validation_log.read(), "table_name")


def test_lookback_recovers_late_updates_on_watermark_date_but_not_earlier(
    spark, tmp_path
):
    rows = [
        landed(CLAIMS, "C1", "2023-12-30", "2023-12-31", claim_status="Open"),
        landed(
            CLAIMS,
            "C1",
            "2023-12-30",
            "2024-01-31",
            claim_status="Closed",
            reserve_amount="5",
        ),
        landed(CLAIMS, "C2", "2023-12-29", "2024-01-31"),
    ]
    merged_df = queries.silver_lookback_merge(
        spark, write_archive(tmp_path, bronze_claims=rows)
    )
    assert rows_of(merged_df) == [("claims", "C1", date(2023, 12, 30), "Closed", 5)]


def make_policy(
    key: str | None, modified: str | None, premium: str, customer: str | None = "K1"
) -> dict:
    return landed(
        POLICY,
        key,
        modified,
        annual_premium=premium,
        customer_id=customer,
        agent_id="A1",
    )


def test_quarantine_assigns_first_matching_outcome_and_invalid_rows_never_supersede_valid_rows(
    spark, warehouse, tmp_path
):
    rows = [
        *[make_policy("P1", "2024-02-01", "20") | {"underwriting_score": "N/A"}] * 2,
        make_policy("P1", "2024-01-01", "10"),
        make_policy("P1", "2024-03-01", "a lot"),
        make_policy("P2", "2024-02-30", "1"),
        make_policy("P3", " ", "2"),
        make_policy("P4", None, "a lot", customer=""),
        make_policy(" ", None, "4", customer=None),
    ]
    agents = [{"agent_id": "A1", "ytd_premium_written": "7"}]
    archive_path = write_archive(
        tmp_path / "archive", bronze_policy=rows, bronze_agent=agents
    )
    assert rows_of(queries.silver_quarantine_load(spark, archive_path)) == [
        ("agent", "loaded", 1, 1, 7),
        ("policy", "blank_customer", 1, 1, 0),
        ("policy", "blank_key", 1, 0, 4),
        ("policy", "loaded", 1, 1, 20),
        ("policy", "superseded", 2, 1, 30),
        ("policy", "undated", 1, 1, 2),
        ("policy", "unreadable", 2, 2, 1),
    ]
    for _ in range(2):
        assert load_with_quarantine(
            warehouse, POLICY, bronze(spark, POLICY, *rows), date(2024, 6, 30)
        ) == (1, 5)
    quarantined_rows = rows_of(
        warehouse.quarantine(POLICY).read(),
        "policy_id",
        "annual_premium",
        "reason",
        "run_date",
    )
    assert len(quarantined_rows) == 5 and quarantined_rows[1] == (
        "P1",
        "a lot",
        "unreadable",
        date(2024, 6, 30),
    )


def test_surrogate_keys_are_stable_across_updates_reloads_and_reruns(spark, warehouse):
    def run_pipeline(month: int, agent_id: str, premium: str, status: str) -> None:
        run_date = date(2024, month, 28)
        feeds = {
            AGENT: [{"agent_id": agent_id}],
            POLICY: [make_policy("P1", str(run_date), premium)],
            CLAIMS: [
                landed(
                    CLAIMS, "C1", str(run_date), policy_id="P1", claim_status=status
                ),
                landed(CLAIMS, "orphan", str(run_date)),
            ],
        }
        map_in_parallel(
            spark,
            lambda entity: load_silver(
                warehouse, entity, bronze(spark, entity, *feeds[entity]), run_date
            ),
            feeds,
        )
        map_in_parallel(
            spark, lambda entity: load_gold(warehouse, entity, run_date), feeds
        )
        load_keyed_star(warehouse)

    def read_keyed_tables() -> tuple[list[tuple], ...]:
        fact_df, policies_df, agents_df = (
            get_surrogate_key_table(warehouse, entity).read()
            for entity in (CLAIMS, POLICY, AGENT)
        )
        return (
            rows_of(
                fact_df,
                "claim_id",
                "is_current",
                "policy_start_date",
                "policy_key",
                "agent_key",
                "customer_key",
            ),
            rows_of(policies_df, "is_current", "policy_key"),
            rows_of(agents_df, "agent_id", "agent_key"),
        )

    run_pipeline(1, "A1", "10", "Open")
    _, [(_, first_policy_key)], [(_, first_agent_key)] = read_keyed_tables()
    run_pipeline(2, "A2", "20", "Closed")
    fact_rows, policy_rows, agent_rows = before_rerun = read_keyed_tables()
    assert (
        policy_rows[0] == (0, first_policy_key)
        and policy_rows[1][1] > first_policy_key > 0
    )
    assert (
        agent_rows[0] == ("A1", first_agent_key)
        and agent_rows[1][1] > first_agent_key > 0
    )
    assert fact_rows == [
        ("C1", 0, date(2024, 1, 28), first_policy_key, first_agent_key, 0),
        ("C1", 1, date(2024, 2, 28), policy_rows[1][1], 0, 0),
        ("orphan", 1, None, 0, 0, 0),
    ]
    load_keyed_star(warehouse)
    assert read_keyed_tables() == before_rerun


def test_initial_incremental_and_no_op_loads_end_to_end(spark, tmp_path):
    def make_source_line(line_no: int, key: str) -> dict:
        fields = {
            "policy_id": key,
            "policy_number": "1",
            "customer_id": "K1",
            "annual_premium": "100",
        }
        text = "|".join(
            (fields | {"modified_date": "2021-06-01"}).get(name, "")
            for name in POLICY.source.names
        )
        return {
            "file_name": "policies",
            "line_no": line_no,
            "entity": "policy",
            "line": text,
        }

    updated_policy = {
        "policy_id": "P1",
        "customer_id": "K1",
        "annual_premium": Decimal(150),
        "modified_date": date(2026, 1, 2),
    }
    customer_file = {
        "file_name": "a",
        "body": json.dumps([{"id": "K1", "meta": {"modifiedDate": "2026-01-03"}}]),
    }
    lines = [make_source_line(2, "P1"), make_source_line(3, "archived")]
    archive_path = write_archive(
        tmp_path,
        source_lines=lines,
        source_policy=[updated_policy],
        customer_files=[customer_file],
    )

    report = rows_of(queries.warehouse_incremental_run(spark, archive_path))
    initial_run, incremental_run, no_op_run = (
        [row[1:] for row in report[start : start + 5]] for start in (0, 5, 10)
    )
    assert initial_run[3:] == [
        ("customer", 0, "FAIL", 0, INITIAL_WATERMARK, 0, 0, None),
        ("policy", 2, "PASS", 2, datetime(2021, 6, 1), 2, 2, 200),
    ]
    assert incremental_run[3:] == [
        ("customer", 1, "PASS", 1, datetime(2026, 1, 3), 1, 1, None),
        ("policy", 3, "PASS", 2, datetime(2026, 1, 2), 3, 2, 250),
    ]
    assert no_op_run == incremental_run and len(report) == 15
