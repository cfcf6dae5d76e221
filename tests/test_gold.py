"""Tests for incremental Gold loads, with and without bucketing."""

from __future__ import annotations

from datetime import date

import pytest

from claimhouse.entities import AGENT, CLAIMS, CUSTOMER, ENTITIES, POLICY
from claimhouse.operators.merge import SCD_OPEN_END_DATE
from claimhouse.plans.backfill import backfill
from claimhouse.plans.gold import load_gold, reset_gold
from claimhouse.plans.serving import publish_views
from claimhouse.plans.silver import load_silver, reset_silver
from claimhouse.quality.integrity import audit_scd2_history, find_stale_dimension_keys
from claimhouse.reports.lifecycle import find_reopenings
from claimhouse.reports.reserving import build_history_from_versions
from claimhouse.sources.tables import StagedWrite
from claimhouse.sources.warehouse import Warehouse
from tests.support import bronze, make_df, landed, rows_of, stop_at

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)
MARCH = date(2024, 3, 31)


def upsert_silver_row(
    warehouse: Warehouse, entity, run_date: date, key: str, **values
) -> None:
    """Upsert one row into Silver, using the run date as its modified date."""
    load_silver(
        warehouse,
        entity,
        bronze(warehouse.spark, entity, landed(entity, key, str(run_date), **values)),
        run_date,
    )


def read_premium_history(warehouse: Warehouse) -> list[tuple]:
    return rows_of(
        warehouse.gold(POLICY).read(),
        "policy_id",
        "scd_start_date",
        "scd_end_date",
        "annual_premium",
    )


@pytest.fixture(params=[None, 2], ids=["plain", "bucketed"])
def loaded(request, spark, tmp_path) -> Warehouse:
    """Return a warehouse with one policy loaded into Gold in January."""
    warehouse = Warehouse(spark, str(tmp_path), buckets=request.param)
    upsert_silver_row(warehouse, POLICY, JANUARY, "P1", annual_premium="100")
    load_gold(warehouse, POLICY, JANUARY)
    return warehouse


def test_gold_load_applies_pending_silver_loads_and_is_idempotent(loaded):
    upsert_silver_row(loaded, POLICY, FEBRUARY, "P1", annual_premium="120")
    upsert_silver_row(loaded, POLICY, MARCH, "P2")
    for _ in range(2):
        assert load_gold(loaded, POLICY, MARCH) == 3
    assert read_premium_history(loaded) == [
        ("P1", JANUARY, MARCH, 100),
        ("P1", MARCH, SCD_OPEN_END_DATE, 120),
        ("P2", MARCH, SCD_OPEN_END_DATE, None),
    ]


def test_interrupted_load_leaves_table_unchanged(loaded):
    upsert_silver_row(loaded, POLICY, FEBRUARY, "P1", annual_premium="120")
    with stop_at(StagedWrite, "publish"):
        load_gold(loaded, POLICY, FEBRUARY)
    assert read_premium_history(loaded) == [("P1", JANUARY, SCD_OPEN_END_DATE, 100)]
    assert load_gold(loaded, POLICY, FEBRUARY) == 2


def test_closed_versions_are_not_rewritten_when_bucket_count_changes(spark, loaded):
    closed_files = []
    for run_date, num_buckets in ((FEBRUARY, 3), (MARCH, None)):
        warehouse = Warehouse(spark, loaded.path, num_buckets)
        upsert_silver_row(
            warehouse, POLICY, run_date, "P1", annual_premium=str(run_date.month)
        )
        load_gold(warehouse, POLICY, run_date)
        closed_files.append(set(warehouse.gold(POLICY).read_partition(0).inputFiles()))
    assert set() < closed_files[0] < closed_files[1]
    assert read_premium_history(loaded) == [
        ("P1", JANUARY, FEBRUARY, 100),
        ("P1", FEBRUARY, MARCH, 2),
        ("P1", MARCH, SCD_OPEN_END_DATE, 3),
    ]


def test_catalog_views_show_last_published_gold_snapshot(spark, loaded):
    for run_date in (FEBRUARY, MARCH):
        publish_views(loaded, "star")
        upsert_silver_row(
            loaded, POLICY, run_date, "P1", annual_premium=str(run_date.month)
        )
        load_gold(loaded, POLICY, run_date)
    assert rows_of(spark.table("star.dim_policy"), "annual_premium", "is_current") == [
        (2, 1),
        (100, 0),
    ]

    upsert_silver_row(loaded, CUSTOMER, MARCH, "K1")
    load_gold(loaded, CUSTOMER, MARCH)
    load_gold(loaded, AGENT, MARCH)
    publish_views(loaded, "star")
    for entity in ENTITIES:
        view_df = spark.table(f"star.{entity.gold_name}")
        table_df = loaded.gold(entity).read()
        assert (view_df.dtypes, rows_of(view_df)) == (
            table_df.dtypes,
            rows_of(table_df),
        )


def test_rejects_run_date_before_previous_run(loaded):
    upsert_silver_row(loaded, POLICY, FEBRUARY, "P1", annual_premium="120")
    with pytest.raises(ValueError, match="would overlap"):
        load_gold(loaded, POLICY, date(2024, 1, 1))


def test_history_is_preserved_by_silver_reset_and_cleared_by_gold_reset(loaded):
    reset_silver(loaded)
    upsert_silver_row(loaded, POLICY, JANUARY, "P2", annual_premium="50")
    load_gold(loaded, POLICY, FEBRUARY)
    assert read_premium_history(loaded) == [
        ("P1", JANUARY, SCD_OPEN_END_DATE, 100),
        ("P2", FEBRUARY, SCD_OPEN_END_DATE, 50),
    ]

    reset_gold(loaded)
    assert [len(loaded.gold(entity).read().columns) for entity in ENTITIES] == [
        11,
        15,
        21,
        23,
        25,
    ]
    load_gold(loaded, POLICY, MARCH)
    assert read_premium_history(loaded) == [("P2", MARCH, SCD_OPEN_END_DATE, 50)]


def test_customers_are_upserted_and_never_deleted(warehouse):
    for run_date, key, occupation in (
        (JANUARY, "K1", "Baker"),
        (FEBRUARY, "K2", "Smith"),
        (MARCH, "K1", None),
    ):
        reset_silver(warehouse)
        upsert_silver_row(warehouse, CUSTOMER, run_date, key, occupation=occupation)
        load_gold(warehouse, CUSTOMER, run_date)
    assert rows_of(warehouse.gold(CUSTOMER).read(), "customer_id", "occupation") == [
        ("K1", None),
        ("K2", "Smith"),
    ]


def test_late_arriving_policy_keys_are_resolved_in_next_claim_version(warehouse):
    fact_table = warehouse.gold(CLAIMS)
    upsert_silver_row(
        warehouse, CLAIMS, JANUARY, "C1", policy_id="P1", claim_status="Closed"
    )
    load_gold(warehouse, CLAIMS, JANUARY)
    upsert_silver_row(warehouse, POLICY, FEBRUARY, "P1", agent_id="A1")
    load_gold(warehouse, CLAIMS, FEBRUARY)
    stale_keys_df = find_stale_dimension_keys(
        fact_table.read_partition(1), warehouse.silver(POLICY).read()
    )
    assert rows_of(stale_keys_df) == [("C1", "P1", "agent_id", None, "A1")]

    upsert_silver_row(
        warehouse, CLAIMS, MARCH, "C1", policy_id="P1", claim_status="Reopened"
    )
    load_gold(warehouse, CLAIMS, MARCH)
    assert rows_of(fact_table.read(), "claim_status", "agent_id") == [
        ("Closed", None),
        ("Reopened", "A1"),
    ]
    assert rows_of(
        find_reopenings(build_history_from_versions(fact_table.read())),
        "closed_on",
        "reopened_on",
    ) == [(JANUARY, MARCH)]


def test_scd2_audit_detects_each_violation_type(spark):
    versions_df = make_df(
        spark,
        "policy_id string, scd_start_date date, scd_end_date date, is_current int",
        ("sound", JANUARY, JANUARY, 0),
        ("sound", JANUARY, SCD_OPEN_END_DATE, 1),
        ("gap", JANUARY, FEBRUARY, 0),
        ("gap", MARCH, SCD_OPEN_END_DATE, 1),
        ("twice current", JANUARY, SCD_OPEN_END_DATE, 1),
        ("twice current", MARCH, SCD_OPEN_END_DATE, 1),
        ("never current", JANUARY, MARCH, 0),
    )
    assert rows_of(audit_scd2_history(POLICY, versions_df)) == [
        ("dim_policy", 4, 7, 1, 1, 1, 2)
    ]


def test_backfill_rejects_tables_without_history(warehouse):
    with pytest.raises(ValueError, match="keeps no history"):
        backfill(warehouse, CUSTOMER)
