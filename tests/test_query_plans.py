"""Tests for the physical plan properties that determine how jobs scale on a large cluster."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest

from claimhouse.catalog import discover_queries
from claimhouse.entities import CLAIMS, POLICY
from claimhouse.operators.shaping import filter_landed_through
from claimhouse.plans.backfill import rebuild_versions
from claimhouse.plans.bronze import import_landings
from claimhouse.plans.gold import load_gold
from claimhouse.plans.silver import get_incoming_records, load_silver
from claimhouse.quality import queries as quality
from claimhouse.reports import queries as reports
from claimhouse.sources.archive import Archive
from claimhouse.sources.tables import Table
from claimhouse.sources.warehouse import Warehouse
from tests.support import bronze, landed, get_executed_plan, settings

READ_ONLY_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__ in (reports.__name__, quality.__name__)
}


def shuffle_keys(plan: str) -> list[str]:
    """Return the first partitioning key of each hash shuffle, in execution order."""
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)[::-1]


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_queries_avoid_python_udfs_cross_joins_and_collect_aggregates(
    spark, messy_archive, name
):
    plan = get_executed_plan(READ_ONLY_QUERIES[name](spark, messy_archive))
    assert not re.findall(
        r"EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin|collect_(?:list|set)",
        plan,
    )


def test_claims_by_status_prunes_columns_and_deduplicates_before_shuffle(
    spark, sample_archive
):
    plan = get_executed_plan(reports.claims_by_status(spark, sample_archive))
    assert (
        "struct<claim_id:string,claim_status:string,modified_date:string,landed_at:timestamp_ntz>"
        in plan
    )
    assert re.search(
        r"Exchange hashpartitioning\(claim_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_loss_ratio_join_adds_no_extra_shuffle(spark, sample_archive, as_if_large):
    plan = get_executed_plan(reports.loss_ratio_by_line(spark, sample_archive))
    assert shuffle_keys(plan) == [
        "claim_id",
        "policy_id",
        "policy_id",
        "line_of_business",
    ]


def test_history_uses_one_shuffle_and_one_sort(spark, sample_archive):
    daily_plan = get_executed_plan(reports.reopened_claims(spark, sample_archive))
    backfill_plan = get_executed_plan(
        rebuild_versions(POLICY, Archive(spark, sample_archive).bronze)
    )
    assert (shuffle_keys(daily_plan), daily_plan.count("Sort [")) == (["claim_id"], 1)
    assert (shuffle_keys(backfill_plan), backfill_plan.count("Sort [")) == (
        ["policy_id"],
        1,
    )


def test_watermark_filter_is_pushed_down_for_typed_and_raw_tables(
    spark, sample_archive
):
    archive = Archive(spark, sample_archive)
    watermark = datetime(2024, 5, 6)
    assert "GreaterThan(modified_date,2024-05-06)" in get_executed_plan(
        archive.extract(CLAIMS, watermark)
    )
    incoming_df = get_incoming_records(
        CLAIMS, archive.bronze(CLAIMS), date(2025, 1, 1), watermark
    )
    assert "GreaterThan(modified_date,2024-05-06)" in get_executed_plan(incoming_df)


def test_landing_date_filter_prunes_partitions(spark, warehouse):
    rows = [
        landed(POLICY, "P1", "2024-01-01", day)
        for day in ("2024-01-31", "2024-02-29", "2024-03-31")
    ]
    import_landings(warehouse, POLICY, bronze(spark, POLICY, *rows))
    filtered_df = filter_landed_through(
        warehouse.bronze(POLICY), date(2024, 2, 29), since=date(2024, 2, 1)
    )
    assert "DataFilters: []" in get_executed_plan(
        filtered_df
    ) and "PartitionFilters: []" not in get_executed_plan(filtered_df)
    assert filtered_df.count() == 1


def test_merge_uses_one_join_without_shuffling_target(
    spark, tmp_path, monkeypatch, as_if_large
):
    warehouse = Warehouse(spark, str(tmp_path))
    plans = []
    original_stage = Table.stage

    def spy_stage(table, rows, *args, **kwargs):
        plans.append(get_executed_plan(rows))
        return original_stage(table, rows, *args, **kwargs)

    monkeypatch.setattr(Table, "stage", spy_stage)
    for day in (date(2024, 1, 31), date(2024, 2, 29)):
        load_silver(
            warehouse,
            POLICY,
            bronze(spark, POLICY, landed(POLICY, "P1", str(day))),
            day,
        )
        load_gold(warehouse, POLICY, day)
    silver_plan, gold_plan = plans[-2:]
    assert (silver_plan.count("Join"), silver_plan.count("Bucketed: true")) == (1, 1)
    assert (
        gold_plan.count("Join"),
        gold_plan.count("Bucketed: true"),
        shuffle_keys(gold_plan),
    ) == (1, 2, [])


def find_table_scans(plan: str, path: str) -> list[tuple[str, list[str]]]:
    """Return each file scan of the table at `path`, with the operators from the plan root down to the scan."""
    scans, stack = [], []
    for line in filter(None, plan.splitlines()):
        depth = len(line) - len(line.lstrip(" :+-"))
        stack = [*(entry for entry in stack if entry[0] < depth), (depth, line[depth:])]
        if "FileScan" in line and f"{path}/" in line:
            scans.append((line, [operator for _, operator in stack]))
    return scans


@pytest.mark.parametrize(
    "name",
    [
        "dim_customer_scd1",
        "fact_claims_scd2",
        "stream_silver_claims_upsert",
        "stream_fact_claims_scd2",
    ],
)
def test_catalog_jobs_do_not_shuffle_targets_or_scan_expired_versions(
    spark, messy_archive, monkeypatch, as_if_large, name
):
    scans, original_stage = [], Table.stage

    def spy_stage(table, rows, *args, **kwargs):
        scans.extend(find_table_scans(get_executed_plan(rows), table.path))
        return original_stage(table, rows, *args, **kwargs)

    monkeypatch.setattr(Table, "stage", spy_stage)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        discover_queries()[name](spark, messy_archive)
    assert len(scans) >= 2
    for scan, ancestors in scans:
        assert "is_current=0" not in scan and not [
            operator for operator in ancestors if "Exchange" in operator
        ]
