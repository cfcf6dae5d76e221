"""Tests that reports return the same results for a warehouse and its source archive."""

from __future__ import annotations

import pytest

from claimhouse.catalog import discover_queries
from claimhouse.entities import CLAIMS, ENTITIES
from claimhouse.periods import VALUATION_DATE
from claimhouse.plans.bronze import import_landings
from claimhouse.plans.silver import load_silver
from claimhouse.reports.queries import claims_by_status
from claimhouse.session import map_in_parallel
from claimhouse.sources.archive import Archive
from claimhouse.sources.warehouse import Warehouse
from tests.support import assert_same_table, get_executed_plan, run_sql


@pytest.fixture(scope="module")
def warehouse_path(spark, sample_archive) -> str:
    warehouse = Warehouse.in_scratch(spark)
    archive = Archive(spark, sample_archive)
    import_landings(warehouse, CLAIMS, archive.bronze(CLAIMS))
    map_in_parallel(
        spark,
        lambda entity: load_silver(
            warehouse, entity, archive.bronze(entity), VALUATION_DATE
        ),
        ENTITIES,
    )
    return warehouse.path


@pytest.mark.parametrize(
    "name",
    [
        "claims_star_mart",
        "loss_ratio_cube",
        "referential_integrity_report",
        "orphan_claims",
        "loss_triangle",
    ],
)
def test_warehouse_report_matches_reference_sql(
    spark, warehouse_path, sample_archive, name
):
    assert_same_table(
        discover_queries()[name](spark, warehouse_path).toArrow(),
        run_sql(sample_archive, name),
    )


def test_warehouse_reads_current_records_from_silver(spark, warehouse_path):
    assert "Window" not in get_executed_plan(claims_by_status(spark, warehouse_path))
