"""Tests for JDBC extracts, using Spark's bundled in-memory Derby database, which needs no server or port."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from claimhouse.entities import COVERAGE, POLICY
from claimhouse.plans.bronze import ingest_changes
from claimhouse.session import create_small_dataframe
from claimhouse.sources.database import Database
from tests.support import get_executed_plan, rows_of

URL = "jdbc:derby:memory:source;create=true"
WATERMARK = datetime(2024, 1, 20, 12)


@pytest.fixture(scope="module")
def policies(spark):
    modified_dates = [
        None,
        *(date(2024, 1, 1) + timedelta(days=offset) for offset in range(40)),
    ]
    records = [
        {
            "policy_id": f"P{day}",
            "annual_premium": Decimal("9.50"),
            "modified_date": day,
        }
        for day in modified_dates
    ]
    tables = {"policies": (POLICY, records), "coverage": (COVERAGE, [])}
    for name, (entity, rows) in tables.items():
        create_small_dataframe(spark, rows, entity.source).write.jdbc(URL, name)
    return create_small_dataframe(spark, records, POLICY.source)


@pytest.fixture
def database(spark, policies) -> Database:
    return Database(spark, URL, tables={"policy": "policies"}, connections=4)


def test_partitioned_full_extract_includes_rows_with_null_dates(database, policies):
    extract_df = database.extract(POLICY)
    assert extract_df.dtypes == policies.dtypes
    assert rows_of(extract_df) == rows_of(policies)
    assert "numPartitions=4" in get_executed_plan(extract_df)


def test_watermark_filter_is_pushed_down(database, policies):
    extract_df = database.extract(POLICY, WATERMARK)
    assert rows_of(extract_df) == rows_of(
        policies.where("modified_date > '2024-01-20'")
    )
    assert "GreaterThan(modified_date,2024-01-20)" in get_executed_plan(extract_df)


def test_empty_extract_succeeds(database):
    assert rows_of(database.extract(COVERAGE)) == []
    assert rows_of(database.extract(POLICY, datetime(2030, 1, 1))) == []


def test_extract_can_be_partitioned_by_predicates(spark, policies):
    predicates = ['"modified_date" IS NULL', '"modified_date" IS NOT NULL']
    extract_df = Database(
        spark, URL, tables={"policy": "policies"}, predicates={"policy": predicates}
    ).extract(POLICY)
    assert rows_of(extract_df) == rows_of(policies)
    assert "numPartitions=2" in get_executed_plan(extract_df)


def test_ingests_changes_from_database(warehouse, database):
    warehouse.marks.advance("policy", WATERMARK.date())
    result = ingest_changes(warehouse, database, POLICY, datetime(2024, 3, 1))
    assert (result.rows, result.new_mark) == (20, datetime(2024, 2, 9))
    assert set(rows_of(warehouse.bronze(POLICY), "annual_premium")) == {("9.50",)}
