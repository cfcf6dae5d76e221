"""Tests that every deterministic query matches its independent reference SQL."""

from __future__ import annotations

import pytest

from claimhouse.catalog import discover_queries
from claimhouse.crosscheck import has_sql
from tests.support import (
    assert_same_table,
    large_table_paths,
    run_selected,
    run_sql,
    settings,
)

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
OPEN = [name for name in QUERIES if not has_sql(name)]


def run_queries(request, spark, archive: str):
    return run_selected(request, lambda name: QUERIES[name](spark, archive).toArrow())


@pytest.fixture(scope="module")
def on_sample_book(request, spark, sample_archive):
    return run_queries(request, spark, sample_archive)


@pytest.fixture(scope="module")
def on_messy_book(request, spark, messy_archive):
    with large_table_paths(spark), settings(
        spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
    ):
        return run_queries(request, spark, messy_archive)


@pytest.fixture(scope="module")
def on_empty_book(request, spark, empty_archive):
    return run_queries(request, spark, empty_archive)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(on_sample_book, sample_archive, name):
    assert_same_table(on_sample_book[name].result(), run_sql(sample_archive, name))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_messy_data_with_large_table_paths_and_dst(
    on_messy_book, messy_archive, name
):
    assert_same_table(on_messy_book[name].result(), run_sql(messy_archive, name))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_data(on_empty_book, empty_archive, name):
    assert_same_table(on_empty_book[name].result(), run_sql(empty_archive, name))


@pytest.mark.parametrize("name", OPEN)
def test_queries_without_sql_return_same_types_on_messy_and_empty_data(
    on_messy_book, on_empty_book, name
):
    assert (
        on_messy_book[name].result().schema.types
        == on_empty_book[name].result().schema.types
    )
