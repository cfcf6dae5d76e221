"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import csv
import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimhouse import schemas
from claimhouse.crosscheck import build_sql
from claimhouse.entities import AGENT, CLAIMS, COVERAGE, CUSTOMER, POLICY, Entity
from claimhouse.operators import skew
from claimhouse.session import create_small_dataframe
from claimhouse.sources.archive import get_landed_schema
from claimhouse.sources.tables import Table

ARCHIVE_TABLES = {
    "coverages": COVERAGE.source,
    **{f"source_{entity.name}": entity.source for entity in (AGENT, POLICY, CLAIMS)},
    **{
        f"bronze_{entity.name}": get_landed_schema(entity)
        for entity in (AGENT, CUSTOMER, POLICY, CLAIMS)
    },
    "load_marks": schemas.WATERMARK_SCHEMA,
    "source_lines": schemas.SOURCE_LINES_SCHEMA,
    "customer_files": schemas.CUSTOMER_FILES_SCHEMA,
}


def write_parquet(path: Path, records: list[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_archive(folder: Path, **tables: list[dict]) -> str:
    """Write an archive with the given records. Omitted tables are empty and omitted columns are null."""
    for name, schema in ARCHIVE_TABLES.items():
        write_parquet(folder / f"{name}.parquet", tables.pop(name, []), schema)
    assert not tables, f"Unknown tables: {list(tables)}"
    return str(folder)


def make_df(spark: SparkSession, ddl: str, *rows: tuple) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return create_small_dataframe(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def landed(
    entity: Entity,
    key: str | None,
    modified: str | None,
    landed_at: str = "2024-06-30",
    **values,
) -> dict:
    """Build a raw record for an incremental feed."""
    return {
        entity.key: key,
        "modified_date": modified,
        "landed_at": datetime.fromisoformat(landed_at),
        **values,
    }


def bronze(spark: SparkSession, entity: Entity, *records: dict) -> DataFrame:
    """Build a flat Bronze DataFrame. Columns omitted from a record are null."""
    schema = (
        schemas.extend(entity.bronze, landed_at=schemas.TIMESTAMP)
        if entity.incremental
        else entity.bronze
    )
    return create_small_dataframe(spark, records, schema)


def write_csv(
    path: Path, columns: list[str], *records: dict, line_end: str = "\r\n"
) -> None:
    """Write a CSV file with minimal quoting, as an external tool would."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, lineterminator=line_end)
        writer.writeheader()
        writer.writerows(records)


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return _sort_rows([tuple(row) for row in df.select(*(columns or ["*"])).collect()])


def run_sql(
    archive: str, query_name: str, statement: str = "SELECT * FROM result"
) -> pa.Table:
    """Run a cross-check SQL file in DuckDB, then run `statement` against its `result` table."""
    with duckdb.connect() as connection:
        for table in ARCHIVE_TABLES:
            connection.sql(f"CREATE VIEW {table} AS FROM '{archive}/{table}.parquet'")
        connection.sql(f"CREATE TABLE result AS {build_sql(query_name)}")
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows, expected_rows = (
        _sort_rows([tuple(row.values()) for row in table.to_pylist()])
        for table in (actual, expected)
    )
    approx_rows = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in expected_rows
    ]
    assert [
        (row, approx_row)
        for row, approx_row in zip(actual_rows, approx_rows)
        if row != approx_row
    ][:1] == []
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small inputs: no broadcast joins, salted hot keys and many partitions."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, settings(spark, overrides):
        patch.setattr(skew, "MIN_HOT_ROWS", 10)
        patch.setattr(skew, "ESTIMATE_SHARE", 0.4)
        yield


@contextmanager
def stop_at(
    owner: type, method: str, after_calls: int = 0, when_done: bool = False
) -> Iterator[None]:
    """Simulate a node failure by raising on entry to `method`, or after it completes if `when_done` is set."""
    original_method = getattr(owner, method)
    call_counter = count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) >= after_calls:
            if when_done:
                original_method(*args, **kwargs)
            raise RuntimeError("stopped by the test")
        return original_method(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


def run_selected(
    request: pytest.FixtureRequest, action: Callable[[str], object]
) -> dict[str, Future]:
    """Run `action` concurrently for the `name` parameter of each selected test that uses the calling fixture.

    Running small Spark jobs sequentially would leave most cores idle.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(action, name) for name in names}


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_writes() -> Iterator[dict[str, DataFrame]]:
    """The rows that the block last staged for each table, by names such as `gold/fact_claims`."""
    writes, original_stage = {}, Table.stage

    def record_and_stage(table, df, *args, **kwargs):
        writes["/".join(table.path.split("/")[-2:])] = df
        return original_stage(table, df, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "stage", record_and_stage)
        yield writes


def get_operator_inputs(operator: str, df: DataFrame) -> list[str]:
    """Return the input columns of all plan operators of the given type, listed once per operator."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return re.findall(
        r"(\w+)#", " ".join(re.findall(rf"\) {operator}\nInput (.*)", plan))
    )
