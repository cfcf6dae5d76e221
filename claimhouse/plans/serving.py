"""Publish Gold tables as Spark catalog views, so dashboards can query them without this library."""

from __future__ import annotations

from collections import defaultdict

from claimhouse.entities import ENTITIES
from claimhouse.sources.tables import Table
from claimhouse.sources.warehouse import Warehouse


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _build_select_list(table: Table, literals: dict[str, str]) -> str:
    return ", ".join(
        f"CAST({literals.get(field.name, field.name)} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in table.schema
    )


def _build_view_sql(table: Table) -> str:
    """Union one scan per partition, with the partition value as a literal so that filters prune the other scans."""
    folders_by_partition = defaultdict(list)
    for folder in table.folders:
        folders_by_partition[folder.partition("/")[2]].append(folder)

    scans = []
    for partition, folders in folders_by_partition.items():
        column, _, value = partition.partition("=")
        path_glob = f"{table.path}/{{{','.join(folders)}}}/*.parquet"
        scans.append(
            f"SELECT {_build_select_list(table, {column: value})} FROM parquet.{_quote_identifier(path_glob)}"
        )
    empty_query = f"SELECT {_build_select_list(table, dict.fromkeys(table.schema.names, 'NULL'))} WHERE false"
    return " UNION ALL ".join(scans or [empty_query])


def publish_views(warehouse: Warehouse, database: str) -> None:
    """Create or replace a view over each Gold table's current files. Later loads are not visible until republished."""
    spark = warehouse.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for entity in ENTITIES:
        view_name = f"{_quote_identifier(database)}.{entity.gold_name}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS {_build_view_sql(warehouse.gold(entity))}"
        )
