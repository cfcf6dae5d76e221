"""End-to-end CLI tests, from an empty directory to a dashboard, using synthetic records."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from claimhouse.catalog import discover_queries
from claimhouse.cli import VALIDATION_FAILED, main
from claimhouse.entities import AGENT, CLAIMS, COVERAGE, POLICY
from claimhouse.sources.warehouse import Warehouse
from tests.support import rows_of, write_csv

LOAD_DATES = ("silver_load_date", "gold_load_date")
RECORDS = {
    COVERAGE: {
        "coverage_id": "V1",
        "coverage_name": "Fire",
        "line_of_business": "Home",
    },
    AGENT: {"agent_id": "A1", "agent_first_name": "Ann", "agent_last_name": "Ash"},
    POLICY: {
        "policy_id": "P1",
        "policy_number": "1",
        "customer_id": "K1",
        "annual_premium": "800",
    },
    CLAIMS: {
        "claim_id": "C1",
        "claim_number": "1",
        "policy_id": "P1",
        "settlement_amount": "200",
    },
}


@pytest.fixture
def command(spark, capsys):
    """Return a helper that runs a CLI command, checks its exit code and returns its stdout."""

    def run(*args, exit_code: int = 0) -> str:
        assert main([str(arg) for arg in args]) == exit_code
        return capsys.readouterr().out

    return run


def test_pipeline_from_delimited_files_to_dashboard(spark, command, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    tables_dir = tmp_path / "tables"
    customers_path = tmp_path / "customers.json"
    customers_path.write_text(
        json.dumps(
            [{"id": "K1", "lastName": "Oak", "meta": {"modifiedDate": "2024-01-05"}}]
        )
    )
    source_args = ["--tables", tables_dir, "--customers", customers_path]

    def load_source_table(entity, **overrides: str) -> None:
        record = RECORDS[entity] | {"modified_date": "2024-01-05"} | overrides
        columns = entity.source.names
        (tmp_path / "lines.txt").write_text(
            "|".join(columns)
            + "\n"
            + "|".join(record.get(name, "") for name in columns)
        )
        assert "loaded_rows=1" in command(
            "bulk", entity.name, tmp_path / "lines.txt", tables_dir
        )

    def read_business_values() -> dict:
        tables = Warehouse(spark, str(warehouse_dir)).contents()
        return {
            name: rows_of(df.drop("landed_at", *LOAD_DATES))
            for name, df in tables.items()
        }

    for entity in RECORDS:
        load_source_table(entity)
    assert (
        command("run", warehouse_dir, *source_args, "--at", "2024-01-30").count("PASS")
        == 10
    )
    initial_values = read_business_values()
    command("run", warehouse_dir, *source_args, "--at", "2024-01-31")
    assert read_business_values() == initial_values
    assert len(initial_values["load_marks"]) == 6

    load_source_table(
        CLAIMS,
        loss_date="2024-01-02",
        settlement_amount="600",
        modified_date="2024-02-05",
    )
    command("bronze", warehouse_dir, *source_args, "--at", "2024-02-29")
    command("silver", warehouse_dir, "--strict", "--at", "2024-02-29")
    command("gold", warehouse_dir, "--at", "2024-02-29")
    assert "|0.75 " in command("dashboard", warehouse_dir)
    assert "|0.25 " in command("dashboard", warehouse_dir, "--as-of", "2024-02-01")
    assert "2 versions" in command("history", warehouse_dir)
    assert "|Oak " in command(
        "sql",
        warehouse_dir,
        "SELECT last_name FROM fact_claims JOIN dim_customer USING (customer_id)",
    )
    assert "|600.00 " in command("query", "loss_triangle", warehouse_dir)

    unused_paths = command("unused", warehouse_dir).replace("file:", "").split()
    active_files = [
        file
        for df in Warehouse(spark, str(warehouse_dir)).contents().values()
        for file in df.inputFiles()
    ]
    assert unused_paths and not [
        path for path in unused_paths if any(path in file for file in active_files)
    ]

    command("reset", warehouse_dir, "gold")
    assert rows_of(Warehouse(spark, str(warehouse_dir)).gold(CLAIMS).read()) == []


def test_external_bronze_files_and_validation_failure_exit_code(command, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    landing_dir = tmp_path / "landed"
    for entity, record in RECORDS.items():
        write_csv(
            landing_dir / entity.name / "rows.csv",
            entity.source.names,
            record | {"modified_date": "2024-01-05"},
        )
    (landing_dir / "customer").mkdir()

    assert (
        command(
            "silver",
            warehouse_dir,
            "--bronze",
            landing_dir,
            exit_code=VALIDATION_FAILED,
        ).count("PASS")
        == 4
    )
    command("mark", warehouse_dir, "policy", "2023-04-05T06:07")
    status = command("status", warehouse_dir)
    assert (
        "Bronze customer failed its check" in status and "2023-04-05 06:07:00" in status
    )
    command("stream", warehouse_dir, "claim_history", landing_dir)
    assert "|K1 " in command(
        "sql", warehouse_dir, "SELECT customer_id FROM stream_claim_history"
    )


def test_all_catalog_queries_are_documented():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    for name, query in discover_queries().items():
        assert query.__doc__ and f"`{name}`" in readme


def test_query_command_writes_parquet_output(spark, command, sample_archive, tmp_path):
    command(
        "query", "table_row_counts", sample_archive, "--output", tmp_path / "counts"
    )
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 9


def test_pipeline_with_schema_drift_surrogate_keys_and_dashboard_export(
    spark, command, tmp_path
):
    warehouse_dir = tmp_path / "warehouse"
    landing_dir = tmp_path / "files"
    for entity, record in RECORDS.items():
        record = record | {"modified_date": "2024-01-05"}
        blank_key_records = [record | {"claim_id": ""}] if entity is CLAIMS else []
        write_csv(
            landing_dir / entity.name / f"{entity.name}_20240110000000.csv",
            list(record)[::-1],
            record,
            *blank_key_records,
        )
    (landing_dir / "customer").mkdir()
    (landing_dir / "customer/all.json").write_text(
        '{"id": "K1", "meta": {"modifiedDate": "2024-01-05"}}\n{"id": "K2"}'
    )
    bronze_args = ["--bronze", landing_dir, "--json-lines"]

    assert "loss_date" in command("layouts", "claims", landing_dir / "claims")
    assert (
        command("quarantine", warehouse_dir, *bronze_args, "--at", "2024-01-31").count(
            " 1 quarantined"
        )
        == 2
    )
    command("history", warehouse_dir, *bronze_args, "--publish")
    command("gold", warehouse_dir, "--surrogate-keys", "--at", "2024-01-31")
    keyed_fact_sql = "SELECT scd_start_date FROM keyed_fact_claims WHERE policy_key > 0 AND customer_key > 0 AND agent_key = 0"
    assert "2024-01-10" in command("sql", warehouse_dir, keyed_fact_sql)
    command("dashboard", warehouse_dir, "--output", tmp_path / "panels")
    panels = [
        spark.read.parquet(str(panel_dir))
        for panel_dir in (tmp_path / "panels").iterdir()
    ]
    assert [
        panel.first().loss_ratio
        for panel in panels
        if "total_premiums" in panel.columns
    ][0] == 0.25
