"""Tests for reading and ingesting feed files. All records and corrupt files are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from claimhouse.entities import AGENT, CLAIMS, COVERAGE, CUSTOMER
from claimhouse.periods import INITIAL_WATERMARK
from claimhouse.plans.bronze import ingest_customers
from claimhouse.plans.bulk_load import BulkLoadResult, bulk_load
from claimhouse.sources.bronze_files import read_bronze_files
from claimhouse.sources.customer_feed import (
    build_delivery_report,
    read_delivery,
    unparsed_files,
)
from claimhouse.sources.delimited import read_lines
from claimhouse.sources.loaded import LoadedTables
from tests.support import bronze, make_df, rows_of, settings, write_csv

RUN_TIMESTAMP = datetime(2026, 1, 31, 22)
SPECIAL_CHARS = ' ,"\\\n\r\t#\0a'
EDGE_CASE_STRINGS = [
    "".join(characters)
    for length in range(4)
    for characters in product(SPECIAL_CHARS, repeat=length)
]
EDGE_CASE_STRINGS += [None, "null", "\\N", "﻿", " ", "\U0001f600"]
TEXTS = st.lists(st.text(SPECIAL_CHARS) | st.text(), min_size=30)


@given(TEXTS)
@example([*EDGE_CASE_STRINGS, "long " * 400_000])
def test_csv_round_trips_arbitrary_text(spark, warehouse, texts):
    records = [
        {"agent_id": text, "agency_zip": str(index), "modified_date": text}
        for index, text in enumerate(texts)
    ]
    warehouse.bronze_table(AGENT).replace(bronze(spark, AGENT, *records))
    actual = rows_of(warehouse.bronze(AGENT), "agency_zip", "agent_id", "modified_date")
    assert actual == sorted(
        (str(index), text or None, text or None) for index, text in enumerate(texts)
    )


@given(TEXTS)
@example(EDGE_CASE_STRINGS)
def test_json_round_trips_arbitrary_text(spark, warehouse, texts):
    body = json.dumps(
        [{"id": index, "address": {"city": text}} for index, text in enumerate(texts)],
        indent=1,
    )
    ingest_customers(
        warehouse,
        make_df(spark, "file_name string, body string", ("a.json", body)),
        RUN_TIMESTAMP,
    )
    actual = rows_of(warehouse.bronze(CUSTOMER), "customer_id", "address_city")
    assert actual == sorted((str(index), text) for index, text in enumerate(texts))


def test_derives_landed_at_from_external_csv_batch_name(spark, tmp_path):
    columns = CLAIMS.source.names
    write_csv(
        tmp_path / "claims_20240310023000.csv",
        columns,
        {"claim_id": "C1", "adjuster_notes": 'a "b",\nc'},
    )
    nested_path = tmp_path / "claims_20240401000000" / "part.csv"
    write_csv(
        nested_path,
        columns,
        {"claim_id": "C2", "adjuster_notes": "a\r\nb"},
        line_end="\n",
    )
    write_csv(
        tmp_path / "opening.csv",
        columns,
        {"claim_id": "C3", "modified_date": "2020-01-01"},
    )
    df = read_bronze_files(spark.read, str(tmp_path), CLAIMS)
    assert rows_of(df, "claim_id", "adjuster_notes", "modified_date", "landed_at") == [
        ("C1", 'a "b",\nc', None, datetime(2024, 3, 10, 2, 30)),
        ("C2", "a\r\nb", None, datetime(2024, 4, 1)),
        ("C3", None, "2020-01-01", INITIAL_WATERMARK),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_special_characters_from_external_csv(spark, tmp_path, line_end):
    records = [
        {"agent_id": f"{index:05}", "modified_date": text}
        for index, text in enumerate(EDGE_CASE_STRINGS * 20)
    ]
    write_csv(tmp_path / "agent.csv", AGENT.source.names, *records, line_end=line_end)
    actual = rows_of(
        read_bronze_files(spark.read, str(tmp_path), AGENT, line_end=line_end),
        "agent_id",
        "modified_date",
    )
    assert actual == [
        (record["agent_id"], record["modified_date"] or None) for record in records
    ]


def test_reads_coverage_snapshot_with_typed_schema(spark, tmp_path):
    record = {
        "coverage_id": "V1",
        "max_limit": "500.00",
        "is_active": "True",
        "modified_date": "2024-01-01",
    }
    write_csv(tmp_path / "coverage.csv", COVERAGE.source.names, record)
    df = read_bronze_files(spark.read, str(tmp_path), COVERAGE)
    assert rows_of(df, *record) == [("V1", Decimal(500), True, date(2024, 1, 1))]


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    write_csv(tmp_path / "agent.csv", AGENT.source.names[::-1], {"agent_id": "A1"})
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_bronze_files(spark.read, str(tmp_path), AGENT).collect()


def test_maps_header_aliases_to_column_names(spark, tmp_path):
    columns = [
        name.replace("peril_type", "Cause of loss") for name in CLAIMS.source.names
    ]
    write_csv(
        tmp_path / "claims.csv", columns, {"claim_id": "C1", "Cause of loss": "Fire"}
    )
    df = read_bronze_files(
        spark.read, str(tmp_path), CLAIMS, headers={"peril_type": "Cause of loss"}
    )
    assert rows_of(df, "claim_id", "peril_type", "landed_at") == [
        ("C1", "Fire", INITIAL_WATERMARK)
    ]


def test_ignores_byte_order_mark(spark, tmp_path):
    agents_path = tmp_path / "agent.csv"
    customers_path = tmp_path / "customer.json"
    write_csv(agents_path, AGENT.source.names, {"agent_id": "A1"})
    agents_path.write_text(agents_path.read_text(), encoding="utf-8-sig")
    customers_path.write_text('[{"id": "K1"}]', encoding="utf-8-sig")
    assert rows_of(
        build_delivery_report(read_delivery(spark, str(customers_path))), "record_count"
    ) == [(1,)]
    assert rows_of(
        read_bronze_files(spark.read, str(customers_path), CUSTOMER), "customer_id"
    ) == [("K1",)]
    assert rows_of(
        read_bronze_files(spark.read, str(agents_path), AGENT), "agent_id"
    ) == [("A1",)]


def test_customer_file_must_be_valid_json_array_of_objects(
    spark, warehouse, tmp_path, caplog
):
    valid_files = {
        "empty": "[]",
        "two": '\n[{"id": "K1", "pet": {"name": "Rex"}}, {"ID": "K2", "profile": null}]\n',
    }
    malformed_files = {
        "cut": '[{"id": "K3"}, {"id": "K4"',
        "object": '{"id": "K5"}',
        "trailing": '[{"id": "K6"}] x',
        "twice": '[{"id": "K7"}], [{"id": "K8"}]',
        "scalar": '[{"id": "K9"}, 1]',
        "nested": '[[{"id": "K10"}]]',
        "quotes": "[{'id': 'K11'}]",
    }
    (tmp_path / "delivery").mkdir()
    for name, body in (valid_files | malformed_files).items():
        (tmp_path / "delivery" / name).write_text(body)
    files_df = read_delivery(spark, str(tmp_path / "delivery"))

    counts = dict(rows_of(build_delivery_report(files_df), "file_name", "record_count"))
    assert counts == {"empty": 0, "two": 2} | dict.fromkeys(malformed_files)
    result = ingest_customers(warehouse, files_df, RUN_TIMESTAMP)
    assert (result.rows, result.unparsed_files) == (2, len(malformed_files))
    assert "7 customer files that cannot be parsed, such as cut" in caplog.text
    assert rows_of(warehouse.bronze(CUSTOMER), "customer_id", "landed_at") == [
        (None, RUN_TIMESTAMP),
        ("K1", RUN_TIMESTAMP),
    ]
    assert rows_of(unparsed_files(warehouse.bronze_table(CUSTOMER).read())) == sorted(
        (name,) for name in malformed_files
    )
    raw_text_df = spark.read.text(warehouse.bronze(CUSTOMER).inputFiles())
    assert any(
        "Rex" in line for (line,) in rows_of(raw_text_df)
    ), "fields that are not known yet must be kept"


def test_bulk_load_keeps_first_valid_line_per_key_across_file_splits(spark, tmp_path):
    def make_line(
        key: str, name: str = "Fire", limit: str = "10", modified: str = "2024-01-01"
    ) -> str:
        return f"{key}|{name}|Home||0|{limit}||||1|||{modified}"

    header = "|".join(COVERAGE.source.names)
    lines = [
        header,
        make_line("V1", limit="ten"),
        make_line("V1", ' "First" '),
        *[make_line("V1", "Later")] * 200,
    ]
    lines += [
        make_line("V2", name=""),
        make_line("V3", modified="2023-02-29"),
        make_line("V4") + "|",
        make_line("V5", limit="2.505"),
    ]
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.txt").write_text("\n".join(lines) + "\n")
    (tmp_path / "files" / "b.txt").write_text(
        "\r\n".join([header, make_line("V5", "Later"), make_line("V6", modified="")])
    )

    target = LoadedTables(spark, str(tmp_path / "tables"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        result = bulk_load(target, COVERAGE, read_lines(spark, str(tmp_path / "files")))
    assert result == BulkLoadResult(
        "coverage", 3, 4, 201, date(2024, 1, 1), Decimal("22.51")
    )
    assert rows_of(target.extract(COVERAGE), "coverage_name") == [
        (' "First" ',),
        ("Fire",),
        ("Fire",),
    ]
    assert [
        problem for (problem,) in rows_of(target.rejected(COVERAGE).read(), "problem")
    ] == [
        "missing coverage_name",
        "unreadable max_limit",
        "unreadable modified_date",
        "wrong field count",
    ]


def test_reads_all_json_lines_and_reports_file_name_on_format_error(spark, tmp_path):
    # The second file is intentionally truncated.
    for name, body in {
        "lines": '{"id": "K1"}\n{"id": "K2"}\n{"id": "K3"}',
        "cut": '[{"id": "K1"},\n{"id',
    }.items():
        (tmp_path / f"{name}.json").write_text(body)
        with pytest.raises(Exception, match=f"{name}.json is not one whole JSON array"):
            read_bronze_files(
                spark.read, str(tmp_path / f"{name}.json"), CUSTOMER
            ).count()

    json_lines_df, truncated_df = (
        read_bronze_files(spark.read, f"{tmp_path}/{name}", CUSTOMER, json_arrays=False)
        for name in ("lines.json", "cut.json")
    )
    assert rows_of(json_lines_df, "customer_id") == [("K1",), ("K2",), ("K3",)]
    with pytest.raises(Exception, match="cut.json"):
        truncated_df.collect()
