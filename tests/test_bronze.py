"""Tests that ingestion can be rerun, retried or interrupted without losing or duplicating rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from claimhouse.entities import AGENT, POLICY
from claimhouse.periods import INITIAL_WATERMARK
from claimhouse.plans.bronze import ingest_changes, ingest_snapshot
from claimhouse.sources.archive import Archive
from claimhouse.sources.marks import Marks
from claimhouse.sources.tables import StagedWrite
from tests.support import rows_of, stop_at, write_archive

JANUARY = datetime(2024, 1, 31, 22)
FEBRUARY = datetime(2024, 2, 29, 22)


@pytest.fixture
def source(spark, tmp_path_factory):
    """Return a factory that builds a source archive from policy IDs and their modified dates."""

    def make_source(**modified_dates: str) -> Archive:
        policies = [
            {"policy_id": key, "modified_date": date.fromisoformat(day)}
            for key, day in modified_dates.items()
        ]
        return Archive(
            spark,
            write_archive(tmp_path_factory.mktemp("source"), source_policy=policies),
        )

    return make_source


def read_policy_landings(warehouse) -> list[tuple]:
    return rows_of(warehouse.bronze(POLICY), "policy_id", "landed_at")


def test_snapshot_overwrites_previous_snapshot(spark, warehouse, tmp_path):
    agent = {
        "agent_id": "A1",
        "hire_date": date(987, 6, 5),
        "is_active": False,
        "ytd_premium_written": Decimal(0),
    }
    archive = Archive(spark, write_archive(tmp_path / "source", source_agent=[agent]))
    for _ in range(2):
        assert ingest_snapshot(warehouse, archive, AGENT).rows == 1
    assert rows_of(warehouse.bronze(AGENT), *agent) == [
        ("A1", "0987-06-05", "False", "0.00")
    ]


def test_appends_only_rows_modified_since_last_run(warehouse, source):
    ingest_changes(warehouse, source(P1="2024-01-10", P2="2024-01-20"), POLICY, JANUARY)
    updated_source = source(P1="2024-02-05", P2="2024-01-20")
    result = ingest_changes(warehouse, updated_source, POLICY, FEBRUARY)
    assert result.batch_name == "policy_20240229220000"
    assert (result.old_mark, result.new_mark) == (
        datetime(2024, 1, 20),
        datetime(2024, 2, 5),
    )

    noop_result = ingest_changes(
        warehouse, updated_source, POLICY, datetime(2024, 3, 31)
    )
    assert (noop_result.rows, noop_result.new_mark) == (0, result.new_mark)
    assert read_policy_landings(warehouse) == [
        ("P1", JANUARY),
        ("P1", FEBRUARY),
        ("P2", JANUARY),
    ]


@pytest.mark.parametrize(("lookback_days", "rows"), [(0, 0), (1, 2)])
def test_late_update_on_watermark_date_requires_lookback(
    warehouse, source, lookback_days, rows
):
    ingest_changes(warehouse, source(P1="2024-01-30", P2="2024-01-31"), POLICY, JANUARY)
    updated_source = source(P1="2024-01-30", P2="2024-01-31", P3="2024-01-31")
    assert (
        ingest_changes(warehouse, updated_source, POLICY, FEBRUARY, lookback_days).rows
        == rows
    )
    assert warehouse.marks.get("policy") == datetime(2024, 1, 31)


def test_future_modified_date_logs_warning(warehouse, source, caplog):
    ingest_changes(warehouse, source(P1="2042-01-30"), POLICY, JANUARY)
    assert "has an edit dated 2042-01-30" in caplog.text


def test_retry_overwrites_its_batch_after_watermark_advances(warehouse, source):
    ingest_changes(warehouse, source(P1="2024-01-10"), POLICY, JANUARY)
    ingest_changes(warehouse, source(P1="2024-01-10", P2="2024-01-30"), POLICY, JANUARY)
    assert read_policy_landings(warehouse) == [("P1", JANUARY), ("P2", JANUARY)]


@pytest.mark.parametrize(
    ("owner", "step"), [(StagedWrite, "publish"), (Marks, "advance")]
)
def test_watermark_advances_only_after_batch_is_committed(
    warehouse, source, owner, step
):
    with stop_at(owner, step):
        ingest_changes(warehouse, source(P1="2024-01-10"), POLICY, JANUARY)
    assert warehouse.marks.get("policy") == INITIAL_WATERMARK

    ingest_changes(warehouse, source(P1="2024-01-10"), POLICY, JANUARY)
    assert read_policy_landings(warehouse) == [("P1", JANUARY)]
    assert warehouse.marks.get("policy") == datetime(2024, 1, 10)


def test_rejects_retry_after_later_run(warehouse, source):
    ingest_changes(warehouse, source(P1="2024-01-10"), POLICY, FEBRUARY)
    with pytest.raises(ValueError, match="has already followed it"):
        ingest_changes(warehouse, source(P1="2024-01-10"), POLICY, JANUARY)
