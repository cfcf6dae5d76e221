"""Tests for silver loads across multiple runs."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from claimhouse.entities import AGENT, CLAIMS, CUSTOMER, ENTITIES, POLICY
from claimhouse.periods import INITIAL_WATERMARK
from claimhouse.plans.bronze import import_landings
from claimhouse.plans.silver import (
    SilverOptions,
    load_silver,
    reset_silver,
    run_silver_layer,
)
from claimhouse.quality.unreadable import UnparseableValueError
from claimhouse.quality.validation import validate_bronze
from claimhouse.sources.marks import Marks
from claimhouse.sources.tables import StagedWrite
from tests.support import bronze, landed, rows_of, stop_at

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)
JANUARY_ROWS = [
    landed(POLICY, "kept", "2024-01-05", "2024-01-31"),
    landed(POLICY, "edited", "2024-01-10", "2024-01-31"),
]
FEBRUARY_ROWS = [
    landed(POLICY, "edited", "2024-02-01", "2024-02-29"),
    landed(POLICY, "on the mark", "2024-01-10", "2024-02-29"),
    landed(POLICY, "late", "2024-01-02", "2024-02-29"),
]


@pytest.fixture
def all_landed(spark, warehouse):
    """Load January into silver and return the bronze rows for both months."""
    load_silver(warehouse, POLICY, bronze(spark, POLICY, *JANUARY_ROWS), JANUARY)
    return bronze(spark, POLICY, *JANUARY_ROWS, *FEBRUARY_ROWS)


def read_load_dates(warehouse, entity=POLICY) -> list[tuple]:
    return rows_of(warehouse.silver(entity).read(), entity.key, "silver_load_date")


def test_loads_only_rows_after_watermark_and_is_idempotent(warehouse, all_landed):
    for _ in range(2):
        assert load_silver(warehouse, POLICY, all_landed, FEBRUARY) == 2
        assert read_load_dates(warehouse) == [("edited", FEBRUARY), ("kept", JANUARY)]
        assert warehouse.marks.get("silver_policy") == datetime(2024, 2, 1)


def test_lookback_recovers_rows_modified_on_watermark_date(warehouse, all_landed):
    load_silver(warehouse, POLICY, all_landed, FEBRUARY, SilverOptions(lookback_days=1))
    assert read_load_dates(warehouse) == [
        ("edited", FEBRUARY),
        ("kept", JANUARY),
        ("on the mark", FEBRUARY),
    ]


def test_rewinding_watermark_recovers_late_rows(warehouse, all_landed):
    warehouse.marks.set("silver_policy", datetime(2024, 1, 1))
    assert load_silver(warehouse, POLICY, all_landed, FEBRUARY) == 4
    assert warehouse.marks.get("silver_policy") == datetime(2024, 2, 1)


def test_reset_recovers_all_late_rows_and_preserves_bronze_watermarks(
    warehouse, all_landed
):
    warehouse.marks.advance("policy", FEBRUARY)
    reset_silver(warehouse)
    assert [warehouse.silver(entity).read().schema for entity in ENTITIES] == [
        entity.silver for entity in ENTITIES
    ]
    assert read_load_dates(warehouse) == []
    assert load_silver(warehouse, POLICY, all_landed, FEBRUARY) == 4
    assert warehouse.marks.get("policy").date() == FEBRUARY


@pytest.mark.parametrize(
    ("owner", "step"), [(StagedWrite, "publish"), (Marks, "advance")]
)
def test_interrupted_load_recovers_on_retry(warehouse, all_landed, owner, step):
    with stop_at(owner, step):
        load_silver(warehouse, POLICY, all_landed, FEBRUARY)
    assert len(read_load_dates(warehouse)) == 2
    assert warehouse.marks.get("silver_policy") == datetime(2024, 1, 10)

    load_silver(warehouse, POLICY, all_landed, FEBRUARY)
    assert read_load_dates(warehouse) == [("edited", FEBRUARY), ("kept", JANUARY)]
    assert warehouse.marks.get("silver_policy") == datetime(2024, 2, 1)


def test_customer_load_date_is_refreshed_on_every_run(spark, warehouse):
    for run_date in (JANUARY, FEBRUARY):
        load_silver(
            warehouse,
            CUSTOMER,
            bronze(spark, CUSTOMER, landed(CUSTOMER, "K1", "2024-01-05")),
            run_date,
        )
    assert read_load_dates(warehouse, CUSTOMER) == [("K1", FEBRUARY)]


@pytest.mark.parametrize(
    ("entity", "column", "harmless", "unreadable"),
    [
        (AGENT, "hire_date", " ", "2023-02-29"),
        (CUSTOMER, "credit_score", " null ", "712.5"),
        (POLICY, "underwriting_score", "Unknown", "NULL"),
        (CLAIMS, "settlement_amount", "n/a", "$90.00"),
        (CLAIMS, "modified_date", "2024-01-05", "yesterday"),
    ],
)
def test_strict_load_fails_on_unparseable_value(
    spark, warehouse, entity, column, harmless, unreadable
):
    strict_options = SilverOptions(strict=True)
    valid_row = landed(entity, "first", "2024-01-05") | {column: harmless}
    invalid_row = landed(entity, "second", "2024-02-05") | {column: unreadable}
    load_silver(
        warehouse, entity, bronze(spark, entity, valid_row), JANUARY, strict_options
    )
    watermarks_before = warehouse.marks.all()

    with pytest.raises(UnparseableValueError, match=column):
        load_silver(
            warehouse,
            entity,
            bronze(spark, entity, valid_row, invalid_row),
            FEBRUARY,
            strict_options,
        )
    assert read_load_dates(warehouse, entity) == [("first", JANUARY)]
    assert warehouse.marks.all() == watermarks_before


@pytest.mark.parametrize(
    ("entity", "keys", "expected"),
    [
        pytest.param(
            CLAIMS, ["a", "a", "b"], (3, 0, 1, "PASS"), id="duplicates and no policy id"
        ),
        pytest.param(CLAIMS, ["a", None], (2, 1, 1, "FAIL"), id="null key"),
        pytest.param(CLAIMS, ["a", " "], (2, 1, 0, "FAIL"), id="blank key"),
        pytest.param(CLAIMS, [], (0, 0, 0, "FAIL"), id="no rows"),
        pytest.param(POLICY, ["a"], (1, 0, 0, "FAIL"), id="no customer id"),
    ],
)
def test_bronze_validation(spark, entity, keys, expected):
    validation_df = validate_bronze(
        entity, bronze(spark, entity, *(landed(entity, key, None) for key in keys))
    )
    assert rows_of(
        validation_df, "row_count", "null_pk", "duplicate_pk", "check_status"
    ) == [expected]


def test_failed_table_is_logged_and_skipped_until_invalid_batch_is_excluded(
    spark, warehouse
):
    invalid_row = landed(POLICY, None, "2024-01-05", "2024-01-31", customer_id="K1")
    valid_row = landed(POLICY, "P1", "2024-01-05", "2024-02-01", customer_id="K1")
    import_landings(warehouse, POLICY, bronze(spark, POLICY, invalid_row, valid_row))
    import_landings(
        warehouse,
        CLAIMS,
        bronze(spark, CLAIMS, landed(CLAIMS, "C1", "2024-01-05", "2024-02-01")),
    )

    def run_and_summarize(run_id: str, **options) -> list[tuple]:
        runs = run_silver_layer(
            warehouse, FEBRUARY, options=SilverOptions(**options), run_id=run_id
        )
        return [
            (run.table_name, run.check_status, run.silver_rows, run.mark)
            for run in runs[-2:]
        ]

    success = ("PASS", 1, datetime(2024, 1, 5))
    assert run_and_summarize("first") == [
        ("policy", "FAIL", 0, INITIAL_WATERMARK),
        ("claims", *success),
    ]
    assert run_and_summarize("second", landed_since=date(2024, 2, 1)) == [
        ("policy", *success),
        ("claims", *success),
    ]

    empty_table_failures = [
        (run_id, table)
        for run_id in ("first", "second")
        for table in ("agent", "coverage", "customer")
    ]
    assert rows_of(warehouse.validation_log.read(), "run_id", "table_name") == sorted(
        [*empty_table_failures, ("first", "policy")]
    )
