"""Tests for deduplicating and filtering the bronze records of each key."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from claimhouse.entities import AGENT, CLAIMS, CUSTOMER, POLICY
from claimhouse.operators.records import (
    build_daily_history,
    get_first_records,
    get_distinct_keys,
    get_landed_records,
    get_latest_records,
)
from claimhouse.operators.shaping import filter_landed_through, filter_after_watermark
from claimhouse.operators.versions import get_successive_states
from claimhouse.plans.backfill import rebuild_versions
from claimhouse.session import get_shuffle_partitions
from tests.support import bronze, make_df, landed, rows_of


@pytest.fixture
def claims(spark):
    return bronze(
        spark,
        CLAIMS,
        landed(CLAIMS, "C1", "2024-01-05", "2024-01-31", claim_status="first"),
        landed(CLAIMS, "C1", " 2024-02-10 ", "2024-02-29", claim_status="mistaken"),
        *[landed(CLAIMS, "C1", "2024-02-10", "2024-03-31", claim_status="corrected")]
        * 200,
        landed(CLAIMS, "C1", "2024-01-20", "2024-04-30", claim_status="late"),
        landed(CLAIMS, "C1", "2024-02-30", "2024-05-31", claim_status="undated"),
        landed(CLAIMS, "C1 ", "2024-01-01", claim_status="padded key"),
        landed(CLAIMS, "C2", None, claim_status="never dated"),
        *(
            landed(CLAIMS, key, "2024-01-01", claim_status="blank key")
            for key in (None, "", " ")
        ),
    )


def test_latest_record_is_selected_by_modified_date_then_landing_time(claims):
    assert rows_of(get_latest_records(CLAIMS, claims), "claim_status") == [
        ("corrected",),
        ("padded key",),
    ]
    assert rows_of(get_distinct_keys(CLAIMS, claims)) == [("C1",), ("C1 ",)]


def test_first_record_has_earliest_valid_modified_date(claims):
    assert rows_of(get_first_records(CLAIMS, claims), "claim_status") == [
        ("first",),
        ("padded key",),
    ]


def test_daily_history_keeps_latest_record_per_day(claims, at_any_size):
    assert rows_of(
        build_daily_history(CLAIMS, claims), "modified_date", "claim_status"
    ) == [
        (date(2024, 1, 1), "padded key"),
        (date(2024, 1, 5), "first"),
        (date(2024, 1, 20), "late"),
        (date(2024, 2, 10), "corrected"),
    ]


def test_hot_key_is_deduplicated_before_partitioning_by_key(claims, as_if_large):
    records = get_landed_records(CLAIMS, claims)
    assert records.where("claim_status = 'corrected'").count() == 1
    states = [
        status
        for (status,) in rows_of(
            get_successive_states(records, "claim_id"), "claim_status"
        )
    ]
    assert states == ["corrected", "first", "mistaken", "padded key"]


def test_repeatedly_resent_key_is_compacted_without_losing_history(spark, as_if_large):
    def make_record(hour: int) -> dict:
        """Build a row whose status flips every 1,000 hours with the same modified date. Every third row is stale."""
        modified_date, status = (
            ("2020-01-01", "stale")
            if hour % 3 == 2
            else ("2023-01-01", "AB"[hour // 1000 % 2])
        )
        return landed(
            POLICY,
            "P1",
            modified_date,
            str(datetime(2024, 1, 1) + timedelta(hours=hour)),
            policy_status=status,
        )

    bronze_df = bronze(spark, POLICY, *map(make_record, range(3000)))
    assert get_landed_records(
        POLICY, bronze_df
    ).count() <= 3 + 2 * get_shuffle_partitions(spark)
    assert rows_of(
        rebuild_versions(POLICY, lambda entity: bronze_df),
        "version_no",
        "policy_status",
        "scd_start_date",
    ) == [
        (1, "A", date(2024, 1, 1)),
        (2, "B", date(2024, 2, 11)),
        (3, "A", date(2024, 3, 24)),
    ]


def test_customer_ties_are_broken_by_raw_values(spark):
    tied_rows = [
        landed(CUSTOMER, "K1", "2024-01-01", credit_score=score)
        for score in ("700", "99", None)
    ]
    for rows in (tied_rows, tied_rows[::-1]):
        assert rows_of(
            get_latest_records(CUSTOMER, bronze(spark, CUSTOMER, *rows)), "credit_score"
        ) == [(99,)]


def test_agent_with_null_modified_date_is_kept_but_ranks_last(spark):
    agents = bronze(
        spark,
        AGENT,
        {"agent_id": "A1", "agency_name": "undated"},
        {"agent_id": "A1", "agency_name": "dated", "modified_date": "2020-01-01"},
        {"agent_id": "A2", "agency_name": "undated"},
    )
    assert rows_of(get_latest_records(AGENT, agents), "agent_id", "agency_name") == [
        ("A1", "dated"),
        ("A2", "undated"),
    ]


@pytest.mark.parametrize("mark", [datetime(2024, 1, 10), datetime(2024, 1, 10, 23, 59)])
def test_watermark_filter_keeps_only_later_dates(spark, mark):
    raw_dates = [
        "2024-01-10",
        "2024-01-10 ",
        " 2024-01-09",
        " 2024-01-11",
        "2024-01-11",
        "2024-13-01",
        "soon",
        None,
    ]
    raw_df = make_df(
        spark, "modified_date string", *((raw_date,) for raw_date in raw_dates)
    )
    assert rows_of(filter_after_watermark(raw_df, mark)) == [
        (" 2024-01-11",),
        ("2024-01-11",),
    ]

    typed_df = make_df(
        spark, "modified_date date", (date(2024, 1, 10),), (date(2024, 1, 11),), (None,)
    )
    assert rows_of(filter_after_watermark(typed_df, mark)) == [(date(2024, 1, 11),)]


def test_landing_date_filter_includes_full_boundary_days(spark):
    times = [
        datetime(2024, 1, 8, 23),
        datetime(2024, 1, 9),
        datetime(2024, 1, 10, 23, 59, 59),
        datetime(2024, 1, 11),
    ]
    df = make_df(spark, "landed_at timestamp_ntz", *((time,) for time in times))
    assert rows_of(
        filter_landed_through(df, date(2024, 1, 10), since=date(2024, 1, 9))
    ) == [(times[1],), (times[2],)]
