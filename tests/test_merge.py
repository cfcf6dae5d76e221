"""Tests for upserts and SCD Type 2 merges."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimhouse.operators.merge import (
    SCD_OPEN_END_DATE,
    upsert_latest,
    scd2_merge,
    get_versions_as_of,
)
from tests.support import make_df, rows_of

DAY_1, DAY_2 = date(2024, 1, 1), date(2024, 2, 1)
SOURCE_DDL = "id string, premium int, reserve int, note string"
TARGET_DDL = f"{SOURCE_DDL}, scd_start_date date, scd_end_date date, is_current int"
TRACKED_COLUMNS = {"premium": None, "reserve": 0}


def test_upsert_keeps_entire_latest_row_and_prefers_incoming_on_tie(spark):
    # key -> (existing modified date, incoming modified date, expected value). Incoming rows have a null value.
    cases = {
        "newer": (DAY_1, DAY_2, None),
        "older": (DAY_2, DAY_1, "existing"),
        "tie": (DAY_1, DAY_1, None),
        "incoming undated": (DAY_1, None, "existing"),
        "existing undated": (None, DAY_1, None),
        "both undated": (None, None, None),
    }
    schema = "id string, modified_date date, value string"
    existing = [(key, day, "existing") for key, (day, _, _) in cases.items()] + [
        ("not sent", DAY_1, "existing")
    ]
    incoming = [(key, day, None) for key, (_, day, _) in cases.items()] + [
        ("new", None, None)
    ]
    merged_df = upsert_latest(
        make_df(spark, schema, *existing), make_df(spark, schema, *incoming), "id"
    )
    expected = {key: value for key, (_, _, value) in cases.items()} | {
        "not sent": "existing",
        "new": None,
    }
    assert rows_of(merged_df, "id", "value") == sorted(expected.items())


def load(
    spark, history: list[tuple], source: list[tuple], run_date: date
) -> list[tuple]:
    return rows_of(
        scd2_merge(
            make_df(spark, TARGET_DDL, *history),
            make_df(spark, SOURCE_DDL, *source),
            "id",
            TRACKED_COLUMNS,
            run_date,
        )
    )


@pytest.mark.parametrize(
    ("before", "after"),
    [
        pytest.param((100, 5, "a"), (120, 5, "b"), id="value changes"),
        pytest.param((None, 5, "a"), (100, 5, "b"), id="null becomes a value"),
        pytest.param((0, 5, "a"), (None, 5, "b"), id="zero becomes null"),
        pytest.param(
            (5, None, "a"), (None, 5, "b"), id="a value moves to the next column"
        ),
    ],
)
def test_tracked_change_closes_current_version_and_opens_new_one(spark, before, after):
    history = load(
        spark, [("k", *before, DAY_1, SCD_OPEN_END_DATE, 1)], [("k", *after)], DAY_2
    )
    assert len(history) == 2
    assert set(history) == {
        ("k", *before, DAY_1, DAY_2, 0),
        ("k", *after, DAY_2, SCD_OPEN_END_DATE, 1),
    }


@pytest.mark.parametrize(
    ("before", "source"),
    [
        pytest.param(
            (100, 5, "a"), [("k", 100, 5, "b")], id="untracked column changes"
        ),
        pytest.param((None, 5, "a"), [("k", None, 5, "a")], id="null stays null"),
        pytest.param(
            (100, None, "a"), [("k", 100, 0, "a")], id="null becomes its stand-in"
        ),
        pytest.param((100, 5, "a"), [], id="key is not sent"),
    ],
)
def test_version_is_unchanged_without_tracked_change(spark, before, source):
    history = [("k", *before, DAY_1, SCD_OPEN_END_DATE, 1)]
    assert load(spark, history, source, DAY_2) == history


def test_version_superseded_on_start_date_is_excluded_from_as_of_query(spark):
    history = load(
        spark,
        [("k", 100, 0, "", DAY_1, SCD_OPEN_END_DATE, 1)],
        [("k", 120, 0, "")],
        DAY_1,
    )
    assert [row[-3:] for row in history] == [
        (DAY_1, DAY_1, 0),
        (DAY_1, SCD_OPEN_END_DATE, 1),
    ]
    assert rows_of(
        get_versions_as_of(make_df(spark, TARGET_DDL, *history), DAY_1), "premium"
    ) == [(120,)]


SNAPSHOT = st.dictionaries(
    st.sampled_from("abcdefgh"), st.sampled_from([None, 0, 1]), min_size=4
)


@given(st.lists(SNAPSHOT, min_size=3, max_size=3))
def test_scd2_merge_preserves_point_in_time_state_and_is_idempotent(spark, snapshots):
    history, state, state_by_date = [], {}, {}
    for offset, premiums in enumerate(snapshots):
        run_date = DAY_1 + timedelta(days=offset)
        source = [(key, premium, 0, "") for key, premium in premiums.items()]
        history = load(spark, history, source, run_date)
        state = state_by_date[run_date] = state | premiums
    assert load(spark, history, source, DAY_2) == history

    history_df = make_df(spark, TARGET_DDL, *history)
    for run_date, state in state_by_date.items():
        assert rows_of(
            get_versions_as_of(history_df, run_date), "id", "premium"
        ) == sorted(state.items())
