"""Tests that lookup joins match plain joins and keep partitions balanced under key skew."""

from __future__ import annotations

from random import Random

import pytest

from claimhouse.operators import skew
from claimhouse.operators.joins import as_of_join, lookup_join, prefilter_by_keys
from claimhouse.operators.skew import find_hot_keys
from tests.support import (
    make_df,
    largest_partition_share,
    get_executed_plan,
    rows_of,
    settings,
)


@pytest.fixture
def events() -> list[tuple]:
    rng = Random(1)
    keys = ["fleet"] * 12 + [None] * 3 + ["unknown"] * 3 + ["a", "b"]
    return [
        (event_id, rng.choice(keys), rng.choice([None, *range(10)]))
        for event_id in range(1200)
    ]


@pytest.fixture
def rows(spark, events):
    return make_df(spark, "id int, key string, at int", *events)


@pytest.fixture
def dimension(spark):
    return make_df(
        spark,
        "key string, value int",
        ("fleet", 1),
        ("a", None),
        ("unused", 3),
        (None, 4),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(rows, dimension, how, at_any_size):
    assert rows_of(lookup_join(rows, dimension, "key", "id", how)) == rows_of(
        rows.join(dimension, "key", how)
    )


def test_lookup_join_spreads_hot_key_across_partitions(rows, dimension, as_if_large):
    assert largest_partition_share(rows.join(dimension, "key", "left")) > 0.55
    assert largest_partition_share(lookup_join(rows, dimension, "key", "id")) < 0.25


def test_hot_keys_are_detected_by_row_share_not_count(spark):
    assert find_hot_keys(spark.range(0), ["id"]) is None
    assert (
        find_hot_keys(spark.range(1_000_000).selectExpr("id % 100 AS key"), ["key"])
        is None
    )

    skewed_df = spark.range(30_000).selectExpr(
        "nullif(greatest(id, 10000), 10000) AS key"
    )
    assert rows_of(
        skewed_df.where(find_hot_keys(skewed_df, ["key"]).is_hot()).distinct()
    ) == [(None,)]


def test_as_of_join_matches_latest_effective_version(spark, events, rows, at_any_size):
    versions = [
        ("fleet", 2, "early"),
        ("fleet", 5, None),
        ("fleet", 7, "late"),
        ("a", 0, "only"),
        ("unused", 1, "x"),
    ]

    def get_value_as_of(key, event_time):
        candidates = [
            version
            for version in versions
            if version[0] == key and event_time is not None and version[1] <= event_time
        ]
        return candidates[-1][2] if candidates else None

    history_df = make_df(spark, "key string, since int, value string", *versions)
    joined_df = as_of_join(rows, history_df, "key", row_id="id", at="at", since="since")
    assert rows_of(joined_df) == [
        (event_id, key, event_time, get_value_as_of(key, event_time))
        for event_id, key, event_time in events
    ]


def test_as_of_join_spreads_hot_key_across_partitions(spark, rows, as_if_large):
    history_df = make_df(
        spark, "key string, since int, value string", ("fleet", 2, "early")
    )
    assert (
        largest_partition_share(
            as_of_join(rows, history_df, "key", row_id="id", at="at", since="since")
        )
        < 0.25
    )


def test_prefilter_filters_by_keys_unless_table_is_small(spark, rows):
    keys_df = make_df(spark, "id int", (3,), (3,), (None,), (-1,))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert rows_of(prefilter_by_keys(rows, keys_df)) == rows_of(
            rows.where("id = 3")
        )
        assert "Broadcast" not in get_executed_plan(
            prefilter_by_keys(rows, rows.select("id"))
        )
        assert "Join" not in get_executed_plan(
            prefilter_by_keys(keys_df, rows.select("id"))
        )


def test_salt_count_scales_with_each_hot_key_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "ESTIMATE_SHARE", 1.0)
    skewed_df = spark.range(1_350_000).selectExpr(
        "IF(id < 900000, id % 1500, -1) AS key"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "8000"}):
        hot_keys = find_hot_keys(skewed_df, ["key"])
    replica_counts_df = (
        hot_keys.replicate(spark.range(-1, 1600).toDF("key"))
        .groupBy("key")
        .count()
        .toDF("key", "copies")
    )
    assert rows_of(replica_counts_df.groupBy("copies").count()) == [
        (1, 100),
        (64, 1500),
        (65_536, 1),
    ]
