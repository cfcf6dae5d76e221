"""Many-to-one joins that handle skewed join keys on the many side."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct

from claimhouse.functions.text import ColumnOrName
from claimhouse.operators.shaping import pack_columns, union_by_name, unpack_columns
from claimhouse.operators.skew import SALT_COLUMN, find_hot_keys, fits_broadcast
from claimhouse.schemas import DIMENSION_KEYS


def lookup_join(
    rows: DataFrame,
    dimension: DataFrame,
    key: str | list[str],
    row_id: ColumnOrName,
    how: str = "left",
) -> DataFrame:
    """Join `rows` to a dimension with one row per key; `how` is left, inner, left_semi or left_anti.

    Spark broadcasts the dimension if it is within the broadcast threshold. Otherwise both sides are shuffled,
    with hot keys salted by `row_id` to distribute them across tasks.
    """
    key = [key] if isinstance(key, str) else key
    hot_keys = (
        None
        if fits_broadcast(dimension) or fits_broadcast(rows)
        else find_hot_keys(rows, key, row_id)
    )
    if hot_keys is None:
        return rows.join(dimension, key, how)
    return (
        hot_keys.spread(rows, row_id)
        .join(hot_keys.replicate(dimension), [*key, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `table` to `keys` to reduce the data shuffled by a subsequent join or window.

    If the table is bucketed by the key columns, only the distinct keys are shuffled. A table small enough to
    broadcast is returned unfiltered, so the result may include unmatched rows.
    """
    if fits_broadcast(table):
        return table
    return table.join(keys.distinct(), keys.columns, "left_semi").select(table.columns)


def as_of_join(
    rows: DataFrame, history: DataFrame, key: str, row_id: str, at: str, since: str
) -> DataFrame:
    """Join each row to the history row with the same key and the latest `since` at or before `at`.

    The added columns are null if there is no match. `history` must be unique on `key` and `since`, both non-null.
    The two sides are unioned and sorted by time per key, which avoids pairing each row with every version.
    """
    value_cols = [name for name in history.columns if name not in (key, since)]
    events = pack_columns(rows.withColumn("_time", col(at)), [key, row_id, "_time"])
    states = history.select(
        key, col(since).alias("_time"), struct(value_cols).alias("_state")
    )
    partition_cols = [key]
    if hot_keys := find_hot_keys(rows, partition_cols, row_id):
        events = hot_keys.spread(events, row_id)
        states = hot_keys.replicate(states)
        partition_cols = [key, SALT_COLUMN]

    is_event = col("_state").isNull()
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_time", is_event)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = union_by_name([events, states]).withColumn(
        "_match", last("_state", ignorenulls=True).over(window)
    )
    return unpack_columns(matched.where(is_event)).select(*rows.columns, "_match.*")


def with_policy_columns(
    claims: DataFrame, policies: DataFrame, *columns: ColumnOrName, how: str = "left"
) -> DataFrame:
    """Add the given policy columns to each claim. By default, unmatched claims are kept with nulls."""
    return lookup_join(
        claims, policies.select("policy_id", *columns), "policy_id", "claim_id", how
    )


def with_dimension_keys(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Denormalize the policy's customer, agent and coverage keys onto each claim to form a star schema."""
    return with_policy_columns(claims, policies, *DIMENSION_KEYS)
