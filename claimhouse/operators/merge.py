"""Merge a source into a target by key, either in place (SCD Type 1) or with history (SCD Type 2).

Keys are unique on both sides, so each merge is a single full outer join that cannot be skewed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when

# Sentinel end date for current versions.
SCD_OPEN_END_DATE = date(9999, 12, 31)

# Columns that streaming jobs compare to decide whether a row is newer than its key's stored state.
RECENCY_COLUMNS = ("modified_date", "landed_at")

# Maps each tracked column to the default that replaces null in comparisons, or None if null equals only null.
TrackedColumns = Mapping[str, object]

# Actions that an SCD2 merge can apply to a version.
_KEPT, _CLOSED, _OPENED = range(3)


def join_old_and_new(
    old: DataFrame, new: DataFrame, key: str, new_keys_only: bool = False
) -> DataFrame:
    """Full outer join on `key`, returning each side's row as the struct `old` or `new` (null if absent).

    With `new_keys_only`, keys missing from `new` are excluded.
    """
    old = old.select(key, struct("*").alias("old"))
    new = new.select(key, struct("*").alias("new"))
    return new.join(old, key, "left") if new_keys_only else old.join(new, key, "full")


def tracked_columns_struct(tracked: TrackedColumns, prefix: str = "") -> Column:
    """Build a struct of the tracked columns. Structs treat null fields as equal, so comparisons are null-safe."""

    def fill_null(name: str, default: object) -> Column:
        value = col(prefix + name)
        return (value if default is None else coalesce(value, lit(default))).alias(name)

    return struct([fill_null(name, default) for name, default in tracked.items()])


def has_changed(tracked: TrackedColumns) -> Column:
    """Return whether any tracked column differs between `old` and `new` in the output of `join_old_and_new`."""
    return tracked_columns_struct(tracked, "old.") != tracked_columns_struct(
        tracked, "new."
    )


def upsert_latest(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    order: Sequence[str] = ("modified_date",),
) -> DataFrame:
    """Upsert without history (SCD Type 1), keeping the entire latest row by `order` for each key.

    The incoming row takes precedence on ties, nulls sort first, and keys are never deleted.
    """
    old, new = col("old"), col("new")
    old_sort_key, new_sort_key = (
        struct([side[name].alias(name) for name in order]) for side in (old, new)
    )
    keep_old = new.isNull() | (old_sort_key > new_sort_key)
    joined = join_old_and_new(existing, incoming.select(existing.columns), key)
    return joined.select(when(keep_old, old).otherwise(new).alias("winner")).select(
        "winner.*"
    )


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the current version of each key."""
    return history.where(col("is_current") == 1)


def get_closed_versions(history: DataFrame) -> DataFrame:
    """Return the superseded versions, which are immutable."""
    return history.where(col("is_current") == 0)


def get_versions_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return the versions in effect at the end of `as_of`. Start dates are inclusive and end dates exclusive."""
    return history.where(
        (col("scd_start_date") <= lit(as_of)) & (col("scd_end_date") > lit(as_of))
    )


def apply_scd2_changes(
    current: DataFrame,
    source: DataFrame,
    key: str,
    tracked: TrackedColumns,
    run_date: date,
) -> DataFrame:
    """Apply `source` to the current versions, closing each changed version and opening one with the source values.

    New keys get their first version. Keys missing from the source are kept, so the source may be partial. If
    `current` has a `version_no`, it is incremented on each change, and unchanged versions take their
    `RECENCY_COLUMNS` from the source.
    """
    scd_defaults = {
        "scd_start_date": lit(run_date),
        "scd_end_date": lit(SCD_OPEN_END_DATE),
        "is_current": lit(1),
    }
    old, new, row, action = map(col, ("old", "new", "row", "fate"))
    updates = {
        "scd_end_date": when(action == _CLOSED, lit(run_date)).otherwise(
            row["scd_end_date"]
        ),
        "is_current": when(action == _CLOSED, 0).otherwise(row["is_current"]),
    }
    if "version_no" in current.columns:
        scd_defaults["version_no"] = lit(1)
        is_successor = (action == _OPENED) & old.isNotNull()
        next_version_no = coalesce(old["version_no"], lit(1)) + 1
        updates["version_no"] = when(is_successor, next_version_no).otherwise(
            row["version_no"]
        )
        updates |= {
            name: coalesce(when(action == _KEPT, new[name]), row[name])
            for name in RECENCY_COLUMNS
        }
    actions = (
        when(old.isNull(), lit([_OPENED]))
        .when(new.isNotNull() & has_changed(tracked), lit([_CLOSED, _OPENED]))
        .otherwise(lit([_KEPT]))
    )

    # Select one side's struct as is for each version. Updating structs inside an array would rebuild them field by field.
    joined = join_old_and_new(
        current, source.withColumns(scd_defaults).select(current.columns), key
    )
    versions = joined.withColumn("fate", explode(actions)).withColumn(
        "row", when(action == _OPENED, new).otherwise(old)
    )
    return versions.select(
        [updates.get(name, row[name]).alias(name) for name in current.columns]
    )


def scd2_merge(
    target: DataFrame,
    source: DataFrame,
    key: str,
    tracked: TrackedColumns,
    run_date: date,
) -> DataFrame:
    """Return the full merged history: the output of `apply_scd2_changes` plus previously closed versions."""
    merged = apply_scd2_changes(
        get_current_versions(target), source, key, tracked, run_date
    )
    return get_closed_versions(target).unionByName(merged)
