"""Source-to-warehouse reconciliation and change detection between loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from claimhouse.entities import POLICY, Entity
from claimhouse.operators.merge import has_changed, join_old_and_new
from claimhouse.operators.shaping import conform_to_schema, empty_strings_to_null
from claimhouse.schemas import TEXT, pick


def _normalize_for_comparison(
    entity: Entity, df: DataFrame, column_names: list[str]
) -> DataFrame:
    """Cast the given columns to their schema types. Empty strings become null; other strings are unchanged."""
    parsers = {
        name: parser
        for name, parser in entity.cleansers.items()
        if entity.clean[name].dataType != TEXT
    }
    return empty_strings_to_null(
        conform_to_schema(df, pick(entity.clean, *column_names), parsers), entity.key
    )


def _classify_differences(
    entity: Entity,
    joined_df: DataFrame,
    values_differ: Column,
    new_prefix: str,
    old_prefix: str,
) -> DataFrame:
    difference_type = (
        when(col("old").isNull(), "missing")
        .when(col("new.modified_date") > col("old.modified_date"), "stale")
        .when(values_differ, "differs")
    )
    return joined_df.select(
        lit(entity.name).alias("table_name"),
        col(entity.key).alias("record_id"),
        difference_type.alias("verdict"),
        col("new.modified_date").alias(f"{new_prefix}_modified"),
        col("old.modified_date").alias(f"{old_prefix}_modified"),
    ).where(col("verdict").isNotNull())


def reconcile(
    entity: Entity, source_df: DataFrame, warehouse_df: DataFrame
) -> DataFrame:
    """Report source rows that are missing, stale or have different tracked values in the warehouse.

    The last kind was updated without a new modified_date, which a watermark cannot detect. Sources archive old rows,
    so keys found only in the warehouse are not reported.
    """
    column_names = [entity.key, "modified_date", *entity.tracked]
    old_df, new_df = (
        _normalize_for_comparison(entity, df, column_names)
        for df in (warehouse_df, source_df)
    )
    joined_df = join_old_and_new(old_df, new_df, entity.key, new_keys_only=True)
    return _classify_differences(
        entity, joined_df, has_changed(entity.tracked), "source", "warehouse"
    )


def find_silver_drift(
    entity: Entity, latest_bronze_df: DataFrame, silver_df: DataFrame
) -> DataFrame:
    """Report the latest cleansed Bronze records that are missing, stale or different in any column in Silver."""
    old_df, new_df = (
        df.select(entity.clean.names) for df in (silver_df, latest_bronze_df)
    )
    joined_df = join_old_and_new(old_df, new_df, entity.key, new_keys_only=True)
    return _classify_differences(
        entity, joined_df, col("old") != col("new"), "bronze", "silver"
    )


def classify_policy_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Classify each policy in `after_df` as new, changed, unchanged or `untracked` (a change Gold does not detect)."""
    old_df, new_df = (
        _normalize_for_comparison(POLICY, df, POLICY.star.names)
        for df in (before_df, after_df)
    )
    joined_df = join_old_and_new(old_df, new_df, POLICY.key, new_keys_only=True)
    is_existing = col("old").isNotNull()
    change_type = (
        when(~is_existing, "new")
        .when(has_changed(POLICY.tracked), "changed")
        .when(col("old") != col("new"), "untracked")
        .otherwise("unchanged")
    )
    change_flags = {
        "premium_changed": "annual_premium",
        "status_changed": "policy_status",
        "limit_changed": "coverage_limit",
    }
    return joined_df.select(
        "policy_id",
        change_type.alias("change_type"),
        *(
            when(is_existing, has_changed({column: None})).alias(flag)
            for flag, column in change_flags.items()
        ),
        col("old.annual_premium").alias("old_premium"),
        col("new.annual_premium").alias("new_premium"),
    )
