"""Referential integrity and SCD Type 2 history checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lead,
    lit,
    struct,
    when,
)

from claimhouse.entities import Entity
from claimhouse.functions.measures import sum_counts
from claimhouse.functions.text import blank_to_null
from claimhouse.operators.joins import with_policy_columns
from claimhouse.operators.merge import SCD_OPEN_END_DATE
from claimhouse.operators.shaping import union_by_name
from claimhouse.schemas import DIMENSION_KEYS, TEXT, columns
from claimhouse.session import create_small_dataframe
from claimhouse.vocabulary import CANCELLED

# Star schema relationship names, by foreign key column.
FOREIGN_KEY_RELATIONSHIPS = {
    "policy_id": "claim_policy",
    "customer_id": "policy_customer",
    "agent_id": "policy_agent",
    "coverage_id": "policy_coverage",
}

CLAIM_SUMMARY_COLUMNS = (
    "claim_id",
    "policy_id",
    "loss_date",
    "claim_status",
    "settlement_amount",
)


def find_orphan_claims(claims_df: DataFrame, policies_df: DataFrame) -> DataFrame:
    """Return claims with no matching policy, along with `is_orphaned_claim`, which is only an ID prefix heuristic."""
    return with_policy_columns(claims_df, policies_df, how="left_anti").select(
        *CLAIM_SUMMARY_COLUMNS, "is_orphaned_claim"
    )


def find_claims_on_cancelled_policies(
    claims_df: DataFrame, policies_df: DataFrame
) -> DataFrame:
    """Return claims against currently cancelled policies, flagging losses after the cancellation date."""
    cancelled_df = policies_df.where(col("policy_status") == CANCELLED)
    is_after_cancellation = col("loss_date") > col("cancellation_date")
    return with_policy_columns(
        claims_df, cancelled_df, "cancellation_date", how="inner"
    ).select(
        *CLAIM_SUMMARY_COLUMNS,
        "cancellation_date",
        is_after_cancellation.alias("loss_after_cancellation"),
    )


def find_stale_dimension_keys(fact_df: DataFrame, policies_df: DataFrame) -> DataFrame:
    """Return one row for each dimension key that differs between a current claim and its policy.

    A claim version keeps the keys it was created with. A claim that arrived before its policy, or whose policy moved
    to another agent, is therefore misattributed until its status, amounts or fraud flag next change.
    """
    key_pairs = [
        struct(
            lit(name).alias("key_name"),
            col(name).alias("on_claim"),
            col(f"policy.{name}").alias("on_policy"),
        )
        for name in DIMENSION_KEYS
    ]
    joined_df = with_policy_columns(
        fact_df, policies_df, struct(*DIMENSION_KEYS).alias("policy")
    )
    key_pairs_df = joined_df.select("claim_id", "policy_id", inline(array(key_pairs)))
    return key_pairs_df.where(~col("on_claim").eqNullSafe(col("on_policy")))


def _unpivot_key_references(
    df: DataFrame, owns: Sequence[str] = (), refers_to: Sequence[str] = ()
) -> DataFrame:
    """Unpivot primary keys (`owns`) and foreign keys (`refers_to`) into rows of `link`, `id` and `is_child`."""
    key_structs = [
        struct(
            lit(FOREIGN_KEY_RELATIONSHIPS[name]),
            blank_to_null(name),
            lit(name in refers_to),
        )
        for name in (*owns, *refers_to)
    ]
    return df.select(inline(array(key_structs))).toDF("link", "id", "is_child")


def check_referential_integrity(
    claims_df: DataFrame, policies_df: DataFrame, dimension_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Count blank and dangling foreign keys per relationship. `dimension_dfs` maps policy foreign keys to parent tables.

    Child and parent keys are matched in one aggregation instead of four joins, so hot keys are pre-aggregated before
    the shuffle.
    """
    relationships_df = create_small_dataframe(
        claims_df.sparkSession,
        [{"link": name} for name in FOREIGN_KEY_RELATIONSHIPS.values()],
        columns(link=TEXT),
    )
    key_dfs = [
        _unpivot_key_references(claims_df, refers_to=["policy_id"]),
        _unpivot_key_references(
            policies_df, owns=["policy_id"], refers_to=DIMENSION_KEYS
        ),
        *(
            _unpivot_key_references(dimension_dfs[key], owns=[key])
            for key in DIMENSION_KEYS
        ),
    ]
    key_stats_df = (
        union_by_name([*key_dfs, relationships_df])
        .groupBy("link", "id")
        .agg(
            count_if("is_child").alias("children"),
            bool_or(~col("is_child")).alias("has_parent"),
        )
    )

    is_dangling = col("id").isNotNull() & ~col("has_parent")
    return key_stats_df.groupBy("link").agg(
        F.sum("children").alias("child_rows"),
        sum_counts(when(col("id").isNull(), col("children"))).alias("blank_refs"),
        sum_counts(when(is_dangling, col("children"))).alias("dangling_refs"),
        count_if(is_dangling).alias("dangling_keys"),
    )


def audit_scd2_history(entity: Entity, versions_df: DataFrame) -> DataFrame:
    """Return a one-row integrity summary of an SCD Type 2 table. The last three counts are 0 for a valid table.

    A key counts toward `badly_ended_keys` unless its last version, and no other, is current and open-ended.
    """
    start_date = col("scd_start_date")
    end_date = col("scd_end_date")
    version_window = Window.partitionBy(entity.key).orderBy(start_date, end_date)
    next_start = col("next_start")
    is_last = next_start.isNull()
    has_valid_end = (col("is_current") == 1).eqNullSafe(is_last) & (
        end_date == lit(SCD_OPEN_END_DATE)
    ).eqNullSafe(is_last)
    return versions_df.withColumn(
        "next_start", lead(start_date).over(version_window)
    ).agg(
        lit(entity.gold_name).alias("table_name"),
        count_if(is_last).alias("key_count"),
        count("*").alias("version_count"),
        count_if(start_date == end_date).alias("same_day_versions"),
        count_if(next_start > end_date).alias("gaps"),
        count_if(next_start < end_date).alias("overlapping_versions"),
        count_distinct(when(~has_valid_end, col(entity.key))).alias("badly_ended_keys"),
    )
