"""Raw feed audits: known data quality issues, late-arriving rows and approximate key profiling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    hll_sketch_estimate,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from claimhouse.entities import CLAIMS, CUSTOMER, POLICY, Entity
from claimhouse.functions.measures import sum_counts, distinct_sketch
from claimhouse.functions.text import blank_to_null, is_blank, is_not_blank, is_sentinel
from claimhouse.operators.records import filter_keyed_rows, get_latest_records
from claimhouse.operators.shaping import union_by_name
from claimhouse.periods import INITIAL_WATERMARK
from claimhouse.session import materialize
from claimhouse.vocabulary import CANCELLED

# The frequent-items sketch tracks this many items per reported item, which bounds the error of each count to
# 5% of the reporting threshold.
SKETCH_SIZE_FACTOR = 30


def _aggregate_issue_counts(
    entity: Entity, df: DataFrame, **count_exprs: Column
) -> DataFrame:
    totals_df = df.agg(
        lit(entity.name).alias("table_name"),
        *(expr.alias(issue) for issue, expr in count_exprs.items()),
    )
    return totals_df.unpivot("table_name", list(count_exprs), "issue", "issue_count")


def _sentinel_count(entity: Entity, column: str) -> Column:
    return count_if(is_sentinel(column, entity.sentinels[column]))


def count_issues(
    bronze_customer_df: DataFrame,
    bronze_policy_df: DataFrame,
    bronze_claims_df: DataFrame,
) -> DataFrame:
    """Count the eight known data quality issues: the first six over raw rows and the last two over current claims."""
    customer_id = blank_to_null("customer_id")
    claims_per_policy_df = (
        get_latest_records(CLAIMS, bronze_claims_df)
        .groupBy("policy_id")
        .agg(count("*").alias("claims"))
    )
    policies_df = get_latest_records(POLICY, bronze_policy_df).select(
        "policy_id", "policy_status", lit(True).alias("exists")
    )
    return union_by_name(
        [
            _aggregate_issue_counts(
                CUSTOMER,
                bronze_customer_df,
                duplicate_record=count(customer_id)
                - count_distinct(customer_id, "landed_at"),
                missing_phone=count_if(is_blank("phone")),
                missing_zip=count_if(is_blank("zip_code")),
                invalid_credit_score=_sentinel_count(CUSTOMER, "credit_score"),
            ),
            _aggregate_issue_counts(
                POLICY,
                bronze_policy_df,
                invalid_underwriting_score=_sentinel_count(
                    POLICY, "underwriting_score"
                ),
            ),
            _aggregate_issue_counts(
                CLAIMS,
                bronze_claims_df,
                missing_reserve=_sentinel_count(CLAIMS, "reserve_amount"),
            ),
            _aggregate_issue_counts(
                CLAIMS,
                claims_per_policy_df.join(policies_df, "policy_id", "left"),
                orphan_claim=sum_counts(when(col("exists").isNull(), col("claims"))),
                cancelled_policy=sum_counts(
                    when(col("policy_status") == CANCELLED, col("claims"))
                ),
            ),
        ]
    )


def count_late_rows(entity: Entity, bronze_df: DataFrame) -> DataFrame:
    """Count the late-arriving rows in each batch of a keyed feed that a strict watermark from earlier batches would skip.

    Of those, `on_mark_rows` would be recovered by a one-day lookback, and `unseen_rows` represent data loss: no
    earlier batch contained the same key and modified date.
    """
    deduplicated_df = (
        filter_keyed_rows(entity, bronze_df)
        .select(entity.key, "modified_date", "landed_at")
        .distinct()
    )
    is_first_occurrence = (
        row_number().over(
            Window.partitionBy(entity.key, "modified_date").orderBy("landed_at")
        )
        == 1
    )
    daily_counts_df = (
        deduplicated_df.withColumn("is_unseen", is_first_occurrence)
        .groupBy("landed_at", "modified_date")
        .agg(count("*").alias("rows"), count_if("is_unseen").alias("unseen"))
    )
    daily_counts_df = materialize(daily_counts_df, "landed_days")

    # There is one row per batch, so this unpartitioned window does not grow with data volume.
    prior_batches_window = Window.orderBy("landed_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = coalesce(
        F.max("latest").over(prior_batches_window), lit(INITIAL_WATERMARK.date())
    )
    batches_df = daily_counts_df.groupBy("landed_at").agg(
        F.max("modified_date").alias("latest")
    )
    watermarks_df = batches_df.select("landed_at", watermark.alias("mark"))

    days_behind = datediff("mark", "modified_date")
    grouped_by_batch = daily_counts_df.join(watermarks_df, "landed_at").groupBy(
        "landed_at", "mark"
    )
    return grouped_by_batch.agg(
        F.sum("rows").alias("row_count"),
        sum_counts(when(days_behind.isNull(), col("rows"))).alias("undated_rows"),
        sum_counts(when(days_behind >= 0, col("rows"))).alias("behind_rows"),
        sum_counts(when(days_behind == 0, col("rows"))).alias("on_mark_rows"),
        sum_counts(when(days_behind >= 0, col("unseen"))).alias("unseen_rows"),
        F.max(when(days_behind >= 0, days_behind)).alias("max_days_behind"),
    ).select(lit(entity.name).alias("table_name"), "*")


def profile_keys(
    entity: Entity, bronze_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return exact row and blank counts and approximate cardinality per column, in one scan without shuffling keys."""
    profiles = [
        struct(
            lit(entity.name).alias("table_name"),
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(is_blank(column)).alias("blank_count"),
            hll_sketch_estimate(distinct_sketch(blank_to_null(column))).alias(
                "distinct_estimate"
            ),
        )
        for column in columns
    ]
    return bronze_df.agg(array(profiles).alias("profiles")).select(inline("profiles"))


def find_frequent_keys(
    entity: Entity, bronze_df: DataFrame, column: str, min_share: float = 0.01
) -> DataFrame:
    """Find keys that make up at least `min_share` of a column's non-blank values, using a fixed-size frequent-items sketch.

    The threshold is lowered by 25%, well beyond the sketch's error bound, to rule out false negatives.
    """
    threshold = 0.75 * min_share
    k = math.ceil(2 / min_share)
    top_k = call_function(
        "approx_top_k", col(column), lit(k), lit(SKETCH_SIZE_FACTOR * k)
    )
    summary_df = bronze_df.where(is_not_blank(column)).agg(
        top_k.alias("top"), count("*").alias("total_rows")
    )
    candidates_df = summary_df.select(
        inline("top").alias("key_value", "row_estimate"), "total_rows"
    )
    return candidates_df.where(
        col("row_estimate") >= threshold * col("total_rows")
    ).select(
        lit(entity.name).alias("table_name"),
        "key_value",
        lit(column).alias("column_name"),
        "row_estimate",
        "total_rows",
    )
