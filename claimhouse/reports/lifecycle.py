"""Claim lifecycle reports: first notice of loss (FNOL) lag, status transitions, reopenings and time to close."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    datediff,
    explode,
    lit,
    product,
    row_number,
    struct,
    when,
)

from claimhouse.functions.insurance import is_reopening
from claimhouse.functions.measures import sum_counts, safe_divide
from claimhouse.functions.text import is_not_blank
from claimhouse.reports.reserving import claim_history_window, last_in_history

# Claim ages, in days, at which the closure curve is evaluated.
CLOSURE_CURVE_AGES_DAYS = (30, 90, 180, 365, 730)


def find_reopenings(history: DataFrame) -> DataFrame:
    """Return one row per reopening of a closed or denied claim, with its settlement at close and latest settlement."""
    claim_window = claim_history_window()
    versions = history.withColumns(
        {
            "before": F.lag(
                struct("claim_status", "modified_date", "settlement_amount")
            ).over(claim_window),
            "settlement_latest": last_in_history("settlement_amount"),
        }
    )
    return versions.where(is_reopening(col("before.claim_status"))).select(
        "claim_id",
        row_number().over(claim_window).alias("reopen_no"),
        col("before.modified_date").alias("closed_on"),
        col("modified_date").alias("reopened_on"),
        datediff("modified_date", "before.modified_date").alias("days_closed"),
        col("before.settlement_amount").alias("settlement_at_close"),
        "settlement_latest",
    )


def summarize_status_transitions(history: DataFrame) -> DataFrame:
    """Summarize status transitions and the days spent in the previous status. Rows with a blank status are ignored."""
    claim_window = claim_history_window()
    versions = history.where(is_not_blank("claim_status")).select(
        "claim_id",
        "modified_date",
        F.lag("claim_status").over(claim_window).alias("from_status"),
        col("claim_status").alias("to_status"),
    )
    status_changes = versions.where(~col("to_status").eqNullSafe(col("from_status")))
    transitions = status_changes.withColumn(
        "days", datediff("modified_date", F.lag("modified_date").over(claim_window))
    )
    return (
        transitions.where(col("from_status").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("move_count"),
            count_distinct("claim_id").alias("claim_count"),
            avg("days").alias("avg_days"),
            F.max("days").alias("max_days"),
        )
    )


def profile_notice_lag(claims: DataFrame, group_by: str = "peril_type") -> DataFrame:
    """Compute the exact mean, median and 90th percentile of FNOL lag in days, excluding negative lags.

    The statistics come from a histogram whose size is bounded by the date range, which avoids sorting the claims.
    """
    lag = col("fnol_lag_days")
    count = col("count")
    valid_count = when(lag >= 0, count)
    group_window = Window.partitionBy(group_by)
    histogram = claims.groupBy(group_by, lag).count()
    histogram = histogram.withColumns(
        {
            "up_to": F.sum(valid_count).over(group_window.orderBy(lag)),
            "all": F.sum(valid_count).over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("up_to") * 100 >= col("all") * percent, lag))

    return histogram.groupBy(group_by).agg(
        F.sum(count).alias("claim_count"),
        sum_counts(when(lag.isNull(), count)).alias("missing_lags"),
        sum_counts(when(lag < 0, count)).alias("negative_lags"),
        safe_divide(F.sum(valid_count * lag), F.sum(valid_count)).alias("avg_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def compute_closure_curve(
    claims: DataFrame,
    as_of: date,
    group_by: str = "peril_type",
    ages: Sequence[int] = CLOSURE_CURVE_AGES_DAYS,
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of claims still open at each age.

    Claims without a close date are right-censored at `as_of`.
    """
    age, horizon = col("age"), col("age_days")
    histogram = (
        claims.withColumn(
            "age", datediff(coalesce("close_date", lit(as_of)), "loss_date")
        )
        .where(age >= 0)
        .groupBy(group_by, age)
        .agg(F.count("*").alias("claims"), F.count("close_date").alias("closures"))
    )
    at_risk_count = F.sum("claims").over(
        Window.partitionBy(group_by).orderBy(age.desc())
    )
    survival_factors = histogram.withColumn(
        "survival", 1 - col("closures") / at_risk_count
    )
    return (
        survival_factors.withColumn("age_days", explode(lit(list(ages))))
        .groupBy(group_by, horizon)
        .agg(
            sum_counts(when(age >= horizon, col("claims"))).alias("at_risk"),
            sum_counts(when(age <= horizon, col("closures"))).alias("closed_claims"),
            product(when(age <= horizon, col("survival")).otherwise(1.0)).alias(
                "open_share"
            ),
        )
    )
