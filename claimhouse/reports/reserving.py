"""Claim development reports for setting and validating reserves.

Claim amounts are balances, so they are never summed across a claim's rows: only one row is effective on any date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    lag,
    last,
    last_day,
    lead,
    least,
    lit,
    max_by,
    min_by,
    month,
    product,
    row_number,
    sequence,
    struct,
    when,
)

from claimhouse.entities import CLAIMS
from claimhouse.functions.measures import (
    sum_counts,
    sum_money,
    zero_if_null,
    safe_divide,
)
from claimhouse.functions.text import ColumnOrName, is_blank
from claimhouse.operators.records import build_daily_history
from claimhouse.operators.shaping import union_by_name
from claimhouse.schemas import MONEY, MONEY_TOTAL
from claimhouse.session import materialize_with_metric
from claimhouse.vocabulary import CLOSED, UNRESOLVED


def claim_history_window() -> WindowSpec:
    """Return a window partitioned by claim_id and ordered by modified_date."""
    return Window.partitionBy("claim_id").orderBy("modified_date")


def last_in_history(column: str) -> Column:
    """Return the column's value from the claim's latest history row."""
    return last(column).over(
        claim_history_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )


def build_history_from_versions(fact_df: DataFrame) -> DataFrame:
    """Convert Gold SCD2 versions to an end-of-day history by load date, dropping versions superseded the same day."""
    end_of_day_df = fact_df.where(col("scd_start_date") < col("scd_end_date"))
    return end_of_day_df.withColumn("modified_date", col("scd_start_date"))


def build_transaction_ledger(bronze_claims_df: DataFrame) -> DataFrame:
    """Convert claim balances to dated transactions, which unlike balances can be summed over a calendar period.

    A blank reserve is treated as 0. A blank settlement or an unparseable amount carries the previous balance forward.
    """
    history_df = build_daily_history(
        CLAIMS, bronze_claims_df.withColumn("no_reserve", is_blank("reserve_amount"))
    )
    reported_amounts = {
        "paid": col("settlement_amount"),
        "reserve": when(col("no_reserve"), 0).otherwise(col("reserve_amount")),
    }
    for name, amount in reported_amounts.items():
        balance_col = f"{name}_balance"
        history_df = history_df.withColumn(
            balance_col,
            zero_if_null(last(amount, True).over(claim_history_window())).cast(MONEY),
        )
        change = col(balance_col) - zero_if_null(
            lag(balance_col).over(claim_history_window())
        )
        history_df = history_df.withColumn(f"{name}_change", change.cast(MONEY_TOTAL))
    return history_df.where("paid_change != 0 OR reserve_change != 0").select(
        "claim_id",
        row_number().over(claim_history_window()).alias("transaction_no"),
        col("modified_date").alias("transaction_date"),
        *("policy_id", "loss_date", "claim_status", "paid_change", "reserve_change"),
        (col("paid_change") + col("reserve_change"))
        .cast(MONEY_TOTAL)
        .alias("incurred_change"),
        *("paid_balance", "reserve_balance"),
    )


def _explode_periods(
    intervals_df: DataFrame, group_cols: list[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate rows by interval, then explode to one row per `period` from `first` through `last`.

    Pre-aggregating rows with the same interval avoids exploding every claim across every period.
    """
    aggregated_df = (
        intervals_df.where(col("first") <= col("last"))
        .groupBy(*group_cols, "first", "last")
        .agg(*agg_exprs)
    )
    return aggregated_df.withColumn("period", explode(sequence("first", "last")))


def build_development_triangle(history_df: DataFrame, last_year: int) -> DataFrame:
    """Return claim counts, settlements and reserves by loss year, as of each year end through `last_year`."""
    loss_year = F.year(last_in_history("loss_date"))
    intervals_df = history_df.withColumns(
        {
            "loss_year": loss_year,
            "first": greatest(F.year("modified_date"), loss_year),
            "last": least(
                F.year(lead("modified_date").over(claim_history_window())) - 1,
                lit(last_year),
            ),
        }
    )
    valuations_df = _explode_periods(
        intervals_df.where(col("loss_year").isNotNull()),
        ["loss_year"],
        count("*").alias("claims"),
        F.sum("settlement_amount").alias("settled"),
        F.sum("reserve_amount").alias("reserved"),
    )
    return valuations_df.groupBy(
        "loss_year", (col("period") - col("loss_year")).alias("development_year")
    ).agg(
        F.sum("claims").alias("claim_count"),
        sum_money("settled").alias("settled_total"),
        sum_money("reserved").alias("reserve_total"),
    )


def pivot_triangle(
    triangle_df: DataFrame, min_years: int = 1, value_col: str = "settled_total"
) -> DataFrame:
    """Pivot the triangle to the actuarial layout: one row per loss year and one column per development year."""
    triangle_df, max_development_year = materialize_with_metric(
        triangle_df, "triangle", F.max("development_year")
    )
    num_years = max(min_years, (max_development_year or 0) + 1)
    pivoted_df = (
        triangle_df.groupBy("loss_year")
        .pivot("development_year", list(range(num_years)))
        .agg(first(value_col))
    )
    return pivoted_df.toDF("loss_year", *(f"year_{year}" for year in range(num_years)))


def project_chain_ladder(triangle_df: DataFrame) -> DataFrame:
    """Project each loss year's settlements to ultimate with volume-weighted development factors and no tail factor."""
    window = Window.partitionBy("loss_year").orderBy("development_year")
    cells_df = triangle_df.withColumn(
        "settled_next", lead("settled_total").over(window)
    )
    has_next = col("settled_next").isNotNull()

    age_to_age_factor = coalesce(
        safe_divide(F.sum("settled_next"), F.sum("settled_total")), lit(1.0)
    )
    factors_df = (
        cells_df.where(has_next)
        .groupBy("development_year")
        .agg(age_to_age_factor.alias("factor"))
    )
    cumulative_factors_df = (
        factors_df.select(
            explode(sequence(lit(0), "development_year")).alias("development_year"),
            "factor",
        )
        .groupBy("development_year")
        .agg(product("factor").alias("remaining"))
    )

    factor_to_ultimate = coalesce("remaining", lit(1.0))
    latest_diagonal_df = cells_df.where(~has_next).join(
        cumulative_factors_df, "development_year", "left"
    )
    return latest_diagonal_df.select(
        "loss_year",
        "development_year",
        col("settled_total").alias("settled_to_date"),
        factor_to_ultimate.alias("factor_to_ultimate"),
        (col("settled_total") * factor_to_ultimate).alias("ultimate"),
    )


def compute_month_end_inventory(
    history_df: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return month-end totals of known claims and their settlements, and of unresolved claims and their reserves."""

    def month_offset(date_col: ColumnOrName) -> Column:
        return (
            (F.year(date_col) - first_month.year) * 12
            + month(date_col)
            - first_month.month
        )

    num_months = (
        (last_month.year - first_month.year) * 12
        + last_month.month
        - first_month.month
        + 1
    )
    intervals_df = history_df.withColumn(
        "replaced_on", lead("modified_date").over(claim_history_window())
    ).withColumns(
        {
            "first": greatest(month_offset("modified_date"), lit(0)),
            "last": least(month_offset("replaced_on") - 1, lit(num_months - 1)),
        }
    )
    is_unresolved = col("claim_status").isin(*UNRESOLVED)
    inventory_df = _explode_periods(
        intervals_df,
        [],
        count("*").alias("known"),
        count_if(is_unresolved).alias("unresolved"),
        F.sum(when(is_unresolved, col("reserve_amount"))).alias("reserved"),
        F.sum("settlement_amount").alias("settled"),
    )
    month_spine_df = history_df.sparkSession.range(
        0, num_months, numPartitions=1
    ).select(col("id").cast("int").alias("period"))
    month_end = last_day(add_months(lit(first_month), "period")).alias("month_end")
    return (
        union_by_name([inventory_df, month_spine_df])
        .groupBy(month_end)
        .agg(
            sum_counts("known").alias("known_claims"),
            sum_counts("unresolved").alias("unresolved_claims"),
            sum_money("reserved").alias("reserve_total"),
            sum_money("settled").alias("settled_total"),
        )
    )


def compute_initial_reserve_adequacy(
    history_df: DataFrame, group_col: str = "peril_type"
) -> DataFrame:
    """Compare the first positive reserve of closed claims with their final settlement amount."""
    reserve_date = when(col("reserve_amount") > 0, col("modified_date"))
    claims_df = history_df.groupBy("claim_id").agg(
        min_by("reserve_amount", reserve_date).alias("first_reserve"),
        max_by(
            struct(group_col, "claim_status", "settlement_amount"), "modified_date"
        ).alias("final"),
    )
    closed_df = claims_df.select("first_reserve", "final.*").where(
        col("claim_status") == CLOSED
    )
    return (
        closed_df.dropna(subset=["first_reserve", "settlement_amount"])
        .groupBy(group_col)
        .agg(
            count("*").alias("claim_count"),
            F.sum("first_reserve").alias("first_reserve_total"),
            F.sum("settlement_amount").alias("settlement_total"),
            safe_divide(F.sum("settlement_amount"), F.sum("first_reserve")).alias(
                "development_ratio"
            ),
            count_if(col("settlement_amount") > col("first_reserve")).alias(
                "under_reserved_claims"
            ),
        )
    )
