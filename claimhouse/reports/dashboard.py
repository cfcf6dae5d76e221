"""KPIs and chart data for the executive and claims dashboards.

Each KPI is an aggregate expression, so it can be grouped by any column.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    create_map,
    datediff,
    explode,
    lit,
    trunc,
)

from claimhouse.functions.insurance import is_catastrophe, is_fraud
from claimhouse.functions.measures import sum_money, zero_if_null, safe_divide
from claimhouse.functions.text import ColumnOrName
from claimhouse.operators.shaping import union_by_name
from claimhouse.schemas import DATE, MONEY_TOTAL, columns
from claimhouse.session import create_small_dataframe
from claimhouse.vocabulary import OPEN


def total_premiums() -> Column:
    """Sum annual premium across all policies, regardless of status."""
    return sum_money("annual_premium").alias("total_premiums")


def total_policies() -> Column:
    """Count all policies, regardless of status."""
    return count("policy_id").alias("total_policies")


def total_claims() -> Column:
    """Count all claims, including those without a matching policy."""
    return count("claim_id").alias("total_claims")


def open_claims(status: str = OPEN) -> Column:
    """Count claims with exactly this status. The default excludes claims that are under review or reopened."""
    return count_if(col("claim_status") == status).alias("open_claims")


def fraud_claims() -> Column:
    """Count claims flagged as fraud."""
    return count_if(is_fraud()).alias("fraud_claims")


def cat_claims() -> Column:
    """Count claims linked to a catastrophe event."""
    return count_if(is_catastrophe()).alias("cat_claims")


def avg_settlement_days(start_column: str = "loss_date") -> Column:
    """Average the days from `start_column` to `close_date`, ignoring claims where either date is null."""
    return avg(datediff("close_date", start_column)).alias("avg_settlement_days")


def loss_month() -> Column:
    """Truncate `loss_date` to the first day of the month, for use as a grouping key."""
    return trunc("loss_date", "month").alias("loss_month")


def build_executive_summary(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Return one row of portfolio-wide KPIs. Claims without a policy are included, even in the loss ratio.

    The tables are unioned rather than joined, so each KPI aggregates only its own rows and no join shuffle is needed.
    """
    claims = claims.select(
        "claim_id", "claim_status", "settlement_amount", "loss_date", "close_date"
    )
    return union_by_name([claims, policies.select("policy_id", "annual_premium")]).agg(
        total_premiums(),
        total_policies(),
        total_claims(),
        safe_divide(sum_money("settlement_amount"), sum_money("annual_premium")).alias(
            "loss_ratio"
        ),
        open_claims(),
        avg_settlement_days(),
    )


def build_executive_summary_by_day(
    fact_claims: DataFrame, dim_policy: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compute the `build_executive_summary` KPIs as of the end of each date, in one pass over the Gold SCD2 tables.

    Each version contributes a positive delta on its start date and a negative delta on its end date. The running
    totals have one row per day, so their unpartitioned window does not grow with the number of claims or policies.
    """
    days_to_close = datediff("close_date", "loss_date")
    measures = {
        "premiums": col("annual_premium"),
        "policies": col("is_policy"),
        "claims": col("claim_id").isNotNull().cast("long"),
        "settled": col("settlement_amount"),
        "open": (col("claim_status") == OPEN).cast("long"),
        "closed": days_to_close.isNotNull().cast("long"),
        "days": days_to_close.cast("long"),
    }
    version_boundaries = explode(
        create_map(lit(1), "scd_start_date", lit(-1), "scd_end_date")
    ).alias("sign", "as_of")
    changes = union_by_name(
        [fact_claims, dim_policy.withColumn("is_policy", lit(1))]
    ).select("*", version_boundaries)
    date_spine = create_small_dataframe(
        fact_claims.sparkSession,
        [{"as_of": day} for day in as_of_dates],
        columns(as_of=DATE),
    )
    daily_deltas = union_by_name([changes, date_spine]).groupBy("as_of")
    daily_deltas = daily_deltas.agg(
        *(
            F.sum(measure * col("sign")).alias(name)
            for name, measure in measures.items()
        )
    )
    running_totals = daily_deltas.withColumns(
        {
            name: zero_if_null(F.sum(name).over(Window.orderBy("as_of")))
            for name in measures
        }
    )
    premiums = col("premiums").cast(MONEY_TOTAL)
    settlements = col("settled").cast(MONEY_TOTAL)
    return running_totals.where(col("as_of").isin(list(as_of_dates))).select(
        "as_of",
        premiums.alias("total_premiums"),
        col("policies").alias("total_policies"),
        col("claims").alias("total_claims"),
        safe_divide(settlements, premiums).alias("loss_ratio"),
        col("open").alias("open_claims"),
        safe_divide(col("days"), col("closed")).alias("avg_settlement_days"),
    )


def build_claims_summary(claims: DataFrame) -> DataFrame:
    """Return one row with the KPIs for the claims dashboard."""
    return claims.agg(
        total_claims(),
        open_claims(),
        fraud_claims(),
        cat_claims(),
        avg_settlement_days(),
    )


def count_policies(policies: DataFrame, group_by: ColumnOrName) -> DataFrame:
    """Count policies per group. Nulls and empty strings form separate groups."""
    return policies.groupBy(group_by).agg(count("*").alias("policy_count"))


def count_claims(claims: DataFrame, group_by: ColumnOrName) -> DataFrame:
    """Count claims per group. Nulls and empty strings form separate groups."""
    return claims.groupBy(group_by).agg(count("*").alias("claim_count"))


def aggregate_premium(policies: DataFrame, group_by: ColumnOrName) -> DataFrame:
    """Return the policy count and total annual premium per group."""
    return policies.groupBy(group_by).agg(
        count("*").alias("policy_count"),
        sum_money("annual_premium").alias("premium_total"),
    )


def count_fraud_and_cat_claims(claims: DataFrame, group_by: ColumnOrName) -> DataFrame:
    """Count fraud claims and catastrophe claims per group. A claim can count towards both."""
    return claims.groupBy(group_by).agg(fraud_claims(), cat_claims())


def build_dashboard_panels(
    claims: DataFrame, policies: DataFrame
) -> dict[str, DataFrame]:
    """Return the DataFrame for each panel of both dashboards, keyed by panel title."""
    return {
        "Executive summary": build_executive_summary(claims, policies),
        "Claims summary": build_claims_summary(claims),
        "Policies by line of business": count_policies(policies, "line_of_business"),
        "Policies by status": count_policies(policies, "policy_status"),
        "Premium by state": aggregate_premium(policies, "risk_state"),
        "Claims by status": count_claims(claims, "claim_status"),
        "Claims by peril": count_claims(claims, "peril_type"),
        "Claims by month of loss": count_claims(claims, loss_month()),
        "Fraud and catastrophe claims by status": count_fraud_and_cat_claims(
            claims, "claim_status"
        ),
    }
