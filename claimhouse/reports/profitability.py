"""Profitability reports that compare premium with losses for any segment of the portfolio.

Claims are aggregated per policy before they are joined to policies. This avoids double-counting premium and
reduces skewed keys, such as fleet policies, to one row before the join. Claims without a policy are excluded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    grouping_id,
    least,
    lit,
    months_between,
    sequence,
    trunc,
    when,
    year,
)

from claimhouse.functions.insurance import coverage_end_date
from claimhouse.functions.measures import (
    sum_counts,
    sum_money,
    zero_if_null,
    safe_divide,
)
from claimhouse.functions.text import ColumnOrName
from claimhouse.operators.ordering import with_rank
from claimhouse.session import materialize
from claimhouse.vocabulary import ACTIVE, CANCELLED

# Day-count basis for earned premium, also used in leap years.
DAYS_PER_YEAR = 365

ADDITIVE_MEASURES = ("policy_count", "claim_count", "premium_total", "settlement_total")


def compute_policy_experience(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Add policy-level `ADDITIVE_MEASURES` and `last_loss_date` to each policy."""
    claims_by_policy = claims.groupBy("policy_id").agg(
        count("*").alias("claim_count"),
        F.sum("settlement_amount").alias("settlement_total"),
        F.max("loss_date").alias("last_loss_date"),
    )
    return policies.join(claims_by_policy, "policy_id", "left").withColumns(
        {
            "policy_count": lit(1),
            "claim_count": zero_if_null("claim_count"),
            "premium_total": col("annual_premium"),
        }
    )


def _measure_aggregates() -> list[Column]:
    """Return aggregates for `ADDITIVE_MEASURES` and the loss ratio, also valid for rolling up to a coarser grain."""
    premium_total = sum_money("premium_total")
    settlement_total = sum_money("settlement_total")
    return [
        sum_counts("policy_count").alias("policy_count"),
        sum_counts("claim_count").alias("claim_count"),
        premium_total.alias("premium_total"),
        settlement_total.alias("settlement_total"),
        safe_divide(settlement_total, premium_total).alias("loss_ratio"),
    ]


def loss_ratio(
    claims: DataFrame, policies: DataFrame, *group_by: ColumnOrName
) -> DataFrame:
    """Compute policy and claim counts, premium, settlements and loss ratio (settlements / premium) per group."""
    return (
        compute_policy_experience(claims, policies)
        .groupBy(*group_by)
        .agg(*_measure_aggregates())
    )


def build_loss_ratio_cube(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Build a `loss_ratio` cube over line of business, state and policy year, rolled up from the finest grain.

    `rollup_level` is the grouping ID bitmask (line = 4, state = 2, year = 1), which distinguishes rolled-up
    dimensions from nulls in the data.
    """
    dimensions = ["line_of_business", "risk_state", "policy_year"]
    base_aggregates = loss_ratio(
        claims, policies.withColumn("policy_year", year("effective_date")), *dimensions
    )
    cube = base_aggregates.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rollup_level"), *_measure_aggregates()
    )
    return cube.select("rollup_level", *dimensions, *ADDITIVE_MEASURES, "loss_ratio")


def _aggregate_by_owner(
    owners: DataFrame, experience: DataFrame, status: str, count_column: str
) -> DataFrame:
    """Aggregate policy experience per agent or customer. `count_column` counts their policies with `status`."""
    owner_key = owners.columns[0]
    owner_totals = experience.groupBy(owner_key).agg(
        count_if(col("policy_status") == status).alias(count_column),
        *_measure_aggregates(),
        F.max("last_loss_date").alias("last_loss_date"),
    )
    zero_filled = [
        zero_if_null(name).alias(name) for name in (count_column, *ADDITIVE_MEASURES)
    ]
    return owners.join(owner_totals, owner_key, "left").select(
        *owners.columns, *zero_filled, "loss_ratio", "last_loss_date"
    )


def build_agent_scorecard(
    agents: DataFrame, claims: DataFrame, policies: DataFrame
) -> DataFrame:
    """Return each agent's cancellations, premium, losses and rank by premium."""
    experience = compute_policy_experience(claims, policies)
    agent_totals = _aggregate_by_owner(
        agents.select("agent_id", "agency_name"),
        experience,
        CANCELLED,
        "cancelled_policies",
    )
    return with_rank(
        materialize(agent_totals.drop("last_loss_date"), "agents"),
        "premium_total",
        "agent_id",
        "premium_rank",
    )


def summarize_customer_portfolios(
    customers: DataFrame, claims: DataFrame, policies: DataFrame
) -> DataFrame:
    """Summarize each customer's policies, premium, claims and latest loss date."""
    experience = compute_policy_experience(claims, policies)
    return _aggregate_by_owner(
        customers.select("customer_id", "risk_tier"),
        experience,
        ACTIVE,
        "active_policies",
    )


def compute_earned_premium(
    policies: DataFrame, as_of: date, group_by: str = "line_of_business"
) -> DataFrame:
    """Compute exposure and earned premium per calendar month through `as_of`.

    Policies with the same coverage period are pre-aggregated, so only the aggregated rows are exploded into months.
    """
    coverage_periods = (
        policies.groupBy(
            group_by, "effective_date", coverage_end_date(as_of).alias("end")
        )
        .agg(count("*").alias("policies"), sum_money("annual_premium").alias("premium"))
        .where(col("effective_date") < col("end"))
    )
    first_month = trunc("effective_date", "month")
    last_month = trunc(date_sub("end", 1), "month")
    month_offsets = sequence(
        lit(0), months_between(last_month, first_month).cast("int")
    )
    coverage_months = coverage_periods.withColumn("offset", explode(month_offsets))
    coverage_months = coverage_months.withColumn(
        "month_start", add_months(first_month, "offset")
    )

    next_month = add_months("month_start", 1)
    covered_days = datediff(
        least("end", next_month), greatest("effective_date", "month_start")
    )
    return coverage_months.groupBy("month_start", group_by).agg(
        F.sum("policies").alias("policy_count"),
        sum_counts(when(col("end") >= next_month, col("policies"))).alias(
            "in_force_policies"
        ),
        F.sum(col("policies") * covered_days).alias("exposure_days"),
        (F.sum(col("premium") * covered_days).cast("double") / DAYS_PER_YEAR).alias(
            "earned_premium"
        ),
    )
