"""Reports on the distribution and severity of losses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    year,
)

from claimhouse.functions.insurance import incurred_amount, is_catastrophe
from claimhouse.functions.measures import distinct_sketch, sum_money
from claimhouse.functions.text import is_not_blank
from claimhouse.operators.dedup import top_n_per_key
from claimhouse.operators.joins import as_of_join, lookup_join, with_policy_columns
from claimhouse.reports.dashboard import loss_month
from claimhouse.schemas import DIMENSION_KEYS, MONEY_TOTAL
from claimhouse.vocabulary import CLOSED

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def build_claims_mart(
    claims: DataFrame,
    policies: DataFrame,
    customers: DataFrame,
    agents: DataFrame,
    coverages: DataFrame,
) -> DataFrame:
    """Denormalize claims and their four dimensions into one row per claim, with nulls for unmatched dimensions.

    Customers, agents and coverages are joined to policies first, so the claims are shuffled only once.
    """
    amount_columns = ["reserve_amount", "settlement_amount"]
    claim_columns = [
        "claim_id",
        "policy_id",
        "loss_date",
        "peril_type",
        "claim_status",
        *amount_columns,
    ]
    attribute_columns = [
        "line_of_business",
        "policy_status",
        "risk_state",
        *DIMENSION_KEYS,
    ]
    dimensions = [
        customers.select(
            "customer_id",
            "risk_tier",
            "credit_score",
            col("address_state").alias("customer_state"),
        ),
        agents.select("agent_id", "agency_name"),
        coverages.select("coverage_id", "coverage_name", "coverage_type"),
    ]
    enriched_policies = policies.select("policy_id", *attribute_columns)
    for dimension in dimensions:
        join_key, *value_columns = dimension.columns
        enriched_policies = lookup_join(
            enriched_policies, dimension, join_key, "policy_id"
        )
        attribute_columns += value_columns
    return with_policy_columns(
        claims.select(claim_columns), enriched_policies, *attribute_columns
    ).select(*claim_columns, *attribute_columns)


def with_policy_terms_at_loss(
    claims: DataFrame, policy_history: DataFrame
) -> DataFrame:
    """Join each claim to its policy terms as of the loss date. Later policy changes are ignored."""
    policy_terms = policy_history.select(
        "policy_id",
        "modified_date",
        col("modified_date").alias("policy_modified_date"),
        "policy_status",
        "annual_premium",
        "deductible",
        "coverage_limit",
    )
    losses = claims.select("claim_id", "policy_id", "loss_date")
    return as_of_join(
        losses,
        policy_terms,
        "policy_id",
        row_id="claim_id",
        at="loss_date",
        since="modified_date",
    )


def aggregate_catastrophe_losses(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Aggregate claim counts, policy counts and loss amounts by catastrophe event and state."""
    losses_by_policy = (
        claims.where(is_catastrophe())
        .groupBy("policy_id", "cat_event_name")
        .agg(
            count("*").alias("claims"),
            F.min("loss_date").alias("first_loss"),
            F.max("loss_date").alias("last_loss"),
            F.sum("settlement_amount").alias("settled"),
            F.sum("reserve_amount").alias("reserved"),
        )
    )
    losses_with_state = losses_by_policy.join(
        policies.select("policy_id", "risk_state"), "policy_id", "left"
    )
    return losses_with_state.groupBy("cat_event_name", "risk_state").agg(
        F.sum("claims").alias("claim_count"),
        count_if(is_not_blank("policy_id")).alias("policy_count"),
        F.min("first_loss").alias("first_loss_date"),
        F.max("last_loss").alias("last_loss_date"),
        sum_money("settled").alias("settlement_total"),
        sum_money("reserved").alias("reserve_total"),
    )


def get_largest_claims(
    claims: DataFrame, policies: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` claims by incurred amount for each line of business and loss year."""
    claim_costs = claims.select(
        "claim_id",
        "policy_id",
        "peril_type",
        year("loss_date").alias("loss_year"),
        incurred_amount().cast(MONEY_TOTAL).alias("incurred"),
    ).where((col("incurred") > 0) & col("loss_year").isNotNull())
    group_columns = ["line_of_business", "loss_year"]
    costs_with_line = with_policy_columns(
        claim_costs, policies, "line_of_business", how="inner"
    )
    ranked = top_n_per_key(
        costs_with_line,
        group_columns,
        [desc("incurred"), asc("claim_id")],
        top_n,
        "place",
    )
    return ranked.select(
        *group_columns, "place", "claim_id", "policy_id", "peril_type", "incurred"
    )


def estimate_settlement_quantiles(
    claims: DataFrame, group_by: str = "peril_type"
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile settlement of closed claims, using mergeable quantile sketches."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    closed_claims = claims.where(
        (col("claim_status") == CLOSED) & col("settlement_amount").isNotNull()
    )
    estimates = closed_claims.groupBy(group_by).agg(
        count("*").alias("claim_count"),
        percentile_approx(
            "settlement_amount", list(quantiles.values()), QUANTILE_ACCURACY
        ).alias("estimates"),
    )
    return estimates.select(
        group_by,
        "claim_count",
        *(col("estimates")[i].alias(name) for i, name in enumerate(quantiles)),
    )


def estimate_policies_with_claims(claims: DataFrame) -> DataFrame:
    """Estimate the number of distinct policies with a loss, per month and over the trailing twelve months.

    The claims are scanned once; the twelve-month estimate merges the monthly HyperLogLog sketches.
    """
    monthly_sketches = (
        claims.where(col("loss_date").isNotNull() & is_not_blank("policy_id"))
        .groupBy(loss_month())
        .agg(count("*").alias("claims"), distinct_sketch("policy_id").alias("sketch"))
    )
    exploded_sketches = monthly_sketches.withColumn(
        "months_on", explode(sequence(lit(0), lit(11)))
    )
    is_loss_month = col("months_on") == 0
    return (
        exploded_sketches.groupBy(
            add_months("loss_month", "months_on").alias("loss_month")
        )
        .agg(
            F.max(when(is_loss_month, col("claims"))).alias("claim_count"),
            F.max(when(is_loss_month, hll_sketch_estimate("sketch"))).alias(
                "month_policies"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("year_policies"),
        )
        .where(col("claim_count").isNotNull())
    )
