"""Business rule checks and duplicate detection for current records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    datediff,
    explode,
    split,
    when,
)

from claimhouse.functions.text import blank_to_null, normalize_code, is_not_blank
from claimhouse.operators.joins import lookup_join, with_policy_columns
from claimhouse.operators.ordering import with_previous_row


def _find_violations(
    df: DataFrame, key: str, context_columns: list[str], **violation_conditions: Column
) -> DataFrame:
    """Return one row per record and violated rule. A null condition is not a violation."""
    violated_rules = array(
        [when(condition, rule) for rule, condition in violation_conditions.items()]
    )
    return df.select(
        key, explode(violated_rules).alias("rule"), *context_columns
    ).where(col("rule").isNotNull())


def find_claim_violations(claims_df: DataFrame, policies_df: DataFrame) -> DataFrame:
    """Find claims with inconsistent dates, a loss outside the policy term, or a settlement above the coverage limit."""
    loss_date = col("loss_date")
    return _find_violations(
        with_policy_columns(
            claims_df,
            policies_df,
            "effective_date",
            "expiration_date",
            "coverage_limit",
        ),
        "claim_id",
        ["policy_id"],
        notice_before_loss=col("fnol_date") < loss_date,
        closed_before_loss=col("close_date") < loss_date,
        loss_before_term=loss_date < col("effective_date"),
        loss_after_term=loss_date >= col("expiration_date"),
        over_limit=col("settlement_amount") > col("coverage_limit"),
    )


def find_policy_violations(
    policies_df: DataFrame, agents_df: DataFrame, coverages_df: DataFrame
) -> DataFrame:
    """Find policies outside their coverage bounds, or written by an agent who was terminated or is unlicensed in the state."""
    licensed_states = split(
        normalize_code(blank_to_null("licensed_states")), " *, *"
    ).alias("states")
    bounds_df = coverages_df.select(
        "coverage_id", "min_limit", "max_limit", "min_deductible", "max_deductible"
    )
    with_agent_df = lookup_join(
        policies_df,
        agents_df.select("agent_id", "termination_date", licensed_states),
        "agent_id",
        "policy_id",
    )
    return _find_violations(
        lookup_join(with_agent_df, bounds_df, "coverage_id", "policy_id"),
        "policy_id",
        ["agent_id", "coverage_id"],
        limit_out_of_range=~col("coverage_limit").between(
            col("min_limit"), col("max_limit")
        ),
        deductible_out_of_range=~col("deductible").between(
            col("min_deductible"), col("max_deductible")
        ),
        agent_terminated=col("effective_date") > col("termination_date"),
        agent_unlicensed=~array_contains(
            "states", normalize_code(blank_to_null("risk_state"))
        ),
    )


def find_duplicate_filings(claims_df: DataFrame, within_days: int = 2) -> DataFrame:
    """Find claims whose loss date is within `within_days` of the previous loss for the same policy and peril.

    Each claim is compared only with its predecessor, which avoids quadratic cost on fleet policies with many claims.
    """
    eligible_df = claims_df.where(
        is_not_blank("policy_id")
        & is_not_blank("peril_type")
        & col("loss_date").isNotNull()
    )
    with_previous_df = with_previous_row(
        eligible_df.select(
            "claim_id", "policy_id", "peril_type", "loss_date", "settlement_amount"
        ),
        group=["policy_id", "peril_type"],
        order=["loss_date", "claim_id"],
        output="previous",
    )
    return with_previous_df.select(
        "claim_id",
        col("previous.claim_id").alias("previous_claim_id"),
        "policy_id",
        "peril_type",
        "loss_date",
        datediff("loss_date", "previous.loss_date").alias("days_apart"),
        "settlement_amount",
    ).where(col("days_apart") <= within_days)
