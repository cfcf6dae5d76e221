"""Insurance business rules as row-level expressions over cleansed claims and policies."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, least, lit, when

from claimhouse.functions.text import ColumnOrName, as_column, is_not_blank
from claimhouse.vocabulary import NO, ORPHAN_PREFIX, RESOLVED, UNRESOLVED, YES


def fnol_lag_days(
    loss_date: ColumnOrName = "loss_date", fnol_date: ColumnOrName = "fnol_date"
) -> Column:
    """Return the days from the loss to the first notice of loss (FNOL); negative if the FNOL date is earlier."""
    return datediff(fnol_date, loss_date)


def orphan_prefix_flag(
    policy_id: ColumnOrName = "policy_id", prefix: str = ORPHAN_PREFIX
) -> Column:
    """Return Y if the policy ID has the placeholder prefix, otherwise N. A heuristic: the policy is not looked up."""
    return when(as_column(policy_id).startswith(prefix), YES).otherwise(NO)


def is_fraud() -> Column:
    """Return whether a claim is flagged as fraud; null if the flag is null."""
    return col("fraud_flag") == YES


def is_catastrophe() -> Column:
    """Return whether a claim has a non-blank catastrophe event name; null if the name is null."""
    return is_not_blank("cat_event_name")


def is_reopening(
    previous_status: Column, status: ColumnOrName = "claim_status"
) -> Column:
    """Return whether a claim changed from a resolved status back to an unresolved one."""
    return previous_status.isin(*RESOLVED) & as_column(status).isin(*UNRESOLVED)


def incurred_amount() -> Column:
    """Return the incurred loss: the paid amount plus the outstanding reserve, treating nulls as 0."""
    return coalesce("settlement_amount", lit(0)) + coalesce("reserve_amount", lit(0))


def coverage_end_date(as_of: date) -> Column:
    """Return the exclusive coverage end date, capped at the day after `as_of`; null without an expiration date."""
    end_date = least(
        "expiration_date", "cancellation_date", lit(as_of + timedelta(days=1))
    )
    return when(col("expiration_date").isNotNull(), end_date)


def exposure_days(as_of: date) -> Column:
    """Return the days a policy was in force through `as_of`; null, zero or negative if it was never in force."""
    return datediff(coverage_end_date(as_of), "effective_date")
