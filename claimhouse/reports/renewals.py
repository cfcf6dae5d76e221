"""Policy renewal reports. A renewal gets a new policy ID, so it is matched to the previous term by customer and
coverage, with an effective date equal to that term's expiration date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when, year

from claimhouse.functions.measures import sum_counts, safe_divide
from claimhouse.functions.text import is_not_blank
from claimhouse.operators.graph import find_chain_roots
from claimhouse.operators.joins import lookup_join
from claimhouse.session import materialize
from claimhouse.vocabulary import CANCELLED

RISK_KEY_COLUMNS = ("customer_id", "coverage_id")


def _has_risk_key() -> Column:
    return is_not_blank("customer_id") & is_not_blank("coverage_id")


def compute_retention(
    policies: DataFrame, as_of: date, group_by: str = "line_of_business"
) -> DataFrame:
    """Compute the renewal rate per expiry year for non-cancelled policy terms that expired on or before `as_of`.

    Start and end events are counted per risk key and date, which avoids a self-join of the policies.
    """
    is_due = (col("expiration_date") <= lit(as_of)) & ~col("policy_status").eqNullSafe(
        CANCELLED
    )
    is_end = col("is_end")
    events = policies.withColumn("is_end", explode(lit([False, True]))).where(
        ~is_end | is_due
    )
    event_date = (
        when(is_end, col("expiration_date"))
        .otherwise(col("effective_date"))
        .alias("day")
    )

    # A zero-length term starts and ends on the same date, and must not count as its own renewal.
    zero_length_flag = (
        col("effective_date")
        .eqNullSafe(col("expiration_date"))
        .cast("int")
        .alias("own_starts")
    )
    event_counts = events.groupBy(
        *RISK_KEY_COLUMNS, event_date, group_by, zero_length_flag
    ).agg(
        count_if(is_end).alias("ends"),
        count_if(~is_end & _has_risk_key()).alias("starts"),
    )
    is_renewed = F.sum("starts").over(
        Window.partitionBy(*RISK_KEY_COLUMNS, "day")
    ) > col("own_starts")
    due_for_renewal = event_counts.withColumn(
        "renewed", when(is_renewed, col("ends"))
    ).where(col("ends") > 0)
    return due_for_renewal.groupBy(year("day").alias("expiry_year"), group_by).agg(
        F.sum("ends").alias("due_policies"),
        sum_counts("renewed").alias("renewed_policies"),
        safe_divide(sum_counts("renewed"), F.sum("ends")).alias("retention"),
    )


def build_renewal_chains(policies: DataFrame) -> DataFrame:
    """Return each policy's predecessor and term number, and the first policy and premium in its renewal chain."""
    terms = policies.select(
        "policy_id",
        *RISK_KEY_COLUMNS,
        "effective_date",
        "expiration_date",
        "annual_premium",
    )
    terms = materialize(terms, "terms")
    predecessors = (
        terms.where(_has_risk_key() & (col("effective_date") < col("expiration_date")))
        .groupBy(*RISK_KEY_COLUMNS, col("expiration_date").alias("effective_date"))
        .agg(F.min("policy_id").alias("previous_policy_id"))
    )
    linked_terms = lookup_join(
        terms, predecessors, [*RISK_KEY_COLUMNS, "effective_date"], "policy_id"
    )
    nodes = linked_terms.select("policy_id", "previous_policy_id", "annual_premium")
    return find_chain_roots(nodes, "policy_id", "previous_policy_id").select(
        "policy_id",
        "previous_policy_id",
        col("root.policy_id").alias("first_policy_id"),
        (col("depth") + 1).cast("int").alias("term_no"),
        col("root.annual_premium").alias("first_premium"),
    )
