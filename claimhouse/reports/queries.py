"""Report queries that run against an archive or a warehouse, using the latest record or daily history per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimhouse.entities import AGENT, CLAIMS, COVERAGE, CUSTOMER, POLICY
from claimhouse.periods import FIRST_MONTH, VALUATION_DATE
from claimhouse.reports import (
    dashboard,
    lifecycle,
    losses,
    profitability,
    renewals,
    reserving,
)
from claimhouse.sources.tables import store_in_scratch
from claimhouse.sources.warehouse import open_data_source

# Dashboards


def executive_summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portfolio-wide premium, policy and claim counts, loss ratio, open claims and mean days to settle."""
    source = open_data_source(spark, data_dir)
    return dashboard.build_executive_summary(
        source.current(CLAIMS), source.current(POLICY)
    )


def claims_analysis_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, open, fraud and catastrophe claim counts, and the mean days to settle."""
    return dashboard.build_claims_summary(
        open_data_source(spark, data_dir).current(CLAIMS)
    )


def policies_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count policies by line of business."""
    return dashboard.count_policies(
        open_data_source(spark, data_dir).current(POLICY), "line_of_business"
    )


def policies_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count policies by status."""
    return dashboard.count_policies(
        open_data_source(spark, data_dir).current(POLICY), "policy_status"
    )


def premium_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate policy count and annual premium by the state where the insured risk is located."""
    return dashboard.aggregate_premium(
        open_data_source(spark, data_dir).current(POLICY), "risk_state"
    )


def claims_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims by status."""
    return dashboard.count_claims(
        open_data_source(spark, data_dir).current(CLAIMS), "claim_status"
    )


def claims_by_peril(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims by peril (cause of loss)."""
    return dashboard.count_claims(
        open_data_source(spark, data_dir).current(CLAIMS), "peril_type"
    )


def claims_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims by calendar month of loss."""
    return dashboard.count_claims(
        open_data_source(spark, data_dir).current(CLAIMS), dashboard.loss_month()
    )


def fraud_cat_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud claims and catastrophe claims by status."""
    return dashboard.count_fraud_and_cat_claims(
        open_data_source(spark, data_dir).current(CLAIMS), "claim_status"
    )


# Profitability


def loss_ratio_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss ratio (settlements / premium) by line of business."""
    source = open_data_source(spark, data_dir)
    return profitability.loss_ratio(
        source.current(CLAIMS), source.current(POLICY), "line_of_business"
    )


def loss_ratio_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the loss ratio cube over line of business, state and policy year."""
    source = open_data_source(spark, data_dir)
    return profitability.build_loss_ratio_cube(
        source.current(CLAIMS), source.current(POLICY)
    )


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's premium, cancellations and losses, ranked by premium."""
    source = open_data_source(spark, data_dir)
    return profitability.build_agent_scorecard(
        source.current(AGENT), source.current(CLAIMS), source.current(POLICY)
    )


def customer_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize policies, premium and claims in one row per customer."""
    source = open_data_source(spark, data_dir)
    customers = source.current(CUSTOMER)
    return profitability.summarize_customer_portfolios(
        customers, source.current(CLAIMS), source.current(POLICY)
    )


def earned_premium_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exposure days and earned premium by month and line of business."""
    return profitability.compute_earned_premium(
        open_data_source(spark, data_dir).current(POLICY), VALUATION_DATE
    )


# Reserving


def loss_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settled and reserved amounts by loss year and development year."""
    return reserving.build_development_triangle(
        open_data_source(spark, data_dir).history(CLAIMS), VALUATION_DATE.year
    )


def loss_triangle_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot settled amounts by loss year and development year, covering the reporting period and any older losses."""
    return reserving.pivot_triangle(
        loss_triangle(spark, data_dir), VALUATION_DATE.year - FIRST_MONTH.year + 1
    )


def claim_transaction_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger of changes to each claim's paid and reserve balances to a scratch table and read it back."""
    ledger = reserving.build_transaction_ledger(
        open_data_source(spark, data_dir).bronze(CLAIMS)
    )
    return store_in_scratch(ledger, "claim_ledger").read()


def chain_ladder_ultimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project ultimate losses for each loss year using the chain-ladder method."""
    return reserving.project_chain_ladder(loss_triangle(spark, data_dir))


def open_reserves_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory of unresolved claims and their reserves at each month end."""
    return reserving.compute_month_end_inventory(
        open_data_source(spark, data_dir).history(CLAIMS), FIRST_MONTH, VALUATION_DATE
    )


def reserve_adequacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare initial reserves with final settlements for closed claims, by peril."""
    return reserving.compute_initial_reserve_adequacy(
        open_data_source(spark, data_dir).history(CLAIMS)
    )


# Claim lifecycle


def reopened_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reopening of a closed or denied claim."""
    return lifecycle.find_reopenings(open_data_source(spark, data_dir).history(CLAIMS))


def claim_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claim status transitions and the days spent in the previous status."""
    return lifecycle.summarize_status_transitions(
        open_data_source(spark, data_dir).history(CLAIMS)
    )


def fnol_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag from loss date to first notice of loss (FNOL), by peril."""
    return lifecycle.profile_notice_lag(
        open_data_source(spark, data_dir).current(CLAIMS)
    )


def claim_closure_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of claims still open at ages from one month to two years, by peril."""
    return lifecycle.compute_closure_curve(
        open_data_source(spark, data_dir).current(CLAIMS), VALUATION_DATE
    )


# Losses


def claims_star_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the denormalized mart of claims and their four dimensions to a scratch table and read it back."""
    source = open_data_source(spark, data_dir)
    tables = [
        source.current(entity) for entity in (CLAIMS, POLICY, CUSTOMER, AGENT, COVERAGE)
    ]
    return store_in_scratch(losses.build_claims_mart(*tables), "claims_mart").read()


def claims_policy_at_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each claim to its policy terms as of the loss date."""
    source = open_data_source(spark, data_dir)
    return losses.with_policy_terms_at_loss(
        source.current(CLAIMS), source.history(POLICY)
    )


def cat_event_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims and losses by catastrophe event and state."""
    source = open_data_source(spark, data_dir)
    return losses.aggregate_catastrophe_losses(
        source.current(CLAIMS), source.current(POLICY)
    )


def largest_claims_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten claims by incurred amount for each line of business and loss year."""
    source = open_data_source(spark, data_dir)
    return losses.get_largest_claims(source.current(CLAIMS), source.current(POLICY))


def approx_settlement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile settlement of closed claims, by peril."""
    return losses.estimate_settlement_quantiles(
        open_data_source(spark, data_dir).current(CLAIMS)
    )


def approx_claiming_policies_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct policies with a loss, per month and over the trailing twelve months."""
    return losses.estimate_policies_with_claims(
        open_data_source(spark, data_dir).current(CLAIMS)
    )


# Renewals


def policy_renewal_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the renewal rate of expired policy terms by expiry year and line of business."""
    return renewals.compute_retention(
        open_data_source(spark, data_dir).current(POLICY), VALUATION_DATE
    )


def policy_renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each policy back through its renewal chain to the original policy."""
    return renewals.build_renewal_chains(
        open_data_source(spark, data_dir).current(POLICY)
    )
