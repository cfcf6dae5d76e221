"""Predict a policy's claim frequency and cancellation risk."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, log, when

from claimhouse.models.rating import RATING_FACTORS, rated_experience
from claimhouse.models.regression import RegressionSpec
from claimhouse.reports.profitability import DAYS_PER_YEAR
from claimhouse.vocabulary import CANCELLED


def scaled_underwriting_score() -> Column:
    """Centre and scale the underwriting score to roughly [-2, 2]. Scores outside 1 to 100 become null."""
    score = col("underwriting_score").cast("double")
    return when(score.between(1, 100), (score - 50) / 25)


def _effective_before(cutoff: date) -> Column:
    return col("effective_date") < lit(cutoff)


def frequency_model() -> RegressionSpec:
    """Define a Poisson regression for a policy's expected claim count over its `exposure_days`."""
    return RegressionSpec(
        "poisson",
        levels={name: name for name in RATING_FACTORS},
        measures={"underwriting": scaled_underwriting_score()},
        offset=log(col("exposure_days") / DAYS_PER_YEAR),
    )


def expected_claims(
    claims: DataFrame,
    policies: DataFrame,
    as_of: date,
    scoring_start: date,
    model_path: str,
) -> DataFrame:
    """Fit `frequency_model` on policies effective before `scoring_start` and score the rest."""
    inputs = rated_experience(claims, policies, as_of)
    output_columns = ["policy_id", "exposure_days", "claim_count"]
    scored = frequency_model().backtest(
        inputs,
        "claim_count",
        _effective_before(scoring_start),
        model_path,
        output_columns,
    )
    return scored.withColumnRenamed("prediction", "expected_claims")


def cancellation_model() -> RegressionSpec:
    """Define a logistic regression for the probability of mid-term cancellation, given the policy's terms at issue."""
    return RegressionSpec(
        "binomial",
        levels={"line": "line_of_business", "plan": "payment_plan"},
        measures={
            "underwriting": scaled_underwriting_score(),
            "premium": log(col("annual_premium") / 1000),
        },
    )


def fit_and_score_cancellations(
    first_policies: DataFrame, policies: DataFrame, scoring_start: date, model_path: str
) -> DataFrame:
    """Fit `cancellation_model` on policies effective before `scoring_start` and score the rest."""
    is_cancelled = col("policy_status").eqNullSafe(CANCELLED).cast("int")
    labels = policies.select("policy_id", is_cancelled.alias("is_cancelled"))
    inputs = first_policies.join(labels, "policy_id")
    is_training = _effective_before(scoring_start)
    scored = cancellation_model().backtest(
        inputs, "is_cancelled", is_training, model_path, labels.columns
    )
    return scored.withColumnRenamed("prediction", "cancel_score")
