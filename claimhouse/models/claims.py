"""Predict a claim's fraud risk, severity and peril at first notice of loss (FNOL)."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    datediff,
    exp,
    get,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    trim,
    when,
)

from claimhouse.functions.insurance import is_catastrophe, is_fraud
from claimhouse.functions.text import blank_to_null, normalize_code, is_not_blank
from claimhouse.models.policies import scaled_underwriting_score
from claimhouse.models.regression import RegressionSpec
from claimhouse.operators.joins import with_policy_columns
from claimhouse.session import materialize_with_metric
from claimhouse.vocabulary import CLOSED

# A loss within this many days of the policy's effective date may actually predate coverage.
EARLY_LOSS_DAYS = 30

# Number of HashingTF buckets for loss description tokens.
WORD_BUCKETS = 2**15


def build_first_notice_inputs(
    first_claims: DataFrame, first_policies: DataFrame
) -> DataFrame:
    """Build the claim model inputs by joining each claim's first record to its policy's original terms."""
    policy_columns = [
        "line_of_business",
        "effective_date",
        "underwriting_score",
        "coverage_limit",
        "deductible",
    ]
    return with_policy_columns(first_claims, first_policies, *policy_columns)


def _log_thousands(amount_col: str) -> Column:
    """Return the log of the amount in thousands, or null if the amount is not positive."""
    return log(col(amount_col) / 1000)


def _reported_before(cutoff: date) -> Column:
    return col("reported_date") < lit(cutoff)


def fraud_model() -> RegressionSpec:
    """Define a logistic regression for the probability that a claim is eventually flagged as fraud."""
    return RegressionSpec(
        "binomial",
        levels={"peril": "peril_type"},
        measures={
            "notice_lag": log1p("fnol_lag_days"),
            "early_loss": datediff("loss_date", "effective_date").between(
                0, EARLY_LOSS_DAYS
            ),
            "reserve": _log_thousands("reserve_amount"),
            "underwriting": scaled_underwriting_score(),
        },
    )


def fraud_scores(
    first_claims: DataFrame,
    first_policies: DataFrame,
    claims: DataFrame,
    scoring_start: date,
    model_path: str,
) -> DataFrame:
    """Fit `fraud_model` on claims reported before `scoring_start` and score the rest."""
    labels = claims.select(
        "claim_id", when(is_fraud(), 1).otherwise(0).alias("is_fraud")
    )
    inputs = build_first_notice_inputs(
        first_claims.join(labels, "claim_id"), first_policies
    )
    scored = fraud_model().backtest(
        inputs, "is_fraud", _reported_before(scoring_start), model_path, labels.columns
    )
    return scored.withColumnRenamed("prediction", "fraud_score")


def severity_model() -> RegressionSpec:
    """Define a linear regression for the log of a claim's final settlement amount.

    The initial reserve already reflects peril and line of business, so both get separate coefficients for claims
    with no reserve.
    """
    log_reserve = _log_thousands("reserve_amount")
    reserve_status = when(log_reserve.isNull(), "unreserved").otherwise("reserved")
    return RegressionSpec(
        "gaussian",
        levels={
            "peril": concat_ws(" ", reserve_status, trim("peril_type")),
            "line": concat_ws(" ", reserve_status, trim("line_of_business")),
            "catastrophe": when(is_catastrophe(), reserve_status),
        },
        measures={
            "reserve": log_reserve,
            "limit": _log_thousands("coverage_limit"),
            "deductible": log1p(col("deductible") / 1000),
        },
    )


def settlement_predictions(
    first_claims: DataFrame,
    first_policies: DataFrame,
    claims: DataFrame,
    scoring_start: date,
    model_path: str,
) -> DataFrame:
    """Fit `severity_model` on settled claims reported before `scoring_start` and score all later claims."""
    is_settled = (col("claim_status") == CLOSED) & (col("settlement_amount") > 0)
    labels = claims.select(
        "claim_id",
        when(is_settled, col("settlement_amount")).alias("actual_settlement"),
    )
    inputs = build_first_notice_inputs(
        first_claims.join(labels, "claim_id"), first_policies
    )
    log_settlement = log("actual_settlement")
    scored = severity_model().backtest(
        inputs,
        log_settlement,
        _reported_before(scoring_start),
        model_path,
        labels.columns,
    )
    return scored.select(
        *labels.columns, exp("prediction").alias("predicted_settlement")
    )


def _coded_peril() -> Column:
    return normalize_code(blank_to_null("peril_type"))


def _tokenize_descriptions(claims: DataFrame) -> DataFrame:
    return claims.withColumn(
        "words", regexp_extract_all(lower("loss_description"), lit(r"[\p{L}\p{N}]+"), 0)
    )


def fit_peril_model(claims: DataFrame, model_path: str) -> None:
    """Fit and save a Naive Bayes peril classifier on loss descriptions. At least one claim must have a peril."""
    stages = [
        StringIndexer(
            inputCol="peril", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS),
        NaiveBayes(smoothing=0.1),
    ]
    training = (
        _tokenize_descriptions(claims)
        .select("words", _coded_peril().alias("peril"))
        .dropna()
    )
    Pipeline(stages=stages).fit(training).save(model_path)


def predict_perils(claims: DataFrame, model_path: str) -> DataFrame:
    """Return the claims that have a description, adding `predicted_peril` from the saved model."""
    model = PipelineModel.load(model_path)
    predicted_peril = get(lit(model.stages[0].labels), col("prediction").cast("int"))
    scored = model.transform(
        _tokenize_descriptions(claims.where(is_not_blank("loss_description")))
    )
    return scored.select(*claims.columns, predicted_peril.alias("predicted_peril"))


def fit_and_predict_perils(
    claims: DataFrame, scoring_start: date, model_path: str
) -> DataFrame:
    """Fit the peril classifier on descriptions of claims reported before `scoring_start` and classify the rest."""
    descriptions = claims.where(is_not_blank("loss_description"))
    descriptions = descriptions.select(
        "claim_id", "reported_date", "peril_type", "loss_description"
    )
    is_training = _reported_before(scoring_start)
    is_labelled_training = is_training & is_not_blank("peril_type")
    descriptions, training_count = materialize_with_metric(
        descriptions, "descriptions", count_if(is_labelled_training)
    )

    holdout = descriptions.where(~is_training)
    if training_count:
        fit_peril_model(descriptions.where(is_training), model_path)
        holdout = predict_perils(holdout, model_path)
    else:
        holdout = holdout.withColumn("predicted_peril", lit(None).cast("string"))
    return holdout.select(
        "claim_id", _coded_peril().alias("actual_peril"), "predicted_peril"
    )
