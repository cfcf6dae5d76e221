"""Run the models on an archive or warehouse. Fitted models are saved to a scratch path and score holdout data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimhouse.entities import CLAIMS, CUSTOMER, POLICY
from claimhouse.models import claims, investigation, policies, rating, segments
from claimhouse.periods import SCORING_START_DATE, VALUATION_DATE
from claimhouse.quality.queries import customer_identity_clusters
from claimhouse.session import new_scratch_path
from claimhouse.sources.warehouse import open_data_source


def fraud_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent claim's probability of being flagged as fraud, as of first notice of loss."""
    source = open_data_source(spark, data_dir)
    first_records = source.first_seen(CLAIMS), source.first_seen(POLICY)
    return claims.fraud_scores(
        *first_records,
        source.current(CLAIMS),
        SCORING_START_DATE,
        new_scratch_path(spark, "model"),
    )


def claim_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent claim's settlement amount, as of first notice of loss."""
    source = open_data_source(spark, data_dir)
    first_records = source.first_seen(CLAIMS), source.first_seen(POLICY)
    return claims.settlement_predictions(
        *first_records,
        source.current(CLAIMS),
        SCORING_START_DATE,
        new_scratch_path(spark, "model"),
    )


def peril_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent claim's peril from its description and return it with the recorded peril."""
    current_claims = open_data_source(spark, data_dir).current(CLAIMS)
    return claims.fit_and_predict_perils(
        current_claims, SCORING_START_DATE, new_scratch_path(spark, "model")
    )


def claim_frequency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent policy's claim count over its exposure period."""
    source = open_data_source(spark, data_dir)
    current_records = source.current(CLAIMS), source.current(POLICY)
    return policies.expected_claims(
        *current_records,
        VALUATION_DATE,
        SCORING_START_DATE,
        new_scratch_path(spark, "model"),
    )


def policy_cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent policy's cancellation probability from its terms at issue."""
    source = open_data_source(spark, data_dir)
    policy_snapshots = source.first_seen(POLICY), source.current(POLICY)
    return policies.fit_and_score_cancellations(
        *policy_snapshots, SCORING_START_DATE, new_scratch_path(spark, "model")
    )


def rating_relativities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit claim frequency relativities for line, state and payment plan that reproduce the observed claim counts."""
    source = open_data_source(spark, data_dir)
    return rating.fit_relativities(
        source.current(CLAIMS), source.current(POLICY), VALUATION_DATE
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by age, tenure and credit score."""
    customers = open_data_source(spark, data_dir).current(CUSTOMER)
    return segments.segment_customers(
        customers, VALUATION_DATE, new_scratch_path(spark, "model")
    )


def fraud_ring_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customers, agents and adjusters whose shared claims have an unusually high fraud rate."""
    source = open_data_source(spark, data_dir)
    identity_clusters = customer_identity_clusters(spark, data_dir)
    return investigation.fraud_rings(
        source.current(CLAIMS), source.current(POLICY), identity_clusters
    )


def claim_anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all claims by how anomalous their amounts, delays and edit history are for their peril."""
    source = open_data_source(spark, data_dir)
    return investigation.rank_claim_anomalies(
        source.history(CLAIMS), source.current(POLICY)
    )
