"""Tests that models are accurate on holdout data and that it never leaks into training."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from claimhouse.entities import CLAIMS, POLICY
from claimhouse.models import claims, policies, queries, rating, regression
from claimhouse.models.regression import RegressionSpec
from claimhouse.models.segments import FEATURE_COLUMNS, segment_customers
from claimhouse.periods import SCORING_START_DATE, VALUATION_DATE
from claimhouse.sources.archive import Archive
from tests.support import make_df, rows_of, run_sql


@pytest.fixture(scope="module")
def book(data_root) -> str:
    """Return the path of the largest sample dataset, which minimizes sampling noise in accuracy metrics."""
    return str(data_root / "sf0.1")


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    assert min(positives, negatives) >= 50
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def poisson_deviance(actual: pd.Series, expected: pd.Series) -> float:
    return (
        2 * (actual * np.log(actual.clip(lower=1) / expected) - actual + expected).sum()
    )


def test_fraud_model_meets_holdout_auc_threshold(spark, book):
    scored = queries.fraud_risk_score(spark, book).toPandas()
    assert scored.claim_id.is_unique and scored.fraud_score.between(0, 1).all()
    assert area_under_roc(scored.is_fraud, scored.fraud_score) >= 0.68


def test_cancellation_model_meets_holdout_auc_threshold(spark, book):
    scored = queries.policy_cancellation_model(spark, book).toPandas()
    assert scored.policy_id.is_unique and scored.cancel_score.between(0, 1).all()
    assert area_under_roc(scored.is_cancelled, scored.cancel_score) >= 0.66


def test_severity_model_outperforms_constant_baseline(spark, book):
    scored = queries.claim_severity_model(spark, book).toPandas()
    assert scored.predicted_settlement.between(0, np.inf, inclusive="neither").all()
    log_actual, log_predicted = np.log(
        scored.dropna()[["actual_settlement", "predicted_settlement"]].astype(float)
    ).values.T
    assert (
        np.abs(log_actual - log_predicted).mean()
        <= 0.8 * np.abs(log_actual - np.median(log_actual)).mean()
    )


def test_frequency_model_outperforms_flat_rate_baseline(spark, book):
    scored = queries.claim_frequency_model(spark, book).toPandas()
    assert scored.expected_claims.between(0, np.inf, inclusive="neither").all()
    actual = scored.claim_count
    exposure_days = scored.exposure_days
    baseline = exposure_days * (actual.sum() / exposure_days.sum())
    assert poisson_deviance(actual, scored.expected_claims) <= 0.95 * poisson_deviance(
        actual, baseline
    )


def test_peril_classifier_meets_accuracy_threshold(spark, book):
    scored = queries.peril_from_description(spark, book).toPandas()
    assert scored.predicted_peril.notna().all()
    labeled = scored.dropna()
    assert (labeled.actual_peril == labeled.predicted_peril).mean() >= 0.82


def test_segments_are_compact_and_customers_are_assigned_to_nearest_centroid(
    spark, book
):
    segmented = queries.customer_segments(spark, book).toPandas()
    points = (
        (segmented[FEATURE_COLUMNS] - segmented[FEATURE_COLUMNS].mean())
        / segmented[FEATURE_COLUMNS].std(ddof=0)
    ).to_numpy()
    assert set(segmented.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segmented.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segmented.segment).mean() >= 0.95
    assert ((points - centroids[segmented.segment]) ** 2).sum() <= 0.45 * (
        points**2
    ).sum()


def test_segmentation_groups_identical_customers_and_drops_incomplete_rows(
    spark, tmp_path
):
    date_of_birth = date(1980, 1, 1)
    customer_since = date(2020, 1, 1)
    customers_df = make_df(
        spark,
        "customer_id string, date_of_birth date, customer_since date, credit_score int",
        ("K1", date_of_birth, customer_since, 700),
        ("K2", date_of_birth, customer_since, 700),
        ("K3", date_of_birth, customer_since, None),
    )
    segmented_df = segment_customers(
        customers_df, VALUATION_DATE, str(tmp_path / "model")
    )
    assert rows_of(segmented_df, "customer_id", "segment") == [("K1", 0), ("K2", 0)]


def assert_balanced(cells: pd.DataFrame) -> None:
    factors = cells[list(rating.RATING_FACTORS.values())]
    assert (factors >= 0).all(axis=None)
    assert np.allclose(cells.fitted_claims, cells.exposure_days * factors.prod(axis=1))
    for attribute, factor in rating.RATING_FACTORS.items():
        levels = cells.groupby(attribute)
        actual = levels.claim_count.sum()
        fitted = levels.fitted_claims.sum()
        assert ((fitted - actual).abs() <= (0.001 * actual).clip(lower=0.05)).all()
        assert (levels[factor].nunique() == 1).all()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_rating_factors_reproduce_claim_counts_per_level(spark, data_root, scale):
    archive_path = str(data_root / scale)
    cells_df = queries.rating_relativities(spark, archive_path)
    assert_balanced(cells_df.toPandas())
    expected = run_sql(archive_path, "rating_cells")
    assert rows_of(cells_df, *expected.schema.names) == sorted(
        tuple(row.values()) for row in expected.to_pylist()
    )


def test_rating_factors_converge_without_exact_finite_solution(spark):
    start_date = date(2024, 1, 1)
    cells = {
        "P1": ("Home", "TX"),
        "P2": ("Home", "CA"),
        "P3": ("Farm", "CA"),
        "P4": ("Boat", "NY"),
    }
    policies_df = make_df(
        spark,
        "policy_id string, line_of_business string, risk_state string, payment_plan string, effective_date date, "
        "expiration_date date, cancellation_date date, policy_term_months int, annual_premium int",
        *(
            (
                key,
                *cell,
                "Annual",
                start_date,
                start_date + timedelta(days=365),
                None,
                12,
                1,
            )
            for key, cell in cells.items()
        ),
    )
    losses = [("P1", None, None), ("P3", None, None)] * 60
    losses = make_df(
        spark, "policy_id string, settlement_amount int, loss_date date", *losses
    )
    assert_balanced(
        rating.fit_relativities(losses, policies_df, VALUATION_DATE).toPandas()
    )


def test_saved_regression_recovers_known_effects_and_scores_edge_cases(spark, tmp_path):
    rng = Random(4)
    effects = {"a": 0.0, "b": 2.0, None: -1.0}
    inputs = [(rng.choice(list(effects)), rng.uniform(-2, 2)) for _ in range(3000)]
    train_df = make_df(
        spark,
        "kind string, size double, y double",
        *((k, x, effects[k] + 3 * x) for k, x in inputs),
    )
    model = RegressionSpec("gaussian", {"kind": "kind"}, {"size": col("size")})
    model_path = str(tmp_path / "model")
    model.fit(train_df, "y", model_path)

    test_rows = [
        (" B ", 1.0),
        (None, 0.0),
        ("never seen", None),
        ("a", 1e300),
        ("a", float("nan")),
    ]
    scored = model.score(
        make_df(spark, "kind string, size double", *test_rows), model_path
    ).toPandas()
    assert list(scored.columns) == ["kind", "size", "prediction"]
    assert list(scored.prediction[:2]) == pytest.approx([5, -1], abs=0.05)
    assert np.isfinite(scored.prediction).all()


def test_peril_classifier_uses_full_description_and_ignores_case(spark, tmp_path):
    examples = [
        ("kitchen fire", "Fire"),
        ("fire damage", " FIRE"),
        ("burst pipe", "Water"),
        ("pipe", " "),
    ]
    model_path = str(tmp_path / "model")
    claims.fit_peril_model(
        make_df(spark, "loss_description string, peril_type string", *examples),
        model_path,
    )
    expected = {
        "BURST PIPE": "WATER",
        "burst pipe": "WATER",
        "fire" + " ." * 50_000 + " burst pipe": "WATER",
    }
    test_df = make_df(
        spark,
        "loss_description string",
        ("?",),
        (None,),
        *((text,) for text in expected),
    )
    assert dict(claims.predict_perils(test_df, model_path).collect()) == expected | {
        "?": "FIRE"
    }


@pytest.mark.parametrize(
    "backtest", [claims.fraud_scores, claims.settlement_predictions]
)
def test_holdout_claim_outcomes_do_not_leak_into_predictions(
    spark, sample_archive, tmp_path, backtest
):
    archive = Archive(spark, sample_archive)
    first_seen_dfs = (archive.first_seen(CLAIMS), archive.first_seen(POLICY))
    outcomes_df = archive.current(CLAIMS)
    baseline_df = backtest(
        *first_seen_dfs, outcomes_df, SCORING_START_DATE, str(tmp_path / "honest")
    )

    overrides = {
        "fraud_flag": lit("Y"),
        "claim_status": lit("Closed"),
        "settlement_amount": lit(1),
    }
    holdout_df, train_df = (
        outcomes_df.join(baseline_df, "claim_id", how)
        for how in ("left_semi", "left_anti")
    )
    perturbed_df = backtest(
        *first_seen_dfs,
        train_df.union(holdout_df.withColumns(overrides)),
        SCORING_START_DATE,
        str(tmp_path / "tampered"),
    )
    before, after = (
        dict(rows_of(df, "claim_id", df.columns[-1]))
        for df in (baseline_df, perturbed_df)
    )
    assert after == pytest.approx(before)


def test_regression_fits_all_levels_and_does_not_clip_large_features(
    spark, tmp_path, monkeypatch
):
    effects = {f"level {n}": 5.0 if n % 2 else -5.0 for n in range(600)}
    train_df = make_df(spark, "kind string, effect double", *effects.items()).crossJoin(
        spark.range(50).toDF("size")
    )
    model = RegressionSpec("gaussian", {"kind": "kind"}, {"size": col("size")})
    model_path = str(tmp_path / "model")
    model.fit(train_df, col("effect") + col("size") / 10, model_path)
    assert (
        model.score(train_df, model_path)
        .where("abs(prediction - effect - size / 10) > 0.5")
        .isEmpty()
    )

    monkeypatch.setattr(regression, "SOLVER_LIMIT", 600)
    with pytest.raises(ValueError, match="more levels"):
        model.fit(train_df, "effect", str(tmp_path / "too wide"))


def test_holdout_policy_outcomes_do_not_leak_into_predictions(
    spark, sample_archive, tmp_path
):
    archive = Archive(spark, sample_archive)
    policies_df = archive.current(POLICY)
    claims_df = archive.current(CLAIMS)

    def predict_cancellations(model_name: str, outcomes_df) -> dict:
        scores_df = policies.fit_and_score_cancellations(
            archive.first_seen(POLICY),
            outcomes_df,
            SCORING_START_DATE,
            f"{tmp_path}/{model_name}",
        )
        return dict(rows_of(scores_df, "policy_id", scores_df.columns[-1]))

    def predict_claim_counts(model_name: str, outcomes_df) -> dict:
        scores_df = policies.expected_claims(
            outcomes_df,
            policies_df,
            VALUATION_DATE,
            SCORING_START_DATE,
            f"{tmp_path}/{model_name}",
        )
        return dict(rows_of(scores_df, "policy_id", scores_df.columns[-1]))

    baseline = predict_cancellations("a", policies_df)
    perturbed_status = when(col("policy_id").isin(*baseline), "Cancelled").otherwise(
        col("policy_status")
    )
    assert predict_cancellations(
        "b", policies_df.withColumn("policy_status", perturbed_status)
    ) == pytest.approx(baseline)

    baseline = predict_claim_counts("c", claims_df)
    assert predict_claim_counts(
        "d", claims_df.where(~col("policy_id").isin(*baseline))
    ) == pytest.approx(baseline)


def test_rating_fit_raises_when_convergence_stalls(spark, sample_archive, monkeypatch):
    monkeypatch.setattr(
        rating, "_sweep", lambda cells_df: cells_df.withColumn("imbalance", lit(5.0))
    )
    monkeypatch.setattr(rating, "STALLED_CHECKS", 2)
    with pytest.raises(ArithmeticError, match="stopped improving"):
        queries.rating_relativities(spark, sample_archive)
