"""Rating factors (relativities) for line of business, state and payment plan.

The portfolio is scanned once. Fitting then iterates over one row per rating cell, so its cost depends on the rating
plan rather than the number of policies.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    exp,
    greatest,
    lit,
    log,
    map_from_arrays,
    try_element_at,
)

from claimhouse.functions.insurance import exposure_days
from claimhouse.functions.measures import zero_if_null, safe_divide
from claimhouse.functions.text import is_not_blank
from claimhouse.models.regression import SOLVER_LIMIT
from claimhouse.reports.profitability import compute_policy_experience
from claimhouse.session import materialize_with_metric

# Policies with longer terms are fleet policies, which are priced individually and would distort the other rates.
MAX_RATED_TERM_MONTHS = 12

# Maps each rating attribute to its factor column.
RATING_FACTORS = {
    "line_of_business": "line_factor",
    "risk_state": "state_factor",
    "payment_plan": "plan_factor",
}

# The fit has converged when every level's fitted claim count is within either tolerance of its actual count.
BALANCE_REL_TOLERANCE = 2e-4
BALANCE_ABS_TOLERANCE = 0.01

ITERATIONS_PER_CHECK = 3
CHECKS_BEFORE_REGRESSION = 4

# The fit fails if the maximum error drops by less than the fraction MIN_IMPROVEMENT over STALLED_CHECKS checks.
STALLED_CHECKS = 10
MIN_IMPROVEMENT = 0.01


def rated_experience(claims: DataFrame, policies: DataFrame, as_of: date) -> DataFrame:
    """Return non-fleet policies that have positive exposure, with their `exposure_days` and `claim_count`."""
    with_exposure = policies.withColumn("exposure_days", exposure_days(as_of))
    is_rated = (col("exposure_days") > 0) & (
        col("policy_term_months") <= MAX_RATED_TERM_MONTHS
    )
    return compute_policy_experience(claims, with_exposure.where(is_rated))


def _fitted_claims() -> Column:
    return (
        col("exposure_days")
        * col("line_factor")
        * col("state_factor")
        * col("plan_factor")
    )


def _sweep(cells: DataFrame) -> DataFrame:
    """Run one iteration, rescaling each attribute's factors in turn to match the actual claim counts.

    `imbalance` holds the largest error seen, as a multiple of the tolerance.
    """
    cells = cells.withColumn("imbalance", lit(0.0))
    for attribute, factor in RATING_FACTORS.items():
        window = Window.partitionBy(attribute)
        actual = F.sum("claim_count").over(window)
        fitted = F.sum(_fitted_claims()).over(window)
        error = F.abs(fitted - actual) / greatest(
            actual * BALANCE_REL_TOLERANCE, lit(BALANCE_ABS_TOLERANCE)
        )
        rescaled = col(factor) * zero_if_null(safe_divide(actual, fitted))
        cells = cells.withColumns(
            {factor: rescaled, "imbalance": greatest("imbalance", error)}
        )
    return cells


def _refit_factors(cells: DataFrame) -> DataFrame:
    """Update all factors at once with a Poisson regression, which solves the same balance equations.

    If the rating plan has more levels than the solver supports, return `cells` unchanged; `_sweep` converges to the
    same factors.
    """
    levels = {
        factor: concat(lit(f"{attribute}="), attribute)
        for attribute, factor in RATING_FACTORS.items()
    }
    training = cells.where(_fitted_claims() > 0).select(
        col("claim_count").alias("label"),
        log(_fitted_claims()).alias("offset"),
        array(*levels.values()).alias("levels"),
    )

    # Avoid two causes of a singular fit. Each attribute's factors have an arbitrary scale, which is fixed by an L2
    # penalty far below the tolerance. A level present in every cell is collinear with the intercept, so it is
    # excluded here and handled by `_sweep`.
    cell_count, claim_count = training.agg(count("*"), F.sum("label")).first()
    vectorizer = CountVectorizer(
        inputCol="levels",
        outputCol="features",
        vocabSize=SOLVER_LIMIT + 1,
        maxDF=cell_count - 1,
    )
    vectorizer = vectorizer.fit(training)
    if len(vectorizer.vocabulary) > SOLVER_LIMIT:
        return cells
    penalty = BALANCE_ABS_TOLERANCE / 100 / claim_count
    regression = GeneralizedLinearRegression(
        family="poisson", offsetCol="offset", regParam=penalty
    )
    regression = regression.fit(vectorizer.transform(training))
    coefficients = map_from_arrays(
        lit(vectorizer.vocabulary), lit(regression.coefficients.tolist())
    )
    corrections = {
        factor: exp(zero_if_null(try_element_at(coefficients, level)))
        for factor, level in levels.items()
    }
    return cells.withColumns(
        {factor: col(factor) * correction for factor, correction in corrections.items()}
    )


def fit_relativities(claims: DataFrame, policies: DataFrame, as_of: date) -> DataFrame:
    """Fit multiplicative frequency factors so fitted and actual claim counts match for every line, state and plan.

    Uses Bailey's minimum bias method, which usually converges in a few iterations. Nearly collinear levels would need
    thousands, so a slow run is accelerated with one Poisson regression before iteration resumes. Raises
    `ArithmeticError` if convergence stalls.
    """
    rated = rated_experience(claims, policies, as_of)
    for attribute in RATING_FACTORS:
        rated = rated.where(is_not_blank(attribute))
    cells = rated.groupBy(*RATING_FACTORS).agg(
        F.sum("exposure_days").alias("exposure_days"),
        F.sum("claim_count").alias("claim_count"),
        *(lit(1.0).alias(factor) for factor in RATING_FACTORS.values()),
    )

    error_history: list[float] = []
    while True:
        for _ in range(ITERATIONS_PER_CHECK):
            cells = _sweep(cells)
        cells, max_error = materialize_with_metric(
            cells, "rating_cells", zero_if_null(F.max("imbalance"))
        )
        if max_error <= 1:
            break
        if (
            len(error_history) >= STALLED_CHECKS
            and not max_error < (1 - MIN_IMPROVEMENT) * error_history[-STALLED_CHECKS]
        ):
            raise ArithmeticError(
                f"The rating factors have stopped improving at {max_error:.3g} times the tolerance."
            )
        error_history.append(max_error)
        if len(error_history) == CHECKS_BEFORE_REGRESSION:
            cells = _refit_factors(cells)
    fitted = _fitted_claims().alias("fitted_claims")
    return cells.select(
        *RATING_FACTORS,
        "exposure_days",
        "claim_count",
        fitted,
        *RATING_FACTORS.values(),
    )
