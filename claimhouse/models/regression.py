"""Generalised linear models (GLMs) for insurance pricing, with support for nullable features."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    when,
)

from claimhouse.functions.measures import zero_if_null
from claimhouse.functions.text import ColumnOrName, as_column, normalize_code
from claimhouse.session import materialize_with_metric

# Maximum number of features supported by MLlib's GLM solver.
SOLVER_LIMIT = 4096

# L2 penalty in neutral pseudo-observations. It shrinks coefficients toward 0, so rare levels get little credibility.
SHRINKAGE = 3.0


@dataclass(frozen=True)
class RegressionSpec:
    """A GLM specification. Fitting saves the model to a new path, and scoring loads it from that path.

    Attributes:
        family: `binomial`, `gaussian` or `poisson`, each with its default link function.
        levels: Categorical features. Case and surrounding whitespace are ignored, and null is its own level. Every
            level gets a coefficient; exceeding `SOLVER_LIMIT` raises an error.
        measures: Numeric features, used without clipping. A null or non-finite value is imputed as 0 and sets a
            missing-value indicator, so the model learns the effect of the value being missing.
        offset: A term whose coefficient is fixed at 1, such as log exposure.
    """

    family: str
    levels: Mapping[str, ColumnOrName]
    measures: Mapping[str, Column]
    offset: Column | None = None

    def fit(self, rows: DataFrame, label: ColumnOrName, path: str) -> None:
        """Fit the model on rows with a non-null label and save it to `path`."""
        labelled = rows.select(as_column(label).alias("label"), *self._inputs()).dropna(
            subset="label"
        )
        self._fit_inputs(
            *materialize_with_metric(labelled, "training", count("*")), path
        )

    def score(self, rows: DataFrame, path: str) -> DataFrame:
        """Add a `prediction` column using the model saved at `path`."""
        return _predict(rows.select("*", *self._inputs()), path, rows.columns)

    def backtest(
        self,
        rows: DataFrame,
        label: ColumnOrName,
        is_training: Column,
        path: str,
        keep: Sequence[str],
    ) -> DataFrame:
        """Fit on the training rows and score the holdout rows, evaluating `rows` only once.

        Returns the `keep` columns and `prediction`. Rows where `is_training` is null are excluded from both sets.
        """
        inputs = rows.select(
            *keep,
            as_column(label).alias("label"),
            is_training.alias("is_training"),
            *self._inputs(),
        )
        is_labelled_training = col("is_training") & col("label").isNotNull()
        inputs, training_count = materialize_with_metric(
            inputs, "features", count_if(is_labelled_training)
        )
        self._fit_inputs(inputs.where(is_labelled_training), training_count, path)
        return _predict(inputs.where(~col("is_training")), path, keep)

    def _inputs(self) -> list[Column]:
        level_tokens = [
            concat_ws("=", lit(name), normalize_code(level))
            for name, level in self.levels.items()
        ]
        finite_measures = {
            name: _finite_or_null(measure.cast("double"))
            for name, measure in self.measures.items()
        }
        level_tokens += [
            when(measure.isNull(), f"{name} unknown")
            for name, measure in finite_measures.items()
        ]
        numeric_columns = [
            zero_if_null(measure).alias(f"x_{name}")
            for name, measure in finite_measures.items()
        ]
        offset = lit(0.0) if self.offset is None else self.offset
        return [
            array_compact(array(level_tokens)).alias("levels"),
            *numeric_columns,
            offset.alias("offset"),
        ]

    def _fit_inputs(self, training: DataFrame, row_count: int, path: str) -> None:
        numeric_columns = [f"x_{name}" for name in self.measures]
        penalty = SHRINKAGE / max(row_count, 1)
        training = _add_prior_rows(training, numeric_columns)
        vectorizer = CountVectorizer(
            inputCol="levels", outputCol="indicators", vocabSize=SOLVER_LIMIT + 1
        ).fit(training)
        if len(vectorizer.vocabulary) + len(numeric_columns) > SOLVER_LIMIT:
            raise ValueError(
                f"{', '.join(self.levels)} have more levels than the solver's {SOLVER_LIMIT}; group them."
            )
        stages = [
            vectorizer,
            VectorAssembler(
                inputCols=["indicators", *numeric_columns], outputCol="features"
            ),
            GeneralizedLinearRegression(
                family=self.family,
                offsetCol="offset",
                weightCol="weight",
                regParam=penalty,
                tol=1e-3,
            ),
        ]
        Pipeline(stages=stages).fit(training).save(path)


def _finite_or_null(number: Column) -> Column:
    return when(F.abs(number) < math.inf, number)


def _add_prior_rows(training: DataFrame, numeric_columns: list[str]) -> DataFrame:
    """Add two rows with negligible weight, labelled 0 and 1, so the fit is defined for empty or constant-label data."""
    prior = training.sparkSession.range(0, 2, numPartitions=1).select(
        col("id").cast("double").alias("label"),
        lit(0.0).alias("offset"),
        lit(["prior"]).alias("levels"),
        *(lit(0.0).alias(name) for name in numeric_columns),
        lit(1e-3).alias("weight"),
    )
    return (
        training.withColumn("weight", lit(1.0)).select(prior.columns).unionByName(prior)
    )


def _predict(inputs: DataFrame, path: str, keep: Sequence[str]) -> DataFrame:
    return PipelineModel.load(path).transform(inputs).select(*keep, "prediction")
