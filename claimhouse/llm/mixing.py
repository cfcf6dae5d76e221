"""Resample the sources of a corpus to target weights using entropy balancing (Hainmueller, 2012).

Every document starts with a sampling rate of 1. Among the rates that meet each source's target token count, those
that minimise relative entropy to the initial rates are `exp(tilt * size)`, capped at the maximum number of copies. Each
source's tilt is found by solving the convex dual with Newton's method, with the gradient and curvature aggregated in
Spark. As a result, the rates of long documents deviate most from 1, and those of short documents least.

Rates are then rounded to integer copy counts in descending order of document size. Each size class compensates for
the rounding error, in tokens, accumulated by the previous classes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from claimhouse.llm.batches import column_to_numpy, map_groups
from claimhouse.operators.joins import lookup_join
from claimhouse.session import materialize, create_small_dataframe

Weights = Mapping[str | None, float]

# One row per source is broadcast, so inputs with more sources than this are rejected.
MAX_SOURCES = 100_000

# The solver stops when the expected token count is within this relative error of the target. Rounding corrects the rest.
TOLERANCE = 1e-4
MAX_NEWTON_STEPS = 200

# A size class (same source and size) with more documents than this is salted into slices before rows are numbered.
MAX_UNSLICED_DOCUMENTS = 64


@dataclass
class _SourceConstraint:
    """A source's token target, its current tilt and the interval that brackets the solution."""

    number: int
    source: str | None
    source_size: int
    target: float
    tilt: float
    least_tilt: float
    greatest_tilt: float

    def step(self, tokens: float, curvature: float) -> bool:
        """Take a Newton step on `log(tokens)`, or bisect if it leaves the bracket. Return False if already converged."""
        if abs(tokens - self.target) <= TOLERANCE * self.target:
            return False
        if tokens < self.target:
            self.least_tilt = self.tilt
        else:
            self.greatest_tilt = self.tilt
        if curvature > 0:
            self.tilt += math.log(self.target / tokens) * tokens / curvature
        if not self.least_tilt < self.tilt < self.greatest_tilt:
            self.tilt = (self.least_tilt + self.greatest_tilt) / 2
        return True


def word_count(text_col: str) -> Column:
    """Count the words delimited by ASCII whitespace. Return 0 for null."""
    return coalesce(
        regexp_count(col(text_col).cast("string"), lit(r"[^\x20\x09-\x0D]+")), lit(0)
    ).cast("long")


def round_robin_weights(*weights: float) -> Callable[[Sequence[str | None]], Weights]:
    """Return a function that assigns `weights` to sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_copies: int
) -> list[float]:
    """Allocate `total` by weight, capping each source at `max_copies` times its size and redistributing the excess."""
    targets = [0.0] * len(sizes)
    remaining = Fraction(total)
    remaining_weight = sum(map(Fraction, weights))
    weighted_sources = [
        (Fraction(weight), index) for index, weight in enumerate(weights) if weight > 0
    ]
    for weight, index in sorted(
        weighted_sources, key=lambda entry: sizes[entry[1]] / entry[0]
    ):
        target = min(remaining * weight / remaining_weight, max_copies * sizes[index])
        targets[index], remaining, remaining_weight = (
            float(target),
            remaining - target,
            remaining_weight - weight,
        )
    return targets


def _broadcast_sources(
    spark: SparkSession, constraints: Sequence[_SourceConstraint]
) -> DataFrame:
    schema = StructType.fromDDL(
        "number long, source string, source_size long, target double, tilt double"
    )
    constraints_df = create_small_dataframe(
        spark, [asdict(constraint) for constraint in constraints], schema
    )
    return broadcast(constraints_df.withColumn("source", struct("source")))


def _build_constraints(
    size_classes: DataFrame, weights: Weights | Callable, budget: float, max_copies: int
) -> list[_SourceConstraint]:
    totals = (
        size_classes.groupBy("source.source")
        .agg(F.sum(col("size") * col("count")))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them first."
        )
    totals.sort(key=lambda row: (row[0] is None, row[0]))
    names = [row[0] for row in totals]
    sizes = [row[1] for row in totals]
    weights = weights(names) if callable(weights) else weights
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("A weight cannot be negative.")
    targets = allocate_capped_targets(
        sizes, [weights.get(name, 0) for name in names], budget * sum(sizes), max_copies
    )

    constraints = []
    saturating_tilt = math.log(max_copies) + 1
    for index, (name, size, target) in enumerate(zip(names, sizes, targets)):
        if 0 < target < max_copies * size:
            tilts = 0.0, min(math.log(target / size), 0) - 1, saturating_tilt
        else:
            tilts = (saturating_tilt if target else -math.inf,) * 3
        constraints.append(_SourceConstraint(index, name, size, target, *tilts))
    return constraints


def _solve_sampling_rates(
    size_classes: DataFrame, constraints: list[_SourceConstraint], max_copies: int
) -> DataFrame:
    """Solve for the tilts and return the sampling rates. Each Newton step scans the size classes once for all sources."""
    size, rate = col("size"), col("rate")

    def compute_rates(selected: Sequence[_SourceConstraint]) -> DataFrame:
        joined = size_classes.where(size > 0).join(
            _broadcast_sources(size_classes.sparkSession, selected), "source"
        )
        return joined.withColumn(
            "rate", least(exp(col("tilt") * size), lit(max_copies))
        )

    tokens = rate * size * col("count")
    curvature = when(rate < max_copies, tokens * size).otherwise(0)
    unconverged = [
        constraint
        for constraint in constraints
        if constraint.least_tilt < constraint.greatest_tilt
    ]
    for _ in range(MAX_NEWTON_STEPS):
        if not unconverged:
            return compute_rates(constraints)
        sums = (
            compute_rates(unconverged)
            .groupBy("number")
            .agg(F.sum(tokens), F.sum(curvature))
            .collect()
        )
        unconverged = [
            constraints[index]
            for index, *aggregates in sums
            if constraints[index].step(*aggregates)
        ]
    raise ArithmeticError(
        f"The rates of {[constraint.source for constraint in unconverged]} do not converge."
    )


def _round_source_rates(
    sizes: np.ndarray, counts: np.ndarray, rates: np.ndarray, target: float
) -> Iterator[int]:
    """Yield the total copy count of each size class, largest size first. Each document's rate is rounded up or down."""

    def suffix_token_sums(copies: np.ndarray) -> list[float]:
        return ((copies * sizes).sum() - np.cumsum(copies * sizes)).tolist()

    min_totals = counts * np.floor(rates)
    max_totals = counts * np.ceil(rates)
    suffix_sums = zip(
        suffix_token_sums(min_totals),
        suffix_token_sums(counts * rates),
        suffix_token_sums(max_totals),
    )
    for size, low, high, (suffix_min, suffix_expected, suffix_max) in zip(
        sizes.tolist(), min_totals, max_totals, suffix_sums
    ):
        ideal_copies = min(max((target - suffix_expected) / size, low), high)

        def rounding_cost(copies: int) -> tuple[float, float]:
            remaining = target - copies * size
            return max(suffix_min - remaining, remaining - suffix_max, 0), round(
                abs(copies - ideal_copies), 6
            )

        rounded_copies = min(
            math.floor(ideal_copies), math.ceil(ideal_copies), key=rounding_cost
        )
        target -= rounded_copies * size
        yield rounded_copies


def _round_rates(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Round rates per source. A source of `n` tokens has at most `sqrt(2 n)` size classes, so they fit in one task."""
    for start, end in pairwise(bounds):
        size_classes = table[start:end].sort_by([("size", "descending")])
        sizes, counts, rates, targets = (
            column_to_numpy(size_classes, name)
            for name in ("size", "count", "rate", "target")
        )
        totals = np.fromiter(
            _round_source_rates(sizes, counts, rates, targets[0]), np.int64
        )
        yield pa.record_batch(
            {
                "number": column_to_numpy(size_classes, "number"),
                "size": sizes,
                "count": counts,
                "total": totals,
            }
        )


def _distribute_copies(df: DataFrame) -> DataFrame:
    """Distribute each size class's `total` evenly over its documents. Large classes are salted, with a share per slice."""
    num_slices = ceil(sqrt(col("count") / MAX_UNSLICED_DOCUMENTS))
    df = df.withColumn(
        "slice", xxhash64("number", "size", coalesce(pmod("lot", num_slices), "lot"))
    )
    df = df.withColumn(
        "nth", row_number().over(Window.partitionBy("slice").orderBy("lot"))
    )
    count = col("count")
    remainder = col("total") % col("count")
    has_extra_copy = (col("nth") * remainder + pmod("slice", count)) % count < remainder
    return df.withColumn(
        "copies",
        coalesce(expr("total DIV count") + has_extra_copy.cast("long"), lit(0)),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    size: Column,
    budget: float = 1.0,
    max_copies: int = 3,
    source_col: str = "source",
    identity: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute per-document copy counts that give each source its weighted share of `budget` times the total tokens.

    `size` is a document's token count. `weights` maps sources to weights (0 if missing), or is a function that builds
    that mapping from the sources sorted by code point, nulls last. No document is sampled more than `max_copies` times.

    Returns every input row with `size`, `source_size`, `target`, `copies` and `taken` (`copies * size`), overwriting
    existing columns with those names. Null is treated as its own source. Documents of null or zero size get no copies,
    and duplicate rows are counted separately. Ties between equal sizes are broken by a hash of the `identity` columns,
    so results are deterministic. A source's token count differs from its target by less than the size of its longest
    document, and usually by only a few tokens.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "The budget cannot be negative, and at least one copy must be allowed."
        )
    keyed_docs = docs.select(
        struct("*").alias("row"),
        struct(col(source_col).cast("string").alias("source")).alias("source"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        xxhash64(*identity).alias("lot"),
    )
    size_classes = materialize(
        keyed_docs.groupBy("source", "size").count(), "size-classes"
    )
    constraints = _build_constraints(size_classes, weights, budget, max_copies)
    rates = (
        _solve_sampling_rates(size_classes, constraints, max_copies)
        .drop("source")
        .repartition("number")
    )
    totals = materialize(
        map_groups(
            rates,
            ["number"],
            _round_rates,
            "number long, size long, count long, total long",
        ),
        "mix",
    )

    joined = lookup_join(
        keyed_docs.join(_broadcast_sources(docs.sparkSession, constraints), "source"),
        totals,
        ["number", "size"],
        "lot",
    )
    row = col("row")
    for name in ("size", "source_size", "target", "copies"):
        row = row.withField(name, col(name))
    return (
        _distribute_copies(joined)
        .select(row.withField("taken", expr("copies * size")).alias("row"))
        .select("row.*")
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of `mix_sources` into one row per copy, numbered from 1 in `copy`."""
    return mixed.where("copies > 0").withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
