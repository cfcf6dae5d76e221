"""Aggregation helpers that keep null handling and result types consistent across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, hll_sketch_agg, lit, try_divide

from claimhouse.functions.text import ColumnOrName, as_column
from claimhouse.schemas import MONEY_TOTAL

# A sketch of 2 ** 14 buckets takes 16 KB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def sum_money(amount: ColumnOrName) -> Column:
    """Return the exact sum of a monetary column, or 0 if there are no values."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL.simpleString())


def sum_counts(count: ColumnOrName) -> Column:
    """Return the sum of pre-aggregated counts, or 0 if there are none."""
    return zero_if_null(F.sum(count))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch for approximate distinct counts."""
    return hll_sketch_agg(value, HLL_LG_CONFIG_K)
