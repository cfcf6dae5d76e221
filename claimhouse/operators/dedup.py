"""Deduplication and top-n selection per key.

Spark optimizes a filter on `row_number` into a per-key top-n that also runs before the shuffle. Each task
therefore shuffles at most n rows per key, regardless of how many versions or duplicates the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_last,
    lag,
    row_number,
    spark_partition_id,
    struct,
)


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`."""
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked.where(col(rank_col) <= n)


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order` values per key. Nulls sort lowest."""
    return top_n_per_key(
        rows, key, [desc_nulls_last(name) for name in order], 1, "_place"
    ).drop("_place")


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest `order` values per key. Nulls sort lowest."""
    return top_n_per_key(
        rows, key, [asc_nulls_first(name) for name in order], 1, "_place"
    ).drop("_place")


def drop_resends(rows: DataFrame, key: str, arrived: str, modified: str) -> DataFrame:
    """Drop nearly all rows that cannot change their key's state: duplicates, no-op updates and stale late arrivals.

    Each range partition of arrival times is processed independently, so a few redundant rows can remain at
    partition boundaries.
    """
    deduplicated = latest_per_key(rows, [key, arrived], [modified])
    partitioned = deduplicated.repartitionByRange(key, arrived).withColumn(
        "_stretch", spark_partition_id()
    )
    window = Window.partitionBy(key, "_stretch").orderBy(arrived)
    states = partitioned.withColumn(
        "_is_state", col(modified) == F.max(modified).over(window)
    ).where("_is_state")
    values = struct([name for name in rows.columns if name != arrived])
    changes = states.withColumn(
        "_is_change", ~values.eqNullSafe(lag(values).over(window))
    ).where("_is_change")
    return changes.select(rows.columns)
