"""Hot key detection and salting, so that only skewed keys incur the cost of skew handling.

One fleet policy or house agent can account for a third of all rows, as can one record resent by a stuck feed.
Adaptive query execution does not always help: it splits a skewed join only if both sides come directly from a
shuffle, and it never splits a window partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from claimhouse.functions.text import ColumnOrName
from claimhouse.schemas import pick
from claimhouse.session import get_shuffle_partitions

SALT_COLUMN = "_salt"

# Fraction of rows sampled to estimate the row count per key.
ESTIMATE_SHARE = 0.01

# A key is hot if its row count exceeds both this minimum and this fraction of an average shuffle partition.
MIN_HOT_ROWS = 500
HOT_KEY_PARTITION_FRACTION = 0.5

# Salt buckets are hash-partitioned. This many per partition balances the load; more would only increase replication.
SALT_BUCKETS_PER_PARTITION = 16


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate for the rows is within `spark.sql.autoBroadcastJoinThreshold`."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _key_hash(key: StructType) -> Column:
    return xxhash64(*(col(field.name).cast(field.dataType) for field in key))


@dataclass(frozen=True)
class HotKeys:
    """Hot keys and their salt bucket counts (`slices`). These affect only partitioning, never results.

    Keys are stored as hashes, which handles composite keys and nulls uniformly.
    """

    key: StructType
    slices: Mapping[int, int]

    def is_hot(self) -> Column:
        return _key_hash(self.key).isin(*self.slices)

    def _slices_of_row(self) -> Column:
        """Return the row's salt bucket count. Counts are powers of two, so a few set lookups cover all keys."""
        cases = [
            when(
                _key_hash(self.key).isin(
                    [
                        key
                        for key, key_buckets in self.slices.items()
                        if key_buckets == count
                    ]
                ),
                count,
            )
            for count in sorted(set(self.slices.values()))
        ]
        return coalesce(*cases, lit(1))

    def spread(self, rows: DataFrame, row_id: ColumnOrName) -> DataFrame:
        """Assign each hot key row to a salt bucket. The salt is a hash of `row_id`, so retries are deterministic."""
        return rows.withColumn(SALT_COLUMN, pmod(F.hash(row_id), self._slices_of_row()))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each hot key row across all of that key's salt buckets."""
        return rows.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._slices_of_row() - 1))
        )


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], row_id: ColumnOrName | None = None
) -> HotKeys | None:
    """Detect hot keys from a sample, or return None if there are none.

    If `row_id` is given, rows are sampled by its hash instead of at random. Spark pushes that filter below any
    deduplication on the same ID, so the estimate scans a few columns instead of re-executing the full plan.
    """
    if row_id is None:
        sample_df = rows.sample(ESTIMATE_SHARE, seed=0)
    else:
        sample_df = rows.where(xxhash64(row_id).between(0, int(ESTIMATE_SHARE * 2**64)))
    key_schema = pick(rows.schema, *key)
    key_counts = (
        sample_df.select(_key_hash(key_schema).alias("key"))
        .rollup("key")
        .agg(F.count("*").alias("size"))
    )
    candidates = key_counts.where(col("size") > MIN_HOT_ROWS * ESTIMATE_SHARE)

    # At most `max_hot_keys` keys can be hot, so the collected list is complete and bounded at any data size.
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    max_hot_keys = math.ceil(num_partitions / HOT_KEY_PARTITION_FRACTION)
    top_counts = candidates.orderBy(desc("size"), asc_nulls_first("key")).take(
        1 + max_hot_keys
    )
    if not top_counts:
        return None

    total_row, *key_rows = top_counts
    partition_fractions = {
        row.key: row.size * num_partitions / total_row.size for row in key_rows
    }
    bucket_counts = {
        key: 2 ** math.ceil(math.log2(SALT_BUCKETS_PER_PARTITION * fraction))
        for key, fraction in partition_fractions.items()
        if fraction > HOT_KEY_PARTITION_FRACTION
    }
    return HotKeys(key_schema, bucket_counts) if bucket_counts else None


def reduce_hot_key_rows(
    rows: DataFrame, key: str, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `reduce_fn` to hot key rows to limit skew in a later shuffle by `key`. Other rows are unchanged."""
    hot_keys = find_hot_keys(rows, [key])
    if hot_keys is None:
        return rows
    return rows.where(~hot_keys.is_hot()).unionByName(
        reduce_fn(rows.where(hot_keys.is_hot()))
    )
