"""Distributed rank and lag for groups too large for a single task.

A standard window sends a whole group to one task. These functions range-partition the rows, process each partition
independently, and handle partition boundaries using a summary with a few rows per partition. There are at most
`spark.sql.shuffle.partitions` partitions, so the summary is small enough to broadcast at any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lag,
    rank,
    spark_partition_id,
    struct,
    when,
)

from claimhouse.functions.text import ColumnOrName
from claimhouse.session import materialize, get_shuffle_partitions

BLOCK = "_block"


def _assign_range_partitions(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add a range partition ID. Spark samples the boundaries, so the result is materialized to keep them stable."""
    return materialize(
        df.repartitionByRange(*order).withColumn(BLOCK, spark_partition_id()), "blocks"
    )


def with_previous_row(
    df: DataFrame, group: Sequence[str], order: Sequence[str], output: str
) -> DataFrame:
    """Add a struct of the previous row's `order` values within each group, or null for the group's first row.

    `order` must be unique within a group.
    """
    partitioned = _assign_range_partitions(df, [*group, *order])
    group_key = struct(*group)
    sort_key = struct(*order)
    last_rows = partitioned.groupBy(BLOCK).agg(
        F.max(struct(group_key.alias("members"), sort_key.alias("position"))).alias(
            "_last"
        )
    )
    boundaries = last_rows.select(
        BLOCK, lag("_last").over(Window.orderBy(BLOCK)).alias("_carried")
    )

    local_lag = lag(sort_key).over(Window.partitionBy(BLOCK, *group).orderBy(*order))
    boundary_lag = when(col("_carried.members") == group_key, col("_carried.position"))
    return partitioned.join(broadcast(boundaries), BLOCK).select(
        *df.columns, coalesce(local_lag, boundary_lag).alias(output)
    )


def with_rank(df: DataFrame, value_col: str, row_id: str, output: str) -> DataFrame:
    """Add a global rank by descending `value_col`. Ties share a rank, leaving gaps, and nulls rank last.

    Ties are partitioned by `row_id`, so even a heavily skewed value is distributed across many partitions.
    """
    partitioned = _assign_range_partitions(df, [desc(value_col), row_id])
    value_counts = partitioned.groupBy(BLOCK, value_col).count()
    summary = value_counts.groupBy(BLOCK).agg(
        F.sum("count").alias("_size"), F.min(struct(value_col, "count")).alias("_least")
    )

    # Only a partition's minimum value can recur in later partitions; its rank comes from the first one containing it.
    cumulative_count = F.sum("_size").over(Window.orderBy(BLOCK))
    summary = summary.select(
        BLOCK,
        (cumulative_count - col("_size")).alias("_offset"),
        col("_least")[value_col].alias("_value"),
        (cumulative_count - col("_least.count") + 1).alias("_rank"),
    )
    preceding_min = F.min(struct("_value", "_rank")).over(
        Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    )
    boundaries = summary.select(BLOCK, "_offset", preceding_min.alias("_tie"))

    offset_rank = col("_offset") + rank().over(
        Window.partitionBy(BLOCK).orderBy(desc(value_col))
    )
    boundary_rank = when(
        col("_tie._value").eqNullSafe(col(value_col)), col("_tie._rank")
    )

    # Hash partitioning on the range ID would assign several ranges to some tasks and none to others.
    partitioned = partitioned.repartitionById(
        get_shuffle_partitions(df.sparkSession), BLOCK
    )
    return partitioned.join(broadcast(boundaries), BLOCK).select(
        *df.columns, coalesce(boundary_rank, offset_rank).alias(output)
    )
