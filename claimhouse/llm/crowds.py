"""Find connected components in skewed buckets without an all-pairs comparison.

Oversized buckets usually come from many near-duplicates of one template, and links between already connected rows do
not change the components. A small sample of probe rows is therefore compared with every row first, which connects
most of the bucket. The largest component becomes the core, and only non-core rows are compared with all other rows.
The components match the all-pairs result exactly, at a cost of the bucket size times the number of non-core rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from claimhouse.llm.batches import assign_all_pairs_slices
from claimhouse.llm.components import components
from claimhouse.operators.joins import lookup_join
from claimhouse.session import materialize

# A bucket's probe rows fill about 1 / SCOUTS_ONE_IN of a slice. This affects performance only, never results.
SCOUTS_ONE_IN = 8


def _core_slice_columns(
    row_id: str, in_core: Column, core_slices: Column, other_slices: Column
) -> dict[str, Column]:
    """Number core slices last and pair them only with non-core slices, skipping comparisons within the core."""
    id_hash = xxhash64(row_id)
    return {
        "slice": when(in_core, other_slices + pmod(id_hash, core_slices)).otherwise(
            pmod(id_hash, other_slices)
        ),
        "partners": when(in_core, other_slices).otherwise(other_slices + core_slices),
    }


def _assign_probe_slices(skewed_rows: DataFrame, row_id: str) -> DataFrame:
    is_probe = pmod(xxhash64(row_id), col("slices") * SCOUTS_ONE_IN) == 0
    return skewed_rows.withColumns(
        _core_slice_columns(row_id, ~is_probe, col("slices"), lit(1))
    )


def _slice_unresolved_buckets(
    skewed_rows: DataFrame, labels: DataFrame, row_id: str, weight: Column
) -> DataFrame:
    """Keep buckets that still have multiple components and assign their rows to core and non-core slices."""
    rows = skewed_rows.join(labels.toDF(row_id, "crowd"), row_id, "left")
    rows = rows.withColumn("crowd", coalesce("crowd", row_id))
    component_weights = rows.groupBy("bucket", "crowd").agg(F.sum(weight).alias("load"))
    cores = component_weights.groupBy("bucket").agg(
        count("*").alias("crowds"),
        max_by("crowd", struct("load", "crowd")).alias("core"),
        ceil(F.max("load")).alias("core_slices"),
        greatest(ceil(F.sum("load") - F.max("load")), lit(1)).alias("other_slices"),
    )
    rows = lookup_join(
        rows, materialize(cores.where("crowds > 1"), "cores"), "bucket", row_id, "inner"
    )
    slice_cols = _core_slice_columns(
        row_id, col("crowd") == col("core"), col("core_slices"), col("other_slices")
    )
    return rows.withColumns(slice_cols).select(*skewed_rows.columns, *slice_cols)


def find_spanning_links(
    rows: DataFrame, row_id: str, weight: Column, link: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return materialized links that yield the same components as an all-pairs comparison within each `bucket`.

    `rows` must be materialized. `weight` is the fraction of a slice that a row fills, and the `slices` column is its
    bucket's total weight, rounded up. `link` takes rows prepared for `map_tiles` and returns their links, with the
    endpoints in the first two columns.
    """
    skewed_rows = rows.where("slices > 1")
    small_bucket_rows = assign_all_pairs_slices(rows.where("slices = 1"), row_id)
    if skewed_rows.isEmpty():
        return materialize(link(small_bucket_rows), "links")
    probe_links = materialize(
        link(_assign_probe_slices(skewed_rows, row_id)), "scouted-links"
    )
    unresolved = _slice_unresolved_buckets(
        skewed_rows,
        components(probe_links.select(probe_links.columns[:2])),
        row_id,
        weight,
    )
    return probe_links.union(
        materialize(link(small_bucket_rows.unionByName(unresolved)), "links")
    )
