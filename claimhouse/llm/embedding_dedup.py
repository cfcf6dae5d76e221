"""Near-duplicate embedding detection using random-projection LSH and sorted neighbourhoods (Charikar, 2002).

Each pass hashes a vector to the signs of 63 random projections and sorts the corpus by that hash, so vectors with
high cosine similarity sort close together. Each vector is compared with a sliding window of the following rows. If a
run of vectors sharing a hash prefix exceeds the window size, all pairs in the run are compared in tiles, so the
window does not limit recall in large runs.

The sort shuffles hashes rather than vectors. Full vectors are shuffled only for passes in which they are candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from claimhouse.llm.arrays import run_bounds
from claimhouse.llm.batches import column_to_numpy, map_groups
from claimhouse.llm.components import (
    LINKS_SCHEMA,
    SpanningForest,
    assign_duplicate_groups,
)
from claimhouse.operators.joins import lookup_join
from claimhouse.session import materialize

CODE_BITS = 63

# Rows per block of the sorted order. Each tile covers one or two blocks.
BLOCK = 512

_TILE_KEYS = ["ordering", "low_block", "high_block"]


@dataclass(frozen=True)
class SearchConfig:
    """LSH search parameters. The defaults give over 97% recall for pairs exactly at the threshold."""

    threshold: float = 0.98
    passes: int = 16
    window: int = 32
    run_bits: int = 24
    seed: int = 0

    @property
    def flip_chance(self) -> float:
        """Probability that a hash bit differs between two vectors at the threshold."""
        return math.acos(self.threshold) / math.pi

    @property
    def least_recall(self) -> float:
        """Recall lower bound for any corpus size: the probability that a pair at the threshold ever shares a run."""
        return 1 - (1 - (1 - self.flip_chance) ** self.run_bits) ** self.passes

    @property
    def close_bits(self) -> int:
        """Hamming distance cutoff that a pair at the threshold is very unlikely to exceed."""
        expected_distance = CODE_BITS * self.flip_chance
        return math.ceil(expected_distance + 4 * math.sqrt(expected_distance))


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize equal-length vectors into matrix rows, rescaling first to avoid overflow when squaring."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project_vectors(
    batches: Iterable[pa.RecordBatch], search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["vector"])
        for dim in dims.unique():
            rows = batch.filter(pc.equal(dims, dim))
            unit_vectors = _normalize_vectors(rows["vector"])
            for pass_id in range(search.passes):
                hyperplanes = np.random.default_rng(
                    [search.seed, pass_id]
                ).standard_normal((dim.as_py(), CODE_BITS))
                codes = (unit_vectors @ hyperplanes > 0) @ (1 << np.arange(CODE_BITS))
                pass_ids = np.full(len(rows), pass_id, np.int32)
                yield pa.record_batch(
                    {
                        "pass": pass_ids,
                        "scope": rows["scope"],
                        "code": codes,
                        "key": rows["key"],
                    }
                )


def _filter_candidates(
    batches: Iterable[pa.RecordBatch], search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Keep sorted rows with a similar hash in their window, in a large run, or whose window crosses a batch edge."""
    for batch in batches:
        codes = column_to_numpy(batch, "code")
        run_lengths = np.diff(run_bounds(codes >> (CODE_BITS - search.run_bits)))
        is_candidate = np.repeat(run_lengths > search.window, run_lengths)
        is_candidate[: search.window] = is_candidate[-search.window :] = True
        for shift in range(1, search.window + 1):
            is_close = (
                np.bitwise_count(codes[shift:] ^ codes[:-shift]) <= search.close_bits
            )
            is_candidate[shift:] |= is_close
            is_candidate[:-shift] |= is_close
        yield batch.filter(is_candidate)


def _compute_windows(vectors: DataFrame, search: SearchConfig) -> DataFrame:
    """Build a map per vector from each pass it is a candidate in to its position (`place`) and window bounds."""
    hashed = vectors.mapInArrow(
        partial(_project_vectors, search=search),
        "pass int, scope long, code long, key long",
    )
    ordered = hashed.repartitionByRange(*hashed.columns).sortWithinPartitions(
        *hashed.columns
    )
    ordered = ordered.withColumn("serial", monotonically_increasing_id())
    candidates = materialize(
        ordered.mapInArrow(partial(_filter_candidates, search=search), ordered.schema),
        "sorted-passes",
    )

    # `serial` encodes the partition id and the row index within it. The broadcast offsets have one row per partition.
    candidates = candidates.withColumns(
        {"part": shiftright("serial", 33), "place": col("serial") % (1 << 33)}
    )
    sizes = candidates.groupBy("part").agg((F.max("place") + 1).alias("size"))
    offsets = sizes.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - col("size")).alias("offset"),
    )
    run_key = xxhash64("pass", "scope", shiftright("code", CODE_BITS - search.run_bits))
    positions = candidates.join(broadcast(offsets), "part").select(
        "key",
        "pass",
        run_key.alias("run"),
        (col("offset") + col("place")).alias("place"),
    )

    run_ranges = positions.groupBy("run").agg(
        F.min("place").alias("start"), F.max("place").alias("end")
    )
    large_runs = materialize(
        run_ranges.where(col("end") - col("start") > search.window), "crowded-runs"
    )
    window = struct(
        "place",
        greatest(least("start", col("place") - search.window), lit(0)).alias("start"),
        greatest("end", col("place") + search.window).alias("end"),
    )
    windows_by_pass = map_from_entries(collect_list(struct("pass", window)))
    return (
        lookup_join(positions, large_runs, "run", "key")
        .groupBy("key")
        .agg(windows_by_pass.alias("windows"))
    )


def _replicate_to_tiles(vectors: DataFrame, num_passes: int) -> DataFrame:
    """Replicate each vector to the tiles its windows overlap, with its position and window end for every pass."""

    def collect_per_pass(field: str, default: int) -> Column:
        pass_ids = sequence(lit(0), lit(num_passes - 1))
        return transform(
            pass_ids,
            lambda n: coalesce(try_element_at("windows", n)[field], lit(default)),
        )

    rows = vectors.withColumns(
        {"places": collect_per_pass("place", 0), "ends": collect_per_pass("end", -1)}
    )
    rows = rows.select("*", explode("windows").alias("pass", "window"))
    row_block, first_block, last_block = (
        expr(f"window.{field} DIV {BLOCK}") for field in ("place", "start", "end")
    )
    return rows.withColumn("other", explode(sequence(first_block, last_block))).select(
        xxhash64("pass", "scope").alias("ordering"),
        least(row_block, "other").alias("low_block"),
        greatest(row_block, "other").alias("high_block"),
        *("pass", "key", "copies", "vector", "places", "ends"),
    )


def _verify_pairs(
    table: pa.Table, bounds: np.ndarray, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Link similar pairs in each tile. To deduplicate across passes, only a pair's first comparison counts."""
    positions, ends = (
        pc.list_flatten(table[name]).to_numpy().reshape(len(table), -1).T
        for name in ("places", "ends")
    )
    pass_ids, low_blocks, high_blocks = (
        column_to_numpy(table, name) for name in ("pass", "low_block", "high_block")
    )
    forest = SpanningForest(
        column_to_numpy(table, "key"), column_to_numpy(table, "copies")
    )
    for start, stop in pairwise(bounds):
        pos, end, pass_id = (
            positions[:, start:stop],
            ends[:, start:stop],
            pass_ids[start],
        )
        left, right = (
            np.flatnonzero(pos[pass_id] // BLOCK == block[start])
            for block in (low_blocks, high_blocks)
        )
        unit_vectors = _normalize_vectors(table["vector"][start:stop])
        i, j = np.nonzero(unit_vectors[left] @ unit_vectors[right].T >= threshold)
        i, j = left[i], right[j]
        is_new_pair = (pos[pass_id, i] < pos[pass_id, j]) & (
            pos[pass_id, j] <= end[pass_id, i]
        )
        for prev_pass in range(pass_id):
            i, j = i[is_new_pair], j[is_new_pair]
            is_new_pair = (pos[prev_pass, j] > end[prev_pass, i]) | (
                pos[prev_pass, i] > end[prev_pass, j]
            )
        forest.add_tile(start, stop, i[is_new_pair], j[is_new_pair])
    yield forest.to_batch()


def dedup_embeddings(
    embeddings: DataFrame,
    search: SearchConfig = SearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Link vectors with the same label and dimension whose double-precision cosine similarity meets the threshold.

    Returns each row's id, `n_links` (the number of directly linked rows), `component_id` (the minimum id in its
    connected component) and `kept` (whether its id equals `component_id`). There are no false positives; see
    `SearchConfig` for recall.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a null or non-finite
    value. If `label_col` is None, labels are ignored. Duplicate rows link to each other and get the same result.
    `component_id` is null only if every id in the component is null. Other columns are ignored.
    """
    vector = col(vector_col)
    label = col(label_col) if label_col else lit(0)
    is_valid = (
        label.isNotNull()
        & forall(vector, lambda x: F.abs(x) < math.inf)
        & exists(vector, lambda x: x != 0)
    )
    rows = embeddings.select(
        col(id_col).alias("id"),
        when(is_valid, xxhash64(label, vector)).alias("key"),
        xxhash64(label, array_size(vector)).alias("scope"),
        vector.alias("vector"),
    )
    grouped = rows.where(col("key").isNotNull()).groupBy("key", "scope", "vector")
    deduped = materialize(
        grouped.agg(count("*").alias("copies"), F.min("id").alias("first_id")),
        "originals",
    )

    tiles = _replicate_to_tiles(
        deduped.join(
            _compute_windows(deduped.select("key", "scope", "vector"), search), "key"
        ),
        search.passes,
    )
    links = map_groups(
        tiles.repartition(*_TILE_KEYS),
        _TILE_KEYS,
        partial(_verify_pairs, threshold=search.threshold),
        LINKS_SCHEMA,
    )
    groups = assign_duplicate_groups(
        deduped.drop("scope", "vector"), materialize(links, "links")
    )

    component_id = coalesce("component_id", "id")
    return lookup_join(rows.select("id", "key"), groups, "key", "id").select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )
