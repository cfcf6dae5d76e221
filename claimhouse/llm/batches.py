"""Helpers that pass rows to NumPy in bounded batches: text chunks, complete groups, and tiles of large groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    signum,
    xxhash64,
)

from claimhouse.llm.arrays import RaggedArray, run_bounds

# Arrays derived from a chunk take about 20 times its size, and are fastest when they fit in the CPU cache.
CHUNK_BYTES = 1 << 19

TILE_KEYS = ("bucket", "tile")

GroupMapFunc = Callable[[pa.Table, np.ndarray], Iterable[pa.RecordBatch]]


def encode_utf8(text: str | Column) -> Column:
    """Encode text as the UTF-8 binary that tasks expect, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) chunks of about `chunk_bytes` from an `encode_utf8` column, never splitting a text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    for start, end in pairwise(run_bounds(end_offsets // chunk_bytes).tolist()):
        yield slice(start, end), texts[start:end].to_pylist()


def column_to_numpy(rows: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return rows[name].to_numpy(zero_copy_only=False)


def to_list_array(lists: RaggedArray) -> pa.Array:
    return pa.ListArray.from_arrays(lists.bounds.astype(np.int32), lists.values)


def pack_lists(lists: RaggedArray, width: int = 8) -> pa.Array:
    """Pack each list into one binary value for Spark to transfer, keeping the top `width` bytes of each 64-bit item."""
    data = np.ascontiguousarray(
        lists.values.view(np.uint8).reshape(-1, 8)[:, 8 - width :]
    ).ravel()
    buffers = [
        None,
        pa.py_buffer((lists.bounds * width).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lists), buffers)


def unpack_lists(packed: pa.ChunkedArray, width: int = 8) -> RaggedArray:
    """Unpack the output of `pack_lists`, filling the truncated bytes with zeros."""
    combined = packed.cast(pa.large_binary()).combine_chunks()
    _, offsets, data = combined.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(combined) + 1, 8 * combined.offset)
    high_bytes = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].reshape(
        -1, width
    )
    return RaggedArray(
        np.pad(high_bytes, ((0, 0), (8 - width, 0))).ravel().view(np.int64),
        (bounds - bounds[0]) // width,
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted record batches so that no group spans two output tables."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_bounds(*(column_to_numpy(batch, key) for key in keys))[
            -2
        ]
        if last_group_start:
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def map_groups(
    partitioned_df: DataFrame, keys: Sequence[str], work: GroupMapFunc, schema: str
) -> DataFrame:
    """Call `work` with Arrow tables of complete groups and the group offsets within each table.

    The input must be partitioned by its integer `keys`, and the caller must keep each group small. Unlike
    `applyInArrow`, this batches small groups into a single transfer to Python.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, keys):
            yield from work(
                table, run_bounds(*(column_to_numpy(table, key) for key in keys))
            )

    return partitioned_df.sortWithinPartitions(*keys).mapInArrow(
        process_partition, schema
    )


def assign_all_pairs_slices(rows: DataFrame, id_col: str) -> DataFrame:
    """Hash each row to one of its bucket's `slices`, so `map_tiles` covers every pair in the bucket exactly once."""
    return rows.withColumns(
        {"slice": pmod(xxhash64(id_col), "slices"), "partners": col("slices")}
    )


def map_tiles(rows: DataFrame, work: GroupMapFunc, schema: str) -> DataFrame:
    """Pair each row's `slice` with the first `partners` slices of its `bucket`, and run `map_groups` on these tiles.

    A tile contains one slice (`side` 0) or two (sides -1 and 1). Two rows form a pair when their sides sum to 0.
    """
    row_slice = col("slice")
    partner_slice = col("partner")
    replicated_df = rows.withColumn(
        "partner", explode(sequence(lit(0), col("partners") - 1))
    )
    tile_id = shiftleft(least(row_slice, partner_slice), 32) + greatest(
        row_slice, partner_slice
    )
    tiled_df = replicated_df.withColumns(
        {"tile": tile_id, "side": signum(row_slice - partner_slice).cast("byte")}
    )
    return map_groups(
        tiled_df.drop("slice", "slices", "partner", "partners").repartition(*TILE_KEYS),
        TILE_KEYS,
        work,
        schema,
    )
