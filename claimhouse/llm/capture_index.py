"""Build a single index of many web archives, sorted by URL and time, using an external merge sort.

Each task sorts its captures into runs of CDXJ lines and range-partitions them at split points shared by all tasks.
The run segments between two split points go to one shard, where a loser tree merges them. Split points are whole
lines rather than URL keys, so the history of a heavily crawled URL can span multiple shards.
"""

from __future__ import annotations

import io
import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    current_timezone,
    date_format,
    from_json,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    to_json,
    to_utc_timestamp,
    when,
)
from pyspark.sql.types import StructType

from claimhouse.llm.batches import map_groups
from claimhouse.session import (
    materialize,
    materialize_with_metric,
    get_shuffle_partitions,
    create_small_dataframe,
)

LINES_PER_RUN = 200_000
LINES_PER_SHARD = 250_000
SAMPLES_PER_SHARD = 16

_LINES_PER_BATCH = 10_000


def url_key(url: Column) -> Column:
    """A URL in a form that sorts by domain: `https://www.Example.org/a?z=1&b=2#top` gives `org,example)/a?b=2&z=1`."""
    normalized = regexp_replace(lower(coalesce(url, lit(""))), r"[\x00-\x20]", "%20")
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(:[^/?#]*)?/?([^?#]*)\??([^#]*)"
    host, port, path, query = (
        regexp_extract(normalized, pattern, group) for group in range(1, 5)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        when(port.isin(":80", ":443"), "").otherwise(port),
        lit(")/"),
        concat_ws(
            "?", path, nullif(array_join(sort_array(split(query, "&")), "&"), lit(""))
        ),
    )


def merge_runs(runs: Sequence[Iterable[bytes]]) -> Iterator[bytes]:
    """K-way merge sorted runs using a loser tree, which updates one leaf-to-root path per output line."""
    readers = [iter(run) for run in runs]
    num_runs = len(runs)
    heads = [next(reader, None) for reader in readers]

    def precedes(left: int, right: int) -> bool:
        return heads[right] is None or (
            heads[left] is not None and heads[left] <= heads[right]
        )

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left, right = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1] if runs else None
    while runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(readers[winner], None), (winner + num_runs) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _sort_runs(
    batches: Iterable[pa.RecordBatch], cuts: list[bytes]
) -> Iterator[pa.RecordBatch]:
    lines = (line for batch in batches for line in batch["line"].to_pylist())
    while run := sorted(islice(lines, LINES_PER_RUN)):
        ranges = pairwise(
            [0, *(bisect_left(run, split_point) for split_point in cuts), len(run)]
        )
        segments = {
            shard: b"".join(run[start:end])
            for shard, (start, end) in enumerate(ranges)
            if start < end
        }
        yield pa.record_batch(
            {
                "shard": pa.array(segments.keys(), pa.int32()),
                "piece": pa.array(segments.values()),
            }
        )


def _merge_shard_runs(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Merge each shard's runs and number the lines, both per shard and per URL key within the shard."""
    for start, end in pairwise(bounds):
        merged = merge_runs(
            [io.BytesIO(segment) for segment in table["piece"][start:end].to_pylist()]
        )
        histories = groupby(merged, lambda line: line.partition(b" ")[0])
        numbered = (
            (key, number, line)
            for key, history in histories
            for number, line in enumerate(history, 1)
        )
        offset = 0
        while rows := list(islice(numbered, _LINES_PER_BATCH)):
            keys, capture_numbers, lines = zip(*rows)
            yield pa.record_batch(
                {
                    "shard": pa.repeat(table["shard"][start], len(rows)),
                    "position": offset + np.arange(len(rows)),
                    "url_key": pa.array(keys, pa.string()),
                    "capture_no": pa.array(capture_numbers),
                    "line": pa.array(lines, pa.string()),
                }
            )
            offset += len(rows)


def _compute_shard_offsets(merged: DataFrame) -> DataFrame:
    """Return each shard's global line offset, plus the previous shard's last URL key and its running capture count."""
    last_lines = (
        merged.groupBy("shard")
        .agg(F.max(struct("position", "url_key", "capture_no")))
        .collect()
    )
    offsets = []
    state = {"lines_before": 0, "open_key": None, "open_captures": 0}
    for shard, last in sorted(last_lines):
        offsets.append(state | {"shard": shard})
        prior_count = state["open_captures"] if last.url_key == state["open_key"] else 0
        lines_before = state["lines_before"] + last.position + 1
        state = {
            "lines_before": lines_before,
            "open_key": last.url_key,
            "open_captures": prior_count + last.capture_no,
        }
    schema = StructType.fromDDL(
        "shard int, lines_before long, open_key string, open_captures long"
    )
    return create_small_dataframe(merged.sparkSession, offsets, schema)


def capture_histories(captures: DataFrame) -> DataFrame:
    """Index captures from `read_warc` (without payloads) by URL key, then by capture time at second precision.

    Adds `url_key`, `position` (0-based, global) and `capture_no` (1-based, per URL key), replacing existing columns of
    those names. The other columns are serialized as JSON, which also serves as the tiebreaker. Null URLs are treated
    as empty, null timestamps sort first, and duplicate rows are numbered separately.
    """
    spark = captures.sparkSession
    captures = captures.drop("url_key", "position", "capture_no")
    utc_time = date_format(
        to_utc_timestamp("captured_at", current_timezone()), "yyyyMMddHHmmss"
    )
    line = concat_ws(
        " ", url_key(col("url")), coalesce(utc_time, lit("-")), to_json(struct("*"))
    )
    lines = captures.select(concat(line, lit("\n")).cast("binary").alias("line"))
    lines, num_lines = materialize_with_metric(lines, "index-lines", count("*"))

    num_partitions = get_shuffle_partitions(spark)
    num_shards = max(num_partitions, math.ceil(num_lines / LINES_PER_SHARD))
    sampled_rows = lines.sample(
        min(SAMPLES_PER_SHARD * num_shards / max(num_lines, 1), 1.0), seed=0
    ).collect()
    split_points = sorted(bytes(row.line) for row in sampled_rows)[
        SAMPLES_PER_SHARD::SAMPLES_PER_SHARD
    ]
    segments = lines.mapInArrow(
        partial(_sort_runs, cuts=split_points), "shard int, piece binary"
    )
    schema = "shard int, position long, url_key string, capture_no long, line string"
    merged = map_groups(
        segments.repartitionById(num_partitions, "shard"),
        ["shard"],
        _merge_shard_runs,
        schema,
    )
    merged = materialize(merged, "capture-index")

    capture_offset = when(
        col("url_key") == col("open_key"), col("open_captures")
    ).otherwise(0)
    numbered = merged.join(broadcast(_compute_shard_offsets(merged)), "shard").select(
        from_json(split("line", " ", 3)[2], captures.schema).alias("capture"),
        "url_key",
        (col("lines_before") + col("position")).alias("position"),
        (col("capture_no") + capture_offset).alias("capture_no"),
    )
    return numbered.select("capture.*", "url_key", "position", "capture_no")
