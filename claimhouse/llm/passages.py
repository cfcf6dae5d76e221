"""Split benchmark items into passages that may remain in a document after some of its lines are removed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimhouse.llm.batches import encode_utf8
from claimhouse.llm.words import ALPHANUMERIC, fold, word_hashes

# Minimum passage length. This many consecutive words rarely match by chance.
PASSAGE_WORDS = 13


def _split_passages(item_text: bytes) -> list[bytes]:
    lines = item_text.split(b"\n")
    words = word_hashes([fold(line) for line in lines], ALPHANUMERIC)
    ends = np.searchsorted(words.bounds, words.starts + PASSAGE_WORDS)
    starts = np.flatnonzero((words.sizes > 0) & (ends <= len(lines)))
    return sorted(
        {item_text, *(b"\n".join(lines[start : ends[start]]) for start in starts)}
    )


def _add_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            item | {"text": passage}
            for item in batch.to_pylist()
            for passage in _split_passages(item["text"])
        ]
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def with_passages(benchmark: DataFrame) -> DataFrame:
    """Return each benchmark item and its passages under the same `item_id`.

    Each line with words starts a passage: the shortest run of lines with at least `PASSAGE_WORDS` words, if one exists.
    """
    items = benchmark.select(
        col("item_id").cast("long"), encode_utf8("text").alias("text")
    )
    return items.mapInArrow(_add_passages, "item_id long, text binary").withColumn(
        "text", col("text").cast("string")
    )
