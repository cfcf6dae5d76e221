"""Detect license statements in text using prioritized regex rules.

Texts are scanned within their partitions, without a shuffle. Word hashes are first looked up in an index of rule
keywords, so most texts skip regex matching entirely.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, array_join, arrow_udf, sort_array
from pyspark.sql.pandas.types import from_arrow_type

from claimhouse.llm.arrays import HashIndex, run_bounds
from claimhouse.llm.batches import encode_utf8, iter_text_chunks
from claimhouse.llm.license_rules import NO_LICENSE, RULES, Rule
from claimhouse.llm.words import ALPHANUMERIC, SPACE, split_words, word_hashes

_DETECTION_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "label": pa.string(),
        "kind": pa.string(),
        "confidence": pa.float64(),
        "suppressed": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(_DETECTION_TYPE)}
)


def detect_licenses(text: bytes, rules: Iterable[Rule]) -> list[dict[str, Any]]:
    """Return all license matches, ordered by position in the text.

    Overlaps are resolved by priority, then by longest match, then by rule order. A match is marked as suppressed if
    it overlaps an accepted match of higher priority, or is contained in one of the same priority.
    """
    normalized = b" ".join([b"", *split_words(text, ALPHANUMERIC), b""])
    patterns = ((rule, f" (?:{rule.pattern})(?= )".encode()) for rule in rules)
    spans = [
        (rule, match.span())
        for rule, pattern in patterns
        for match in re.finditer(pattern, normalized)
    ]
    if not spans:
        return []
    space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == SPACE)
    matches = [
        (rule, *np.searchsorted(space_offsets, span).tolist()) for rule, span in spans
    ]

    # For each word, track the maximum priority and end position of the accepted matches that cover it.
    max_priority = np.full(len(space_offsets), -np.inf)
    max_end = np.zeros(len(space_offsets), np.int64)
    detections = []
    for rule, start, end in sorted(
        matches, key=lambda match: (-match[0].priority, match[1] - match[2])
    ):
        suppressed = bool(
            max_priority[start:end].max() > rule.priority or max_end[start] >= end
        )
        if not suppressed:
            max_priority[start:end] = np.maximum(max_priority[start:end], rule.priority)
            max_end[start:end] = np.maximum(max_end[start:end], end)
        if rule.label != NO_LICENSE:
            values = (
                start,
                end - start,
                rule.label,
                rule.kind,
                rule.confidence,
                suppressed,
            )
            detections.append(dict(zip(_DETECTION_TYPE.names, values)))
    return sorted(detections, key=lambda detection: detection["first_word"])


def _scan(
    texts: list[bytes], rules: Sequence[Rule], keyword_index: HashIndex
) -> pa.Array:
    words = word_hashes(texts, ALPHANUMERIC)
    positions, rule_indices = keyword_index.find(words.values)
    rows, rule_indices = np.divmod(
        np.unique(words.owner_at(positions) * len(rules) + rule_indices), len(rules)
    )
    detections: list[list[dict[str, Any]]] = [[] for _ in texts]
    for start, end in pairwise(run_bounds(rows)):
        detections[rows[start]] = detect_licenses(
            texts[rows[start]], (rules[i] for i in rule_indices[start:end])
        )
    return pa.StructArray.from_arrays(
        [words.sizes, pa.array(detections, pa.list_(_DETECTION_TYPE))],
        fields=list(_SCAN_RESULT_TYPE),
    )


def scan_licenses(text: str | Column, rules: Sequence[Rule] = RULES) -> Column:
    """Return a struct column with each text's `n_words` and its `detections` from `detect_licenses`.

    A detection has `first_word` (zero-based), `n_words`, `label`, the rule's `kind` and `confidence`, and `suppressed`.
    Words are sequences of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The result depends
    only on the text, which is never truncated. A null text has no words and no detections.
    """

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keyword_index = HashIndex(
            word_hashes([rule.keyword.encode() for rule in rules], ALPHANUMERIC).values
        )
        for batch in batches:
            yield pa.concat_arrays(
                [
                    _scan(texts, rules, keyword_index)
                    for _, texts in iter_text_chunks(batch)
                ]
            )

    return scan(encode_utf8(text))


def format_labels(detections: Column) -> Column:
    """Return the distinct detection labels as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(detections["label"])), ",")
