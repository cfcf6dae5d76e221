"""Helpers for missing string values. Blank means null, empty or only spaces; tabs and line breaks are not blank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, trim, upper, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is blank. The result is never null."""
    return coalesce(trim(text), lit("")) == ""


def is_not_blank(text: ColumnOrName) -> Column:
    """Negate `is_blank` for filters and counts. Null input returns null, so scans can skip nulls early."""
    return trim(text) != ""


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace blank strings with null, leaving other values untrimmed."""
    return when(is_not_blank(text), as_column(text))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null, since CSV cannot distinguish the two. Spaces are preserved."""
    return when(as_column(text) != "", as_column(text))


def normalize_code(text: ColumnOrName) -> Column:
    """Trim and uppercase the text, for matching manually entered codes."""
    return upper(trim(text))


def is_sentinel(text: ColumnOrName, sentinels: Sequence[str]) -> Column:
    """Return whether the text is one of the uppercase `sentinels`, ignoring case and padding."""
    return normalize_code(text).isin(*sentinels)
