"""Parsers that convert strings to dates and numbers.

Spark's casts accept far more than the feeds should contain (`2024-1`, `1e3`, tabs), so each parser validates the
format first. Values that are malformed or overflow their type become null, whether or not ANSI mode is on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, trim, when

from claimhouse.functions.text import ColumnOrName, as_column, normalize_code
from claimhouse.schemas import BIT, DATE, INT, MONEY

# Accepted formats, each allowing leading and trailing spaces. Year 0000 is rejected as it is not a calendar year.
DATE_PATTERN = r"^ *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"


def _read(text: ColumnOrName, pattern: str, type_name: str) -> Column:
    text = as_column(text)
    return when(text.rlike(pattern), text.try_cast(type_name))


def read_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _read(text, DATE_PATTERN, "date")


def read_int(text: ColumnOrName) -> Column:
    """Parse an integer from ASCII digits with an optional sign."""
    return _read(text, INTEGER_PATTERN, "int")


def read_money(text: ColumnOrName) -> Column:
    """Parse a plain decimal and round it to cents, with ties rounded away from zero."""
    return _read(text, DECIMAL_PATTERN, MONEY.simpleString())


def read_score(text: ColumnOrName) -> Column:
    """Parse a plain decimal and truncate it toward zero, so 72.9 becomes 72."""
    return when(
        as_column(text).rlike(DECIMAL_PATTERN),
        substring_index(text, ".", 1).try_cast("int"),
    )


def read_bit(text: ColumnOrName) -> Column:
    """Parse a database bit (1 or 0) as a boolean."""
    digit = trim(text)
    return when(digit.isin("1", "0"), digit == "1")


def read_flag(text: ColumnOrName, truthy: Sequence[str] = ("TRUE",)) -> Column:
    """Return 1 for a `truthy` value, ignoring case, and 0 for anything else, including null."""
    return when(normalize_code(text).isin(*truthy), 1).otherwise(0)


READERS = {DATE: read_date, INT: read_int, MONEY: read_money, BIT: read_bit}
