"""Normalization of phone numbers, ZIP codes, cities, states and email addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    substr,
    substring,
    translate,
    trim,
    upper,
    when,
)

from claimhouse.functions.text import ColumnOrName, blank_to_null, normalize_code

# Separator characters to strip from phone numbers and ZIP codes.
PHONE_SEPARATORS = " -.+()"
ZIP_SEPARATORS = "- "


def _last_ten_chars(phone: ColumnOrName) -> Column:
    return substring(translate(blank_to_null(phone), PHONE_SEPARATORS, ""), -10, 10)


def phone_digits(phone: ColumnOrName) -> Column:
    """Return the ten-digit number without its country code, or null if it does not end in ten digits."""
    digits = _last_ten_chars(phone)
    return when(digits.rlike(r"^[0-9]{10}\z"), digits)


def normalize_phone(phone: ColumnOrName, strict: bool = False) -> Column:
    """Format the last ten non-separator characters as (AAA) BBB-CCCC, filled from the right; null if blank.

    Short numbers and extensions produce malformed output, such as `() 555-0147`. With `strict` they return null.
    """
    number = phone_digits(phone) if strict else _last_ten_chars(phone)
    area = substring(number, -10, 3)
    exchange = substring(number, -7, 3)
    line = substring(number, -4, 4)
    return concat(lit("("), area, lit(") "), exchange, lit("-"), line)


def normalize_zip(code: ColumnOrName) -> Column:
    """Strip separators and keep the first five characters, without padding; null if blank."""
    return substring(translate(blank_to_null(code), ZIP_SEPARATORS, ""), 1, 5)


def normalize_city(city: ColumnOrName) -> Column:
    """Trim the city and capitalize only its first character: `NEW YORK` becomes `New york`."""
    trimmed = trim(city)
    return concat(upper(substring(trimmed, 1, 1)), lower(substr(trimmed, lit(2))))


def normalize_state(state: ColumnOrName) -> Column:
    """Trim and uppercase the state."""
    return normalize_code(state)


def normalize_email(email: ColumnOrName) -> Column:
    """Trim and lowercase the email address; null if blank."""
    return lower(trim(blank_to_null(email)))
