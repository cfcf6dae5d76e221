"""Detect raw values that cannot be parsed as their column's type, excluding blanks and missing-value sentinels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from claimhouse.entities import Entity
from claimhouse.functions.parsing import READERS
from claimhouse.functions.text import is_not_blank, is_sentinel
from claimhouse.schemas import TEXT

MAX_ERROR_EXAMPLES = 5


class UnparseableValueError(ValueError):
    """Raised when a strict load encounters an unparseable value. Nothing is written."""


def _parse_failure(entity: Entity, column: str) -> Column:
    """Return a struct of the column name and raw value if the value is unparseable, otherwise null."""
    parser = entity.cleansers.get(column) or READERS[entity.clean[column].dataType]
    is_unparseable = is_not_blank(column) & parser(column).isNull()
    if column in entity.sentinels:
        is_unparseable &= ~is_sentinel(column, entity.sentinels[column])
    return when(
        is_unparseable,
        struct(lit(column).alias("column_name"), col(column).alias("raw_value")),
    )


def _parse_failures(entity: Entity) -> list[Column]:
    return [
        _parse_failure(entity, field.name)
        for field in entity.clean
        if _requires_parsing(entity, field.name)
    ]


def has_unparseable_value(entity: Entity) -> Column:
    return coalesce(*_parse_failures(entity)).isNotNull()


def find_unparseable_cells(entity: Entity, bronze_df: DataFrame) -> DataFrame:
    """Return `column_name` and `raw_value` for every unparseable value in a feed that lands as strings."""
    return bronze_df.select(inline(array(_parse_failures(entity)))).where(
        col("column_name").isNotNull()
    )


def _requires_parsing(entity: Entity, column: str) -> bool:
    return column not in entity.derived and entity.clean[column].dataType != TEXT


def count_unparseable_values(entity: Entity, bronze_df: DataFrame) -> DataFrame:
    """Count rows per column and distinct unparseable value."""
    counts_df = (
        find_unparseable_cells(entity, bronze_df)
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"))
    )
    return counts_df.select(lit(entity.name).alias("table_name"), "*")


def require_parseable(entity: Entity, bronze_df: DataFrame) -> None:
    """Raise `UnparseableValueError` with a few examples if any row contains an unparseable value."""
    examples = (
        []
        if entity.trusted
        else find_unparseable_cells(entity, bronze_df).take(MAX_ERROR_EXAMPLES)
    )
    if examples:
        formatted_examples = ", ".join(
            f"{example.column_name}={example.raw_value!r}" for example in examples
        )
        raise UnparseableValueError(
            f"Bronze {entity.name} holds unreadable values, such as {formatted_examples}."
        )
