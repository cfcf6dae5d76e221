"""Narrow transformations for casting, filtering and reshaping DataFrames. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, lit, struct, when
from pyspark.sql.types import StructField, StructType

from claimhouse.functions.parsing import READERS, read_date
from claimhouse.functions.text import ColumnOrName, empty_to_null, is_not_blank
from claimhouse.periods import INITIAL_WATERMARK
from claimhouse.schemas import BIT, TEXT

_PACKED_COLUMN = "_bundle"


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    cleansers: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Select, reorder and cast columns to match `schema`.

    String columns are parsed by their entry in `cleansers`, falling back to the parser for the target type.
    """
    source_schema = df.schema

    def convert_column(target_field: StructField) -> ColumnOrName:
        name = target_field.name
        source_type = source_schema[target_field.name].dataType
        parser = (cleansers or {}).get(name) or READERS.get(target_field.dataType)
        if source_type == TEXT and parser:
            return parser(name).alias(name)
        return (
            name
            if source_type == target_field.dataType
            else col(name).cast(target_field.dataType).alias(name)
        )

    return df.select([convert_column(target_field) for target_field in schema])


def format_as_strings(df: DataFrame) -> DataFrame:
    """Convert all columns to the landing string format: ISO dates, money with two decimals, bits as True or False."""

    def format_column(field: StructField) -> Column:
        value = col(field.name)
        return (
            when(value, "True").when(~value, "False")
            if field.dataType == BIT
            else value.cast("string")
        )

    return df.withColumns(
        {
            field.name: format_column(field)
            for field in df.schema
            if field.dataType != TEXT
        }
    )


def empty_strings_to_null(df: DataFrame, key: str) -> DataFrame:
    """Replace empty strings with null in non-key columns, so rows can be compared after a CSV round trip."""
    string_cols = [
        field.name
        for field in df.schema
        if field.dataType == TEXT and field.name != key
    ]
    return df.withColumns({name: empty_to_null(name) for name in string_cols})


def flatten(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Flatten nested fields using a mapping of column name to field path. Other columns follow unchanged."""
    root_cols = {path.partition(".")[0] for path in paths.values()}
    flat_cols = [col(path).alias(name) for name, path in paths.items()]
    return df.select(
        *flat_cols, *(name for name in df.columns if name not in root_cols)
    )


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null, empty or only spaces."""
    return df.where(is_not_blank(key))


def filter_after_watermark(
    df: DataFrame, watermark: datetime, date_col: str = "modified_date"
) -> DataFrame:
    """Keep rows whose date, taken as midnight, is strictly after the watermark. Null dates are excluded.

    This is equivalent to comparing against the watermark's date, so a typed column needs no cast and the predicate
    is pushed down to Parquet or the database. ISO date strings sort chronologically unless padded, so scans can
    skip old landings for string columns too.
    """
    value = col(date_col)
    watermark_date = watermark.date()
    if df.schema[date_col].dataType != TEXT:
        return df.where(value > lit(watermark_date))
    may_be_newer = (value > watermark_date.isoformat()) | value.startswith(" ")
    return df.where(may_be_newer & (read_date(value) > lit(watermark_date)))


def filter_landed_through(
    df: DataFrame, end_date: date, since: date | None = None
) -> DataFrame:
    """Keep rows that landed on or before `end_date`. Snapshots and files without a landing time are always included."""
    if "landed_at" not in df.columns:
        return df
    df = df.where(col("landed_at") < date_add(lit(end_date), 1).cast("timestamp_ntz"))
    if since is None:
        return df
    start_ts, sentinel_ts = (
        lit(day).cast("timestamp_ntz") for day in (since, INITIAL_WATERMARK.date())
    )
    return df.where((col("landed_at") >= start_ts) | (col("landed_at") == sentinel_ts))


def with_load_date(df: DataFrame, date_col: str, run_date: date) -> DataFrame:
    """Add the run date as a column. It is passed in rather than read from the clock, so runs are reproducible."""
    return df.withColumn(date_col, lit(run_date))


def pack_columns(df: DataFrame, exclude: Collection[str]) -> DataFrame:
    """Pack columns not in `exclude` into a struct, which sorts and windows copy as one value, not field by field."""
    packed_cols = [name for name in df.columns if name not in exclude]
    return (
        df.withColumn(_PACKED_COLUMN, struct(packed_cols)).drop(*packed_cols)
        if packed_cols
        else df
    )


def unpack_columns(df: DataFrame) -> DataFrame:
    """Restore the columns packed by `pack_columns`, appending them after the other columns."""
    return (
        df.select("*", f"{_PACKED_COLUMN}.*").drop(_PACKED_COLUMN)
        if _PACKED_COLUMN in df.columns
        else df
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
