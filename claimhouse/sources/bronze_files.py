"""Bronze batch naming and readers for Bronze files landed by external tools."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    from_json,
    inline,
    lit,
    ltrim,
    raise_error,
    regexp_extract,
    substring,
    to_timestamp_ntz,
    translate,
    when,
)
from pyspark.sql.types import ArrayType

from claimhouse.entities import CUSTOMER, Entity
from claimhouse.functions.text import ColumnOrName
from claimhouse.operators.shaping import flatten
from claimhouse.periods import INITIAL_WATERMARK
from claimhouse.schemas import CUSTOMER_JSON, CUSTOMER_JSON_PATHS, columns
from claimhouse.sources.customer_feed import is_array_of_objects
from claimhouse.sources.formats import CSV, JSON_LINES, Reader


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal that is unaffected by time zone settings."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def batch_name(entity: Entity, landed_at: datetime) -> str:
    """Return the batch name for a landing time, e.g. `claims_20260131220000`."""
    return f"{entity.name}_{landed_at:%Y%m%d%H%M%S}"


def batch_name_column(entity: Entity) -> Column:
    """Derive `batch_name` from each row's landed_at. Avoids date_format, which applies the session time zone."""
    truncated_timestamp = substring(
        col("landed_at").cast("string"), 1, len("yyyy-MM-dd HH:mm:ss")
    )
    return concat(lit(f"{entity.name}_"), translate(truncated_timestamp, "-: ", ""))


def parse_landing_time(name_or_path: ColumnOrName) -> Column:
    """Parse the timestamp from the last batch name in a string, defaulting to `INITIAL_WATERMARK` if there is none."""
    timestamp_str = regexp_extract(name_or_path, r".*_([0-9]{14})(?![0-9])", 1)
    return when(
        timestamp_str != "", to_timestamp_ntz(timestamp_str, lit("yyyyMMddHHmmss"))
    ).otherwise(timestamp_ntz_literal(INITIAL_WATERMARK))


def _read_customer_json_arrays(reader: Reader, path: str) -> DataFrame:
    """Read JSON array files, validating each because Spark's JSON reader ignores anything after the first value."""
    files_df = reader.text(path, wholetext=True, recursiveFileLookup=True)
    body = ltrim("value", lit("\N{BYTE ORDER MARK}"))
    error_message = format_string(
        "%s is not one whole JSON array of objects.", "_metadata.file_path"
    )
    records = when(is_array_of_objects(body), from_json(body, ArrayType(CUSTOMER_JSON)))
    return files_df.select(
        inline(records.otherwise(raise_error(error_message))), file_landing_time()
    )


def file_landing_time() -> Column:
    return parse_landing_time("_metadata.file_path").alias("landed_at")


def read_bronze_files(
    reader: Reader,
    path: str,
    entity: Entity,
    json_arrays: bool = True,
    line_end: str | None = None,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a directory recursively as an entity's flat Bronze rows: nested JSON for customers, else CSV with headers.

    For incremental entities, landed_at is parsed from the batch name in each file's path. A file that does not match
    the schema raises an error naming the file; use `read_csv_folder` for CSV files with schema drift.

    Args:
        reader: `spark.read` or `spark.readStream`.
        json_arrays: Whether each JSON file contains a single array of records rather than JSON Lines.
        line_end: The CSV line separator. By default Spark detects it per file, but in a CRLF file it then
            also converts any CRLF inside a value to LF.
        headers: Maps column names to their CSV header names, where the two differ.
    """
    if entity is CUSTOMER:
        if json_arrays:
            return flatten(
                _read_customer_json_arrays(reader, path), CUSTOMER_JSON_PATHS
            )
        df = JSON_LINES.read(reader, CUSTOMER_JSON).load(
            path, recursiveFileLookup=True, mode="FAILFAST"
        )
        return flatten(df.select("*", file_landing_time()), CUSTOMER_JSON_PATHS)

    csv_column_types = {
        (headers or {}).get(field.name, field.name): field.dataType
        for field in entity.bronze
    }
    reader = CSV.read(reader, columns(**csv_column_types))
    df = (reader.option("lineSep", line_end) if line_end else reader).load(
        path, recursiveFileLookup=True
    )
    if entity.incremental:
        df = df.select("*", file_landing_time())
    return df.toDF(*entity.bronze.names, *df.columns[len(csv_column_types) :])
