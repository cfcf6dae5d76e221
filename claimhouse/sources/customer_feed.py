"""Readers and parsers for the customer feed, in which each file contains one JSON array of nested records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    explode,
    forall,
    from_json,
    get,
    get_json_object,
    json_array_length,
    lit,
    ltrim,
    md5,
    octet_length,
    regexp_replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from claimhouse.operators.shaping import flatten
from claimhouse.schemas import CUSTOMER_JSON, CUSTOMER_JSON_PATHS, TEXT, columns

# Disable non-standard JSON syntax that Spark accepts by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Each landed line holds one record and its source file name. A malformed file produces one line with a null record.
LANDED_LINE_SCHEMA = columns(file_name=TEXT, record=CUSTOMER_JSON)


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under a directory as `file_name` and `body`, stripping the byte order mark some tools write."""
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files_df.select(
        "_metadata.file_name", ltrim("value", lit("\N{BYTE ORDER MARK}")).alias("body")
    )


def is_array_of_objects(body: Column) -> Column:
    """Check whether the entire string is a single well-formed JSON array containing only objects.

    Spark's parser accepts a single object as an array and ignores anything after the first value. To detect both, the
    body is wrapped in an outer array and followed by a sentinel that the parser reaches only if the body is valid.
    """
    sentinel = md5(body)
    wrapped_json = concat(lit("["), body, lit(',[{"end":"'), sentinel, lit('"}]]'))
    parsed_json = from_json(
        wrapped_json, "array<array<struct<end: string>>>", STRICT_JSON_OPTIONS
    )

    def has_valid_structure(outer_array: Column) -> Column:
        all_objects = forall(get(outer_array, 0), lambda element: element.isNotNull())
        return all_objects & (get(get(outer_array, 1), 0)["end"] == sentinel)

    return coalesce(exists(array(parsed_json), has_valid_structure), lit(False))


def build_delivery_report(files_df: DataFrame) -> DataFrame:
    """Return each file's name, size in bytes and record count. The count is null for malformed files."""
    record_count = when(is_array_of_objects(col("body")), json_array_length("body"))
    return files_df.select(
        "file_name",
        octet_length("body").alias("size_in_bytes"),
        record_count.alias("record_count"),
    )


def files_to_json_lines(files_df: DataFrame) -> DataFrame:
    """Convert JSON array files to splittable JSON Lines, one line per record, preserving all fields."""
    body = col("body")
    records = when(
        is_array_of_objects(body), from_json(body, "array<string>")
    ).otherwise(array(lit("null")))
    line_prefix = regexp_replace(to_json(struct("file_name")), r"\}\z", ',"record":')

    # Exploding a named column would make Spark infer a filter on it, parsing every file two more times.
    exploded_df = files_df.withColumn("opening", line_prefix).select(
        "opening", explode(records).alias("record")
    )
    return exploded_df.select(concat("opening", "record", lit("}")).alias("line"))


def records_to_json_lines(records_df: DataFrame, file_name: str) -> DataFrame:
    """Serialize flat, string-typed records to the nested JSON Lines format of landed customer data."""
    path_to_column = {path: name for name, path in CUSTOMER_JSON_PATHS.items()}

    def build_struct(schema: StructType, prefix: str = "") -> Column:
        values = [
            (
                col(path_to_column[prefix + field.name])
                if field.dataType == TEXT
                else build_struct(field.dataType, f"{field.name}.")
            )
            for field in schema
        ]
        return struct([value.alias(name) for value, name in zip(values, schema.names)])

    line = struct(
        lit(file_name).alias("file_name"), build_struct(CUSTOMER_JSON).alias("record")
    )
    return records_df.select(to_json(line).alias("line"))


def unparsed_file_name() -> Column:
    """Extract the name of a malformed file from `files_to_json_lines` output. Null for lines that hold a record."""
    return when(
        col("line").endswith('"record":null}'), get_json_object("line", "$.file_name")
    )


def flatten_customer_records(landed_df: DataFrame) -> DataFrame:
    """Return `file_name` and the flattened string columns of each landed record."""
    paths = {"file_name": "file_name"} | {
        name: f"record.{path}" for name, path in CUSTOMER_JSON_PATHS.items()
    }
    return flatten(landed_df.where(col("record").isNotNull()), paths)


def unparsed_files(landed_df: DataFrame) -> DataFrame:
    """Return the `file_name` of each input file that was not a well-formed array of objects."""
    return landed_df.where(col("record").isNull()).select("file_name")
