"""Reader and parser for the unquoted, delimited files that populate the source tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    monotonically_increasing_id,
    size,
    split,
    struct,
    when,
)

from claimhouse.entities import Entity
from claimhouse.functions.parsing import READERS
from claimhouse.functions.text import empty_to_null

# The key and the next two columns are mandatory in every source table.
MANDATORY_FIELD_COUNT = 3


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under a path as `file_name`, `position` and `line`, skipping each file's header.

    Large files are split across tasks, so `position` is only a sort key, not a line number.
    """
    lines_df = spark.read.csv(
        path, "line string", sep="\n", quote="", header=True, recursiveFileLookup=True
    )
    position = struct(
        col("_metadata.file_block_start"),
        monotonically_increasing_id().alias("in_block"),
    )
    return lines_df.select(
        col("_metadata.file_path").alias("file_name"),
        position.alias("position"),
        "line",
    )


def parse_lines(entity: Entity, lines_df: DataFrame, delimiter: str = "|") -> DataFrame:
    """Parse each line into a typed `record` struct and add `problem`, the first validation error or null if valid.

    Empty fields become null, and other string values are left unchanged.
    """
    schema = entity.source

    # Spark inlines a regular column's expression at each reference in a downstream filter, but never inlines
    # generator output. Using explode splits each line once instead of once per check.
    split_df = lines_df.withColumn(
        "_fields", explode(array(split("line", re.escape(delimiter))))
    )
    raw_values = {
        name: empty_to_null(get("_fields", index))
        for index, name in enumerate(schema.names)
    }
    parsers = {
        field.name: READERS[field.dataType]
        for field in schema
        if field.dataType in READERS
    }
    parsed_values = [
        (parsers[name](raw) if name in parsers else raw).alias(name)
        for name, raw in raw_values.items()
    ]

    record = col("record")
    validation_error = coalesce(
        when(size("_fields") != len(schema), "wrong field count"),
        *(
            when(raw_values[name].isNull(), f"missing {name}")
            for name in schema.names[:MANDATORY_FIELD_COUNT]
        ),
        *(
            when(
                raw_values[name].isNotNull() & record[name].isNull(),
                f"unreadable {name}",
            )
            for name in parsers
        ),
    )
    return (
        split_df.withColumn("record", struct(parsed_values))
        .withColumn("problem", validation_error)
        .drop("_fields")
    )
