"""A directory of Parquet tables holding a snapshot of the source systems and all data landed in Bronze so far.

All predefined queries, which take `(spark, data_dir)`, can run against this directory. The README lists its tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from claimhouse import schemas
from claimhouse.entities import COVERAGE, CUSTOMER, Entity
from claimhouse.operators.shaping import flatten, filter_after_watermark
from claimhouse.sources.book import BronzeSource


def get_landed_schema(entity: Entity) -> StructType:
    """Return the schema of an entity's landed Parquet data. Customer records are still nested."""
    schema = schemas.CUSTOMER_ARCHIVE if entity is CUSTOMER else entity.bronze
    return (
        schemas.extend(schema, landed_at=schemas.TIMESTAMP)
        if entity.incremental
        else schema
    )


def flatten_landed_rows(entity: Entity, landed_df: DataFrame) -> DataFrame:
    """Flatten landed Parquet rows to the entity's Bronze columns."""
    return (
        flatten(landed_df, schemas.CUSTOMER_ARCHIVE_PATHS)
        if entity is CUSTOMER
        else landed_df
    )


@dataclass(frozen=True)
class Archive(BronzeSource):
    """A Parquet archive that serves as both a source system for ingestion and a Bronze source for reporting."""

    spark: SparkSession
    path: str

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}.parquet")

    def extract(self, entity: Entity, watermark: datetime | None = None) -> DataFrame:
        """Read a full source table, or only the rows modified after the watermark."""
        df = self._read(
            "coverages" if entity is COVERAGE else f"source_{entity.name}",
            entity.source,
        )
        return df if watermark is None else filter_after_watermark(df, watermark)

    def landed(self, entity: Entity) -> DataFrame:
        """Read all landed rows as stored. The coverage source table also serves as its Bronze snapshot."""
        return self._read(
            "coverages" if entity is COVERAGE else f"bronze_{entity.name}",
            get_landed_schema(entity),
        )

    def bronze(self, entity: Entity) -> DataFrame:
        return flatten_landed_rows(entity, self.landed(entity))

    def marks(self) -> DataFrame:
        """Read the watermarks as of the time the archive was created."""
        return self._read("load_marks", schemas.WATERMARK_SCHEMA)

    def customer_files(self) -> DataFrame:
        """Read the `file_name` and `body` of each customer file pending ingestion."""
        return self._read("customer_files", schemas.CUSTOMER_FILES_SCHEMA)

    def opening_lines(self, entity: Entity) -> DataFrame:
        """Read the lines of a source table's initial load files, excluding headers."""
        lines_df = self._read("source_lines", schemas.SOURCE_LINES_SCHEMA)
        is_entity_data_line = (col("entity") == entity.name) & (col("line_no") != 1)
        return lines_df.where(is_entity_data_line).select(
            "file_name", col("line_no").alias("position"), "line"
        )
