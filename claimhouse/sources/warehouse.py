"""Storage layout of the warehouse tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from claimhouse import schemas
from claimhouse.entities import CUSTOMER, ENTITIES, WATERMARK_NAMES, Entity
from claimhouse.periods import INITIAL_WATERMARK
from claimhouse.session import new_scratch_path, get_shuffle_partitions
from claimhouse.sources.archive import Archive
from claimhouse.sources.book import BronzeSource
from claimhouse.sources.bronze_files import parse_landing_time, timestamp_ntz_literal
from claimhouse.sources.bucketed import BucketedTable
from claimhouse.sources.customer_feed import (
    LANDED_LINE_SCHEMA,
    flatten_customer_records,
)
from claimhouse.sources.folders import Folder
from claimhouse.sources.formats import CSV, JSON_LINES
from claimhouse.sources.marks import Marks
from claimhouse.sources.tables import BatchTable, Table


class Warehouse(BronzeSource):
    """The tables under one root folder. The object is stateless; everything a job needs to resume is persisted.

    Merge targets are bucketed by key, so batch loads and streams never shuffle existing data. `buckets` defaults to
    the number of shuffle partitions and may change between runs.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.buckets = buckets or get_shuffle_partitions(spark)
        self.path = str(path).rstrip("/")
        self.marks = Marks(spark, f"{self.path}/control/marks")
        self.validation_log = self.table(
            "control/validation_log", schemas.VALIDATION_LOG_SCHEMA
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new warehouse in the session's shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def bronze_table(self, entity: Entity) -> Table:
        """Return the entity's gzip-compressed Bronze table.

        Customers are stored as a JSON snapshot, policies and claims as CSV batches, and the rest as CSV snapshots.
        """
        path = f"{self.path}/bronze/{entity.name}"
        if entity is CUSTOMER:
            return Table(self.spark, path, LANDED_LINE_SCHEMA, JSON_LINES.gzipped())
        if entity.incremental:
            return BatchTable(
                self.spark,
                path,
                schemas.extend(entity.bronze, batch_name=schemas.TEXT),
                CSV.gzipped(),
            )
        return Table(self.spark, path, entity.bronze, CSV.gzipped())

    def bronze(self, entity: Entity) -> DataFrame:
        table = self.bronze_table(entity)
        if entity is CUSTOMER:
            landed_at = datetime.fromisoformat(
                table.notes.get("landed_at", INITIAL_WATERMARK.isoformat())
            )
            return (
                flatten_customer_records(table.read())
                .drop("file_name")
                .withColumn("landed_at", timestamp_ntz_literal(landed_at))
            )
        if entity.incremental:
            return (
                table.read()
                .withColumn("landed_at", parse_landing_time("batch_name"))
                .drop("batch_name")
            )
        return table.read()

    def silver(self, entity: Entity, **extra_columns: DataType) -> Table:
        """Return the entity's Silver table, which has one typed, cleansed row per key.

        Streaming jobs also store `extra_columns`, which are null after a batch load.
        """
        path = f"silver/{entity.name}"
        schema = schemas.extend(entity.silver, **extra_columns)
        return (
            self.keyed_table(path, schema)
            if entity.incremental
            else self.table(path, schema)
        )

    def quarantine(self, entity: Entity) -> Table:
        """Return the table of raw rows excluded from Silver by row-level validation, partitioned by run date."""
        landing_columns = {"landed_at": schemas.TIMESTAMP} if entity.incremental else {}
        schema = schemas.extend(
            entity.bronze, **landing_columns, reason=schemas.TEXT, run_date=schemas.DATE
        )
        return self.table(f"quarantine/{entity.name}", schema, "run_date")

    def current(self, entity: Entity) -> DataFrame:
        """Read the current records from Silver. It has one cleansed row per key, so reports need not deduplicate."""
        return self.silver(entity).read()

    def keys(self, entity: Entity) -> DataFrame:
        return self.current(entity).select(entity.key)

    def gold(self, entity: Entity, with_state: bool = False) -> Table:
        """Return the entity's Gold table.

        SCD2 tables are partitioned by `is_current`, so loads and dashboards can skip closed versions.
        Jobs that write an SCD2 table open it `with_state`; see `Entity.gold_state`.
        """
        path = f"gold/{entity.gold_name}"
        if entity.tracked:
            return self.keyed_table(
                path, entity.gold_state if with_state else entity.gold, "is_current"
            )
        return (
            self.keyed_table(path, entity.gold)
            if entity.incremental
            else self.table(path, entity.gold)
        )

    def rebuilt_history(self, entity: Entity) -> Table:
        """Return the backfilled policy or claim history, versioned per landing (batch loads version Gold per load)."""
        return self.table(f"history/{entity.gold_name}", entity.history)

    def table(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> Table:
        return Table(
            self.spark, f"{self.path}/{name}", schema, partition_by=partition_by
        )

    def keyed_table(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> Table:
        """Return a table bucketed by its first column."""
        return BucketedTable(
            self.spark, f"{self.path}/{name}", schema, self.buckets, partition_by
        )

    def create(self) -> None:
        """Initialize the Silver and Gold tables, watermarks and validation log if they do not already exist."""
        for entity in ENTITIES:
            self.silver(entity).create()
            self.gold(entity).create()
        self.marks.create(WATERMARK_NAMES)
        self.validation_log.create()

    def contents(self) -> dict[str, DataFrame]:
        """Return each table's current snapshot by name: `bronze_policy`, `silver_policy`, `dim_policy` and so on."""
        return {
            **{f"bronze_{entity.name}": self.bronze(entity) for entity in ENTITIES},
            **{
                f"silver_{entity.name}": self.silver(entity).read()
                for entity in ENTITIES
            },
            **{entity.gold_name: self.gold(entity).read() for entity in ENTITIES},
            "load_marks": self.marks.read(),
            "validation_log": self.validation_log.read(),
        }

    def register_views(self) -> None:
        """Register each table in `contents` as a Spark SQL temporary view."""
        for name, df in self.contents().items():
            df.createOrReplaceTempView(name)

    def unused_paths(self) -> list[str]:
        """Return the `Table.unused_paths` of every table written by batch loads."""
        table_getters = (
            self.bronze_table,
            self.silver,
            self.quarantine,
            self.gold,
            self.rebuilt_history,
        )
        tables = [
            self.validation_log,
            *(get_table(entity) for get_table in table_getters for entity in ENTITIES),
        ]
        return [path for table in tables for path in table.unused_paths()]


def open_data_source(spark: SparkSession, path: str) -> BronzeSource:
    """Open `path` as a warehouse or an archive, depending on its folder layout."""
    is_warehouse = any(
        map(Folder(spark, path).exists, ("control/marks", "silver", "gold"))
    )
    return Warehouse(spark, path) if is_warehouse else Archive(spark, path)
