"""Source to Bronze ingestion: write raw data to files with values unchanged."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, spark_partition_id

from claimhouse.entities import CUSTOMER, DATABASE_ENTITIES, ENTITIES, Entity
from claimhouse.operators.shaping import format_as_strings
from claimhouse.session import map_in_parallel, run_in_parallel, under_settings
from claimhouse.sources.bronze_files import batch_name, batch_name_column
from claimhouse.sources.customer_feed import (
    records_to_json_lines,
    files_to_json_lines,
    unparsed_file_name,
)
from claimhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Imports skip the shuffle if the output files would average at least this many rows.
MIN_FILE_ROWS = 1000

# One open writer per batch lets a task skip the pre-write sort. Above this limit, Spark sorts the remaining rows.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "256"}


class SourceSystem(Protocol):
    """Interface for extracting the four source tables, implemented by `Database`, `LoadedTables` and `Archive`."""

    def extract(self, entity: Entity, after: datetime | None = None) -> DataFrame: ...


@dataclass(frozen=True)
class Landing:
    """Result of ingesting one entity. The batch name and watermarks are None for snapshots."""

    entity: Entity
    rows: int
    batch_name: str | None = None
    old_mark: datetime | None = None
    new_mark: datetime | None = None
    unparsed_files: int = 0


def ingest_snapshot(
    warehouse: Warehouse, source: SourceSystem, entity: Entity
) -> Landing:
    """Overwrite an entity's CSV snapshot with a full extract of its source table."""
    return Landing(
        entity,
        warehouse.bronze_table(entity).replace(
            format_as_strings(source.extract(entity))
        )["rows"],
    )


def ingest_changes(
    warehouse: Warehouse,
    source: SourceSystem,
    entity: Entity,
    run_time: datetime,
    lookback_days: int = 0,
) -> Landing:
    """Ingest rows modified after the watermark as one CSV batch, then advance it to the latest date ingested.

    Modified dates have no time component, so without a lookback, later updates on the watermark date are never
    ingested. A lookback ingests some rows twice, which is safe because Silver deduplicates them.

    A retry reuses the first attempt's starting watermark, even if that attempt advanced it. Otherwise it would
    overwrite a populated batch with an empty one. For the same reason, only the latest run can be retried.
    """
    table = warehouse.bronze_table(entity)
    batch = batch_name(entity, run_time)
    metadata = table.notes
    if batch < metadata.get("batch_name", batch):
        raise ValueError(
            f"Cannot land {batch}, because {metadata['batch_name']} has already followed it."
        )
    is_retry = batch == metadata.get("batch_name")
    watermark = (
        datetime.fromisoformat(metadata["old_mark"])
        if is_retry
        else warehouse.marks.get(entity.name)
    )

    changes_df = format_as_strings(
        source.extract(entity, watermark - timedelta(days=lookback_days))
    )
    staged = table.stage_partition(
        changes_df, batch, latest=F.max(col("modified_date").cast("date"))
    )
    metrics = staged.noting(batch_name=batch, old_mark=watermark.isoformat()).publish()
    if metrics["latest"] and metrics["latest"] > run_time.date():
        logger.warning(
            "%s has an edit dated %s. Until then, later runs will skip every edit.",
            batch,
            metrics["latest"],
        )
    return Landing(
        entity,
        metrics["rows"],
        batch,
        watermark,
        warehouse.marks.advance(entity.name, metrics["latest"]),
    )


def ingest_tables(
    warehouse: Warehouse,
    source: SourceSystem,
    run_time: datetime,
    lookback_days: int = 0,
) -> list[Landing]:
    """Ingest coverages and agents as full snapshots, and policies and claims incrementally."""

    def ingest_entity(entity: Entity) -> Landing:
        if entity.incremental:
            return ingest_changes(warehouse, source, entity, run_time, lookback_days)
        return ingest_snapshot(warehouse, source, entity)

    return map_in_parallel(warehouse.spark, ingest_entity, DATABASE_ENTITIES)


def ingest_customers(
    warehouse: Warehouse, files_df: DataFrame, run_time: datetime
) -> Landing:
    """Overwrite the customer snapshot with the records in `files_df`, which has `file_name` and `body` columns.

    An unparseable file contributes no records. Its name is stored with the snapshot so that
    `customer_feed.unparsed_files` and the status command can report it.
    """
    unparsed_name = unparsed_file_name()
    table = warehouse.bronze_table(CUSTOMER)
    staged = table.stage(
        files_to_json_lines(files_df),
        unparsed=count(unparsed_name),
        example=F.min(unparsed_name),
    )
    metrics = staged.noting(landed_at=run_time.isoformat()).publish()
    if metrics["unparsed"]:
        logger.warning(
            "Left out %(unparsed)d customer files that cannot be parsed, such as %(example)s.",
            metrics,
        )
    return Landing(
        CUSTOMER,
        metrics["rows"] - metrics["unparsed"],
        unparsed_files=metrics["unparsed"],
    )


def run_bronze_layer(
    warehouse: Warehouse,
    source: SourceSystem,
    customer_files: DataFrame,
    run_time: datetime,
    lookback_days: int = 0,
) -> list[Landing]:
    """Ingest the source tables and the customer files in parallel."""
    table_results, customer_result = run_in_parallel(
        warehouse.spark,
        lambda: ingest_tables(warehouse, source, run_time, lookback_days),
        lambda: ingest_customers(warehouse, customer_files, run_time),
    )
    return [*table_results, customer_result]


def import_landings(warehouse: Warehouse, entity: Entity, df: DataFrame) -> int:
    """Import externally ingested policy or claim rows, with one CSV batch per distinct second of `landed_at`.

    Rows are written without a shuffle unless that would produce small files. In that case they are rebalanced
    first, which writes each small batch to a single file and splits large batches across tasks.
    """
    table = warehouse.bronze_table(entity)
    batches_df = df.select(
        *entity.bronze.names, batch_name_column(entity).alias("batch_name")
    )
    rows_per_file = (
        df.select("landed_at")
        .withColumn("task", spark_partition_id())
        .groupBy("task", "landed_at")
        .count()
    )
    if (rows_per_file.agg(avg("count")).first()[0] or 0) < MIN_FILE_ROWS:
        return table.add(batches_df.hint("rebalance", "batch_name"))["rows"]
    with under_settings(batches_df, CONCURRENT_WRITER_CONF) as unsorted_df:
        return table.add(unsorted_df)["rows"]


def import_bronze(
    warehouse: Warehouse, read_bronze: Callable[[Entity], DataFrame]
) -> None:
    """Import all external Bronze data. Customer records become one snapshot, without their ingestion timestamps."""

    def import_entity(entity: Entity) -> None:
        if entity is CUSTOMER:
            warehouse.bronze_table(entity).replace(
                records_to_json_lines(read_bronze(entity), "imported")
            )
        elif entity.incremental:
            import_landings(warehouse, entity, read_bronze(entity))
        else:
            warehouse.bronze_table(entity).replace(
                format_as_strings(read_bronze(entity))
            )

    map_in_parallel(warehouse.spark, import_entity, ENTITIES)
