"""Load Bronze into Silver, producing one typed, cleansed row per key."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from claimhouse.entities import ENTITIES, INCREMENTAL_ENTITIES, Entity
from claimhouse.functions.parsing import read_date
from claimhouse.operators.merge import upsert_latest
from claimhouse.operators.records import filter_keyed_rows, get_latest_records
from claimhouse.operators.shaping import (
    drop_blank_keys,
    filter_landed_through,
    filter_after_watermark,
    with_load_date,
)
from claimhouse.periods import INITIAL_WATERMARK
from claimhouse.quality.unreadable import require_parseable
from claimhouse.quality.validation import (
    BRONZE_VALIDATION_STAGE,
    log_failures,
    validate_bronze,
    collect_validation_result,
)
from claimhouse.session import map_in_parallel
from claimhouse.sources.tables import StagedWrite, Table
from claimhouse.sources.warehouse import Warehouse
from claimhouse.vocabulary import PASS


@dataclass(frozen=True)
class SilverOptions:
    """Parsing strictness and lookback settings for a Silver load.

    Attributes:
        strict: Fail without writing on an unparseable value, instead of loading it as null.
        lookback_days: Also reprocess rows this many days before the watermark. Modified dates have no time component,
            so with 0 an update made later on the watermark date is missed. Reprocessing changes only a row's load date.
        landed_since: In a layer run, skip validation and loading of rows that landed before this date. Older batches
            are not scanned, so a bad one no longer fails every later run. They must all have been loaded already.
            A feed with no new rows passes validation and is skipped, unless its Silver table is also empty.
    """

    strict: bool = False
    lookback_days: int = 0
    landed_since: date | None = None


@dataclass(frozen=True)
class SilverRun:
    """The result of a Silver run for one table. `silver_rows` and `mark` are the values stored after the run."""

    run_date: date
    table_name: str
    check_status: str
    bronze_rows: int
    silver_rows: int
    mark: datetime | None


@dataclass(frozen=True)
class WatermarkUpdate:
    """The old and new watermark, with counts of the Bronze rows and keys after the old one."""

    table_name: str
    old_mark: datetime
    pending_rows: int
    pending_keys: int
    new_mark: datetime


def get_incoming_records(
    entity: Entity,
    bronze_df: DataFrame,
    run_date: date,
    watermark: datetime = INITIAL_WATERMARK,
) -> DataFrame:
    """Return the latest record per key as Silver rows, filtering incremental feeds to rows after the watermark."""
    incoming_df = (
        filter_after_watermark(bronze_df, watermark)
        if entity.incremental
        else bronze_df
    )
    return with_load_date(
        get_latest_records(entity, incoming_df), "silver_load_date", run_date
    ).select(entity.silver.names)


def _require_parseable_increment(
    entity: Entity, bronze_df: DataFrame, watermark: datetime
) -> None:
    """Raise on unparseable values, ignoring rows with a blank key or known to be at or before the watermark."""
    increment_df = drop_blank_keys(bronze_df, entity.key)
    if entity.incremental:
        increment_df = increment_df.where(
            coalesce(read_date("modified_date") > lit(watermark.date()), lit(True))
        )
    require_parseable(entity, increment_df)


def stage_silver(table: Table, rows: DataFrame) -> StagedWrite:
    """Stage a full write of a Silver table, collecting the row count and `latest` modified date as metrics."""
    staged_write = table.stage(rows, latest=F.max("modified_date"))
    return staged_write.noting(rows=staged_write.measures["rows"])


def write_silver(
    warehouse: Warehouse,
    entity: Entity,
    bronze_df: DataFrame,
    run_date: date,
    options: SilverOptions = SilverOptions(),
) -> dict[str, Any]:
    """Overwrite a Silver table without advancing its watermark. Return its `rows` count and `latest` modified date."""
    table = warehouse.silver(entity)
    watermark = warehouse.marks.get(entity.silver_mark) - timedelta(
        days=options.lookback_days
    )
    if options.strict:
        _require_parseable_increment(entity, bronze_df, watermark)

    silver_df = get_incoming_records(entity, bronze_df, run_date, watermark)
    if entity.incremental:
        silver_df = upsert_latest(table.read(), table.align(silver_df), entity.key)
    if entity.restamped:
        silver_df = with_load_date(silver_df, "silver_load_date", run_date)
    return (
        stage_silver(table, silver_df).noting(run_date=run_date.isoformat()).publish()
    )


def load_silver(
    warehouse: Warehouse,
    entity: Entity,
    bronze_df: DataFrame,
    run_date: date,
    options: SilverOptions = SilverOptions(),
) -> int:
    """Load one Silver table from the given Bronze rows, advance its watermark, and return its total row count."""
    metrics = write_silver(warehouse, entity, bronze_df, run_date, options)
    if entity.incremental:
        warehouse.marks.advance(entity.silver_mark, metrics["latest"])
    return metrics["rows"]


def run_silver_layer(
    warehouse: Warehouse,
    run_date: date,
    read_bronze: Callable[[Entity], DataFrame] | None = None,
    options: SilverOptions = SilverOptions(),
    run_id: str | None = None,
) -> list[SilverRun]:
    """Validate each Bronze table and load those that pass. Failures are logged and change no Silver table or watermark.

    Only rows landed on or before `run_date` are read. `read_bronze` overrides the warehouse's own Bronze reader.
    """
    spark, read_bronze = warehouse.spark, read_bronze or warehouse.bronze
    bronze_dfs = {
        entity: filter_landed_through(
            read_bronze(entity), run_date, options.landed_since
        )
        for entity in ENTITIES
    }

    def validate_entity(entity: Entity) -> Row:
        result = collect_validation_result(validate_bronze(entity, bronze_dfs[entity]))
        allow_empty = (
            options.landed_since
            and entity.incremental
            and warehouse.silver(entity).notes.get("rows")
        )
        return (
            Row(**result.asDict() | {"check_status": PASS})
            if allow_empty and not result.row_count
            else result
        )

    validation_results = dict(
        zip(ENTITIES, map_in_parallel(spark, validate_entity, ENTITIES))
    )
    log_failures(
        warehouse.validation_log,
        BRONZE_VALIDATION_STAGE,
        validation_results,
        run_id or uuid.uuid4().hex,
        run_date,
    )

    def load_entity(entity: Entity) -> SilverRun:
        result = validation_results[entity]
        if result.check_status == PASS and result.row_count:
            load_silver(warehouse, entity, bronze_dfs[entity], run_date, options)
        silver_row_count = warehouse.silver(entity).notes.get("rows", 0)
        watermark = (
            warehouse.marks.get(entity.silver_mark) if entity.incremental else None
        )
        return SilverRun(
            run_date,
            entity.name,
            result.check_status,
            result.row_count,
            silver_row_count,
            watermark,
        )

    return map_in_parallel(spark, load_entity, ENTITIES)


def advance_watermark(
    warehouse: Warehouse, entity: Entity, bronze_df: DataFrame
) -> WatermarkUpdate:
    """Count the keyed rows after a Silver watermark and advance it. Call this after loading those rows separately."""
    watermark_name = entity.silver_mark
    old_watermark = warehouse.marks.get(watermark_name)
    pending_df = filter_after_watermark(
        filter_keyed_rows(entity, bronze_df), old_watermark
    )
    row_count, key_count, max_modified_date = pending_df.agg(
        count("*"), count_distinct(entity.key), F.max("modified_date")
    ).first()
    return WatermarkUpdate(
        watermark_name,
        old_watermark,
        row_count,
        key_count,
        warehouse.marks.advance(watermark_name, max_modified_date),
    )


def reset_silver(warehouse: Warehouse) -> None:
    """Truncate the five Silver tables so that the next load reprocesses all of Bronze, including late-arriving rows.

    Watermarks are reset first, so that a failure midway cannot leave an empty table with an advanced watermark.
    """
    warehouse.marks.reset([entity.silver_mark for entity in INCREMENTAL_ENTITIES])
    for entity in ENTITIES:
        warehouse.silver(entity).clear()
