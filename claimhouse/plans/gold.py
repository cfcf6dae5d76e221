"""Silver to Gold: a star schema with a claims fact table and four dimensions.

Coverages and agents are fully refreshed, customers are upserted (SCD Type 1), and policies and claims get a new
version whenever a tracked column changes (SCD Type 2).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from claimhouse.entities import CLAIMS, ENTITIES, POLICY, Entity
from claimhouse.operators.joins import prefilter_by_keys, with_dimension_keys
from claimhouse.operators.merge import apply_scd2_changes, upsert_latest
from claimhouse.operators.shaping import conform_to_schema, with_load_date
from claimhouse.quality.validation import (
    SILVER_VALIDATION_STAGE,
    log_failures,
    validate_silver,
    collect_validation_result,
)
from claimhouse.schemas import DATE, DIMENSION_KEYS, TIMESTAMP, extend
from claimhouse.session import map_in_parallel
from claimhouse.sources.tables import StagedWrite, Table
from claimhouse.sources.warehouse import Warehouse
from claimhouse.vocabulary import PASS


@dataclass(frozen=True)
class GoldRun:
    """Result of a Gold run for one table. `gold_rows` and `current_rows` are the stored counts after the run."""

    run_date: date
    table_name: str
    silver_rows: int
    null_pk: int
    check_status: str
    gold_rows: int
    current_rows: int


def _read_changes_since(silver: Table, version: int) -> DataFrame:
    """Read the Silver rows loaded since the given table version.

    Each load stamps its rows with its run date. After any other change (a reset or streaming write), all rows are read.
    """
    df = silver.read()
    run_dates = (
        [change.get("run_date") for change in silver.changes_since(version)]
        if version
        else []
    )
    if not run_dates or None in run_dates:
        return df
    return df.where(col("silver_load_date") >= lit(date.fromisoformat(min(run_dates))))


def _build_star_rows(
    warehouse: Warehouse, entity: Entity, silver_df: DataFrame, run_date: date
) -> DataFrame:
    """Conform Silver rows to the Gold schema. Claims look up their dimension keys in the current Silver policies.

    Only the claim and policy IDs are shuffled for the lookup. The remaining claim columns stay in their buckets.
    """
    if entity is CLAIMS:
        policies_df = (
            warehouse.silver(POLICY).read().select(POLICY.key, *DIMENSION_KEYS)
        )
        ids_df = silver_df.select(CLAIMS.key, POLICY.key)
        keys_df = with_dimension_keys(
            ids_df, prefilter_by_keys(policies_df, ids_df.select(POLICY.key))
        ).drop(POLICY.key)
        silver_df = silver_df.join(
            warehouse.silver(CLAIMS).align(keys_df), CLAIMS.key, "left"
        )
    schema = (
        extend(entity.star, modified_date=DATE, landed_at=TIMESTAMP)
        if entity.tracked
        else entity.star
    )
    return with_load_date(
        conform_to_schema(silver_df, schema), "gold_load_date", run_date
    )


def stage_versions(
    table: Table, versions: DataFrame, keep_closed: bool = True
) -> StagedWrite:
    """Stage all current and newly closed SCD2 versions.

    Previously closed versions are neither read nor rewritten, so load time does not grow with the history.
    """
    metadata = table.notes if keep_closed else {}
    staged = table.stage(
        versions,
        keep=lambda partition_dir: keep_closed
        and partition_dir.endswith("is_current=0"),
        current=count_if(col("is_current") == 1),
        last_start=F.max("scd_start_date").cast("string"),
    )
    return staged.noting(
        rows=metadata.get("rows", 0)
        - metadata.get("current_rows", 0)
        + staged.measures["rows"],
        current_rows=staged.measures["current"],
        run_date=max(metadata.get("run_date", ""), staged.measures["last_start"] or ""),
    )


def stage_gold(warehouse: Warehouse, entity: Entity, run_date: date) -> StagedWrite:
    """Stage the next version of a Gold table without publishing it. This is the first step of `load_gold`."""
    table = warehouse.gold(entity, with_state=True)
    silver = warehouse.silver(entity, landed_at=TIMESTAMP)
    metadata = table.notes
    silver_version = silver.version
    if entity.tracked and run_date.isoformat() < metadata.get("run_date", ""):
        raise ValueError(
            f"{entity.gold_name} was loaded on {metadata['run_date']}; a run on {run_date} would overlap."
        )
    silver_df = (
        _read_changes_since(silver, metadata.get("silver_version", 0))
        if entity.tracked
        else silver.read()
    )
    source_df = table.align(_build_star_rows(warehouse, entity, silver_df, run_date))
    if entity.tracked:
        versions_df = apply_scd2_changes(
            table.read_partition(1), source_df, entity.key, entity.tracked, run_date
        )
        staged = stage_versions(table, versions_df)
    else:
        staged = table.stage(
            upsert_latest(table.read(), source_df, entity.key)
            if entity.incremental
            else source_df
        )
        staged = staged.noting(
            rows=staged.measures["rows"], current_rows=staged.measures["rows"]
        )
    return staged.noting(run_date=run_date.isoformat(), silver_version=silver_version)


def load_gold(warehouse: Warehouse, entity: Entity, run_date: date) -> int:
    """Load one Gold table from Silver and return its resulting row count.

    An SCD2 table is skipped if Silver has not changed since its last load.
    """
    table = warehouse.gold(entity)
    if (
        not entity.tracked
        or table.notes.get("silver_version") != warehouse.silver(entity).version
    ):
        stage_gold(warehouse, entity, run_date).publish()
    return table.notes["rows"]


def run_gold_layer(
    warehouse: Warehouse, run_date: date, run_id: str | None = None
) -> list[GoldRun]:
    """Validate each Silver table and load those that pass. Failures are logged and leave the Gold table unchanged."""

    def validate_entity(entity: Entity) -> Row:
        return collect_validation_result(
            validate_silver(entity, warehouse.silver(entity).read())
        )

    validations = dict(
        zip(ENTITIES, map_in_parallel(warehouse.spark, validate_entity, ENTITIES))
    )
    log_failures(
        warehouse.validation_log,
        SILVER_VALIDATION_STAGE,
        validations,
        run_id or uuid.uuid4().hex,
        run_date,
    )

    def load_entity(entity: Entity) -> GoldRun:
        validation = validations[entity]
        if validation.check_status == PASS:
            load_gold(warehouse, entity, run_date)
        metadata = warehouse.gold(entity).notes
        return GoldRun(
            run_date=run_date,
            table_name=entity.gold_name,
            silver_rows=validation.row_count,
            null_pk=validation.null_pk,
            check_status=validation.check_status,
            gold_rows=metadata.get("rows", 0),
            current_rows=metadata.get("current_rows", 0),
        )

    return map_in_parallel(warehouse.spark, load_entity, ENTITIES)


def reset_gold(warehouse: Warehouse) -> None:
    """Truncate all five Gold tables so the next load starts a new history. Silver and the watermarks are unchanged."""
    for entity in ENTITIES:
        warehouse.gold(entity).clear()
