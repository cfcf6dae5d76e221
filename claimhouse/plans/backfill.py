"""Backfill Gold history from all of Bronze in one job, as if each landing had been loaded incrementally."""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimhouse.entities import CLAIMS, POLICY, Entity
from claimhouse.operators.joins import as_of_join
from claimhouse.operators.records import get_landed_records, get_latest_records
from claimhouse.operators.versions import build_versions, get_successive_states
from claimhouse.plans.gold import stage_versions
from claimhouse.plans.silver import stage_silver
from claimhouse.schemas import DIMENSION_KEYS, TIMESTAMP
from claimhouse.session import map_in_parallel
from claimhouse.sources.tables import StagedWrite
from claimhouse.sources.warehouse import Warehouse

BronzeReader = Callable[[Entity], DataFrame]


def get_history_records(entity: Entity, bronze: DataFrame) -> DataFrame:
    """Return the output of `get_landed_records` pruned to the Gold columns, to avoid shuffling unused data."""
    records = get_landed_records(entity, bronze)
    return records.select(
        [name for name in records.columns if name in entity.gold_state.names]
    )


def with_dimension_keys_as_of(
    claims: DataFrame, policy_states: DataFrame, as_of_col: str
) -> DataFrame:
    """Add dimension keys to each claim from its policy's latest state that landed at or before `as_of_col`."""
    dimension_keys = policy_states.select("policy_id", "landed_at", *DIMENSION_KEYS)
    return as_of_join(
        claims,
        dimension_keys,
        "policy_id",
        row_id="claim_id",
        at=as_of_col,
        since="landed_at",
    )


def rebuild_versions(entity: Entity, bronze: BronzeReader) -> DataFrame:
    """Rebuild all policy or claim versions. No watermark is applied, but stale late arrivals are ignored.

    Each claim version gets its policy's dimension keys as of the time the version opened.
    """
    if not entity.tracked:
        raise ValueError(f"{entity.gold_name} keeps no history.")
    if entity is POLICY:
        return build_versions(
            get_history_records(POLICY, bronze(POLICY)), POLICY.key, POLICY.tracked
        )
    bronze_dfs = {source: bronze(source) for source in (CLAIMS, POLICY)}
    claims, policies = map_in_parallel(
        bronze_dfs[CLAIMS].sparkSession,
        lambda source: get_history_records(source, bronze_dfs[source]),
        bronze_dfs,
    )
    enriched_claims = with_dimension_keys_as_of(
        claims, get_successive_states(policies, POLICY.key), "landed_at"
    )
    return build_versions(enriched_claims, CLAIMS.key, CLAIMS.tracked)


def backfill(
    warehouse: Warehouse, entity: Entity, bronze: BronzeReader | None = None
) -> int:
    """Overwrite the rebuilt policy or claim history, stored separately from Gold, and return its version count.

    `bronze` optionally overrides the warehouse's Bronze reader.
    """
    versions = rebuild_versions(entity, bronze or warehouse.bronze)
    return warehouse.rebuilt_history(entity).replace(
        versions.select(entity.history.names)
    )["rows"]


def stage_rebuilt_silver(
    warehouse: Warehouse, entity: Entity, bronze: BronzeReader
) -> StagedWrite:
    """Stage a full refresh of the Silver table with the latest record per key, using landing date as load date."""
    table = warehouse.silver(entity, landed_at=TIMESTAMP)
    latest = get_latest_records(entity, bronze(entity)).withColumn(
        "silver_load_date", col("landed_at").cast("date")
    )
    return stage_silver(table, table.align(latest.select(table.schema.names)))


def _stage_rebuilt_gold(
    warehouse: Warehouse, entity: Entity, bronze: BronzeReader
) -> StagedWrite:
    table = warehouse.gold(entity, with_state=True)
    versions = rebuild_versions(entity, bronze).withColumn(
        "gold_load_date", col("scd_start_date")
    )
    return stage_versions(
        table, table.align(versions.select(table.schema.names)), keep_closed=False
    )


def rebuild_and_publish(
    warehouse: Warehouse, bronze: BronzeReader | None = None
) -> None:
    """Rebuild policies and claims and publish them to Silver and Gold, for batch or streaming loads to resume from.

    Nothing is published until all four tables are staged, and the watermarks are advanced last.
    """
    bronze, entities = bronze or warehouse.bronze, (POLICY, CLAIMS)
    steps = list(product((stage_rebuilt_silver, _stage_rebuilt_gold), entities))
    staged_writes = map_in_parallel(
        warehouse.spark, lambda step: step[0](warehouse, step[1], bronze), steps
    )
    warehouse.marks.reset([entity.silver_mark for entity in entities])
    write_metrics = [staged_write.publish() for staged_write in staged_writes]
    for entity, silver_metrics in zip(entities, write_metrics):
        warehouse.marks.advance(entity.silver_mark, silver_metrics["latest"])
