"""Streaming updates to the warehouse's Silver and Gold tables. No watermark applies, so late rows are always processed.

A streamed row uses its landing date as its load date. Streams and batch loads may alternate on the same
table, each resuming from the state the other wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from claimhouse.entities import CLAIMS, POLICY, Entity
from claimhouse.operators.joins import prefilter_by_keys, with_dimension_keys
from claimhouse.operators.merge import RECENCY_COLUMNS, upsert_latest
from claimhouse.operators.records import (
    cleanse,
    get_latest_raw_records,
    get_recency_columns,
)
from claimhouse.operators.shaping import drop_blank_keys, union_by_name
from claimhouse.operators.versions import build_versions, get_successive_states
from claimhouse.periods import INITIAL_WATERMARK
from claimhouse.plans.backfill import get_history_records, with_dimension_keys_as_of
from claimhouse.plans.gold import stage_versions
from claimhouse.plans.silver import stage_silver
from claimhouse.schemas import DIMENSION_KEYS, TEXT, TIMESTAMP
from claimhouse.sources.bronze_files import timestamp_ntz_literal
from claimhouse.sources.tables import Table
from claimhouse.sources.warehouse import Warehouse
from claimhouse.streaming.job import StreamJob, TableUpdate


def _all_input_columns(*entities: Entity) -> dict[Entity, list[str]]:
    return {entity: [*entity.source.names, "landed_at"] for entity in entities}


def _raw_tiebreak_columns(entity: Entity) -> dict[str, str]:
    """Map each tiebreak column that cleansing alters to the name of its raw copy.

    Ties are broken on raw values, so those are stored too for comparison with later batches.
    """
    tiebreak_cols = [
        name for name in get_recency_columns(entity) if name not in RECENCY_COLUMNS
    ]
    altered_cols = [
        name
        for name in tiebreak_cols
        if name in entity.cleansers or entity.clean[name].dataType != TEXT
    ]
    return {name: f"raw_{name}" for name in altered_cols}


def _silver_table(warehouse: Warehouse, entity: Entity) -> Table:
    return warehouse.silver(
        entity,
        landed_at=TIMESTAMP,
        **dict.fromkeys(_raw_tiebreak_columns(entity).values(), TEXT),
    )


def _silver_update(table: Table, entity: Entity, bronze: DataFrame) -> TableUpdate:
    raw_names = _raw_tiebreak_columns(entity)
    extra_cols = {raw_name: col(name) for name, raw_name in raw_names.items()} | {
        "silver_load_date": col("landed_at").cast("date")
    }
    incoming_df = cleanse(
        entity, get_latest_raw_records(entity, bronze).withColumns(extra_cols)
    )
    order_cols = [raw_names.get(name, name) for name in get_recency_columns(entity)]
    return TableUpdate(
        table,
        upsert_latest(table.read(), table.align(incoming_df), entity.key, order_cols),
        stage_silver,
    )


def _gold_update(
    table: Table, entity: Entity, bronze: DataFrame, incoming_df: DataFrame
) -> TableUpdate:
    """Build an SCD2 update that merges `incoming_df` into the current versions whose keys appear in `bronze`.

    The other current versions are copied through without being sorted.
    """
    current_df = table.read_partition(1).fillna(1, "version_no")
    keys_df = table.align(
        drop_blank_keys(bronze, entity.key).select(entity.key).distinct()
    ).hint("shuffle_hash")
    affected_df, unaffected_df = (
        current_df.join(keys_df, entity.key, how) for how in ("left_semi", "left_anti")
    )
    versions_df = union_by_name(
        [
            build_versions(
                table.align(incoming_df), entity.key, entity.tracked, affected_df
            ),
            unaffected_df,
        ]
    )
    gold_df = versions_df.withColumn(
        "gold_load_date", coalesce("gold_load_date", "scd_start_date")
    )
    return TableUpdate(table, gold_df, stage_versions)


class SilverUpsert(StreamJob):
    """Upserts the latest cleansed row for each key into Silver, regardless of row order or batch boundaries."""

    def __init__(self, warehouse: Warehouse, name: str, entity: Entity):
        super().__init__(warehouse, name)
        self.entity = entity
        self.inputs = _all_input_columns(entity)
        self.table = _silver_table(warehouse, entity)
        self.tables = [self.table]

    def updates(self, batch_df: DataFrame) -> list[TableUpdate]:
        return [_silver_update(self.table, self.entity, batch_df)]

    def result(self) -> DataFrame:
        return self.table.read().select(*self.entity.clean.names, "landed_at")


class _Scd2Job(StreamJob):
    """Maintains SCD Type 2 history in Gold, with one version per change to a tracked column.

    Batches must contain complete landings and arrive in landing order.

    A key's current version also stores the modified date and landing time of its latest row, which is the only state
    needed to detect late-arriving rows. Closed versions are append-only.
    """

    entity: Entity

    def __init__(self, warehouse: Warehouse, name: str):
        super().__init__(warehouse, name)
        self.inputs = _all_input_columns(self.entity)
        self.table = warehouse.gold(self.entity, with_state=True)
        self.tables = [self.table]

    def result(self) -> DataFrame:
        return self.table.read().select(self.entity.history.names)


class PolicyHistory(_Scd2Job):
    """Maintains the policy dimension. The output matches a backfill of the same landings."""

    entity = POLICY

    def updates(self, batch_df: DataFrame) -> list[TableUpdate]:
        batch_df = self.shared(batch_df)
        return [
            _gold_update(
                self.table, POLICY, batch_df, get_history_records(POLICY, batch_df)
            )
        ]


class ClaimHistory(_Scd2Job):
    """Maintains the claims fact table. New versions get dimension keys from Silver policies at processing time."""

    entity = CLAIMS

    def updates(self, batch_df: DataFrame) -> list[TableUpdate]:
        batch_df = self.shared(batch_df)
        policies_df = (
            self.warehouse.silver(POLICY).read().select("policy_id", *DIMENSION_KEYS)
        )
        incoming_df = with_dimension_keys(
            get_history_records(CLAIMS, batch_df),
            prefilter_by_keys(policies_df, batch_df.select("policy_id")),
        )
        return [_gold_update(self.table, CLAIMS, batch_df, incoming_df)]


class StreamingStarSchema(_Scd2Job):
    """Maintains policies and claims in both Silver and Gold, matching `rebuild_and_publish` for the same landings.

    Landings must arrive in order across both feeds. `result` returns the claims fact table.
    """

    entity = CLAIMS

    def __init__(self, warehouse: Warehouse, name: str):
        super().__init__(warehouse, name)
        self.inputs = _all_input_columns(CLAIMS, POLICY)
        self.dimension = warehouse.gold(POLICY, with_state=True)
        self.silver = {
            entity: _silver_table(warehouse, entity) for entity in self.inputs
        }
        self.tables = [self.table, self.dimension, *self.silver.values()]

    def updates(self, batch_df: DataFrame) -> list[TableUpdate]:
        batch_df = self.shared(batch_df)
        bronze_dfs = {entity: self.rows_of(entity, batch_df) for entity in self.inputs}
        claims_df, policies_df = (
            get_history_records(entity, bronze_dfs[entity])
            for entity in (CLAIMS, POLICY)
        )

        existing_policies_df = (
            self.silver[POLICY]
            .read()
            .select("policy_id", *RECENCY_COLUMNS, *DIMENSION_KEYS)
        )
        existing_policies_df = prefilter_by_keys(
            existing_policies_df, bronze_dfs[CLAIMS].select("policy_id")
        )
        existing_policies_df = existing_policies_df.withColumn(
            "landed_at", coalesce("landed_at", timestamp_ntz_literal(INITIAL_WATERMARK))
        )
        policy_states_df = get_successive_states(
            policies_df.select(existing_policies_df.columns),
            "policy_id",
            existing_policies_df,
        )
        return [
            _gold_update(
                self.table,
                CLAIMS,
                bronze_dfs[CLAIMS],
                with_dimension_keys_as_of(claims_df, policy_states_df, "landed_at"),
            ),
            _gold_update(self.dimension, POLICY, bronze_dfs[POLICY], policies_df),
            *(
                _silver_update(table, entity, bronze_dfs[entity])
                for entity, table in self.silver.items()
            ),
        ]
