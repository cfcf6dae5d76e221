"""A copy of the Gold star schema with surrogate keys, for tools that need a single integer join key.

Surrogate keys never change, and dimension rows are retained after removal from Gold, so the fact table's foreign keys
always resolve. Each claim version keeps the keys assigned when it was first loaded here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    struct,
    when,
)

from claimhouse.entities import AGENT, CLAIMS, COVERAGE, CUSTOMER, POLICY, Entity
from claimhouse.operators.joins import lookup_join, prefilter_by_keys
from claimhouse.operators.merge import get_current_versions
from claimhouse.schemas import BIT, BIGINT, DATE, INT, extend
from claimhouse.session import map_in_parallel, materialize, run_in_parallel
from claimhouse.sources.tables import Table
from claimhouse.sources.warehouse import Warehouse

DIMENSIONS = (POLICY, CUSTOMER, AGENT, COVERAGE)

# Surrogate key assigned when a claim has no matching dimension row.
UNKNOWN_MEMBER_KEY = 0

_FACT_VERSION_COLUMNS = (CLAIMS.key, "scd_start_date", "version_no")
_FACT_KEY_TYPES = {"policy_start_date": DATE} | {
    f"{entity.name}_key": BIGINT for entity in DIMENSIONS
}


def get_surrogate_key_table(warehouse: Warehouse, entity: Entity) -> Table:
    """Return the surrogate-keyed copy of a Gold table. Dimensions also flag whether each row is still `in_gold`."""
    extra_columns = (
        _FACT_KEY_TYPES
        if entity is CLAIMS
        else {f"{entity.name}_key": BIGINT, "in_gold": BIT}
    )
    schema = extend(
        entity.gold, **({"version_no": INT} if entity.tracked else {}), **extra_columns
    )
    open_table = warehouse.keyed_table if entity.incremental else warehouse.table
    return open_table(f"keyed/{entity.gold_name}", schema)


def _join_gold_to_stored(
    entity: Entity, gold_df: DataFrame, stored_df: DataFrame, how: str
) -> DataFrame:
    """Join Gold rows to their previously stored copies, aliased as `gold` and `stored`.

    Versions are matched with a non-equi predicate, so the ID stays the only join key and the join can use its bucketing.
    """
    join_condition = col(f"gold.{entity.key}") == col(f"stored.{entity.key}")
    if entity.tracked:
        gold_version, stored_version = (
            struct(f"{side}.scd_start_date", f"{side}.version_no")
            for side in ("gold", "stored")
        )
        join_condition &= gold_version.between(stored_version, stored_version)
    return gold_df.alias("gold").join(stored_df.alias("stored"), join_condition, how)


def _assign_dimension_keys(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Write a dimension with surrogate keys for new rows and return its current key lookup. Keys increase with gaps."""
    table = get_surrogate_key_table(warehouse, entity)
    key_column = f"{entity.name}_key"
    in_gold = col(f"gold.{entity.key}").isNotNull()
    new_key = (
        (table.notes.get("last_key") or UNKNOWN_MEMBER_KEY)
        + 1
        + monotonically_increasing_id()
    )
    overrides = {key_column: coalesce(key_column, new_key), "in_gold": in_gold}
    select_exprs = [
        overrides.get(
            name, when(in_gold, col(f"gold.{name}")).otherwise(col(f"stored.{name}"))
        ).alias(name)
        for name in table.schema.names
    ]
    gold_df = warehouse.gold(entity, with_state=True).read_aligned()
    staged_write = table.stage(
        _join_gold_to_stored(entity, gold_df, table.read(), "full").select(
            select_exprs
        ),
        last_key=F.max(key_column),
    )
    staged_write.noting(last_key=staged_write.measures["last_key"]).publish()
    dimension_df = table.read().where("in_gold")
    if entity is POLICY:
        return get_current_versions(dimension_df).select(
            entity.key, key_column, col("scd_start_date").alias("policy_start_date")
        )
    return dimension_df.select(entity.key, key_column)


def load_keyed_star(warehouse: Warehouse) -> None:
    """Sync the surrogate-keyed star schema with Gold. Run after each Gold load; reruns leave the keys unchanged.

    Key lookups use only the claims' ID columns. The results are then aligned with the buckets of the full rows.
    """
    fact_table = get_surrogate_key_table(warehouse, CLAIMS)
    gold_table = warehouse.gold(CLAIMS, with_state=True)
    existing_keys_df = fact_table.read().select(
        *_FACT_VERSION_COLUMNS, *_FACT_KEY_TYPES
    )
    natural_keys_df = gold_table.read().select(
        *_FACT_VERSION_COLUMNS, *(entity.key for entity in DIMENSIONS)
    )
    dimension_dfs, new_versions_df = run_in_parallel(
        warehouse.spark,
        lambda: map_in_parallel(
            warehouse.spark,
            lambda entity: _assign_dimension_keys(warehouse, entity),
            DIMENSIONS,
        ),
        lambda: materialize(
            _join_gold_to_stored(
                CLAIMS, natural_keys_df, existing_keys_df, "left_anti"
            ),
            "unkeyed_claims",
        ),
    )

    keyed_df = new_versions_df
    for entity, dimension_df in zip(DIMENSIONS, dimension_dfs):
        keyed_df = lookup_join(
            keyed_df,
            prefilter_by_keys(dimension_df, new_versions_df.select(entity.key)),
            entity.key,
            CLAIMS.key,
        )
        keyed_df = keyed_df.fillna(UNKNOWN_MEMBER_KEY, f"{entity.name}_key")
    all_keys_df = fact_table.align(
        existing_keys_df.unionByName(keyed_df.select(existing_keys_df.columns))
    )
    output_columns = [
        name if name in _FACT_KEY_TYPES else f"gold.{name}"
        for name in fact_table.schema.names
    ]
    fact_table.replace(
        _join_gold_to_stored(
            CLAIMS, gold_table.read_aligned(), all_keys_df, "left"
        ).select(output_columns)
    )
