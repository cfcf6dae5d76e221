"""Read-only post-load audit that reconciles each key across Bronze, Silver and Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lead, lit, struct

from claimhouse.entities import ENTITIES, Entity
from claimhouse.functions.measures import sum_counts
from claimhouse.functions.parsing import read_date
from claimhouse.functions.text import is_not_blank
from claimhouse.operators.shaping import union_by_name
from claimhouse.sources.warehouse import Warehouse


def _flag_gold_versions(entity: Entity, gold_df: DataFrame) -> DataFrame:
    """Return each row's key, whether it is current, and whether it has a gap or overlap with the next version."""
    is_current = lit(True)
    has_gap_or_overlap = lit(False)
    if entity.tracked:
        version_window = Window.partitionBy(entity.key).orderBy(
            "scd_start_date", "scd_end_date"
        )
        next_version = lead(struct("scd_start_date")).over(version_window)
        is_current = col("is_current").eqNullSafe(1)
        has_gap_or_overlap = next_version.isNotNull() & ~next_version[
            "scd_start_date"
        ].eqNullSafe(col("scd_end_date"))
    return gold_df.select(
        entity.key, is_current.alias("is_current"), has_gap_or_overlap.alias("is_cut")
    )


def _audit_entity(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Audit one entity. Layers are unioned and grouped by key, so hot keys are pre-aggregated before the shuffle."""
    modified_date = read_date(col("modified_date").cast("string"))
    layers = {
        "bronze": warehouse.bronze(entity).select(
            entity.key, modified_date.alias("bronze_date")
        ),
        "silver": warehouse.silver(entity)
        .read()
        .select(entity.key, col("modified_date").alias("silver_date")),
        "gold": _flag_gold_versions(entity, warehouse.gold(entity).read()),
    }
    combined_df = union_by_name(
        df.withColumn("layer", lit(layer)) for layer, df in layers.items()
    )
    key_stats_df = combined_df.groupBy(entity.key).agg(
        *(count_if(col("layer") == layer).alias(layer) for layer in layers),
        count_if("is_current").alias("current"),
        (F.max("bronze_date") > F.max("silver_date")).alias("is_stale"),
        bool_or("is_cut").alias("is_cut"),
    )

    bronze_count, silver_count, gold_count, current_count = map(
        col, [*layers, "current"]
    )
    issue_conditions = {
        "missing_in_silver": (bronze_count > 0) & (silver_count == 0),
        "stale_in_silver": col("is_stale"),
        "missing_in_gold": (silver_count > 0) & (current_count == 0),
        "broken_histories": lit(bool(entity.tracked))
        & (gold_count > 0)
        & ((current_count != 1) | col("is_cut")),
    }
    return key_stats_df.agg(
        lit(entity.name).alias("entity"),
        *(sum_counts(name).alias(f"{name}_rows") for name in (*layers, "current")),
        *(
            count_if(is_not_blank(entity.key) & condition).alias(name)
            for name, condition in issue_conditions.items()
        ),
    )


def audit_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return each entity's row counts per layer and counts of keys that are missing, stale or have invalid history.

    A table that was never loaded counts as empty.
    """
    return union_by_name(_audit_entity(warehouse, entity) for entity in ENTITIES)
