"""Bronze to Silver with row-level validation: invalid rows are quarantined instead of blocking the table's load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from claimhouse.entities import Entity
from claimhouse.functions.measures import sum_counts, sum_money
from claimhouse.functions.text import blank_to_null, is_blank
from claimhouse.operators.merge import upsert_latest
from claimhouse.operators.records import cleanse, get_latest_records
from claimhouse.operators.shaping import union_by_name, with_load_date
from claimhouse.plans.silver import stage_silver
from claimhouse.quality.unreadable import has_unparseable_value
from claimhouse.schemas import MONEY, MONEY_TOTAL
from claimhouse.session import run_in_parallel
from claimhouse.sources.warehouse import Warehouse


def quarantine_reason(entity: Entity) -> Column:
    """Return a column naming the first check that a raw row fails, or null if the row is valid."""
    reason = when(is_blank(entity.key), "blank_key")
    for column_name in entity.required:
        reason = reason.when(
            is_blank(column_name), f"blank_{column_name.removesuffix('_id')}"
        )
    if not entity.trusted:
        reason = reason.when(has_unparseable_value(entity), "unreadable")
    return (
        reason.when(is_blank("modified_date"), "undated")
        if entity.incremental
        else reason
    )


def load_with_quarantine(
    warehouse: Warehouse, entity: Entity, bronze_df: DataFrame, run_date: date
) -> tuple[int, int]:
    """Load valid rows without a watermark and quarantine the rest with a reason. Return both tables' new row counts.

    A rerun overwrites its own quarantine partition. The quarantine is published first, so no row is ever missing
    from both tables.
    """
    silver = warehouse.silver(entity)
    quarantine = warehouse.quarantine(entity)
    checked_df = bronze_df.withColumn("reason", quarantine_reason(entity))
    valid_df = get_latest_records(entity, checked_df.where(col("reason").isNull()))
    valid_df = silver.align(
        with_load_date(valid_df, "silver_load_date", run_date).select(
            entity.silver.names
        )
    )
    if entity.incremental:
        valid_df = upsert_latest(silver.read(), valid_df, entity.key)
    staged_quarantine, staged_silver = run_in_parallel(
        warehouse.spark,
        lambda: quarantine.stage_partition(
            checked_df.where(col("reason").isNotNull()), run_date
        ),
        lambda: stage_silver(silver, valid_df).noting(run_date=run_date.isoformat()),
    )
    quarantined_count = staged_quarantine.publish()["rows"]
    return staged_silver.publish()["rows"], quarantined_count


def count_load_outcomes(
    warehouse: Warehouse, entity: Entity, bronze_df: DataFrame, run_date: date
) -> DataFrame:
    """Count an initial load's rows by outcome: loaded, quarantined (by reason), or superseded by a later valid row.

    Loaded and quarantined counts come from the stored tables. A key's superseded count is its raw count minus both.
    """

    def build_signed_rows(df: DataFrame, outcome: Column | str, sign: int) -> DataFrame:
        amount = col(entity.amount) if entity.amount else lit(None).cast(MONEY)
        return df.select(
            lit(outcome), blank_to_null(entity.key), lit(sign), amount * sign
        )

    silver_df = warehouse.silver(entity).read()
    quarantined_df = cleanse(
        entity, warehouse.quarantine(entity).read_partition(run_date)
    )
    signed_dfs = [
        build_signed_rows(silver_df, "loaded", 1),
        build_signed_rows(quarantined_df, col("reason"), 1),
        build_signed_rows(cleanse(entity, bronze_df), "superseded", 1),
        build_signed_rows(silver_df, "superseded", -1),
        build_signed_rows(quarantined_df, "superseded", -1),
    ]
    per_key = union_by_name(
        df.toDF("outcome", "id", "rows", "amount") for df in signed_dfs
    ).groupBy("outcome", "id")
    per_key = per_key.agg(
        F.sum("rows").alias("rows"), F.sum("amount").alias("amount")
    ).where("rows > 0")
    return per_key.groupBy(lit(entity.name).alias("table_name"), "outcome").agg(
        sum_counts("rows").alias("row_count"),
        count("id").alias("id_count"),
        (sum_money("amount") if entity.amount else lit(None).cast(MONEY_TOTAL)).alias(
            "amount_total"
        ),
    )
