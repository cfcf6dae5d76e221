"""Streaming queries over an archive. Each replays the landings in several micro-batches and returns the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, date_add, lit, when

from claimhouse.entities import CLAIMS, POLICY, Entity
from claimhouse.functions.measures import sum_money
from claimhouse.functions.text import is_blank
from claimhouse.operators.shaping import filter_landed_through, union_by_name
from claimhouse.periods import STREAM_CUTOVER_DATE
from claimhouse.plans.backfill import rebuild_and_publish, stage_rebuilt_silver
from claimhouse.sources.archive import Archive
from claimhouse.sources.warehouse import Warehouse
from claimhouse.streaming.catalog import create_stream_job
from claimhouse.streaming.replay import replay


def _run_stream_job(
    archive: Archive, name: str, needs_policies: bool = False
) -> DataFrame:
    warehouse = Warehouse.in_scratch(archive.spark)
    if needs_policies:
        stage_rebuilt_silver(warehouse, POLICY, archive.bronze).publish()
    job = create_stream_job(warehouse, name)
    replay(job, archive.landed)
    return job.result()


def stream_silver_claims_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each micro-batch into the Silver claims table."""
    return _run_stream_job(Archive(spark, data_dir), "silver_claims")


def stream_silver_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each micro-batch and upsert it into the Silver customer table."""
    return _run_stream_job(Archive(spark, data_dir), "silver_customer").drop(
        "landed_at"
    )


def stream_dim_policy_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 policy dimension incrementally."""
    return _run_stream_job(Archive(spark, data_dir), "policy_history")


def stream_fact_claims_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 claims fact table incrementally, keyed to the latest policies."""
    return _run_stream_job(
        Archive(spark, data_dir), "claim_history", needs_policies=True
    )


def stream_policy_landing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation counts and status for each policy landing."""
    return _run_stream_job(Archive(spark, data_dir), "policy_validation")


def stream_claim_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim counts and amounts by status, updating the totals as claims change."""
    return _run_stream_job(Archive(spark, data_dir), "status_totals")


def stream_weekly_loss_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new claims by loss week and state."""
    return _run_stream_job(
        Archive(spark, data_dir), "weekly_surges", needs_policies=True
    )


def stream_claim_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised when a landing reopens a claim or flags it as fraud."""
    return _run_stream_job(Archive(spark, data_dir), "claim_alerts")


def stream_claim_policy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each claim to its policy and report whether the policy arrived on time, late or never."""
    return _run_stream_job(Archive(spark, data_dir), "policy_match")


def stream_warehouse_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill through the cutover date, stream later landings into the same tables, and summarise the Gold tables."""
    warehouse = Warehouse.in_scratch(spark)
    archive = Archive(spark, data_dir)
    rebuild_and_publish(
        warehouse,
        lambda entity: filter_landed_through(
            archive.bronze(entity), STREAM_CUTOVER_DATE
        ),
    )
    is_after_cutover = col("landed_at") >= date_add(lit(STREAM_CUTOVER_DATE), 1).cast(
        "timestamp_ntz"
    )
    replay(
        create_stream_job(warehouse, "star"),
        lambda entity: archive.landed(entity).where(is_after_cutover),
    )

    def summarize_gold(entity: Entity, status_col: str) -> DataFrame:
        is_current = col("is_current") == 1
        group_cols = [
            lit(entity.gold_name).alias("table_name"),
            "scd_start_date",
            col(status_col).alias("status"),
        ]
        return (
            warehouse.gold(entity)
            .read()
            .groupBy(group_cols)
            .agg(
                count("*").alias("version_count"),
                count_if(is_current).alias("current_count"),
                count_if(is_blank("customer_id")).alias("blank_customers"),
                sum_money(when(is_current, col(entity.amount))).alias("current_amount"),
            )
        )

    return union_by_name(
        [
            summarize_gold(POLICY, "policy_status"),
            summarize_gold(CLAIMS, "claim_status"),
        ]
    )
