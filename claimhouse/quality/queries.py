"""Data quality queries over an archive or a warehouse. Queries that need the source tables require an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimhouse.entities import (
    AGENT,
    CLAIMS,
    COVERAGE,
    CUSTOMER,
    DATABASE_ENTITIES,
    ENTITIES,
    POLICY,
)
from claimhouse.operators.records import get_latest_raw_records
from claimhouse.operators.shaping import filter_landed_through, union_by_name
from claimhouse.periods import YEAR_END_RUN_DATES
from claimhouse.quality import (
    comparison,
    feeds,
    identity,
    integrity,
    rules,
    unreadable,
    validation,
)
from claimhouse.schemas import DIMENSION_KEYS
from claimhouse.sources.archive import Archive
from claimhouse.sources.warehouse import Warehouse, open_data_source


def bronze_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation metrics for each Bronze table and whether it can be loaded into Silver."""
    data_source = open_data_source(spark, data_dir)
    return validation.build_validation_report(
        {entity: data_source.bronze(entity) for entity in ENTITIES}
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per table: Bronze, Silver and Gold for a warehouse, or source and Bronze for an archive."""
    data_source = open_data_source(spark, data_dir)
    if isinstance(data_source, Warehouse):
        return validation.count_rows_by_table(data_source.contents())
    source_dfs = {
        f"source_{entity.name}": data_source.extract(entity)
        for entity in DATABASE_ENTITIES
    }
    return validation.count_rows_by_table(
        source_dfs
        | {f"bronze_{entity.name}": data_source.bronze(entity) for entity in ENTITIES}
    )


def quality_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each of the eight known data quality issues in customers, policies and claims."""
    data_source = open_data_source(spark, data_dir)
    return feeds.count_issues(
        data_source.bronze(CUSTOMER),
        data_source.bronze(POLICY),
        data_source.bronze(CLAIMS),
    )


def bronze_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable values that would fail a strict Silver load, with a row count for each."""
    data_source = open_data_source(spark, data_dir)
    untyped_entities = [entity for entity in ENTITIES if not entity.trusted]
    return union_by_name(
        unreadable.count_unparseable_values(entity, data_source.bronze(entity))
        for entity in untyped_entities
    )


def rows_behind_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving rows that a strict watermark skips in each policy and claims batch."""
    data_source = open_data_source(spark, data_dir)
    return union_by_name(
        feeds.count_late_rows(entity, data_source.bronze(entity))
        for entity in (POLICY, CLAIMS)
    )


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blank counts and approximate distinct counts for the key columns of the three large feeds."""
    data_source = open_data_source(spark, data_dir)
    key_columns = {
        CUSTOMER: ["customer_id"],
        POLICY: ["policy_id", *DIMENSION_KEYS],
        CLAIMS: ["claim_id", "policy_id", "adjuster_id"],
    }
    return union_by_name(
        feeds.profile_keys(entity, data_source.bronze(entity), columns)
        for entity, columns in key_columns.items()
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: policies with at least 1% of claim rows and agents with at least 1% of policy rows."""
    data_source = open_data_source(spark, data_dir)
    key_columns = {CLAIMS: "policy_id", POLICY: "agent_id"}
    return union_by_name(
        feeds.find_frequent_keys(entity, data_source.bronze(entity), column)
        for entity, column in key_columns.items()
    )


def orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims with no matching policy."""
    data_source = open_data_source(spark, data_dir)
    return integrity.find_orphan_claims(
        data_source.current(CLAIMS), data_source.keys(POLICY)
    )


def claims_on_cancelled_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims against cancelled policies, flagging losses after the cancellation date."""
    data_source = open_data_source(spark, data_dir)
    return integrity.find_claims_on_cancelled_policies(
        data_source.current(CLAIMS), data_source.current(POLICY)
    )


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank and dangling foreign keys for the four star schema relationships."""
    data_source = open_data_source(spark, data_dir)
    dimension_dfs = {
        entity.key: data_source.keys(entity) for entity in (CUSTOMER, AGENT, COVERAGE)
    }
    return integrity.check_referential_integrity(
        data_source.current(CLAIMS), data_source.current(POLICY), dimension_dfs
    )


def source_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source policies and claims that are missing or stale in the warehouse, or changed without a new modified date."""
    archive = Archive(spark, data_dir)
    return union_by_name(
        comparison.reconcile(
            entity,
            archive.extract(entity),
            get_latest_raw_records(entity, archive.bronze(entity)),
        )
        for entity in (POLICY, CLAIMS)
    )


def policy_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify how each policy has changed since the previous year-end load."""
    bronze_df = open_data_source(spark, data_dir).bronze(POLICY)
    before_df = get_latest_raw_records(
        POLICY, filter_landed_through(bronze_df, YEAR_END_RUN_DATES[-2])
    )
    return comparison.classify_policy_changes(
        before_df, get_latest_raw_records(POLICY, bronze_df)
    )


def duplicate_claim_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims that are likely duplicate filings of the same loss."""
    return rules.find_duplicate_filings(
        open_data_source(spark, data_dir).current(CLAIMS)
    )


def claim_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's violations of the date, policy term and coverage limit rules."""
    data_source = open_data_source(spark, data_dir)
    return rules.find_claim_violations(
        data_source.current(CLAIMS), data_source.current(POLICY)
    )


def policy_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's violations of the coverage bounds and agent eligibility rules."""
    data_source = open_data_source(spark, data_dir)
    return rules.find_policy_violations(
        data_source.current(POLICY),
        data_source.current(AGENT),
        data_source.current(COVERAGE),
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs that are transitively linked by shared emails and phones."""
    return identity.find_identity_clusters(
        get_latest_raw_records(
            CUSTOMER, open_data_source(spark, data_dir).bronze(CUSTOMER)
        )
    )
