"""Load jobs that run against an archive. Each populates a new scratch warehouse and returns the stored result.

Audit jobs inspect an existing warehouse's tables. If given an archive, they first build a warehouse from it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import DataType

from claimhouse.entities import (
    AGENT,
    CLAIMS,
    COVERAGE,
    CUSTOMER,
    DATABASE_ENTITIES,
    ENTITIES,
    INCREMENTAL_ENTITIES,
    POLICY,
    Entity,
)
from claimhouse.functions.measures import sum_money
from claimhouse.operators.records import cleanse, get_latest_records
from claimhouse.operators.shaping import filter_landed_through, union_by_name
from claimhouse.periods import (
    NEXT_INGEST_TIME,
    INITIAL_LOAD_TIME,
    VALUATION_DATE,
    YEAR_END_RUN_DATES,
)
from claimhouse.plans.backfill import backfill, rebuild_and_publish
from claimhouse.plans.bronze import (
    Landing,
    import_landings,
    ingest_changes,
    ingest_customers,
    ingest_snapshot,
    ingest_tables,
)
from claimhouse.plans.bulk_load import BulkLoadResult, bulk_load
from claimhouse.plans.gold import GoldRun, load_gold, reset_gold, stage_gold
from claimhouse.plans.master import WarehouseRunResult, catch_up, migrate, run_warehouse
from claimhouse.plans.quarantine import count_load_outcomes, load_with_quarantine
from claimhouse.plans.silver import (
    SilverOptions,
    SilverRun,
    advance_watermark,
    load_silver,
    reset_silver,
    run_silver_layer,
    write_silver,
)
from claimhouse.plans.surrogate_keys import get_surrogate_key_table, load_keyed_star
from claimhouse.quality.audit import audit_warehouse
from claimhouse.quality.comparison import find_silver_drift
from claimhouse.quality.integrity import audit_scd2_history, find_stale_dimension_keys
from claimhouse.reports.dashboard import build_executive_summary_by_day
from claimhouse.reports.reserving import (
    build_development_triangle,
    build_history_from_versions,
)
from claimhouse.schemas import (
    BIGINT,
    CUSTOMER_FILES_SCHEMA,
    DATE,
    DIMENSION_KEYS,
    INT,
    MONEY,
    TEXT,
    TIMESTAMP,
    MONEY_TOTAL,
    columns,
)
from claimhouse.session import (
    map_in_parallel,
    new_scratch_path,
    run_in_parallel,
    create_small_dataframe,
)
from claimhouse.sources.archive import Archive
from claimhouse.sources.customer_feed import (
    build_delivery_report,
    flatten_customer_records,
)
from claimhouse.sources.delimited import parse_lines
from claimhouse.sources.loaded import LoadedTables
from claimhouse.sources.tables import Table
from claimhouse.sources.warehouse import Warehouse, open_data_source


def _open_warehouse_and_archive(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, Archive]:
    return Warehouse.in_scratch(spark), Archive(spark, data_dir)


def _open_or_build_warehouse(
    spark: SparkSession, folder: str, load: Callable[[Warehouse, Archive], object]
) -> Warehouse:
    """Open the warehouse in `folder`. If it holds an archive instead, build a new warehouse from it using `load`."""
    source = open_data_source(spark, folder)
    if isinstance(source, Warehouse):
        return source
    warehouse = Warehouse.in_scratch(spark)
    load(warehouse, source)
    return warehouse


def _build_report(
    spark: SparkSession, records: Iterable, **types: DataType
) -> DataFrame:
    return create_small_dataframe(
        spark, [asdict(record) for record in records], columns(**types)
    )


def _typed_literal(name: str, value: object, kind: DataType) -> Column:
    return (
        lit(None if value is None else str(value)).cast(kind.simpleString()).alias(name)
    )


def _load_silver(
    warehouse: Warehouse,
    archive: Archive,
    entities: Sequence[Entity],
    run_date: date,
    lookback_days: int = 0,
) -> list[int]:
    """Load Silver tables from rows ingested through `run_date`, without validation, and return their row counts."""

    def load_entity(entity: Entity) -> int:
        bronze_df = filter_landed_through(archive.bronze(entity), run_date)
        return load_silver(
            warehouse,
            entity,
            bronze_df,
            run_date,
            SilverOptions(lookback_days=lookback_days),
        )

    return map_in_parallel(warehouse.spark, load_entity, entities)


def _load_gold(
    warehouse: Warehouse, entities: Sequence[Entity], run_date: date
) -> list[int]:
    """Load Gold tables, without validation, and return their row counts."""
    return map_in_parallel(
        warehouse.spark, lambda entity: load_gold(warehouse, entity, run_date), entities
    )


def _get_run_dates(entity: Entity) -> Sequence[date]:
    return YEAR_END_RUN_DATES if entity.incremental else [VALUATION_DATE]


# Sources and Bronze


def _bulk_load_sources(archive: Archive) -> tuple[LoadedTables, list[BulkLoadResult]]:
    target = LoadedTables(archive.spark, new_scratch_path(archive.spark, "source"))
    return target, map_in_parallel(
        archive.spark,
        lambda entity: bulk_load(target, entity, archive.opening_lines(entity)),
        DATABASE_ENTITIES,
    )


def source_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the four source tables from their initial files, and count loaded, rejected and duplicate lines."""
    _, results = _bulk_load_sources(Archive(spark, data_dir))
    count_types = dict.fromkeys(
        ["loaded_rows", "rejected_lines", "duplicate_lines"], BIGINT
    )
    return _build_report(
        spark,
        results,
        entity=TEXT,
        **count_types,
        max_modified=DATE,
        amount_total=MONEY_TOTAL,
    )


def source_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines in the initial files that a bulk load would reject, with the first error found in each."""
    archive = Archive(spark, data_dir)

    def find_rejected_lines(entity: Entity) -> DataFrame:
        parsed_df = parse_lines(
            entity, archive.opening_lines(entity)
        ).withColumnRenamed("position", "line_no")
        return parsed_df.select(
            lit(entity.name).alias("entity"), "file_name", "line_no", "problem"
        ).dropna()

    return union_by_name(map(find_rejected_lines, DATABASE_ENTITIES))


def bronze_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the four source tables using the archive's watermarks, then read back and summarize the output."""
    warehouse, archive = _open_warehouse_and_archive(spark, data_dir)
    warehouse.marks.adopt(archive.marks())

    def summarize(result: Landing) -> DataFrame:
        table = warehouse.bronze_table(result.entity)
        df = (
            table.read_partition(result.batch_name)
            if result.batch_name
            else table.read()
        )
        modified_date = col("modified_date").cast("date")
        return df.agg(
            _typed_literal("table_name", result.entity.name, TEXT),
            _typed_literal(
                "load_type", "incremental" if result.batch_name else "full", TEXT
            ),
            count("*").alias("rows_landed"),
            F.min(modified_date).alias("min_modified"),
            F.max(modified_date).alias("max_modified"),
            _typed_literal("old_mark", result.old_mark, TIMESTAMP),
            _typed_literal("new_mark", result.new_mark, TIMESTAMP),
        )

    return union_by_name(
        summarize(result)
        for result in ingest_tables(warehouse, archive, NEXT_INGEST_TIME)
    )


def bronze_customer_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pending customer files as nested JSON, and read them back flattened into string columns."""
    warehouse, archive = _open_warehouse_and_archive(spark, data_dir)
    ingest_customers(warehouse, archive.customer_files(), NEXT_INGEST_TIME)
    return flatten_customer_records(warehouse.bronze_table(CUSTOMER).read())


def customer_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parse status and record count of each pending customer file."""
    return build_delivery_report(Archive(spark, data_dir).customer_files())


def bronze_agent_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the agent table as a CSV snapshot, and read it back as strings."""
    warehouse, archive = _open_warehouse_and_archive(spark, data_dir)
    ingest_snapshot(warehouse, archive, AGENT)
    return warehouse.bronze_table(AGENT).read()


def bronze_claims_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest claims modified since the archive's watermark as a CSV batch, and read it back as strings."""
    warehouse, archive = _open_warehouse_and_archive(spark, data_dir)
    warehouse.marks.adopt(archive.marks())
    ingest_changes(warehouse, archive, CLAIMS, NEXT_INGEST_TIME)
    return warehouse.bronze_table(CLAIMS).read()


def bronze_csv_folder_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each archived claims batch as CSV, and read all batches as one table with a batch name column."""
    warehouse, archive = _open_warehouse_and_archive(spark, data_dir)
    import_landings(warehouse, CLAIMS, archive.bronze(CLAIMS))
    return warehouse.bronze_table(CLAIMS).read()


# Silver


def _build_silver_table(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    warehouse, archive = _open_warehouse_and_archive(spark, data_dir)
    for run_date in _get_run_dates(entity):
        _load_silver(warehouse, archive, [entity], run_date)
    return warehouse.silver(entity).read()


def silver_coverage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver coverage table as a typed copy of the coverage catalog."""
    return _build_silver_table(spark, data_dir, COVERAGE)


def silver_agent_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver agent table by cleansing the snapshot and keeping the latest row per agent."""
    return _build_silver_table(spark, data_dir, AGENT)


def silver_customer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the year-end loads and return the Silver customer table."""
    return _build_silver_table(spark, data_dir, CUSTOMER)


def silver_policy_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the year-end loads and return the Silver policy table."""
    return _build_silver_table(spark, data_dir, POLICY)


def silver_claims_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the year-end loads and return the Silver claims table."""
    return _build_silver_table(spark, data_dir, CLAIMS)


def silver_lookback_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the three merged Silver tables after year-end loads with a one-day lookback for same-day updates."""
    warehouse, archive = _open_warehouse_and_archive(spark, data_dir)
    for run_date in YEAR_END_RUN_DATES:
        _load_silver(
            warehouse, archive, INCREMENTAL_ENTITIES, run_date, lookback_days=1
        )

    def select_summary_columns(
        entity: Entity, detail: str, amount: str | Column
    ) -> DataFrame:
        df = (
            warehouse.silver(entity)
            .read()
            .select(lit(entity.name), entity.key, "modified_date", detail, amount)
        )
        return df.toDF("table_name", "record_id", "modified_date", "detail", "amount")

    return union_by_name(
        [
            select_summary_columns(CUSTOMER, "occupation", lit(None).cast(MONEY)),
            select_summary_columns(POLICY, "policy_status", "annual_premium"),
            select_summary_columns(CLAIMS, "claim_status", "reserve_amount"),
        ]
    )


def silver_quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of each text feed, quarantine the rest, and count rows by outcome."""
    warehouse, archive = _open_warehouse_and_archive(spark, data_dir)

    def load_entity(entity: Entity) -> DataFrame:
        load_with_quarantine(warehouse, entity, archive.bronze(entity), VALUATION_DATE)
        return count_load_outcomes(
            warehouse, entity, archive.bronze(entity), VALUATION_DATE
        )

    return union_by_name(
        map_in_parallel(
            spark, load_entity, [entity for entity in ENTITIES if not entity.trusted]
        )
    )


def silver_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Silver with validation at each year end, and report each table's status, row counts and watermark."""
    warehouse, archive = _open_warehouse_and_archive(spark, data_dir)
    runs = [
        run
        for run_date in YEAR_END_RUN_DATES
        for run in run_silver_layer(warehouse, run_date, archive.bronze)
    ]
    return _build_report(
        spark,
        runs,
        run_date=DATE,
        table_name=TEXT,
        check_status=TEXT,
        bronze_rows=BIGINT,
        silver_rows=BIGINT,
        mark=TIMESTAMP,
    )


def _count_table_rows(spark: SparkSession, tables: Sequence[Table]) -> list[int]:
    return map_in_parallel(spark, lambda table: table.read().count(), tables)


def silver_reset_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver, reset it, and fully reload it from Bronze a year later, which recovers late-arriving rows."""
    warehouse, archive = _open_warehouse_and_archive(spark, data_dir)
    counts_before = _load_silver(warehouse, archive, ENTITIES, YEAR_END_RUN_DATES[-2])
    reset_silver(warehouse)
    counts_after_reset = _count_table_rows(
        spark, [warehouse.silver(entity) for entity in ENTITIES]
    )
    map_in_parallel(
        spark,
        lambda entity: load_silver(
            warehouse, entity, archive.bronze(entity), VALUATION_DATE
        ),
        ENTITIES,
    )

    def summarize(
        entity: Entity, count_before: int, count_after_reset: int
    ) -> DataFrame:
        df = warehouse.silver(entity).read()
        return df.agg(
            _typed_literal("table_name", entity.name, TEXT),
            _typed_literal("rows_before", count_before, BIGINT),
            _typed_literal("rows_after_reset", count_after_reset, BIGINT),
            count("*").alias("rows_reloaded"),
            _typed_literal(
                "mark",
                warehouse.marks.get(entity.silver_mark) if entity.incremental else None,
                TIMESTAMP,
            ),
            (
                sum_money(entity.amount)
                if entity.amount
                else lit(None).cast(MONEY_TOTAL)
            ).alias("amount_total"),
        )

    return union_by_name(map(summarize, ENTITIES, counts_before, counts_after_reset))


def load_marks_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Bronze rows newer than each of the archive's Silver watermarks, and advance the watermarks."""
    warehouse, archive = _open_warehouse_and_archive(spark, data_dir)
    warehouse.marks.adopt(archive.marks())
    updates = map_in_parallel(
        spark,
        lambda entity: advance_watermark(warehouse, entity, archive.bronze(entity)),
        [CUSTOMER, POLICY, CLAIMS],
    )
    return _build_report(
        spark,
        updates,
        table_name=TEXT,
        old_mark=TIMESTAMP,
        pending_rows=BIGINT,
        pending_keys=BIGINT,
        new_mark=TIMESTAMP,
    )


def _load_year_ends(
    warehouse: Warehouse, archive: Archive, to_gold: Sequence[Entity] = ()
) -> None:
    """At each year end, load policies and claims into Silver, then load the entities in `to_gold` into Gold."""
    for run_date in YEAR_END_RUN_DATES:
        _load_silver(warehouse, archive, [POLICY, CLAIMS], run_date)
        _load_gold(warehouse, to_gold, run_date)


def silver_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policies and claims that are missing from Silver, stale, or otherwise inconsistent with Bronze."""
    warehouse = _open_or_build_warehouse(spark, data_dir, _load_year_ends)
    source = open_data_source(spark, data_dir)

    def find_drift(entity: Entity) -> DataFrame:
        return find_silver_drift(
            entity,
            get_latest_records(entity, source.bronze(entity)),
            warehouse.silver(entity).read(),
        )

    return union_by_name(map(find_drift, [POLICY, CLAIMS]))


def customer_contact_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the phone, ZIP code, city and state of every Bronze customer record using the Silver rules."""
    cleansed_df = cleanse(CUSTOMER, Archive(spark, data_dir).bronze(CUSTOMER))
    return cleansed_df.select(
        "customer_id", "landed_at", "phone", "zip_code", "address_city", "address_state"
    )


# Gold


def _build_gold_table(
    spark: SparkSession, data_dir: str, entity: Entity, *also_needs: Entity
) -> DataFrame:
    warehouse, archive = _open_warehouse_and_archive(spark, data_dir)
    for run_date in _get_run_dates(entity):
        _load_silver(warehouse, archive, [entity, *also_needs], run_date)
        load_gold(warehouse, entity, run_date)
    return warehouse.gold(entity).read()


def dim_coverage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the coverage dimension with a full refresh from Silver."""
    return _build_gold_table(spark, data_dir, COVERAGE)


def dim_agent_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the agent dimension with a full refresh from Silver."""
    return _build_gold_table(spark, data_dir, AGENT)


def dim_customer_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD1 customer dimension from the year-end loads."""
    return _build_gold_table(spark, data_dir, CUSTOMER)


def dim_policy_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 policy dimension from the year-end loads, tracking premium, status and limit changes."""
    return _build_gold_table(spark, data_dir, POLICY)


def fact_claims_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 claims fact table from the year-end loads, tracking status, amount and fraud flag changes."""
    return _build_gold_table(spark, data_dir, CLAIMS, POLICY)


def gold_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the year-end loads and return each claim version with its point-in-time dimension surrogate keys."""
    warehouse, archive = _open_warehouse_and_archive(spark, data_dir)
    silver_loads = [
        partial(_load_silver, warehouse, archive, ENTITIES, run_date)
        for run_date in YEAR_END_RUN_DATES
    ]
    silver_loads[0]()
    for next_index, run_date in enumerate(YEAR_END_RUN_DATES, start=1):
        _load_gold(warehouse, ENTITIES, run_date)
        # Surrogate keys depend only on Gold, so the next Silver load can run in parallel.
        run_in_parallel(
            spark,
            partial(load_keyed_star, warehouse),
            *silver_loads[next_index : next_index + 1],
        )
    id_columns = [
        "claim_id",
        "scd_start_date",
        "policy_id",
        *DIMENSION_KEYS,
        "policy_start_date",
    ]
    return (
        get_surrogate_key_table(warehouse, CLAIMS)
        .read()
        .select(*id_columns, "policy_key", "customer_key", "agent_key", "coverage_key")
    )


def gold_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Silver and Gold with validation at each year end, and report each Gold table's status and row counts."""
    return _build_report(
        spark,
        catch_up(*_open_warehouse_and_archive(spark, data_dir), YEAR_END_RUN_DATES),
        run_date=DATE,
        table_name=TEXT,
        silver_rows=BIGINT,
        null_pk=BIGINT,
        check_status=TEXT,
        gold_rows=BIGINT,
        current_rows=BIGINT,
    )


def validation_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Silver and Gold at each year end, and return the logged validation failures."""
    warehouse, archive = _open_warehouse_and_archive(spark, data_dir)
    catch_up(warehouse, archive, YEAR_END_RUN_DATES)
    return warehouse.validation_log.read().drop("logged_at")


def gold_reset_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold from the year-end loads, reset it, and reload it the next day, starting a new SCD2 history."""
    warehouse, archive = _open_warehouse_and_archive(spark, data_dir)
    for run_date in YEAR_END_RUN_DATES:
        _load_silver(warehouse, archive, ENTITIES, run_date)
        counts_before = _load_gold(warehouse, ENTITIES, run_date)
    reset_gold(warehouse)
    tables = [warehouse.gold(entity) for entity in ENTITIES]
    counts_after_reset = _count_table_rows(spark, tables)
    column_counts = [len(table.read().columns) for table in tables]
    _load_gold(warehouse, ENTITIES, VALUATION_DATE + timedelta(days=1))

    def summarize(
        entity: Entity, count_before: int, count_after_reset: int, column_count: int
    ) -> DataFrame:
        df = warehouse.gold(entity).read()
        return df.agg(
            _typed_literal("table_name", entity.gold_name, TEXT),
            _typed_literal("rows_before", count_before, BIGINT),
            _typed_literal("rows_after_reset", count_after_reset, BIGINT),
            count("*").alias("rows_reloaded"),
            _typed_literal("column_count", column_count, INT),
            (
                F.min("scd_start_date") if entity.tracked else lit(None).cast("date")
            ).alias("first_start_date"),
        )

    return union_by_name(
        map(summarize, ENTITIES, counts_before, counts_after_reset, column_counts)
    )


def _build_backfilled_history(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    warehouse, archive = _open_warehouse_and_archive(spark, data_dir)
    backfill(warehouse, entity, archive.bronze)
    return warehouse.rebuilt_history(entity).read()


def dim_policy_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill policy history from all Bronze batches in one job, and return the stored table."""
    return _build_backfilled_history(spark, data_dir, POLICY)


def fact_claims_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill claim history with dimension keys from all Bronze batches in one job, and return the stored table."""
    return _build_backfilled_history(spark, data_dir, CLAIMS)


def loss_triangle_as_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the loss triangle from stored claim versions as booked at each year end, before late-arriving updates."""
    return build_development_triangle(
        build_history_from_versions(_build_backfilled_history(spark, data_dir, CLAIMS)),
        VALUATION_DATE.year,
    )


def gold_stale_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension keys on current claims that no longer match the claim's policy."""
    warehouse = _open_or_build_warehouse(
        spark, data_dir, partial(_load_year_ends, to_gold=[CLAIMS])
    )
    return find_stale_dimension_keys(
        warehouse.gold(CLAIMS).read_partition(1), warehouse.silver(POLICY).read()
    )


def gold_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored policy and claim histories for gaps, overlaps and keys without exactly one current version."""
    warehouse = _open_or_build_warehouse(
        spark,
        data_dir,
        lambda target, archive: rebuild_and_publish(target, archive.bronze),
    )
    return union_by_name(
        audit_scd2_history(entity, warehouse.gold(entity).read())
        for entity in (POLICY, CLAIMS)
    )


def gold_kpis_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the executive dashboard KPIs as of each load date from the stored Gold history."""
    warehouse = _open_or_build_warehouse(
        spark, data_dir, partial(_load_year_ends, to_gold=[POLICY, CLAIMS])
    )
    fact = warehouse.gold(CLAIMS)
    dimension = warehouse.gold(POLICY)
    run_dates = {
        change.get("run_date")
        for table in (fact, dimension)
        for change in table.changes_since(0)
    }
    return build_executive_summary_by_day(
        fact.read(),
        dimension.read(),
        [date.fromisoformat(day) for day in run_dates if day],
    )


# End-to-end runs


def _reconcile_run(warehouse: Warehouse, run: WarehouseRunResult) -> DataFrame:
    """Report each entity's statuses, row counts, watermark and current Gold amount total immediately after a run."""

    def summarize(
        entity: Entity, silver_result: SilverRun, gold_result: GoldRun
    ) -> DataFrame:
        table = warehouse.gold(entity)
        current_df = table.read_partition(1) if entity.tracked else table.read()
        amount = (
            sum_money(entity.amount)
            if entity.amount in current_df.columns
            else lit(None).cast(MONEY_TOTAL)
        )
        return current_df.agg(
            _typed_literal("run_date", silver_result.run_date, DATE),
            _typed_literal("entity", entity.name, TEXT),
            _typed_literal("bronze_rows", silver_result.bronze_rows, BIGINT),
            _typed_literal("bronze_status", silver_result.check_status, TEXT),
            _typed_literal("silver_rows", gold_result.silver_rows, BIGINT),
            _typed_literal("silver_status", gold_result.check_status, TEXT),
            _typed_literal("silver_mark", silver_result.mark, TIMESTAMP),
            _typed_literal("gold_rows", gold_result.gold_rows, BIGINT),
            count("*").alias("current_rows"),
            amount.alias("gold_amount"),
        )

    return union_by_name(map(summarize, ENTITIES, run.silver, run.gold))


def warehouse_master_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on a new warehouse, and reconcile each entity's row counts across the layers."""
    warehouse, archive = _open_warehouse_and_archive(spark, data_dir)
    run = run_warehouse(warehouse, archive, archive.customer_files(), NEXT_INGEST_TIME)
    return _reconcile_run(warehouse, run).drop(
        "run_date", "silver_mark", "current_rows"
    )


def warehouse_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load, an incremental load and a load with no source changes, and reconcile after each."""
    path = new_scratch_path(spark, "warehouse")
    archive = Archive(spark, data_dir)
    run_args = [
        (
            _bulk_load_sources(archive)[0],
            create_small_dataframe(spark, [], CUSTOMER_FILES_SCHEMA),
            INITIAL_LOAD_TIME,
        ),
        (archive, archive.customer_files(), NEXT_INGEST_TIME),
        (archive, archive.customer_files(), NEXT_INGEST_TIME + timedelta(days=1)),
    ]
    reports = [
        _reconcile_run(
            Warehouse(spark, path), run_warehouse(Warehouse(spark, path), *args)
        )
        for args in run_args
    ]
    return union_by_name(reports).drop("silver_status")


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each entity's Bronze, Silver and Gold tables by key, and count invalid SCD2 histories."""
    return audit_warehouse(
        _open_or_build_warehouse(
            spark, data_dir, partial(migrate, run_dates=YEAR_END_RUN_DATES)
        )
    )


def warehouse_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery by interrupting and rerunning two year-end loads. Return fact totals per period."""
    path = new_scratch_path(spark, "warehouse")
    archive = Archive(spark, data_dir)

    def run_load(run_date: date) -> None:
        warehouse = Warehouse(spark, path)
        _load_silver(warehouse, archive, [POLICY, CLAIMS], run_date)
        load_gold(warehouse, CLAIMS, run_date)

    def stop_before_watermark_update(run_date: date) -> None:
        write_silver(
            Warehouse(spark, path),
            CLAIMS,
            filter_landed_through(archive.bronze(CLAIMS), run_date),
            run_date,
        )

    def stop_before_fact_publish(run_date: date) -> None:
        warehouse = Warehouse(spark, path)
        _load_silver(warehouse, archive, [POLICY, CLAIMS], run_date)
        stage_gold(warehouse, CLAIMS, run_date)

    first_date, second_date, third_date = YEAR_END_RUN_DATES
    run_load(first_date)
    stop_before_watermark_update(second_date)
    run_load(second_date)
    stop_before_fact_publish(third_date)
    run_load(third_date)

    fact_df = Warehouse(spark, path).gold(CLAIMS).read()
    return fact_df.groupBy("scd_start_date", "scd_end_date").agg(
        count("*").alias("version_count"),
        count_distinct("claim_id").alias("claim_count"),
        sum_money("reserve_amount").alias("reserve_total"),
        sum_money("settlement_amount").alias("settlement_total"),
    )
