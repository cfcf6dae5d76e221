"""Load, inspect and query an insurance warehouse."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from claimhouse.catalog import discover_queries
from claimhouse.entities import (
    CLAIMS,
    CUSTOMER,
    DATABASE_ENTITIES,
    ENTITIES,
    WATERMARK_NAMES,
    POLICY,
    Entity,
)
from claimhouse.operators.merge import get_current_versions, get_versions_as_of
from claimhouse.operators.shaping import filter_landed_through
from claimhouse.plans.backfill import backfill, rebuild_and_publish
from claimhouse.plans.bronze import SourceSystem, run_bronze_layer
from claimhouse.plans.bulk_load import bulk_load
from claimhouse.plans.gold import GoldRun, reset_gold, run_gold_layer
from claimhouse.plans.master import run_warehouse
from claimhouse.plans.quarantine import load_with_quarantine
from claimhouse.plans.serving import publish_views
from claimhouse.plans.silver import (
    SilverOptions,
    SilverRun,
    reset_silver,
    run_silver_layer,
)
from claimhouse.plans.surrogate_keys import get_surrogate_key_table, load_keyed_star
from claimhouse.quality.validation import count_rows_by_table
from claimhouse.reports.dashboard import build_dashboard_panels
from claimhouse.session import build_session
from claimhouse.sources.archive import Archive
from claimhouse.sources.bronze_files import read_bronze_files
from claimhouse.sources.csv_folder import layout_report, read_csv_folder
from claimhouse.sources.customer_feed import read_delivery, unparsed_files
from claimhouse.sources.database import Database
from claimhouse.sources.delimited import read_lines
from claimhouse.sources.loaded import LoadedTables
from claimhouse.sources.warehouse import Warehouse
from claimhouse.streaming.catalog import STREAM_JOBS, create_stream_job
from claimhouse.vocabulary import FAIL

# The exit code of a run that finished but skipped a table, so that a scheduler can raise an alert.
VALIDATION_FAILED = 3

MAX_DISPLAY_ROWS = 100

Arguments = argparse.Namespace


def _create_warehouse(spark: SparkSession, arguments: Arguments) -> Warehouse:
    return Warehouse(spark, arguments.warehouse, arguments.buckets)


def _get_entity(arguments: Arguments) -> Entity:
    return next(
        entity for entity in DATABASE_ENTITIES if entity.name == arguments.entity
    )


def _load_sources(
    spark: SparkSession, arguments: Arguments
) -> tuple[SourceSystem, DataFrame]:
    """The source tables and the files of the customer delivery."""
    if not (arguments.customers or arguments.archive):
        raise SystemExit("Name the folder of the customer delivery with --customers.")
    if arguments.database:
        source = Database(
            spark, **json.loads(arguments.database.read_text(encoding="utf-8"))
        )
    else:
        source = (
            LoadedTables(spark, arguments.tables)
            if arguments.tables
            else Archive(spark, arguments.archive)
        )
    return source, (
        read_delivery(spark, arguments.customers)
        if arguments.customers
        else source.customer_files()
    )


def _get_external_bronze_reader(
    spark: SparkSession, arguments: Arguments
) -> Callable[[Entity], DataFrame] | None:
    if not arguments.bronze:
        return None
    headers = dict(arguments.header or [])

    @cache
    def read(entity: Entity) -> DataFrame:
        folder = f"{arguments.bronze}/{entity.name}"
        if entity is CUSTOMER:
            return read_bronze_files(
                spark.read, folder, entity, json_arrays=not arguments.json_lines
            )
        return read_csv_folder(spark, folder, entity, headers)

    return read


def _build_silver_options(arguments: Arguments) -> SilverOptions:
    return SilverOptions(
        arguments.strict, arguments.lookback_days, arguments.landed_since
    )


def _show_or_write(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _show_or_write_tables(tables: Mapping[str, DataFrame], output: str | None) -> None:
    for name, rows in tables.items():
        print(name)
        _show_or_write(rows, output and f"{output}/{name.lower().replace(' ', '_')}")


def _get_exit_code(silver: Sequence[SilverRun], gold: Sequence[GoldRun]) -> int:
    loads = [
        (f"silver_{load.table_name}", load.check_status, load.silver_rows)
        for load in silver
    ]
    loads += [(load.table_name, load.check_status, load.gold_rows) for load in gold]
    for table, status, rows in loads:
        print(f"{table:<16} {status} {rows:>15,} rows")
    return VALIDATION_FAILED if any(status == FAIL for _, status, _ in loads) else 0


def run(spark: SparkSession, arguments: Arguments) -> int:
    """Ingest the sources and load Silver and Gold."""
    warehouse = _create_warehouse(spark, arguments)
    done = run_warehouse(
        warehouse,
        *_load_sources(spark, arguments),
        arguments.at,
        _build_silver_options(arguments),
    )
    return _get_exit_code(done.silver, done.gold)


def bronze(spark: SparkSession, arguments: Arguments) -> None:
    """Ingest the sources into Bronze."""
    warehouse = _create_warehouse(spark, arguments)
    for landing in run_bronze_layer(
        warehouse,
        *_load_sources(spark, arguments),
        arguments.at,
        arguments.lookback_days,
    ):
        print(f"bronze_{landing.entity.name:<9} {landing.rows:>15,} rows landed")


def silver(spark: SparkSession, arguments: Arguments) -> int:
    """Validate Bronze and load Silver."""
    warehouse = _create_warehouse(spark, arguments)
    options = _build_silver_options(arguments)
    return _get_exit_code(
        run_silver_layer(
            warehouse,
            arguments.at.date(),
            _get_external_bronze_reader(spark, arguments),
            options,
        ),
        [],
    )


def quarantine(spark: SparkSession, arguments: Arguments) -> None:
    """Load the sound rows of Bronze into Silver and set the others aside, instead of failing their tables."""
    warehouse = _create_warehouse(spark, arguments)
    day = arguments.at.date()
    read = _get_external_bronze_reader(spark, arguments) or warehouse.bronze
    for entity in ENTITIES:
        landed = filter_landed_through(read(entity), day, arguments.landed_since)
        rows, set_aside = load_with_quarantine(warehouse, entity, landed, day)
        print(f"silver_{entity.name:<9} {rows:>15,} rows {set_aside:>15,} quarantined")


def layouts(spark: SparkSession, arguments: Arguments) -> None:
    """List the unknown and absent columns of each CSV batch in a folder that another tool fills."""
    _show_or_write(
        layout_report(spark, arguments.files, _get_entity(arguments)).orderBy(
            "batch_name"
        ),
        arguments.output,
    )


def gold(spark: SparkSession, arguments: Arguments) -> int:
    """Validate Silver and load Gold."""
    warehouse = _create_warehouse(spark, arguments)
    runs = run_gold_layer(warehouse, arguments.at.date())
    if arguments.surrogate_keys:
        load_keyed_star(warehouse)
    return _get_exit_code([], runs)


def publish(spark: SparkSession, arguments: Arguments) -> None:
    """Point views in Spark's catalog at Gold as it is now, for dashboards to query."""
    publish_views(_create_warehouse(spark, arguments), arguments.database)


def history(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild policy and claim history from every landing in Bronze, beside Gold or in its place."""
    warehouse = _create_warehouse(spark, arguments)
    read = _get_external_bronze_reader(spark, arguments)
    if arguments.publish:
        rebuild_and_publish(warehouse, read)
    for entity in (POLICY, CLAIMS):
        versions = (
            warehouse.gold(entity).notes["rows"]
            if arguments.publish
            else backfill(warehouse, entity, read)
        )
        print(f"{entity.gold_name:<16} {versions:>15,} versions")


def stream(spark: SparkSession, arguments: Arguments) -> None:
    """Keep a table up to date from Bronze files as they arrive."""
    job = create_stream_job(_create_warehouse(spark, arguments), arguments.job)
    inboxes = {entity: f"{arguments.inboxes}/{entity.name}" for entity in job.inputs}
    layout = {
        "raw_files": not arguments.parquet,
        "json_arrays": not arguments.json_lines,
    }
    job.start(inboxes, arguments.interval, **layout).awaitTermination()


def reset(spark: SparkSession, arguments: Arguments) -> None:
    """Empty a layer, so that its next load rebuilds it. No file is removed."""
    {"silver": reset_silver, "gold": reset_gold}[arguments.layer](
        _create_warehouse(spark, arguments)
    )


def mark(spark: SparkSession, arguments: Arguments) -> None:
    """Set a high-water mark, to take over from another system or to load a period again."""
    _create_warehouse(spark, arguments).marks.set(arguments.name, arguments.time)


def status(spark: SparkSession, arguments: Arguments) -> None:
    """Show the row counts, the marks, the unparsed customer files and the latest validation failures."""
    warehouse = _create_warehouse(spark, arguments)
    failures = warehouse.validation_log.read().orderBy("logged_at", ascending=False)
    tables = {
        "Row counts": count_rows_by_table(warehouse.contents()),
        "Marks": warehouse.marks.read(),
        "Unparsed files": unparsed_files(warehouse.bronze_table(CUSTOMER).read()).toDF(
            "unparsed_customer_file"
        ),
        "Failures": failures.select("run_date", "error_message"),
    }
    _show_or_write_tables(tables, arguments.output)


def unused(spark: SparkSession, arguments: Arguments) -> None:
    """List the superseded and unfinished writes, which may be removed while nothing reads or loads the warehouse."""
    warehouse = _create_warehouse(spark, arguments)
    tables = [
        table
        for name in STREAM_JOBS
        for table in create_stream_job(warehouse, name).tables
    ]
    tables += [get_surrogate_key_table(warehouse, entity) for entity in ENTITIES]
    for path in sorted(
        {
            *warehouse.unused_paths(),
            *(path for table in tables for path in table.unused_paths()),
        }
    ):
        print(path)


def dashboard(spark: SparkSession, arguments: Arguments) -> None:
    """Show the dashboard's figures from Gold, now or as they stood on an earlier day."""
    histories = [
        _create_warehouse(spark, arguments).gold(entity).read()
        for entity in (CLAIMS, POLICY)
    ]
    standing = [
        (
            get_versions_as_of(rows, arguments.as_of)
            if arguments.as_of
            else get_current_versions(rows)
        )
        for rows in histories
    ]
    panels = {
        title: panel.orderBy(panel.columns[0])
        for title, panel in build_dashboard_panels(*standing).items()
    }
    _show_or_write_tables(panels, arguments.output)


def sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run a Spark SQL statement on the warehouse's tables."""
    warehouse = _create_warehouse(spark, arguments)
    warehouse.register_views()
    for entity in ENTITIES:
        warehouse.quarantine(entity).read().createOrReplaceTempView(
            f"quarantine_{entity.name}"
        )
        get_surrogate_key_table(warehouse, entity).read().createOrReplaceTempView(
            f"keyed_{entity.gold_name}"
        )
    for name in STREAM_JOBS:
        create_stream_job(warehouse, name).result().createOrReplaceTempView(
            f"stream_{name}"
        )
    _show_or_write(spark.sql(arguments.statement), arguments.output)


def bulk(spark: SparkSession, arguments: Arguments) -> None:
    """Fill a source table from delimited files."""
    lines = read_lines(spark, arguments.files)
    print(
        bulk_load(
            LoadedTables(spark, arguments.tables),
            _get_entity(arguments),
            lines,
            arguments.delimiter,
        )
    )


def query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a ready-made query on an archive, or a report, audit or model on a warehouse."""
    _show_or_write(
        discover_queries()[arguments.name](spark, arguments.folder), arguments.output
    )


def _warehouse_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument("warehouse", help="the warehouse's folder")
    command.add_argument(
        "--buckets",
        type=int,
        help="of the merged tables (default: the shuffle partitions)",
    )


def _time_argument(command: argparse.ArgumentParser) -> None:
    now = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    command.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=now,
        help="the run's time in UTC (default: now)",
    )


def _source_arguments(command: argparse.ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--database",
        type=Path,
        help="a JSON file with the JDBC url, options and tables",
    )
    source.add_argument("--tables", help="a folder that the bulk command has filled")
    source.add_argument("--archive", help="a folder of Parquet copies of the sources")
    command.add_argument("--customers", help="the folder of the customer delivery")


def _lookback_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--lookback-days",
        type=int,
        default=0,
        help="also take rows this far behind the mark",
    )


def _since_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--landed-since",
        type=date.fromisoformat,
        help="skip the batches landed before this day",
    )


def _silver_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--strict", action="store_true", help="stop at an unreadable value"
    )
    _since_argument(command)


def _json_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--json-lines",
        action="store_true",
        help="customer files hold a record per line, no array",
    )


def _files_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "entity", choices=[entity.name for entity in DATABASE_ENTITIES]
    )
    command.add_argument("files", help="a file or a folder of files")


def _bronze_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--bronze",
        help="a Bronze folder that another tool fills, with a subfolder per entity",
    )
    command.add_argument(
        "--header",
        nargs=2,
        action="append",
        metavar=("COLUMN", "NAME"),
        help="what its CSV files call a column",
    )
    _json_argument(command)


def _output_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(action: Callable, *shared: Callable, **options) -> argparse.ArgumentParser:
        command = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__, **options
        )
        command.set_defaults(action=action)
        for add_arguments in shared:
            add_arguments(command)
        return command

    add(
        run,
        _warehouse_arguments,
        _time_argument,
        _source_arguments,
        _lookback_argument,
        _silver_arguments,
    )
    add(
        bronze,
        _warehouse_arguments,
        _time_argument,
        _source_arguments,
        _lookback_argument,
    )
    add(
        silver,
        _warehouse_arguments,
        _time_argument,
        _bronze_arguments,
        _lookback_argument,
        _silver_arguments,
    )
    add(
        quarantine,
        _warehouse_arguments,
        _time_argument,
        _bronze_arguments,
        _since_argument,
    )
    add(layouts, _files_arguments, _output_argument)
    add(publish, _warehouse_arguments).add_argument(
        "database", help="the catalog database that is to hold the views"
    )
    add(reset, _warehouse_arguments).add_argument("layer", choices=["silver", "gold"])
    add(status, _warehouse_arguments, _output_argument)
    add(unused, _warehouse_arguments)
    add(sql, _warehouse_arguments, _output_argument).add_argument("statement")

    command = add(gold, _warehouse_arguments, _time_argument)
    command.add_argument(
        "--surrogate-keys",
        action="store_true",
        help="also keep a copy of the star with integer keys",
    )

    command = add(history, _warehouse_arguments, _bronze_arguments)
    command.add_argument(
        "--publish",
        action="store_true",
        help="replace Silver and Gold policies and claims with it",
    )

    command = add(dashboard, _warehouse_arguments, _output_argument)
    command.add_argument("--as-of", type=date.fromisoformat, help="an earlier day")

    command = add(mark, _warehouse_arguments)
    command.add_argument("name", choices=WATERMARK_NAMES)
    command.add_argument("time", type=datetime.fromisoformat)

    command = add(stream, _warehouse_arguments, _json_argument)
    command.add_argument("job", choices=STREAM_JOBS)
    command.add_argument(
        "inboxes", help="a folder with a subfolder of CSV or JSON files per entity"
    )
    command.add_argument(
        "--parquet", action="store_true", help="the files are Parquet, as in an archive"
    )
    command.add_argument(
        "--interval",
        help='keep running and look for files this often, such as "1 minute"',
    )

    command = add(bulk, _files_arguments)
    command.add_argument("tables", help="the folder of the source tables")
    command.add_argument("--delimiter", default="|")

    queries = discover_queries()
    listing = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in queries.items()
    )
    command = add(
        query,
        _output_argument,
        epilog=listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    command.add_argument("folder", help="an archive or a warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    return arguments.action(build_session(), arguments) or 0
