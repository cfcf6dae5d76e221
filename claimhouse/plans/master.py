"""End-to-end warehouse pipeline, from the sources to the Gold star schema."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from claimhouse.plans.bronze import (
    Landing,
    SourceSystem,
    import_bronze,
    run_bronze_layer,
)
from claimhouse.plans.gold import GoldRun, run_gold_layer
from claimhouse.plans.silver import SilverOptions, SilverRun, run_silver_layer
from claimhouse.session import run_in_parallel
from claimhouse.sources.book import BronzeSource
from claimhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class WarehouseRunResult:
    """Per-layer results of a run. Failures are recorded in the validation log under `run_id`."""

    run_id: str
    bronze: list[Landing]
    silver: list[SilverRun]
    gold: list[GoldRun]


def run_warehouse(
    warehouse: Warehouse,
    source: SourceSystem,
    customer_files: DataFrame,
    run_time: datetime,
    options: SilverOptions = SilverOptions(),
) -> WarehouseRunResult:
    """Initialize the warehouse as needed, ingest both feeds, then load Silver followed by Gold.

    A table that fails validation is skipped without blocking the others. An error aborts the run before the next layer.
    The lookback in `options` also applies to Bronze ingestion.
    """
    run_id = uuid.uuid4().hex
    warehouse.create()
    bronze_results = run_bronze_layer(
        warehouse, source, customer_files, run_time, options.lookback_days
    )
    silver_results = run_silver_layer(
        warehouse, run_time.date(), options=options, run_id=run_id
    )
    gold_results = run_gold_layer(warehouse, run_time.date(), run_id)
    return WarehouseRunResult(run_id, bronze_results, silver_results, gold_results)


def catch_up(
    warehouse: Warehouse, book: BronzeSource, run_dates: Sequence[date]
) -> list[GoldRun]:
    """Validate and load Silver and Gold for each past run date, using the Bronze data in `book` as of that date."""
    results = []
    for run_date in run_dates:
        run_id = uuid.uuid4().hex
        run_silver_layer(warehouse, run_date, book.bronze, run_id=run_id)
        results += run_gold_layer(warehouse, run_date, run_id)
    return results


def migrate(
    warehouse: Warehouse, book: BronzeSource, run_dates: Sequence[date]
) -> None:
    """Populate a new warehouse by importing all Bronze rows from `book` and running `catch_up` on them."""
    warehouse.create()
    run_in_parallel(
        warehouse.spark,
        lambda: import_bronze(warehouse, book.bronze),
        lambda: catch_up(warehouse, book, run_dates),
    )
