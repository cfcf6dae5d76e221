"""Bulk load delimited files into a typed source table with a unique key."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from claimhouse.entities import Entity
from claimhouse.operators.dedup import first_per_key
from claimhouse.schemas import MONEY
from claimhouse.session import materialize_with_metric, run_in_parallel
from claimhouse.sources.delimited import parse_lines
from claimhouse.sources.loaded import REJECTED_LINES_SCHEMA, LoadedTables


@dataclass(frozen=True)
class BulkLoadResult:
    """Load metrics. The three counts sum to the lines read. `amount_total` is None if the source amount is a string."""

    entity: str
    loaded_rows: int
    rejected_lines: int
    duplicate_lines: int
    max_modified: date | None
    amount_total: Decimal | None


def bulk_load(
    target: LoadedTables, entity: Entity, lines_df: DataFrame, delimiter: str = "|"
) -> BulkLoadResult:
    """Overwrite an entity's table with the first valid line per key, and write invalid lines to its rejects table.

    `lines_df` has `file_name`, `position` and `line` columns. It is read and parsed only once.
    """
    bad_line = when(col("problem").isNotNull(), col("line")).alias("line")
    parsed_df = parse_lines(entity, lines_df, delimiter).select(
        "file_name", "position", "record", "problem", bad_line
    )
    parsed_df, line_count = materialize_with_metric(
        parsed_df, "parsed_lines", count("*")
    )
    valid_df = parsed_df.where(col("problem").isNull()).select(
        "record.*", "file_name", "position"
    )
    deduplicated_df = first_per_key(
        valid_df, [entity.key], ["file_name", "position"]
    ).select(entity.source.names)
    rejected_df = parsed_df.where(col("problem").isNotNull()).select(
        REJECTED_LINES_SCHEMA.names
    )

    metric_exprs = {"max_modified": F.max("modified_date")}
    if entity.source[entity.amount].dataType == MONEY:
        metric_exprs["amount_total"] = F.sum(entity.amount)
    loaded_metrics, rejected_metrics = run_in_parallel(
        target.spark,
        lambda: target.table(entity).replace(deduplicated_df, **metric_exprs),
        lambda: target.rejected(entity).replace(rejected_df),
    )
    return BulkLoadResult(
        entity=entity.name,
        loaded_rows=loaded_metrics["rows"],
        rejected_lines=rejected_metrics["rows"],
        duplicate_lines=line_count - loaded_metrics["rows"] - rejected_metrics["rows"],
        max_modified=loaded_metrics["max_modified"],
        amount_total=loaded_metrics.get("amount_total"),
    )
