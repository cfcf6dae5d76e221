"""PASS/FAIL validation of a table before the next layer is loaded from it, and logging of failed checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count,
    count_distinct,
    count_if,
    format_string,
    lit,
    localtimestamp,
    when,
)

from claimhouse.entities import Entity
from claimhouse.functions.text import is_blank
from claimhouse.operators.shaping import union_by_name
from claimhouse.schemas import BIGINT, TEXT, VALIDATION_LOG_SCHEMA, columns
from claimhouse.session import create_small_dataframe
from claimhouse.sources.tables import Table
from claimhouse.vocabulary import FAIL, PASS


@dataclass(frozen=True)
class ValidationStage:
    """Labels and message fragments used to log the failures of a validation stage."""

    layer: str
    check_name: str
    checked: str
    consequence: str


BRONZE_VALIDATION_STAGE = ValidationStage(
    "BRONZE",
    "Bronze Validation",
    checked="Bronze",
    consequence="its Silver load was skipped",
)
SILVER_VALIDATION_STAGE = ValidationStage(
    "GOLD",
    "Silver Validation",
    checked="Silver",
    consequence="its Gold load was skipped",
)
LANDING_VALIDATION_STAGE = ValidationStage(
    "BRONZE",
    "Landing Validation",
    checked="A landing of",
    consequence="it needs to be sent again",
)


def blank_count_columns(entity: Entity) -> list[Column]:
    """Return aggregate expressions that count blank values in the primary key and in each profiled column."""
    metric_columns = {"null_pk": entity.key, **entity.profiled}
    return [
        count_if(is_blank(column)).alias(metric)
        for metric, column in metric_columns.items()
    ]


def _validation_status(blocking_metrics: Sequence[str]) -> Column:
    has_failed = reduce(
        or_, (col(metric) > 0 for metric in blocking_metrics), col("row_count") == 0
    )
    return when(has_failed, FAIL).otherwise(PASS).alias("check_status")


def bronze_status(entity: Entity) -> Column:
    """Return FAIL if the metrics show no rows, a blank key or a blank required column. Duplicates are allowed."""
    return _validation_status(
        [
            "null_pk",
            *(
                metric
                for metric, column in entity.profiled.items()
                if column in entity.required
            ),
        ]
    )


def validate_bronze(entity: Entity, df: DataFrame) -> DataFrame:
    """Return one row with the table's quality metrics and `check_status`. Null keys also count as duplicates."""
    duplicate_count = count("*") - count_distinct(entity.key)
    metrics = df.agg(
        count("*").alias("row_count"),
        duplicate_count.alias("duplicate_pk"),
        *blank_count_columns(entity),
    )
    metric_names = ["row_count", "null_pk", "duplicate_pk", *entity.profiled]
    return metrics.select(
        lit(entity.name).alias("table_name"), *metric_names, bronze_status(entity)
    )


def validate_silver(entity: Entity, df: DataFrame) -> DataFrame:
    """Return one row with `row_count`, `null_pk` and `check_status`. An empty table or a blank key fails."""
    metrics = df.agg(
        count("*").alias("row_count"), count_if(is_blank(entity.key)).alias("null_pk")
    )
    return metrics.select(
        lit(entity.gold_name).alias("table_name"), "*", _validation_status(["null_pk"])
    )


def build_validation_report(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Union the `validate_bronze` results of several tables. Metrics that do not apply to a table are null."""
    report = union_by_name(validate_bronze(entity, df) for entity, df in tables.items())
    return report.select(
        *(name for name in report.columns if name != "check_status"), "check_status"
    )


def count_rows_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `row_count` for each table, for reconciliation between layers."""
    return union_by_name(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def collect_validation_result(validation: DataFrame) -> Row:
    """Collect the fields needed to allow or skip a load. Omitting the duplicate count avoids shuffling the keys."""
    return validation.select(
        "table_name", "row_count", "null_pk", "check_status"
    ).first()


def build_failure_records(checks: DataFrame, stage: ValidationStage) -> DataFrame:
    """Build a log record for each failed check. `checks` must also include `entity`, `run_id` and `run_date`."""
    message_template = f"{stage.checked} %s failed its check with %d rows and %d blank keys; {stage.consequence}."
    log_columns = {
        "layer": lit(stage.layer),
        "check_name": lit(stage.check_name),
        "expected_value": lit(None).cast("string"),
        "actual_value": lit(f"check_status = {FAIL}"),
        "error_message": format_string(
            message_template, "entity", "row_count", "null_pk"
        ),
        "logged_at": convert_timezone(None, lit("UTC"), localtimestamp()),
    }
    return (
        checks.where(col("check_status") == FAIL)
        .withColumns(log_columns)
        .select(VALIDATION_LOG_SCHEMA.names)
    )


def log_failures(
    log_table: Table,
    stage: ValidationStage,
    results: Mapping[Entity, Row],
    run_id: str,
    run_date: date,
) -> None:
    """Append one log record per failed table. Nothing is written if all tables passed."""
    if all(result.check_status == PASS for result in results.values()):
        return
    records = [
        {"entity": entity.name, **result.asDict()} for entity, result in results.items()
    ]
    schema = columns(
        entity=TEXT,
        table_name=TEXT,
        row_count=BIGINT,
        null_pk=BIGINT,
        check_status=TEXT,
    )
    checks = create_small_dataframe(log_table.spark, records, schema).withColumns(
        {"run_id": lit(run_id), "run_date": lit(run_date)}
    )
    log_table.add(build_failure_records(checks, stage))
