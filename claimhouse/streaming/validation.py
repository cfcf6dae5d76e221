"""Per-landing Bronze validation, so that a bad file is reported as soon as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from claimhouse.entities import Entity
from claimhouse.functions.measures import sum_counts
from claimhouse.operators.shaping import union_by_name
from claimhouse.quality.validation import (
    LANDING_VALIDATION_STAGE,
    blank_count_columns,
    bronze_status,
    build_failure_records,
)
from claimhouse.schemas import BIGINT, TEXT, TIMESTAMP, VALIDATION_LOG_SCHEMA, columns
from claimhouse.sources.bronze_files import timestamp_ntz_literal
from claimhouse.sources.tables import Table
from claimhouse.sources.warehouse import Warehouse
from claimhouse.streaming.job import StreamJob, TableUpdate
from claimhouse.vocabulary import FAIL


class LandingValidation(StreamJob):
    """Track validation counts and a status for each policy or claims landing, and log each failed landing once.

    Rows may arrive out of order and across micro-batches. All counts are additive, including duplicates: a batch's
    duplicate count is its row count minus the number of distinct keys not previously seen in the same landing.
    """

    def __init__(self, warehouse: Warehouse, name: str, entity: Entity):
        super().__init__(warehouse, name)
        self.entity = entity
        self.inputs = {entity: [entity.key, *entity.profiled.values(), "landed_at"]}
        self._counters = ["row_count", "null_pk", "duplicate_pk", *entity.profiled]
        schema = columns(
            landed_at=TIMESTAMP,
            **dict.fromkeys(self._counters, BIGINT),
            check_status=TEXT,
        )
        self.log = warehouse.table(
            f"{self.folder}/validation_log", VALIDATION_LOG_SCHEMA
        )
        self.report = warehouse.table(f"{self.folder}/report", schema)
        self.seen = warehouse.table(
            f"{self.folder}/seen_keys",
            columns(**{entity.key: TEXT}, landed_at=TIMESTAMP),
        )
        self.tables = [self.log, self.report, self.seen]

    def _seen_around(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored keys in the batch's `landed_at` range. The filter lets the scan skip other landings' files."""
        min_ts, max_ts = batch_df.agg(F.min("landed_at"), F.max("landed_at")).first()
        seen_keys_df = self.seen.read()
        return seen_keys_df.where(
            col("landed_at").between(
                timestamp_ntz_literal(min_ts), timestamp_ntz_literal(max_ts)
            )
            if min_ts
            else lit(False)
        )

    def updates(self, batch_df: DataFrame) -> list[TableUpdate]:
        entity = self.entity
        batch_df = self.shared(batch_df)
        previous_report_df = self.report.read()
        keys_df = batch_df.select(self.seen.schema.names).dropna()
        new_keys_df = self.shared(
            keys_df.distinct().join(
                self._seen_around(batch_df), keys_df.columns, "left_anti"
            )
        )

        batch_counts_df = batch_df.groupBy("landed_at").agg(
            count("*").alias("row_count"),
            count("*").alias("duplicate_pk"),
            *blank_count_columns(entity),
        )
        report_df = (
            union_by_name(
                [
                    batch_counts_df,
                    new_keys_df.select("landed_at", lit(-1).alias("duplicate_pk")),
                    previous_report_df,
                ]
            )
            .groupBy("landed_at")
            .agg(*(sum_counts(name).alias(name) for name in self._counters))
            .select("*", bronze_status(entity))
        )

        already_logged_df = previous_report_df.where(col("check_status") == FAIL)
        unlogged_df = batch_counts_df.join(
            already_logged_df, "landed_at", "left_anti"
        ).withColumns(
            {
                "check_status": bronze_status(entity),
                "entity": lit(entity.name),
                "table_name": lit(entity.name),
                "run_id": concat(lit("landing "), col("landed_at").cast("string")),
                "run_date": col("landed_at").cast("date"),
            }
        )
        return [
            TableUpdate(
                self.log,
                build_failure_records(unlogged_df, LANDING_VALIDATION_STAGE),
                Table.stage_addition,
            ),
            TableUpdate(self.report, report_df),
            TableUpdate(self.seen, new_keys_df, Table.stage_addition),
        ]

    def result(self) -> DataFrame:
        return self.report.read()
