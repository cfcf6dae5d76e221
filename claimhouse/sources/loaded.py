"""Source tables loaded from delimited files, for a warehouse without a source database."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimhouse.entities import Entity
from claimhouse.operators.shaping import filter_after_watermark
from claimhouse.schemas import TEXT, columns
from claimhouse.sources.tables import Table

REJECTED_LINES_SCHEMA = columns(file_name=TEXT, line=TEXT, problem=TEXT)


@dataclass(frozen=True)
class LoadedTables:
    """Source tables populated by `bulk_load` and read during ingestion."""

    spark: SparkSession
    path: str

    def table(self, entity: Entity) -> Table:
        return Table(self.spark, f"{self.path}/{entity.name}", entity.source)

    def rejected(self, entity: Entity) -> Table:
        """Return the table of lines rejected by the latest load, with the reason for each."""
        return Table(
            self.spark, f"{self.path}/rejected/{entity.name}", REJECTED_LINES_SCHEMA
        )

    def extract(self, entity: Entity, after: datetime | None = None) -> DataFrame:
        """Return the full table, or only the rows modified after the given watermark."""
        df = self.table(entity).read()
        return df if after is None else filter_after_watermark(df, after)
