"""JDBC reader for the source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from claimhouse.entities import Entity
from claimhouse.operators.shaping import conform_to_schema, filter_after_watermark


@dataclass(frozen=True)
class Database:
    """A JDBC source database, which must be reachable from every executor.

    Attributes:
        url: The JDBC URL.
        options: Additional options for Spark's JDBC reader, such as `user` and `password`.
        tables: Table name overrides by entity. The default is the entity's name.
        connections: The number of modified_date range partitions to read in parallel.
        predicates: SQL partition predicates to use instead, for entities whose modified_date is skewed.
            Every row must match exactly one predicate.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    tables: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    predicates: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def extract(self, entity: Entity, watermark: datetime | None = None) -> DataFrame:
        """Read a full table, or only rows modified after the watermark. The filter is pushed down to the database."""
        table = self.tables.get(entity.name, entity.name)
        if entity.name in self.predicates:
            df = self._reader().jdbc(
                self.url, table, predicates=list(self.predicates[entity.name])
            )
        else:
            df = (
                self._reader()
                .options(dbtable=table, **self._date_ranges(table, watermark))
                .load()
            )
        df = df.select(entity.source.names)
        return conform_to_schema(
            df if watermark is None else filter_after_watermark(df, watermark),
            entity.source,
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **{"url": self.url, "fetchsize": "10000", **self.options}
        )

    def _quoted_column(self, table: str, column_name: str) -> str:
        """Return the column name in the database's casing, quoted for its SQL dialect."""
        columns_by_lowercase = {
            column.lower(): column
            for column in self._reader().option("dbtable", table).load().columns
        }
        dialect = getattr(
            self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(self.url)
        return dialect.quoteIdentifier(columns_by_lowercase[column_name])

    def _date_ranges(self, table: str, watermark: datetime | None) -> dict[str, object]:
        """Return JDBC options that partition the read into equal modified_date ranges.

        Spark leaves the first and last partitions unbounded, so no rows are missed.
        """
        modified_col = self._quoted_column(table, "modified_date")
        bounds_query = f"SELECT MIN({modified_col}) AS first_day, MAX({modified_col}) AS last_day FROM {table}"
        min_date, max_date = self._reader().option("query", bounds_query).load().first()
        if min_date is not None and watermark is not None:
            min_date = max(min_date, watermark.date())
        if min_date is None or min_date >= max_date:
            return {}
        return {
            "partitionColumn": "modified_date",
            "lowerBound": min_date.isoformat(),
            "upperBound": (max_date + timedelta(days=1)).isoformat(),
            "numPartitions": self.connections,
        }
