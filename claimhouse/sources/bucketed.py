"""Tables bucketed by their join key."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from claimhouse.operators.shaping import union_by_name
from claimhouse.schemas import drop_fields
from claimhouse.sources.folders import Folder
from claimhouse.sources.tables import Table

# Each folder read as a bucketed table adds a scan to the query plan. Beyond this limit, older folders are shuffled.
SCANS_BY_BUCKET = 8


class BucketedTable(Table):
    """A Parquet table hash-bucketed by its key, so that a merge shuffles only the incoming rows.

    Spark gets bucketing metadata only from its catalog, so reads and writes temporarily register an external table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        buckets: int,
        partition_by: str | None = None,
    ):
        super().__init__(spark, path, schema, partition_by=partition_by)
        self._key = schema.names[0]
        self._buckets = buckets

    def align(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self._buckets, self._key)

    def read_aligned(self) -> DataFrame:
        """Read the table hash-partitioned by its key.

        The key is temporarily renamed because Spark preserves bucketing through a union only if it is unqualified.
        """
        folders, temp_key = self.folders, "_bucket_key"
        older_folders = folders[:-SCANS_BY_BUCKET]
        recent_folders = folders[-SCANS_BY_BUCKET:]
        folder_groups = [
            group
            for group in (older_folders, *([folder] for folder in recent_folders))
            if group
        ] or [[]]
        scans = (
            self._scan(group)
            .withColumnRenamed(self._key, temp_key)
            .repartition(self._buckets, temp_key)
            for group in folder_groups
        )
        return (
            union_by_name(scans)
            .repartition(self._buckets, temp_key)
            .withColumnRenamed(temp_key, self._key)
        )

    @contextmanager
    def _external_table(self) -> Iterator[str]:
        table_name = f"claimhouse_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _write(self, rows: DataFrame, path: str) -> None:
        writer = self._format.write(rows).bucketBy(self._buckets, self._key)
        with self._external_table() as table_name:
            writer.saveAsTable(table_name, partitionBy=self._partition_by, path=path)
        Folder(self.spark, path).write_text("_buckets", str(self._buckets))

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the folders. A single folder uses its write-time bucket count, which may differ from the current one."""
        write_dir, _, partition = (
            folders[0].partition("/") if len(folders) == 1 else ("", "", "")
        )
        if not write_dir or not self._root.exists(f"{write_dir}/_buckets"):
            return super()._scan(folders)
        buckets = int(self._root.read_text(f"{write_dir}/_buckets"))
        location = (self._root / folders[0]).replace("\\", "\\\\").replace("'", "\\'")
        with self._external_table() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({drop_fields(self.schema, self._partition_by).toDDL()}) USING parquet "
                f"CLUSTERED BY ({self._key}) INTO {buckets} BUCKETS LOCATION '{location}'"
            )
            df = self.spark.table(table_name)
        if partition:
            column, _, value = partition.partition("=")
            df = df.withColumn(column, lit(value).cast(self.schema[column].dataType))
        return df.select(self.schema.names)
