"""File-based tables with atomic commits and snapshot isolation for readers.

A merge reads its own target, so overwriting that folder in place would destroy its input. Each write therefore goes
to a new folder, and a commit log entry then lists the folders that make up the table. Readers see a complete snapshot
from before or after the commit. Files left by an incomplete write are never referenced, so they are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from claimhouse.session import new_scratch_path, create_small_dataframe
from claimhouse.sources.folders import Folder
from claimhouse.sources.formats import PARQUET, FileFormat
from claimhouse.sources.ledger import CommitLog


@dataclass(frozen=True)
class StagedWrite:
    """A write that is complete on disk but not yet visible to readers.

    `measures` holds the write metrics: the row count under `rows`, plus any aggregates requested when staging.
    """

    ledger: CommitLog
    after: int
    entry: dict[str, Any]
    measures: dict[str, Any]
    notes: dict[str, Any] = field(default_factory=dict)

    def noting(self, **notes: Any) -> StagedWrite:
        """Return a copy of this write with additional metadata to store in the same commit."""
        return replace(self, notes=self.notes | notes)

    def publish(self) -> dict[str, Any]:
        """Commit the write, making it visible to readers, and return its metrics."""
        self.ledger.append(
            self.entry
            | {"notes": self.entry["notes"] | self.notes, "change": self.notes},
            self.after,
        )
        return self.measures


class Table:
    """A table with a declared schema. Reads return no rows until a write is committed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: FileFormat = PARQUET,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self._format = file_format
        self._partition_by = partition_by
        self._root = Folder(spark, path)
        self.path = self._root.path
        self._ledger = CommitLog(spark, self._root / "_ledger")

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._ledger.latest()[0]

    @property
    def folders(self) -> list[str]:
        """The data folders in the current snapshot, oldest first, relative to the table path."""
        return self._ledger.latest()[1].get("folders", [])

    @property
    def notes(self) -> dict[str, Any]:
        """The latest value of each metadata key committed since the table was last cleared."""
        return self._ledger.latest()[1].get("notes", {})

    def changes_since(self, version: int) -> list[dict[str, Any]]:
        """Return the metadata of each commit after `version`, oldest first."""
        return [
            self._ledger.entry(v).get("change", {})
            for v in range(version + 1, self.version + 1)
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(self.folders)

    def read_partition(self, value: object) -> DataFrame:
        """Read one partition without listing the files of the others."""
        suffix = f"/{self._partition_by}={value}"
        return self._scan(
            [folder for folder in self.folders if folder.endswith(suffix)]
        )

    def align(self, rows: DataFrame) -> DataFrame:
        """Co-partition `rows` with the table, if that avoids shuffling the table in a join."""
        return rows

    def read_aligned(self) -> DataFrame:
        """Read the full table with the partitioning that `align` produces."""
        return self.align(self.read())

    def stage(
        self,
        rows: DataFrame,
        keep: Callable[[str], bool] | None = None,
        **measures: Column,
    ) -> StagedWrite:
        """Stage an overwrite of the table, retaining the existing folders that match the `keep` predicate.

        `measures` are aggregate metrics to compute during the write.
        """
        version, entry = self._ledger.latest()
        write_dir = f"write=v{version + 1}-{uuid.uuid4().hex[:12]}"
        observation = Observation()
        metric_cols = [
            metric.alias(name)
            for name, metric in ({"rows": count("*")} | measures).items()
        ]
        self._write(rows.observe(observation, *metric_cols), self._root / write_dir)

        retained_folders = [
            folder for folder in entry.get("folders", []) if keep and keep(folder)
        ]
        next_entry = self._entry(
            retained_folders + self._folders_of(write_dir), entry.get("notes", {})
        )
        return StagedWrite(self._ledger, version, next_entry, observation.get)

    def stage_addition(self, rows: DataFrame, **measures: Column) -> StagedWrite:
        """Stage an append to the table."""
        return self.stage(rows, keep=lambda folder: True, **measures)

    def stage_partition(
        self, rows: DataFrame, value: object, **measures: Column
    ) -> StagedWrite:
        """Stage an overwrite of one partition. If `rows` is empty, the partition is dropped."""
        suffix = f"/{self._partition_by}={value}"
        rows = rows.withColumn(self._partition_by, lit(value))
        return self.stage(
            rows, keep=lambda folder: not folder.endswith(suffix), **measures
        )

    def replace(self, rows: DataFrame, **measures: Column) -> dict[str, Any]:
        """Stage and commit an overwrite, and return its metrics."""
        return self.stage(rows, **measures).publish()

    def add(self, rows: DataFrame, **measures: Column) -> dict[str, Any]:
        """Stage and commit an append, and return its metrics."""
        return self.stage_addition(rows, **measures).publish()

    def create(self) -> None:
        """Create an empty table if it does not already exist."""
        if self.version == 0:
            self.clear()

    def clear(self) -> None:
        """Commit an empty snapshot and reset the table's metadata. Data files are not deleted."""
        self._ledger.append(self._entry([], {}), self.version)

    def unused_paths(self) -> list[str]:
        """List the paths of superseded and uncommitted writes, for a retention job to delete while no load runs."""
        write_dirs = [
            name for name in self._root.subfolders("") if name.startswith("write=")
        ]
        all_folders = {
            folder for name in write_dirs for folder in self._folders_of(name)
        }
        return [
            self._root / folder for folder in sorted(all_folders - set(self.folders))
        ]

    def _folders_of(self, write_dir: str) -> list[str]:
        return (
            [
                f"{write_dir}/{partition}"
                for partition in self._root.subfolders(write_dir)
            ]
            if self._partition_by
            else [write_dir]
        )

    def _entry(self, folders: list[str], notes: dict[str, Any]) -> dict[str, Any]:
        return {
            "schema": self.schema.simpleString(),
            "folders": folders,
            "notes": notes,
        }

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self._format.read(self.spark.read, self.schema)
        paths = [self._root / folder for folder in folders]
        if self._partition_by:
            return reader.load(paths, basePath=self.path).select(self.schema.names)
        return reader.load(paths)

    def _write(self, rows: DataFrame, path: str) -> None:
        self._format.write(rows).save(path, partitionBy=self._partition_by)


class BatchTable(Table):
    """A table partitioned by `batch_name`. Appending a batch overwrites any earlier batch with the same name."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: FileFormat,
    ):
        super().__init__(spark, path, schema, file_format, partition_by="batch_name")

    def _entry(self, folders: list[str], notes: dict[str, Any]) -> dict[str, Any]:
        latest_by_partition = {folder.partition("/")[2]: folder for folder in folders}
        return super()._entry(list(latest_by_partition.values()), notes)


def store_in_scratch(rows: DataFrame, name: str) -> Table:
    """Write `rows` to a new table in the session's shared scratch space."""
    spark = rows.sparkSession
    table = Table(spark, new_scratch_path(spark, name), rows.schema)
    table.replace(rows)
    return table
