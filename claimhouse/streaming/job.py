"""Base class for streaming jobs that read file streams and update each output table exactly once per micro-batch.

A claim can change years after it was last seen, so no watermark could safely evict its state, and dashboards must be
able to query that state. Jobs therefore keep state in Parquet tables bucketed by key. Each micro-batch is shuffled to
match the buckets and merged without shuffling the existing data.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from claimhouse.entities import Entity
from claimhouse.operators.shaping import union_by_name
from claimhouse.session import map_in_parallel
from claimhouse.sources.archive import flatten_landed_rows, get_landed_schema
from claimhouse.sources.bronze_files import read_bronze_files
from claimhouse.sources.folders import Folder
from claimhouse.sources.tables import StagedWrite, Table
from claimhouse.sources.warehouse import Warehouse

# By default Spark ignores files over a week older than the newest one. Late-arriving files must still be processed.
MAX_FILE_AGE = "36500d"

# Without this setting, even a tiny cached result is written as one file per shuffle partition.
COALESCE_CACHED_PLAN_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


@dataclass(frozen=True)
class TableUpdate:
    """A target table, the rows to write and the function that stages them. Defaults to a full overwrite."""

    table: Table
    rows: DataFrame
    write: Callable[[Table, DataFrame], StagedWrite] = Table.stage

    def stage(self) -> StagedWrite:
        return self.write(self.table, self.rows.select(self.table.schema.names))


class StreamJob(ABC):
    """A streaming job. Its checkpoint and job-specific tables are stored in the warehouse under `streams/<name>`."""

    # The flattened Bronze columns that the job reads for each entity.
    inputs: Mapping[Entity, Sequence[str]]

    # The tables that the job writes.
    tables: Sequence[Table]

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.folder = f"streams/{name}"
        self.path = f"{warehouse.path}/{self.folder}"
        self.batch_note = f"{name}_batch_id"
        self._cached: list[DataFrame] = []

    @abstractmethod
    def updates(self, batch_df: DataFrame) -> list[TableUpdate]:
        """Build a micro-batch's updates from the pre-batch table state. The `entity` column gives each row's source.

        Updates are committed in order, and the job may stop between any two commits. An update may therefore depend on
        its own table and on later ones, which are still unchanged on replay, but never on earlier ones.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has committed so far."""

    def shared(self, df: DataFrame) -> DataFrame:
        """Cache a reused DataFrame until the end of the micro-batch, so it is computed only once."""
        self._cached.append(df.persist())
        return df

    def rows_of(self, entity: Entity, batch_df: DataFrame) -> DataFrame:
        """Select one entity's rows and input columns from a micro-batch."""
        return batch_df.where(col("entity") == entity.name).select(*self.inputs[entity])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently. Each commit records the batch id, so a replay skips committed updates."""
        last_batch_ids = {
            table: table.notes.get(self.batch_note, -1) for table in self.tables
        }
        if max(last_batch_ids.values()) > batch_id:
            raise RuntimeError(
                f"The tables of {self.path} are ahead of its checkpoint. Start under a new name."
            )

        # Each streaming query has its own session, so this setting does not affect the caller's session.
        batch_df.sparkSession.conf.set(COALESCE_CACHED_PLAN_CONF, True)
        try:
            pending_updates = [
                update
                for update in self.updates(batch_df)
                if last_batch_ids[update.table] < batch_id
            ]
            staged_writes = map_in_parallel(
                self.spark, TableUpdate.stage, pending_updates
            )
        finally:
            while self._cached:
                self._cached.pop().unpersist()
        for staged_write in staged_writes:
            staged_write.noting(**{self.batch_note: batch_id}).publish()

    def start(
        self,
        inboxes: Mapping[Entity, str],
        interval: str | None = None,
        max_files_per_batch: int | None = None,
        raw_files: bool = False,
        json_arrays: bool = True,
    ) -> StreamingQuery:
        """Start a query that processes the input files not yet recorded in the checkpoint.

        Move each landing into its input directory atomically, as a single file or a whole folder.

        Args:
            inboxes: The input directory for each entity.
            interval: The trigger interval, such as "1 minute". If omitted, the query stops once it has caught up.
            max_files_per_batch: The file limit per micro-batch. This can split a landing across batches, so use it
                only with jobs that accept arbitrary batch boundaries.
            raw_files: Whether the files are CSV or JSON for `read_bronze_files`, rather than archive-format Parquet.
            json_arrays: Whether each raw customer file holds one JSON array, rather than one record per line.
        """
        has_commits = any(self.batch_note in table.notes for table in self.tables)
        if has_commits and not Folder(self.spark, self.path).exists("checkpoint"):
            raise RuntimeError(
                f"The tables of {self.path} have lost their checkpoint. Start under a new name."
            )
        options = {"recursiveFileLookup": True, "maxFileAge": MAX_FILE_AGE}
        if max_files_per_batch:
            options["maxFilesPerTrigger"] = max_files_per_batch

        def read_stream(entity: Entity) -> DataFrame:
            reader = self.spark.readStream.options(**options)
            if raw_files:
                df = read_bronze_files(reader, inboxes[entity], entity, json_arrays)
            else:
                df = flatten_landed_rows(
                    entity,
                    reader.schema(get_landed_schema(entity)).parquet(inboxes[entity]),
                )
            return df.select(*self.inputs[entity], lit(entity.name).alias("entity"))

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            union_by_name(map(read_stream, self.inputs))
            .writeStream.foreachBatch(self.process)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.path}/checkpoint").start()
