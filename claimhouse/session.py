"""Spark session utilities: configuration, shared scratch space and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only; results do not depend on these settings.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Gold writes current and expired versions to two partitions. Concurrent writers avoid a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("claimhouse").config(
        map=DEFAULT_SPARK_CONF | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def under_settings(rows: DataFrame, settings: Mapping[str, str]) -> Iterator[DataFrame]:
    """Yield the DataFrame in an isolated session, so that `settings` do not affect the caller's other jobs."""
    spark = rows.sparkSession
    view_name = f"claimhouse_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if isolated_session.conf.get(key, None) != value:
            isolated_session.conf.set(key, value)
    rows.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="claimhouse-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path under `spark.checkpoint.dir`, which every executor can reach and which outlives any of them.

    Only a session that runs on one machine may leave the setting out; it gets a temporary folder instead.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = _get_local_scratch_dir().name
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing to shared scratch space. This also gives Spark accurate size statistics."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame, prefix: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize the DataFrame and compute one aggregate metric during the write, avoiding a second pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, metric.alias("value")), prefix
    )
    return materialized_df, observation.get["value"]


def map_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action for each item concurrently. A failure is raised only after all have finished."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent callables concurrently using `map_in_parallel`."""
    return map_in_parallel(spark, lambda step: step(), steps)


def create_small_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few records, such as a run report. Uses Arrow to avoid starting a Python worker."""
    arrow_table = pa.table(
        {name: [record.get(name) for record in records] for name in schema.names}
    )
    return spark.createDataFrame(arrow_table, schema)
