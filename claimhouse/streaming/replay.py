"""Backfill a new streaming job by replaying historical landings."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    percentile_approx,
    unix_date,
)

from claimhouse.entities import Entity
from claimhouse.operators.shaping import union_by_name
from claimhouse.session import map_in_parallel, run_in_parallel
from claimhouse.sources.folders import Folder
from claimhouse.streaming.job import StreamJob


def _batch_filters(source_dfs: Iterable[DataFrame], num_batches: int) -> list[Column]:
    """Return filters that split landing dates into ranges with similar row counts. A landing is never split."""
    landed_at = col("landed_at")
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    end_days = percentile_approx(unix_date(landed_at.cast("date")), quantiles, 100)
    end_days = (
        union_by_name(df.select(landed_at) for df in source_dfs)
        .agg(end_days)
        .first()[0]
        or []
    )

    boundaries = [
        date_from_unix_date(lit(day + 1)).cast("timestamp_ntz")
        for day in sorted(set(end_days[:-1]))
    ]
    lower_bounds = [lit(True), *(landed_at >= boundary for boundary in boundaries)]
    upper_bounds = [*(landed_at < boundary for boundary in boundaries), lit(True)]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]


def _staging_path(entity: Entity) -> str:
    return f"next_wave/{entity.name}"


def replay(
    job: StreamJob, read_landed: Callable[[Entity], DataFrame], num_batches: int = 3
) -> dict[Entity, str]:
    """Replay whole landings from `read_landed` into a new job, in order, and return its input directories for reuse.

    The job stops after each micro-batch and restarts from its checkpoint. The next batch is staged concurrently
    and moved into the input directory only once it is fully written.
    """
    root = Folder(job.spark, job.path)
    unused_columns = {
        entity: set(entity.source.names) - set(columns)
        for entity, columns in job.inputs.items()
    }
    source_dfs = {
        entity: read_landed(entity).drop(*columns)
        for entity, columns in unused_columns.items()
    }
    input_dirs = {entity: root / f"inbox/{entity.name}" for entity in source_dfs}

    def stage_batch(batch_filter: Column) -> None:
        map_in_parallel(
            job.spark,
            lambda entity: source_dfs[entity]
            .where(batch_filter)
            .write.parquet(root / _staging_path(entity)),
            source_dfs,
        )

    def process_available() -> None:
        job.start(input_dirs).awaitTermination()

    def publish_batch(batch_index: int) -> None:
        for entity in source_dfs:
            root.make(f"inbox/{entity.name}")
            root.rename(
                _staging_path(entity), f"inbox/{entity.name}/wave-{batch_index}"
            )

    first_filter, *remaining_filters = _batch_filters(source_dfs.values(), num_batches)
    stage_batch(first_filter)
    publish_batch(0)
    for batch_index, batch_filter in enumerate(remaining_filters, start=1):
        run_in_parallel(
            job.spark, process_available, partial(stage_batch, batch_filter)
        )
        publish_batch(batch_index)
    process_available()
    return input_dirs
