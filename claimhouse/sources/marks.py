"""Watermarks that track the progress of each incremental load."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date, datetime, time
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from claimhouse import schemas
from claimhouse.periods import INITIAL_WATERMARK
from claimhouse.session import create_small_dataframe
from claimhouse.sources.ledger import CommitLog


class Marks:
    """The watermark table. With only one entry per load, it is stored in a commit log and read without a Spark job."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._ledger = CommitLog(spark, path)
        self._lock = Lock()

    def all(self) -> dict[str, datetime]:
        return {
            name: datetime.fromisoformat(timestamp)
            for name, timestamp in self._ledger.latest()[1].items()
        }

    def get(self, name: str) -> datetime:
        """Return the named watermark, or `INITIAL_WATERMARK` if it is missing."""
        return self.all().get(name, INITIAL_WATERMARK)

    def read(self) -> DataFrame:
        """Return all watermarks as a DataFrame with `table_name` and `last_load_date` columns."""
        records = [
            {"table_name": name, "last_load_date": watermark}
            for name, watermark in self.all().items()
        ]
        return create_small_dataframe(self._spark, records, schemas.WATERMARK_SCHEMA)

    def _change(self, get_updates: Callable[[], dict[str, datetime]]) -> None:
        with self._lock:
            version, current_entry = self._ledger.latest()
            new_entry = current_entry | {
                name: watermark.isoformat() for name, watermark in get_updates().items()
            }
            if new_entry != current_entry:
                self._ledger.append(new_entry, version)

    def advance(self, name: str, day: date | None) -> datetime:
        """Advance a watermark to the start of `day`, never moving it backwards, and return its resulting value."""
        if day is not None:
            self._change(
                lambda: {name: max(self.get(name), datetime.combine(day, time.min))}
            )
        return self.get(name)

    def set(self, name: str, watermark: datetime) -> None:
        """Set a watermark to any value. Rewinding it makes the next load pick up late-arriving rows since that time."""
        self._change(lambda: {name: watermark})

    def create(self, names: Iterable[str]) -> None:
        """Initialize any missing watermarks to `INITIAL_WATERMARK`."""
        self._change(lambda: dict.fromkeys(names, INITIAL_WATERMARK) | self.all())

    def reset(self, names: Iterable[str]) -> None:
        """Reset the named watermarks to `INITIAL_WATERMARK`, forcing a full load on the next run."""
        self._change(lambda: dict.fromkeys(names, INITIAL_WATERMARK))

    def adopt(self, watermarks_df: DataFrame) -> None:
        """Import the entries of an external watermark table."""
        self._change(
            lambda: {
                row.table_name: row.last_load_date for row in watermarks_df.collect()
            }
        )
