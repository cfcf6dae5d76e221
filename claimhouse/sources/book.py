"""Views over an insurer's Bronze data, used as input to reports, audits and models."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from claimhouse.entities import Entity
from claimhouse.operators.records import (
    build_daily_history,
    get_first_records,
    get_distinct_keys,
    get_latest_records,
)


class BronzeSource(ABC):
    """Base class for sources of Bronze data, such as an archive or a warehouse."""

    @abstractmethod
    def bronze(self, entity: Entity) -> DataFrame:
        """Return the flattened raw rows, including landed_at if the entity is loaded incrementally."""

    def current(self, entity: Entity) -> DataFrame:
        """Return the latest cleansed record for each key."""
        return get_latest_records(entity, self.bronze(entity))

    def keys(self, entity: Entity) -> DataFrame:
        """Return the distinct keys of the records in `current`."""
        return get_distinct_keys(entity, self.bronze(entity))

    def first_seen(self, entity: Entity) -> DataFrame:
        """Return the earliest cleansed record for each key."""
        return get_first_records(entity, self.bronze(entity))

    def history(self, entity: Entity) -> DataFrame:
        """Return one cleansed record per key for each day it was modified."""
        return build_daily_history(entity, self.bronze(entity))
