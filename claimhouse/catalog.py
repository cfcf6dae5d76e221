"""Registry of built-in queries. Each query takes a Spark session and the path of an archive directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimhouse.models import queries as models
from claimhouse.plans import queries as loads
from claimhouse.quality import queries as quality
from claimhouse.reports import queries as reports
from claimhouse.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    return {
        name: member
        for module in (loads, quality, reports, streams, models)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
