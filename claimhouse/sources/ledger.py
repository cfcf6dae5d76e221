"""A commit log that stores small, versioned state as numbered JSON files so that each update is atomic."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from claimhouse.sources.folders import Folder


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. This commit had no effect, so the job is safe to retry."""


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


class CommitLog:
    """An append-only log of immutable entries, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._seen: tuple[int, dict[str, Any]] = (0, {})

    def _is_free(self, version: int) -> bool:
        return not self._folder.exists(_commit_file_name(version))

    def entry(self, version: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(_commit_file_name(version)))

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its entry, or `(0, {})` if empty. Uses binary search to avoid listing files."""
        cached_version, entry = self._seen
        step = 1
        while not self._is_free(cached_version + step):
            step *= 2
        latest_version = cached_version + bisect_left(
            range(cached_version + 1, cached_version + step), True, key=self._is_free
        )
        if latest_version > cached_version:
            entry = self.entry(latest_version)
            self._seen = (latest_version, entry)
        return latest_version, entry

    def append(self, entry: dict[str, Any], after: int) -> None:
        """Atomically commit `entry` as version `after + 1`. Readers never see a partial entry."""
        temp_file = f"draft-{uuid.uuid4().hex}"
        self._folder.write_text(temp_file, json.dumps(entry, indent=1))
        try:
            self._folder.rename(temp_file, _commit_file_name(after + 1))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self._folder.path} has moved on since version {after}."
            ) from error
