"""Tests for scratch paths and concurrent Spark actions."""

from __future__ import annotations

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from claimhouse.session import materialize, new_scratch_path, run_in_parallel


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert new_scratch_path(spark, "step") != new_scratch_path(spark, "step")
    files = materialize(spark.range(3), "step").inputFiles()
    assert files and all(file.startswith(checkpoint_dir.as_uri()) for file in files)


def test_checkpoint_dir_is_required_except_in_local_mode():
    def make_fake_session(master: str) -> SimpleNamespace:
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert Path(new_scratch_path(make_fake_session("local[8]"), "step")).parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn"), "step")


def test_run_in_parallel_waits_for_other_steps_before_raising(spark):
    completed = []

    def slow_step() -> None:
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1 / 0, slow_step)
    assert completed == ["slow"]
