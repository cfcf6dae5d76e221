from __future__ import annotations

import os
from pathlib import Path

import hypothesis
import pytest

from claimhouse.session import build_session
from claimhouse.sources.warehouse import Warehouse
from tests.messy import write_messy_archive
from tests.support import large_table_paths, write_archive

# Every example runs Spark jobs, so use a few examples with many rows each.
hypothesis.settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")

# The C2 JIT compiler is not worth its overhead on tiny inputs, and codegen quickly fills the default code cache.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.ui.explainMode": "simple",
            "spark.checkpoint.dir": str(base_dir / "scratch"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} {JVM_OPTIONS}",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample archives sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_archive(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_archive(tmp_path_factory) -> str:
    return write_messy_archive(tmp_path_factory.mktemp("messy"), seed=7)


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    with large_table_paths(spark):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
