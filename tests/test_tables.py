"""Tests for atomic table writes, the commit log and watermarks."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error
from pyspark.sql.types import StructType

from claimhouse.periods import INITIAL_WATERMARK
from claimhouse.session import map_in_parallel
from claimhouse.sources.bucketed import BucketedTable
from claimhouse.sources.ledger import ConcurrentWriteError, CommitLog
from claimhouse.sources.marks import Marks
from claimhouse.sources.tables import Table
from tests.support import make_df, rows_of

DDL = "id string, value int"


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "a table's folder")


@pytest.fixture(params=["plain", "partitioned", "bucketed"])
def open_table(request, spark, path):
    """Return a factory that reopens the same table on each call, simulating a job restart."""
    schema = StructType.fromDDL(DDL)
    if request.param == "bucketed":
        return lambda: BucketedTable(spark, path, schema, buckets=2)
    return lambda: Table(
        spark,
        path,
        schema,
        partition_by="value" if request.param == "partitioned" else None,
    )


def test_table_is_empty_before_first_write_and_after_clear(spark, open_table):
    assert open_table().read().schema == StructType.fromDDL(DDL)
    assert rows_of(open_table().read()) == []
    assert open_table().replace(
        make_df(spark, DDL, ("a", 1), ("b", 2)), top=F.max("value")
    ) == {"rows": 2, "top": 2}
    open_table().create()
    assert rows_of(open_table().read()) == [("a", 1), ("b", 2)]
    open_table().clear()
    assert rows_of(open_table().read()) == []


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, open_table):
    table = open_table()
    table.replace(make_df(spark, DDL, ("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", col("value") + 1))
    assert rows_of(snapshot_df) == [("a", 1)]
    assert rows_of(open_table().read()) == [("a", 2)]


def test_uncommitted_and_failed_writes_are_not_visible(spark, open_table):
    open_table().replace(make_df(spark, DDL, ("a", 1)))
    open_table().stage(make_df(spark, DDL, ("abandoned", 2))).noting(run="abandoned")
    failing_df = spark.range(1).select(
        raise_error("disk full").cast("string").alias("id"), lit(3).alias("value")
    )
    with pytest.raises(Exception, match="disk full"):
        open_table().replace(failing_df)
    assert rows_of(open_table().read()) == [("a", 1)]
    assert open_table().notes == {}


def test_second_concurrent_commit_is_rejected(spark, open_table):
    slow_write = open_table().stage(make_df(spark, DDL, ("slow", 1)))
    open_table().replace(make_df(spark, DDL, ("fast", 2)))
    with pytest.raises(ConcurrentWriteError):
        slow_write.publish()
    assert rows_of(open_table().read()) == [("fast", 2)]


def test_superseded_writes_are_listed_but_not_removed(spark, open_table):
    table = open_table()
    table.replace(make_df(spark, DDL, ("old", 1)))
    table.replace(make_df(spark, DDL, ("new", 1)))
    assert rows_of(spark.read.parquet(*table.unused_paths()), "id") == [("old",)]


def test_partition_overwrite_replaces_only_target_partition_even_with_empty_input(
    spark, path
):
    table = Table(spark, path, StructType.fromDDL(DDL), partition_by="value")
    for value, ids in ((1, ["a"]), (2, ["b"]), (3, ["c"]), (1, ["d"]), (2, [])):
        table.stage_partition(make_df(spark, "id string", *zip(ids)), value).publish()
    assert rows_of(table.read()) == [("c", 3), ("d", 1)]


def test_new_reader_finds_latest_commit_log_entry(spark, path):
    for version in range(12):
        assert CommitLog(spark, path).latest() == (
            version,
            {"number": version} if version else {},
        )
        CommitLog(spark, path).append({"number": version + 1}, after=version)


def test_watermarks_advance_monotonically_until_reset(spark, path):
    watermarks = Marks(spark, path)
    assert watermarks.advance("policy", None) == INITIAL_WATERMARK
    assert watermarks.advance("policy", date(2024, 5, 1)) == datetime(2024, 5, 1)
    assert watermarks.advance("policy", date(2024, 4, 1)) == datetime(2024, 5, 1)
    watermarks.create(["policy", "claims"])
    assert rows_of(Marks(spark, path).read()) == [
        ("claims", INITIAL_WATERMARK),
        ("policy", datetime(2024, 5, 1)),
    ]
    watermarks.reset(["policy"])
    assert Marks(spark, path).get("policy") == INITIAL_WATERMARK


def test_concurrent_watermark_updates_are_all_persisted(spark, path):
    watermarks = Marks(spark, path)
    map_in_parallel(
        spark,
        lambda day: watermarks.advance(f"table {day}", date(2024, 1, day)),
        range(1, 9),
    )
    assert len(Marks(spark, path).all()) == 8
