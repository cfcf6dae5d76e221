"""A micro-batch sorts only the stored rows whose keys appear in the batch."""

from __future__ import annotations

from pyspark.sql.functions import lit

from claimhouse.entities import CLAIMS
from claimhouse.streaming import layers
from claimhouse.streaming.catalog import create_stream_job
from claimhouse.streaming.job import COALESCE_CACHED_PLAN_CONF
from tests.support import bronze, landed, rows_of, settings


def test_versions_are_rebuilt_only_for_keys_in_batch(spark, warehouse, monkeypatch):
    job = create_stream_job(warehouse, "claim_history")
    original_build = layers.build_versions
    rebuilt_keys = []

    def spy_build_versions(landings, key, tracked, stored):
        rebuilt_keys.append(rows_of(stored, key))
        return original_build(landings, key, tracked, stored)

    monkeypatch.setattr(layers, "build_versions", spy_build_versions)
    for batch_id, (day, status, keys) in enumerate(
        [("2024-01-05", "Open", "ABC"), ("2024-02-05", "Closed", "BD")]
    ):
        batch_df = bronze(
            spark,
            CLAIMS,
            *(landed(CLAIMS, key, day, day, claim_status=status) for key in keys),
        )
        # Outside a streaming query, processing a batch changes this config on the shared test session.
        with settings(spark, {COALESCE_CACHED_PLAN_CONF: "false"}):
            job.process(batch_df.withColumn("entity", lit(CLAIMS.name)), batch_id)
    assert rebuilt_keys == [[], [("B",)]]
    assert rows_of(
        job.result(), "claim_id", "version_no", "claim_status", "is_current"
    ) == [
        ("A", 1, "Open", 1),
        ("B", 1, "Open", 0),
        ("B", 2, "Closed", 1),
        ("C", 1, "Open", 1),
        ("D", 1, "Closed", 1),
    ]
