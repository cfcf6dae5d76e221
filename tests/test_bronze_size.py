"""Tests for Bronze file compression."""

from __future__ import annotations

import gzip
from pathlib import Path

from claimhouse.entities import CLAIMS, ENTITIES
from claimhouse.plans.bronze import import_bronze, import_landings
from claimhouse.sources.formats import FileFormat
from tests.support import bronze, landed, rows_of


def test_bronze_tables_compress_to_under_half_size(spark, warehouse):
    import_bronze(
        warehouse,
        lambda entity: bronze(
            spark, entity, *(landed(entity, f"K{n}", None) for n in range(600))
        ),
    )
    for entity in ENTITIES:
        files = [
            file.read_bytes()
            for file in Path(warehouse.path, "bronze", entity.name).rglob("part-*")
        ]
        assert 2 * sum(map(len, files)) < sum(
            len(gzip.decompress(file)) for file in files
        )
        assert warehouse.bronze(entity).select(entity.key).distinct().count() == 600


def test_reads_mixed_compressed_and_uncompressed_batches(spark, warehouse, monkeypatch):
    def import_claim(claim_id: str, day: str) -> None:
        import_landings(
            warehouse,
            CLAIMS,
            bronze(
                spark, CLAIMS, landed(CLAIMS, claim_id, day, day, adjuster_notes=note)
            ),
        )

    note = 'a "b",\nc'
    with monkeypatch.context() as patch:
        patch.setattr(FileFormat, "gzipped", lambda file_format: file_format)
        import_claim("C1", "2024-01-05")
    import_claim("C2", "2024-02-05")
    assert rows_of(warehouse.bronze(CLAIMS), "claim_id", "adjuster_notes") == [
        ("C1", note),
        ("C2", note),
    ]
