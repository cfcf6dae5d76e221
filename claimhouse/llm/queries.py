"""Queries that run each corpus operator with production settings on a directory of Parquet tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    crc32,
    lit,
)

from claimhouse.llm.capture_index import capture_histories
from claimhouse.llm.decontamination import with_leaks
from claimhouse.llm.embedding_dedup import dedup_embeddings
from claimhouse.llm.jaccard_join import near_duplicate_groups
from claimhouse.llm.language import fit_language_model, identify_language
from claimhouse.llm.licenses import format_labels, scan_licenses
from claimhouse.llm.line_dedup import dedup_lines
from claimhouse.llm.mixing import mix_sources, round_robin_weights, word_count
from claimhouse.llm.warc import read_warc, write_warc
from claimhouse.session import materialize, new_scratch_path

SOURCE_WEIGHTS = round_robin_weights(1, 2, 3)

# All pages come from a single crawl and are archived with its timestamp.
CRAWL_TIME = datetime(2026, 1, 31, tzinfo=timezone.utc)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix with round-robin source weights 1, 2, 3."""
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mixed = mix_sources(materialize(sizes, "sizes"), SOURCE_WEIGHTS, col("size"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages, holding a quarter of the documents out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    prediction = identify_language(
        spark, fit_language_model(docs.where(~is_held_out)), "text"
    )
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions.select("doc_id", "held_out", "prediction.*")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of earlier lines in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum containment score and matching benchmark item IDs."""
    docs_with_leaks = with_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return docs_with_leaks.select(
        "doc_id",
        (array_size("leaks") > 0).alias("contaminated"),
        coalesce(array_max("leaks.containment"), lit(0.0)).alias("containment"),
        col("leaks.item_id").alias("item_ids"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC files and return each page's record and position in its capture history."""
    warc_dir = new_scratch_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir, lit(CRAWL_TIME))
    index = capture_histories(read_warc(spark, warc_dir, with_payloads=False))
    return index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to a near-duplicate group within its label, using a cosine similarity threshold of 0.98."""
    return dedup_embeddings(read_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences each document names. The three base names count even if a more specific rule suppresses them."""
    scanned = read_table(spark, data_dir, "documents").select(
        "doc_id", scan_licenses("text").alias("scan")
    )
    base_detections = F.filter(
        "scan.detections", lambda detection: detection["kind"] == "base"
    )
    unsuppressed_detections = F.filter(
        "scan.detections", lambda detection: ~detection["suppressed"]
    )
    return scanned.select(
        "doc_id",
        "scan.n_words",
        array_size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        format_labels(base_detections).alias("base_labels"),
        format_labels(concat(base_detections, unsuppressed_detections)).alias("labels"),
        coalesce(array_max(unsuppressed_detections["confidence"]), lit(0.0)).alias(
            "score"
        ),
    )
