"""Build a training mix: language filtering, line deduplication, near-duplicate removal, decontamination, source mixing.

Each stage reads the previous stage's output and is materialized before the next one starts. The input directory
contains `documents.parquet` (`doc_id`, `text`, `lang`, `source`, `n_chars`) and `benchmark.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from claimhouse.llm.decontamination import drop_contaminated
from claimhouse.llm.jaccard_join import drop_near_duplicates
from claimhouse.llm.language import fit_language_model, identify_language
from claimhouse.llm.line_dedup import dedup_lines
from claimhouse.llm.mixing import mix_sources, explode_copies, word_count
from claimhouse.llm.passages import with_passages
from claimhouse.llm.queries import SOURCE_WEIGHTS, read_table
from claimhouse.session import materialize

# Low enough to accept bilingual text, but high enough to reject text that is equally likely in every language.
MIN_LANGUAGE_SCORE = 0.4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or match no language, using a model fitted on the labelled documents.

    If no documents are labelled, language cannot be identified, so every text containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(col("text").cast("string").rlike(r"\p{L}"))
    return docs.where(
        coalesce(identify_language(spark, model, "text")["score"], lit(0.0))
        >= MIN_LANGUAGE_SCORE
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen lines, recompute `n_chars` and drop documents that become blank as a result."""
    metadata = struct(*(f"`{name}`" for name in docs.columns if name != "text"))
    deduped_df = dedup_lines(docs.select("doc_id", "text", metadata.alias("others")))
    is_unchanged = col("lines_removed") == 0
    n_chars = when(is_unchanged, col("others.n_chars")).otherwise(length("text"))
    updated_columns = {"text": col("text"), "n_chars": n_chars}
    columns = [
        updated_columns.get(name, col("others")[name]).alias(name)
        for name in docs.columns
    ]
    return deduped_df.where(is_unchanged | col("text").rlike(r"\S")).select(columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item or a passage of one, since its other lines may have been removed.

    Texts without words are kept. If there are no benchmark items, all documents are kept.
    """
    return drop_contaminated(
        docs, with_passages(read_table(spark, sf_dir, "benchmark"))
    )


def mix_to_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample by source weight, returning zero to three rows per document. Texts without words are excluded."""
    return explode_copies(
        mix_sources(
            docs, SOURCE_WEIGHTS, word_count("text"), identity=("doc_id", "text")
        )
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_source_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
