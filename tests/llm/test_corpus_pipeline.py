import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from claimhouse.llm.queries import read_table
from claimhouse.session import materialize, run_in_parallel
from tests.llm.support import replace_random_words, random_words

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
COLLIDING_COLUMNS = dict.fromkeys(
    ["row", "others", "lines_removed", "leaks", "document"], "kept"
)


def write_corpus(data_dir, texts: dict, benchmark_text: str) -> str:
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "aa" if doc_id != 2 else None,
            "n_chars": len(text or ""),
        }
        | COLLIDING_COLUMNS
        for doc_id, text in texts.items()
    ]
    schema = pa.schema(COLUMNS | dict.fromkeys(COLLIDING_COLUMNS, pa.string()))
    pq.write_table(
        pa.Table.from_pylist(rows + rows[:1], schema), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_text]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Return each stage's output for a small corpus, and the full pipeline's output for an empty corpus."""
    rng = random.Random(0)
    words = random_words(rng, 300)
    benchmark_text = " ".join(random_words(rng, 30))
    unique_text, filler_text, long_text = (
        " ".join(random_words(rng, count)) for count in (50, 50, 30_000)
    )
    texts = {
        1: " ".join(words) + "\nTheron ingly.",
        2: unique_text + "\nTHERON, INGLY!",
        3: " ".join(words) + "\nTheron ingly.",
        4: " ".join(replace_random_words(rng, words[:150], 2))
        + "\n"
        + " ".join(words[150:]),
        5: f"{filler_text} {benchmark_text}",
        6: None,
        7: "",
        8: "12345",
        None: long_text,
    }
    corpus_dir, empty_corpus_dir = (
        write_corpus(tmp_path_factory.mktemp("corpus"), corpus, benchmark_text)
        for corpus in (texts, {})
    )

    def collect_stage_outputs() -> dict:
        docs = read_table(spark, corpus_dir, "documents")
        outputs = {}
        for name, stage in corpus_pipeline.STAGES:
            docs = materialize(stage(spark, docs, corpus_dir), name)
            outputs[name] = docs.toArrow().sort_by("doc_id")
        return outputs

    return run_in_parallel(
        spark,
        collect_stage_outputs,
        lambda: corpus_pipeline.run(spark, empty_corpus_dir).toArrow(),
    )


def test_each_stage_drops_only_expected_documents(runs):
    assert {name: table["doc_id"].to_pylist() for name, table in runs[0].items()} == {
        "language_id": [1, 1, 2, 3, 4, 5, None],
        "line_dedup": [1, 1, 2, 4, 5, None],
        "near_duplicates": [1, 2, 5, None],
        "decontamination": [1, 2, None],
        "source_mixing": [1, 2, None],
    }


def test_filter_stages_preserve_schema_and_recompute_n_chars(runs):
    for table in list(runs[0].values())[:-1]:
        assert dict(
            zip(table.schema.names, table.schema.types)
        ) == COLUMNS | dict.fromkeys(COLLIDING_COLUMNS, pa.string())
        assert all(
            row["n_chars"] == len(row["text"])
            and COLLIDING_COLUMNS.items() <= row.items()
            for row in table.to_pylist()
        )
    assert "INGLY!" not in runs[0]["line_dedup"]["text"][2].as_py()


def test_dedup_keeps_only_unique_text_from_lightly_edited_copies(spark, tmp_path):
    rng = random.Random(1)
    # The original and its edited copy are synthetic test data.
    lines = [random_words(rng, count) for count in (12, 16, 20, 25, 30, 50) * 3]
    unique_text = " ".join(random_words(rng, 20))
    original = "\n".join(map(" ".join, lines))
    edited_copy = "\n".join(
        " ".join(replace_random_words(rng, line, i % 2)) for i, line in enumerate(lines)
    )
    data_dir = write_corpus(
        tmp_path, {1: original, 2: edited_copy, 3: f"{edited_copy}\n{unique_text}"}, ""
    )
    docs = corpus_pipeline.remove_repeated_lines(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    deduped_df = corpus_pipeline.remove_near_duplicates(
        spark, materialize(docs, "lines"), data_dir
    )
    assert {row.doc_id: row.text for row in deduped_df.collect()} == {
        1: original,
        3: unique_text,
    }


def test_empty_corpus_returns_empty_mix(runs):
    assert (
        runs[1].num_rows == 0
        and runs[1].schema.names == runs[0]["source_mixing"].schema.names
    )
