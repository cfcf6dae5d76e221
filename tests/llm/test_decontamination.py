import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimhouse.llm import decontamination as module
from claimhouse.llm.crosscheck import BENCHMARK_LEAKS_SQL
from claimhouse.llm.decontamination import (
    drop_contaminated,
    min_signature_bits,
    with_leaks,
)
from claimhouse.llm.queries import benchmark_leaks
from tests.llm.support import (
    replace_random_words,
    random_ideographs,
    run_with_empty_input_check,
    random_words,
    run_duckdb,
    shingles,
)
from tests.support import make_df, rows_of

DOCS_DDL = "doc_id long, text string, row string, leaks string"
ITEMS_DDL = "item_id long, text string"


def text_shingles(text: str | None, width: int = 5) -> set:
    return shingles(re.findall(r"[^\W_]+", (text or "").casefold()), width)


@pytest.mark.parametrize("block_bytes", [1 << 24, 4000])
def test_leak_detection_matches_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(module, "BLOCK_BYTES", block_bytes)
    rng = random.Random(2)
    tokenized_items = [
        random_words(rng, count, "bb")
        for count in (5, 6, 8, 9, 12, 15, 20, 24, 36, 50, 70, 300)
    ]
    items = [
        *enumerate(map(" ".join, tokenized_items)),
        (20, None),
        (21, "?!"),
        (22, "Too short"),
    ]
    texts = [
        None,
        "",
        "too, SHORT",
        "this is too short to count",
        "!! ".join(tokenized_items[4] + tokenized_items[7]).upper(),
    ]
    for item in tokenized_items:
        for pad_length, excerpt in (
            (10_000, item),
            (75, replace_random_words(rng, item, 1)),
            (0, item[: len(item) * 4 // 5]),
            (5, item[:-1]),
        ):
            texts.append(
                " ".join(
                    random_words(rng, pad_length)
                    + excerpt
                    + random_words(rng, pad_length)
                )
            )
    rows = [(i or None, text, "kept", "replaced") for i, text in enumerate(texts)]
    rows.append(rows[-1])

    benchmark_df = make_df(spark, ITEMS_DDL, *items, items[0])
    result = run_with_empty_input_check(
        spark, DOCS_DDL, rows, lambda docs: with_leaks(docs, benchmark_df)
    )

    def compute_expected_leaks(text: str | None) -> tuple:
        doc_shingles = set().union(
            *(text_shingles(text, width) for width in range(1, 6))
        )
        containment_scores = (
            (item_id, len(item_shingles & doc_shingles) / len(item_shingles))
            for item_id, item in items
            if (item_shingles := text_shingles(item))
        )
        return tuple(pair for pair in containment_scores if pair[1] >= 0.75)

    actual = Counter(
        (row.doc_id, row.row, tuple(map(tuple, row.leaks))) for row in result
    )
    assert actual == Counter(
        (row[0], "kept", compute_expected_leaks(row[1])) for row in rows
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs = make_df(
        spark,
        DOCS_DDL,
        (1, "x a b c d e y", "r", "l"),
        (2, "a b c d", "r", "l"),
        (3, None, None, None),
    )
    assert (
        rows_of(drop_contaminated(docs, make_df(spark, ITEMS_DDL, (None, "a b c d e"))))
        == rows_of(docs)[1:]
    )
    assert rows_of(drop_contaminated(docs, make_df(spark, ITEMS_DDL))) == rows_of(docs)


def test_detects_item_in_text_without_spaces(spark):
    rng = random.Random(4)
    item, prefix, suffix = (random_ideographs(rng, count) for count in (30, 2000, 2000))
    docs = make_df(
        spark,
        "doc_id long, text string",
        (1, f"{prefix}{item[:9]}，{item[9:]}{suffix}"),
        (2, prefix + suffix),
    )
    assert [
        row.doc_id
        for row in drop_contaminated(
            docs, make_df(spark, ITEMS_DDL, (0, item))
        ).collect()
    ] == [2]


def test_detects_items_shorter_than_shingle_width(spark, tmp_path):
    items = ["Zed", "b c", "c d e", "d e f g", "a b c d e", "?"]
    texts = ["a B, c d e f g h", "c b d e f", "zed zed", "zeds b", "c", None]
    pq.write_table(
        pa.table({"item_id": range(6), "text": items}), tmp_path / "benchmark.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": range(6), "text": texts}), tmp_path / "documents.parquet"
    )
    leaks_df = benchmark_leaks(spark, str(tmp_path))
    assert [row.item_ids for row in leaks_df.orderBy("doc_id").collect()] == [
        [1, 2, 3, 4],
        [],
        [0],
        [],
        [],
        [],
    ]
    assert rows_of(leaks_df) == sorted(run_duckdb(str(tmp_path), BENCHMARK_LEAKS_SQL))


def test_signature_bits_increase_with_document_size_and_decrease_with_item_size():
    assert (
        min_signature_bits(200, 2**12, 1e-6)
        < min_signature_bits(200, 2**16, 1e-6)
        < 16
        < min_signature_bits(3, 2**16, 1e-6)
    )


def test_benchmark_leaks_match_sql_on_sample_data(spark, sample_archive):
    assert rows_of(benchmark_leaks(spark, sample_archive)) == sorted(
        run_duckdb(sample_archive, BENCHMARK_LEAKS_SQL)
    )
