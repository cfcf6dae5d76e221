import random
from collections import Counter

import pytest

from claimhouse.llm import jaccard_join as module
from claimhouse.llm.crosscheck import JACCARD_JOIN_SQL, NEAR_DUPLICATE_DOCUMENTS_SQL
from claimhouse.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from claimhouse.llm.queries import near_duplicate_documents, read_table
from tests.llm.support import (
    brute_force_neighbors_and_components,
    replace_random_words,
    min_id,
    run_with_empty_input_check,
    random_words,
    run_duckdb,
    shingles,
)
from tests.support import make_df, rows_of

DOCS_DDL = "doc_id long, text string, key string, component_id string"


def corpus() -> list[tuple]:
    rng = random.Random(3)
    base_doc, passage, long_doc, boundary_doc = (
        random_words(rng, count) for count in (120, 60, 30_000, 44)
    )
    chain = [random_words(rng, 80)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 2))
    tokenized_docs = [
        *(replace_random_words(rng, base_doc, i % 5) for i in range(120)),
        *(passage + random_words(rng, count) for count in range(0, 60, 2)),
        *([rng.choice("ab") for _ in range(rng.randint(1, 60))] for _ in range(80)),
        *chain,
        *(
            long_doc,
            replace_random_words(rng, long_doc, 200),
            boundary_doc,
            boundary_doc[:34],
            boundary_doc[11:],
        ),
    ]
    texts = [
        *map(" ".join, tokenized_docs),
        None,
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "ÉÉ",
        "éé",
        "a b",
    ]
    rows = list(zip(rng.sample(range(-50, 10**4), len(texts)), texts))
    edge_cases = [
        rows[0],
        rows[0],
        (None, texts[1]),
        (None, "a text without an id"),
        (rows[2][0], "another text, same id"),
    ]
    return [(*row, "clash", "clash") for row in rows + edge_cases]


def brute_force(rows: list[tuple], threshold_pct: int, width: int) -> Counter:
    shingle_sets = [
        shingles((row[1] or "").encode().lower().split(), width) for row in rows
    ]
    neighbors, components = brute_force_neighbors_and_components(
        shingle_sets,
        lambda a, b: bool(a) and 100 * len(a & b) >= threshold_pct * len(a | b),
    )
    return Counter(
        (
            row[0],
            len(doc_shingles),
            min_id([rows[i][0] for i in component]),
            len(doc_neighbors),
        )
        for row, doc_shingles, doc_neighbors, component in zip(
            rows, shingle_sets, neighbors, components
        )
    )


def test_jaccard_join_matches_brute_force(spark):
    result = run_with_empty_input_check(spark, DOCS_DDL, corpus(), jaccard_join)
    assert Counter(row[:4] for row in result) == brute_force(corpus(), 75, 5)


@pytest.mark.parametrize("slice_texts", [1024, 16])
def test_near_duplicate_groups_match_brute_force(spark, monkeypatch, slice_texts):
    monkeypatch.setattr(module, "SLICE_TEXTS", slice_texts)
    result = run_with_empty_input_check(
        spark, DOCS_DDL, corpus(), near_duplicate_groups
    )
    assert Counter(row[:3] for row in result) == Counter(
        row[:3] for row in brute_force(corpus(), 75, 5).elements()
    )


def test_hot_shingles_and_sliced_buckets_do_not_change_results(
    spark, as_if_large, monkeypatch
):
    for name, value in {
        "SLICE_TEXTS": 25,
        "DENSE_COLUMNS": 16,
        "DENSE_ONE_IN": 8,
    }.items():
        monkeypatch.setattr(module, name, value)
    rows = [row for row in corpus() if len(row[1] or "") < 5000]
    hot_shingles = module._shingle_texts(
        [rows[0][1].encode(), b"a b a a b"], 3
    ).values.view("int64")
    monkeypatch.setattr(
        module, "_estimate", lambda texts, width: (24, hot_shingles[::2].copy())
    )
    result = jaccard_join(
        make_df(spark, DOCS_DDL, *rows), threshold=0.6, width=3
    ).collect()
    assert Counter(row[:4] for row in result) == brute_force(rows, 60, 3)


def test_shingle_in_every_document_is_detected_as_hot(spark, monkeypatch):
    monkeypatch.setattr(module, "ESTIMATE_SHARE", 0.5)
    monkeypatch.setattr(module, "POSTINGS_PER_BUCKET", 20)
    num_buckets, hot_shingles = module._estimate(
        make_df(spark, "text binary", *((b"same %d" % n,) for n in range(200))), 1
    )
    assert (
        num_buckets > 8
        and hot_shingles.tolist()
        == module._shingle_texts([b"same"], 1).values.view("int64").tolist()
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(random_words(random.Random(0), 100))
    rows = [
        (5, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (7, None),
        (8, None),
        (None, "alone"),
    ]
    deduped_df = drop_near_duplicates(
        make_df(
            spark, "doc_id long, text string, row int", *((*row, 1) for row in rows)
        )
    )
    assert rows_of(deduped_df) == [
        (None, "alone", 1),
        (2, text + " more", 1),
        (7, None, 1),
        (8, None, 1),
    ]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(make_df(spark, DOCS_DDL), threshold=0)


def test_near_duplicates_match_sql_on_sample_data(spark, sample_archive):
    expected = sorted(run_duckdb(sample_archive, NEAR_DUPLICATE_DOCUMENTS_SQL))
    assert rows_of(near_duplicate_documents(spark, sample_archive)) == expected


def test_link_counts_match_sql_on_sample_data(spark, sample_archive):
    joined_df = jaccard_join(read_table(spark, sample_archive, "documents"))
    assert rows_of(joined_df) == sorted(run_duckdb(sample_archive, JACCARD_JOIN_SQL))
