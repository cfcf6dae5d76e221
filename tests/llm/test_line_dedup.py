import random
import time
from collections import Counter
from itertools import compress

import numpy as np
import pyarrow as pa
import pytest

from claimhouse.llm import line_dedup as module
from claimhouse.llm.edit_distance import (
    SimilarityPrefilter,
    max_allowed_edits,
    levenshtein,
)
from claimhouse.llm.line_dedup import ALPHABET, dedup_lines, normalize_line
from claimhouse.llm.simhash import simhashes
from claimhouse.llm.words import word_hashes
from tests.llm.support import (
    brute_force_neighbors_and_components,
    replace_random_words,
    random_ideographs,
    run_with_empty_input_check,
    random_words,
)
from tests.support import make_df

DOCS_DDL = "doc_id long, text string, lines string, lines_removed string"


def brute_force(texts: list[str], distance: int, similarity: float) -> list[str]:
    normalized_docs = [
        [normalize_line(line.encode()) for line in text.split("\n")] for text in texts
    ]
    distinct_lines = list(
        dict.fromkeys(line for lines in normalized_docs for line in lines)
    )
    fingerprints = dict(
        zip(distinct_lines, simhashes(word_hashes(distinct_lines, ALPHABET)).tolist())
    )

    def is_near_duplicate(left: bytes, right: bytes) -> bool:
        is_candidate = (
            fingerprints[left] ^ fingerprints[right]
        ).bit_count() <= distance
        return (
            is_candidate
            and 1
            - levenshtein(left.decode(), right.decode()) / max(len(left), len(right))
            >= similarity
        )

    cluster_by_line = dict(
        zip(
            distinct_lines,
            map(
                min,
                brute_force_neighbors_and_components(distinct_lines, is_near_duplicate)[
                    1
                ],
            ),
        )
    )
    seen: Counter = Counter()

    def is_first_in_cluster(line: bytes) -> bool:
        seen[cluster_by_line[line]] += 1
        return seen[cluster_by_line[line]] == 1

    return [
        "\n".join(compress(text.split("\n"), map(is_first_in_cluster, lines)))
        for text, lines in zip(texts, normalized_docs)
    ]


def test_sliced_blocks_and_clusters_match_brute_force(spark, as_if_large, monkeypatch):
    for name, value in {
        "SLICE_PRINTS": 6,
        "ESTIMATE_SHARE": 1,
        "SLICE_LINES": 8,
    }.items():
        monkeypatch.setattr(module, name, value)
    rng = random.Random(5)
    bases = [random_words(rng, count) for count in (6, 30, 80, 80, 200)]

    def random_line() -> list[str]:
        base = rng.choice(bases)
        unrelated = random_words(rng, 20)
        shuffled = rng.sample(base, len(base))
        return rng.choice(
            [
                unrelated,
                shuffled,
                *(replace_random_words(rng, base, edits) for edits in (0, 1, 1, 3)),
            ]
        )

    texts = ["\n".join(" ".join(random_line()) for _ in range(6)) for _ in range(60)]
    docs = make_df(spark, "doc_id long, text string", *enumerate(texts))
    expected = brute_force(texts, 5, 0.85)
    assert [
        row.text for row in dedup_lines(docs, 5, 0.85).orderBy("doc_id").collect()
    ] == expected
    assert brute_force(texts, 5, 0) != expected != brute_force(texts, 5, 1)


@pytest.mark.parametrize("slice_lines", [4096, 2])
def test_dedup_matches_edit_similarity_baseline_at_any_line_length(
    spark, monkeypatch, slice_lines
):
    monkeypatch.setattr(module, "SLICE_LINES", slice_lines)
    rng = random.Random(7)
    # The lines and their edited copies are synthetic test data.
    lines = [
        "login",
        "logon",
        "contact us",
        "contract us",
        "read more now",
        "read more nowish",
    ]
    for count in (3, 8, 12, 16, 25, 50, 120) * 2:
        words = random_words(rng, count)
        variants = (
            words,
            replace_random_words(rng, words, 1 + count // 12),
            words[1:],
            rng.sample(words, count),
        )
        lines += map(" ".join, variants)
    rng.shuffle(lines)
    texts = ["\n".join(lines[start::20]) for start in range(20)]
    docs = make_df(spark, "doc_id long, text string", *enumerate(texts))
    assert [
        row.text for row in dedup_lines(docs).orderBy("doc_id").collect()
    ] == brute_force(texts, 64, 0.8)


def test_prefilter_passes_all_similar_pairs_and_confirms_no_false_positives():
    rng = random.Random(3)
    bases = [random_words(rng, count) for count in (4, 9, 20, 60)]
    lines = [
        " ".join(
            replace_random_words(rng, base, rng.randrange(len(base) // 2))[
                rng.randrange(3) :
            ]
        )
        for base in bases * 20
    ]
    lines += [random_ideographs(rng, 30) for _ in range(30)]
    left, right = np.triu_indices(len(lines), 1)
    pairs = [(lines[i], lines[j]) for i, j in zip(left, right)]
    similar = np.array(
        [5 * levenshtein(*pair) <= max(map(len, pair)) for pair in pairs]
    )
    passed, confirmed = SimilarityPrefilter(lines, 0.8).passes(left, right)
    assert passed[similar].all() and similar[confirmed].all() and confirmed.any()
    assert passed[right < 80].sum() < 2 * similar.sum()


@pytest.mark.parametrize("similarity", [0, 0.5, 0.8, 0.95, 1])
@pytest.mark.parametrize("size", [12, 100, 400, 1500])
def test_prefilter_is_exact_for_pairs_near_threshold(size, similarity):
    rng = random.Random(size)
    max_edits = int(max_allowed_edits(size, similarity))

    def random_text(length: int) -> str:
        return "".join(rng.choices("abcdefgh ", k=length))

    # The lines and their edited copies are synthetic test data.
    lines = []
    for edits in (
        0,
        max_edits // 2,
        max_edits,
        max_edits + 1,
        max_edits + 2,
        2 * max_edits,
    ):
        line, edits = random_text(size), min(edits, size - 1)
        typo_positions = set(rng.sample(range(size), edits))
        substituted = "".join(
            "x" if position in typo_positions else char
            for position, char in enumerate(line)
        )
        shift = edits // 2
        shifted = line[shift:] + "x" * shift, "x" * shift + line[: size - shift]
        for variant in (
            substituted,
            line[edits:],
            line[: size - edits],
            *shifted,
            random_text(size),
        ):
            lines += [line, variant]
    similar = [levenshtein(*pair) <= max_edits for pair in zip(lines[::2], lines[1::2])]
    left = np.tile(np.arange(0, len(lines), 2), 8)
    prefilter = SimilarityPrefilter(lines, similarity)
    for passed, confirmed in (
        prefilter.passes(left, left + 1),
        prefilter.measure(left + 1, left),
    ):
        assert passed.tolist() == confirmed.tolist() == similar * 8


@pytest.mark.parametrize("similarity", [0.3, 0.8, 0.99])
def test_measure_handles_mixed_length_pairs_in_one_batch(similarity):
    rng = random.Random(11)

    def random_text(length: int) -> str:
        return "".join(rng.choices("abcd ", k=length))

    # The lines and their edited copies are synthetic test data.
    def apply_random_edits(line: str) -> str:
        num_spans = rng.choice([1, 2, 9])
        max_span = 2 * int(max_allowed_edits(len(line), similarity)) // num_spans + 1
        for _ in range(num_spans):
            start = rng.choice([0, rng.randrange(len(line)), len(line)])
            line = (
                line[:start]
                + random_text(rng.randint(0, max_span))
                + line[start + rng.randint(0, max_span) :]
                or "a"
            )
        return line

    for _ in range(15):
        lines = [
            random_text(size)
            for size in (1, 7, 62, 63, 64, 126, 127, 128, 300, 700, 1500, 6000)
        ]
        pairs = [(line, apply_random_edits(line)) for line in lines]
        similar = [
            levenshtein(*pair) <= max_allowed_edits(max(map(len, pair)), similarity)
            for pair in pairs
        ]
        left = np.arange(0, 2 * len(pairs), 2)
        passed, confirmed = SimilarityPrefilter(
            [line for pair in pairs for line in pair], similarity
        ).measure(left, left + 1)
        assert passed.tolist() == confirmed.tolist() == similar


def test_extract_lines_skips_duplicate_rows():
    def make_batch(*documents: int) -> pa.RecordBatch:
        requested_lines = [
            [{"buckets": [0], "print": 0, "line": document, "line_no": 1}]
            for document in documents
        ]
        return pa.record_batch(
            {
                "document": documents,
                "text": [b"one\nTwo!"] * len(documents),
                "wanted": requested_lines,
            }
        )

    extracted = pa.Table.from_batches(
        module._extract_lines([make_batch(1, 2, 1), make_batch(2, 2), make_batch(3, 1)])
    )
    assert extracted.select(["line", "text"]).sort_by("line").to_pydict() == {
        "line": [1, 2, 3],
        "text": ["two"] * 3,
    }


def test_dedup_cleans_up_shuffle_files_and_preserves_session_config(spark):
    def list_shuffle_files() -> set[str]:
        blocks = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .getAllBlocks()
        )
        return {
            name for name in blocks.mkString(" ").split() if name.startswith("shuffle")
        }

    docs = make_df(
        spark, "doc_id long, text string", (1, "contact us"), (2, "contract us\nlogin")
    )
    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    result = dedup_lines(docs)
    deadline = time.monotonic() + 10
    while (
        leaked_files := list_shuffle_files() - files_before
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not leaked_files
    assert result.sparkSession is spark and spark.conf.getAll == conf_before
    assert sorted(map(tuple, result.collect())) == [
        (1, "contact us", 0),
        (2, "login", 1),
    ]


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    long_line_words = random_words(rng, 5000)
    repeated_lines = "\n".join(["again"] * 50_000)
    cjk_text = random_ideographs(rng, 1000)
    cases = [
        (None, "Été: page 3 of 10\nnameless", "nameless", 1),
        (
            1,
            "été page 7 of 12\n\n---\nfirst\nFIRST!\r\n",
            "été page 7 of 12\n\n---\nfirst\n",
            1,
        ),
        (2, "---\n\n«First»", "---\n", 1),
        (3, "first", "", 1),
        (4, None, None, 0),
        (5, "", "", 0),
        (6, "twice\nfirst", "twice", 1),
        (6, "twice\nfirst", "twice", 1),
        (7, " ".join(long_line_words), " ".join(long_line_words), 0),
        (
            8,
            " ".join(replace_random_words(rng, long_line_words, 1)) + "\nend",
            "end",
            1,
        ),
        (9, repeated_lines, "again", 49_999),
        (10, cjk_text, cjk_text, 0),
        (11, cjk_text[:400] + cjk_text[401:], "", 1),
    ]
    rows = [(*case[:2], "kept", "replaced") for case in cases]
    result = run_with_empty_input_check(
        spark,
        DOCS_DDL,
        rows,
        lambda docs: dedup_lines(docs).where("NOT text <=> 'filtered'"),
    )
    assert Counter(map(tuple, result)) == Counter(
        (doc_id, text, "kept", removed) for doc_id, _, text, removed in cases
    )
