"""Tests for secret scanning. All keys and passwords are random, synthetic test data."""

import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from claimhouse.llm.secret_scan import (
    CANDIDATE_PATTERN,
    find_common_words,
    find_candidates,
    fit_secret_forest,
    scan_secrets,
    score_findings,
)
from tests.llm.support import run_with_empty_input_check
from tests.support import make_df, get_executed_plan

FINDINGS_DDL = (
    "value string, path string, before string, after string, is_secret boolean"
)
WORDS = ["house", "river", "window", "garden", "yellow"]


def key(rng: random.Random) -> str:
    alphabet = rng.choice([string.hexdigits[:16], string.ascii_letters + string.digits])
    return "".join(rng.choices(alphabet, k=rng.randint(20, 44)))


def generate_findings(seed: int, count: int) -> list[tuple]:
    """Generate labelled findings. Each false positive differs from a secret in one feature: context, path or characters."""
    rng = random.Random(seed)

    def random_finding() -> tuple:
        prefix = rng.choice(['apiKey = "', "password: '", "TOKEN="])
        secret = key(rng), "src/app.py", prefix, "", True
        false_positives = [
            (
                key(rng),
                "src/app.py",
                rng.choice(["commit ", 'checksum = "']),
                "",
                False,
            ),
            (key(rng), "tests/app.py", prefix, "", False),
            ("".join(rng.choices(WORDS, k=5)), "src/app.py", prefix, None, False),
        ]
        return rng.choice([secret, secret, *false_positives])

    return [random_finding() for _ in range(count)]


@pytest.fixture(scope="module")
def forest(spark):
    labelled_df = make_df(
        spark,
        FINDINGS_DDL,
        *generate_findings(0, 1500),
        (None, None, None, None, False),
        ("x", "", "", "", None),
    )
    return fit_secret_forest(labelled_df, WORDS, trees=8, max_findings=600)


def test_classifies_held_out_findings(spark, forest):
    held_out_df = make_df(spark, FINDINGS_DDL, *generate_findings(1, 400)).withColumn(
        "length", lit("kept")
    )
    scored = score_findings(held_out_df, forest).collect()
    assert sum((row.score >= 0.5) == row.is_secret for row in scored) >= 392
    assert {row.length for row in scored} == {"kept"}


def test_scan_reports_every_candidate_with_its_offset(spark, forest):
    rng = random.Random(2)
    secret = f'é token = "{key(rng)}"'
    rows = [
        (1, f"{secret}\ncommit {key(rng)}", "src/app.py"),
        (2, secret, "tests/app.py"),
        (None, "word " * 100_000 + secret, None),
        (3, None, None),
        (4, "", ""),
        (5, "pin = 'a!b@c#d$' and nothing else", "tests/app.py"),
    ]

    def transform(docs):
        scanned_df = scan_secrets(
            docs.withColumn("value", lit("clash")), forest, col("file")
        )
        assert "Python" not in get_executed_plan(
            scanned_df
        ) and "UDF" not in get_executed_plan(scanned_df)
        return scanned_df

    findings = run_with_empty_input_check(
        spark, "doc_id long, text string, file string", [*rows, rows[0]], transform
    )
    spans = [
        (row[0], match.start(), len(match[0]))
        for row in rows
        for match in re.finditer(CANDIDATE_PATTERN, row[1] or "")
    ]
    assert Counter(row[:3] for row in findings) == Counter(spans) and len(spans) == 5
    assert {(row.doc_id, row.start) for row in findings if row.is_secret} == {
        (1, 11),
        (None, 500_011),
    }
    assert all(len(row.preview) <= 7 for row in findings)


def test_short_and_punctuated_passwords_are_candidates_without_quotes(spark):
    # The config snippets and passwords are synthetic test data.
    templates = [
        "clientSecret={}",
        "Authorization: Bearer {}",
        "DB_PASSWORD = {}\nPORT=1",
        "password:    {} # old",
    ]
    templates += [
        "postgres://app:{}@db/main",
        "/login?token={}&page=2",
        'api_key = "{}"',
        "password: '{}'",
    ]
    values = [
        "q7Lm2xW9aZ!7",
        "p@ss.w0r",
        "0f3a" * 10,
        "q7Lm2xW9aZq7Lm2xW9aZ#1",
        "a!" * 20_000,
    ]
    positive_cases = [
        (template.format(value), value) for template in templates for value in values
    ]
    texts = [text for text, _ in positive_cases] + [
        "the password something",
        "note: something",
        "pwd=short",
        "mailto:a@b.c",
    ]
    candidates = find_candidates(
        make_df(spark, "doc_id long, text string", *enumerate(texts)), lit("")
    ).collect()
    expected = [
        (doc_id, text.index(value), value)
        for doc_id, (text, value) in enumerate(positive_cases)
    ]
    assert sorted((row.id, row.start, row.value) for row in candidates) == expected


@pytest.mark.parametrize(
    "labelled, score", [([], 1.0), ([("a", "", "", "", False)], 0.0)]
)
def test_forest_handles_empty_or_single_class_training_data(spark, labelled, score):
    model = fit_secret_forest(make_df(spark, FINDINGS_DDL, *labelled), trees=2)
    assert (
        score_findings(make_df(spark, FINDINGS_DDL, *generate_findings(3, 1)), model)
        .first()
        .score
        == score
    )


def test_find_common_words_returns_most_frequent_words(spark):
    docs = make_df(spark, "text string", ("Two two, one a a a",), (None,), ("also",))
    assert find_common_words(docs, 2) == ["two", "also"]
