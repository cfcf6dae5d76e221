import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimhouse.llm.language import (
    fit_language_model,
    identify_language,
    maximize_likelihood,
)
from claimhouse.llm.queries import document_languages, read_table
from tests.llm.support import SYLLABLES, run_with_empty_input_check, random_words
from tests.support import make_df

LABELLED_DDL = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (" ".join(random_words(rng, 200, language)), language)
        for language in SYLLABLES
        for _ in range(10)
    ]
    return fit_language_model(
        make_df(
            spark,
            LABELLED_DDL,
            *rows,
            rows[0],
            (None, "aa"),
            ("123", "zz"),
            ("unlabelled", None),
        )
    )


def predict(spark, model, *texts):
    def transform(docs):
        return docs.select(
            identify_language(spark, model, "text").alias("score")
        ).select("score.*")

    return run_with_empty_input_check(
        spark,
        "text string, score string",
        [(text, "clash") for text in texts],
        transform,
    )


def test_estimates_language_proportions_in_mixed_texts(spark, model):
    rng = random.Random(1)
    mixtures = [
        {"aa": 300},
        {"bb": 8},
        {"aa": 140, "cc": 60},
        {"aa": 50, "bb": 100, "cc": 50},
        {"cc": 500, "aa": 60_000},
    ]
    texts = [
        " ".join(
            word for lang, n in mix.items() for word in random_words(rng, n, lang)
        ).upper()
        for mix in mixtures
    ]
    for mixture, row in zip(mixtures, predict(spark, model, *texts)):
        shares = {
            language: count / sum(mixture.values())
            for language, count in mixture.items()
        }
        assert row.lang_pred == max(mixture, key=mixture.get)
        assert row.lang_shares == pytest.approx(shares, abs=0.02)
        assert row.score == pytest.approx(max(shares.values()), abs=0.02)


def test_single_foreign_word_does_not_add_a_language(spark, model):
    rng = random.Random(2)
    assert predict(
        spark, model, " ".join(random_words(rng, 100) + random_words(rng, 1, "bb"))
    )[0].lang_shares == {"aa": 1.0}


def test_texts_without_letters_are_undetermined(spark, model):
    *no_letters, unseen_script = predict(spark, model, None, "", " 12 ½ _ !", "日本")
    assert [tuple(row) for row in no_letters] == [("und", 0.0, {})] * 3
    assert (
        model.languages == ("aa", "bb", "cc")
        and unseen_script.lang_pred in model.languages
        and unseen_script.score < 0.5
    )


def test_empty_model_predicts_undetermined_and_ties_break_by_code_point(spark):
    assert (
        predict(spark, fit_language_model(make_df(spark, LABELLED_DDL)), "word")[
            0
        ].lang_pred
        == "und"
    )
    tied_model = fit_language_model(
        make_df(spark, LABELLED_DDL, ("word", "b"), ("word", "a"))
    )
    assert predict(spark, tied_model, "word")[0][:2] == ("a", 0.5)


def test_expectation_maximization_matches_grid_search():
    likelihoods = np.random.default_rng(0).random((2, 400)).astype(
        np.float32
    ) ** np.array([[4], [9]], np.float32)
    shares, log_likelihood = maximize_likelihood(
        likelihoods, np.array([400]), np.ones((2, 1))
    )
    grid = np.linspace(0.01, 0.99, 99)
    grid_scores = np.log(
        np.outer(grid, likelihoods[0]) + np.outer(1 - grid, likelihoods[1])
    ).sum(axis=1)
    assert (
        shares[0, 0] == pytest.approx(grid[grid_scores.argmax()], abs=0.02)
        and log_likelihood[0] > grid_scores.max() - 0.05
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(12)]
    table = {
        "doc_id": range(12),
        "text": ["x" if flag else "y" for flag in held_out],
        "lang": list(map(str, held_out)),
    }
    pq.write_table(pa.table(table), tmp_path / "documents.parquet")
    rows = document_languages(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.held_out, row.lang_pred) for row in rows] == [
        (flag, "False") for flag in held_out
    ]


def test_held_out_accuracy_on_sample_data(spark, sample_archive):
    docs = read_table(spark, sample_archive, "documents")
    rows = (
        document_languages(spark, sample_archive)
        .join(docs, "doc_id")
        .where("held_out")
        .collect()
    )
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows) > 0
