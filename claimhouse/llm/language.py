"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over character n-grams within words, and each document as a mixture that
draws every word from one language. Expectation-maximisation (EM) estimates the mixture weights, and a language is
included only if it improves the log-likelihood by more than a penalty (based on Lui, Lau and Baldwin, "Automatic
detection and language identification of multilingual documents", 2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, arrow_udf, col

from claimhouse.llm.arrays import sizes_to_bounds
from claimhouse.llm.batches import (
    CHUNK_BYTES,
    encode_utf8,
    column_to_numpy,
    iter_text_chunks,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 17

# The model is broadcast and takes 0.5 MB per language.
MAX_LANGUAGES = 256

# Weight of the uniform distribution interpolated into each language to handle unseen n-grams.
SMOOTHING = 1e-3

# Floor on a word's likelihood relative to its most likely language, since names and loanwords occur in any language.
MIN_RELATIVE_LIKELIHOOD = 1e-4

# EM stops for a document once an iteration improves its log-likelihood by no more than this.
CONVERGENCE_TOLERANCE = 0.01

_PREDICTION_SCHEMA = "lang_pred string, score double, lang_shares map<string, double>"
_NGRAM_COUNT_COLUMNS = ["language", "feature", "n"]
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed n-grams, with one row per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def _encode_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all words as zero-terminated sequences of lowercase code points, and the word count of each text."""
    decoded = [text.decode(errors="replace").lower() for text in texts]
    code_points = np.frombuffer(
        " ".join([*decoded, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    letters = [
        cp
        for cp in np.flatnonzero(np.bincount(code_points)).tolist()
        if chr(cp).isalpha()
    ]
    letter_lookup = np.zeros(code_points.max() + 1, np.uint32)
    letter_lookup[letters] = letters
    symbols = letter_lookup[code_points]
    in_word = symbols > 0
    is_terminator = np.append(False, in_word[:-1] & ~in_word[1:])
    text_bounds = sizes_to_bounds([len(text) + 1 for text in decoded])
    return symbols[in_word | is_terminator], np.diff(
        np.searchsorted(np.flatnonzero(is_terminator), text_bounds)
    )


def _hash_ngrams(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """For each length, yield the feature index of the n-gram ending at each symbol. N-grams never span words."""
    hashes, in_word = symbols, symbols[:-1] > 0
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        if length > 1:
            hashes = (
                np.append(np.uint32(0), hashes[:-1] * in_word) + np.uint32(length)
            ) * _GOLDEN_RATIO + symbols
        yield (hashes * _GOLDEN_RATIO >> (32 - FEATURE_BITS)).astype(np.intp)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(1 << FEATURE_BITS, np.int64)
    )
    for batch in batches:
        for language in batch["language"].unique():
            for _, texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                for features in _hash_ngrams(_encode_words(texts)[0]):
                    counts[language.as_py()] += np.bincount(
                        features, minlength=1 << FEATURE_BITS
                    )
    for language, ngram_counts in counts.items():
        features = np.flatnonzero(ngram_counts)
        yield pa.record_batch(
            [pa.repeat(language, len(features)), features, ngram_counts[features]],
            _NGRAM_COUNT_COLUMNS,
        )


def fit_language_model(
    training_df: DataFrame, text_col: str = "text", label_col: str = "lang"
) -> LanguageModel:
    """Fit an n-gram distribution per label from untruncated texts. Rows with a null label or no letters are ignored."""
    rows = training_df.select(
        col(label_col).cast("string").alias("language"),
        encode_utf8(text_col).alias("text"),
    )
    rows = rows.where(col("language").isNotNull())
    if rows.agg(approx_count_distinct("language")).first()[0] > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label_col} holds more than {MAX_LANGUAGES} languages."
        )
    partial_counts = rows.mapInArrow(
        _count_ngrams, "language string, feature long, n long"
    )
    totals = (
        partial_counts.groupBy("language", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )

    languages = totals["language"].unique().sort()
    counts = np.zeros((len(languages), 1 << FEATURE_BITS), np.float32)
    counts[
        pc.index_in(totals["language"], languages).to_numpy(),
        column_to_numpy(totals, "feature"),
    ] = column_to_numpy(totals, "n")
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    smoothed = (1 - SMOOTHING) * frequencies + SMOOTHING / (1 << FEATURE_BITS)
    return LanguageModel(tuple(languages.to_pylist()), np.log(smoothed))


def _word_likelihoods(symbols: np.ndarray, log_probabilities: np.ndarray) -> np.ndarray:
    """Return a (languages, words) matrix of likelihoods relative to each word's most likely language.

    Log-likelihoods are averaged over n-gram lengths because each letter appears in several n-grams.
    """
    features = list(_hash_ngrams(symbols))
    starts = np.append(0, np.flatnonzero(symbols == 0)[:-1] + 1)
    log_lik = np.stack(
        [
            np.add.reduceat(sum(map(row.take, features)), starts)
            for row in log_probabilities
        ]
    )
    return np.maximum(
        np.exp((log_lik - log_lik.max(axis=0)) / MAX_NGRAM_LENGTH),
        MIN_RELATIVE_LIKELIHOOD,
    )


def maximize_likelihood(
    likelihoods: np.ndarray, word_counts: np.ndarray, init_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit mixture weights for a batch of documents using EM. A weight initialised to 0 stays 0.

    Returns the (languages, documents) weight matrix and each document's log-likelihood.
    """
    weights = (init_weights / init_weights.sum(axis=0)).astype(np.float32)
    log_lik = np.full(len(word_counts), -np.inf)
    active = np.arange(len(word_counts))
    while len(active):
        starts = sizes_to_bounds(word_counts)[:-1]
        joint = likelihoods * np.repeat(weights[:, active], word_counts, axis=1)
        evidence = joint.sum(axis=0)
        weights[:, active] = (
            np.add.reduceat(joint / evidence, starts, axis=1) / word_counts
        )
        new_log_lik = np.add.reduceat(np.log(evidence), starts, dtype=np.float64)
        unconverged = new_log_lik - log_lik[active] > CONVERGENCE_TOLERANCE
        log_lik[active] = new_log_lik
        if not unconverged.all():
            likelihoods = likelihoods.compress(
                np.repeat(unconverged, word_counts), axis=1
            )
            active = active[unconverged]
            word_counts = word_counts[unconverged]
    return weights, log_lik


def _select_mixtures(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mixture weights for each document's best language set, and the confidence in its primary language.

    Candidate sets are the top-k languages of the full mixture, whose log-likelihood is an upper bound for any subset.
    """
    num_languages = len(likelihoods)
    doc_idx = np.arange(len(word_counts))
    full_weights, upper_bound = maximize_likelihood(
        likelihoods, word_counts, np.ones((num_languages, len(word_counts)))
    )
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    monolingual_log_lik = np.add.reduceat(
        np.log(likelihoods), sizes_to_bounds(word_counts)[:-1], axis=1, dtype=np.float64
    )
    best_weights = (ranks == 0).astype(np.float64)
    best_score = monolingual_log_lik[ranks.argmin(axis=0), doc_idx]
    cost = penalty * np.log1p(word_counts)
    for num_extra in range(1, num_languages):
        can_improve = upper_bound - num_extra * cost > best_score
        if not can_improve.any():
            break
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, word_counts), axis=1
        )
        weights, score = maximize_likelihood(
            active_likelihoods,
            word_counts[can_improve],
            (full_weights * (ranks <= num_extra))[:, can_improve],
        )
        score -= num_extra * cost[can_improve]
        improved = score > best_score[can_improve]
        (
            best_weights[:, doc_idx[can_improve][improved]],
            best_score[doc_idx[can_improve][improved]],
        ) = (weights[:, improved], score[improved])

    excluded_odds = np.where(
        best_weights > 0, 0, np.exp(np.minimum(monolingual_log_lik - best_score, 0))
    ).sum(axis=0)
    return best_weights / best_weights.sum(axis=0), 1 / (1 + excluded_odds)


def _predict(
    texts: list[bytes],
    languages: tuple[str, ...],
    log_probabilities: np.ndarray,
    penalty: float,
) -> pa.Array:
    symbols, word_counts = _encode_words(texts)
    labels = pa.array([UNDETERMINED, *languages])
    weights = np.zeros((len(labels), len(texts)))
    confidence = np.zeros(len(texts))
    if languages and (has_words := word_counts > 0).any():
        likelihoods = _word_likelihoods(symbols, log_probabilities)
        weights[1:, has_words], confidence[has_words] = _select_mixtures(
            likelihoods, word_counts[has_words], penalty
        )
    doc_idx, lang_idx = np.nonzero(weights.T)
    offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1)).astype(np.int32)
    mixtures = pa.MapArray.from_arrays(
        offsets, labels.take(lang_idx), weights[lang_idx, doc_idx].round(4)
    )
    fields = [
        labels.take(weights.argmax(axis=0)),
        (weights.max(axis=0) * confidence).round(4),
        mixtures,
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "lang_shares"])


def identify_language(
    spark: SparkSession, model: LanguageModel, text: str | Column, penalty: float = 3.0
) -> Column:
    """Return a struct column with the primary language `lang_pred`, a `score` from 0 to 1 and a `lang_shares` map.

    Each additional language must improve the log-likelihood by more than `penalty * log(1 + word count)`. The score is
    the primary language's share of the words, reduced if an excluded language fits the text nearly as well.

    Each text is classified independently and is never truncated. The result is `und` with score 0 if the text is null
    or has no letters, or if the model has no languages. Ties go to the first label in code point order.
    """
    broadcast_model = spark.sparkContext.broadcast(
        (model.languages, model.log_probabilities)
    )
    chunk_bytes = CHUNK_BYTES // (2 + len(model.languages) // 16)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts, chunk_bytes)
        return pa.concat_arrays(
            [_predict(chunk, *broadcast_model.value, penalty) for _, chunk in chunks]
        )

    return predict(encode_utf8(text))
