"""Test the NumPy and string kernels that run inside Spark tasks against pure-Python reference implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimhouse.llm import simhash
from claimhouse.llm.arrays import HashIndex, RaggedArray, label_components
from claimhouse.llm.capture_index import merge_runs
from claimhouse.llm.edit_distance import are_similar, levenshtein
from claimhouse.llm.line_dedup import distinct_lines, normalize_line
from claimhouse.llm.words import (
    ALPHANUMERIC,
    SPACE_SEPARATED,
    fold,
    shingle_sets,
    split_words,
    word_hashes,
)
from tests.llm.support import brute_force_neighbors_and_components, shingles

property_settings = settings(max_examples=150)
text_fragments = st.sampled_from(
    ["a", "B", "b", "é", "abcdefgh", " ", "\n", "\x00", ",", "7"]
)
texts = st.lists(text_fragments, max_size=30).map("".join)


@property_settings
@given(
    st.lists(texts, min_size=1, max_size=5),
    st.sampled_from([SPACE_SEPARATED, ALPHANUMERIC]),
    st.integers(1, 5),
)
def test_hashed_shingle_overlap_matches_word_shingle_overlap(batch, alphabet, width):
    batch = [text.encode() for text in batch]
    hashed_shingles = shingle_sets(word_hashes(batch, alphabet), width)
    word_shingles = [shingles(split_words(text, alphabet), width) for text in batch]
    assert hashed_shingles.sizes.tolist() == [
        len(shingle_set) for shingle_set in word_shingles
    ]
    for i, j in combinations(range(len(batch)), 2):
        assert len(np.intersect1d(hashed_shingles[i], hashed_shingles[j])) == len(
            word_shingles[i] & word_shingles[j]
        )


def test_fold_normalizes_case_and_unicode_punctuation_and_handles_invalid_utf8():
    assert split_words(fold("«ÉTÉ»—Straße x".encode()), ALPHANUMERIC) == [
        "été".encode(),
        b"strasse",
        b"x",
    ]
    assert fold(b"a\xff\nb").count(b"\n") == 1


def test_scripts_without_spaces_are_tokenized_per_character():
    words = split_words(fold("用Spark读，カナ！ไทย 한국어".encode()), ALPHANUMERIC)
    assert b" ".join(words).decode() == "用 spark 读 カ ナ ไ ท ย 한국어"


def reference_levenshtein(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@property_settings
@given(st.text("ab é", max_size=40), st.text("ab é", max_size=40), st.integers(0, 10))
def test_edit_similarity_is_exact(source, target, threshold_tenths):
    distance = reference_levenshtein(source, target)
    assert levenshtein(source, target) == distance
    assert are_similar(source, target, threshold_tenths / 10) == (
        10 * distance <= (10 - threshold_tenths) * max(len(source), len(target))
    )


@property_settings
@given(st.lists(st.lists(st.binary(max_size=2), max_size=8).map(sorted), max_size=9))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(line for run in runs for line in run)


@property_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_label_components_matches_brute_force(edges):
    _, components = brute_force_neighbors_and_components(
        range(20), lambda u, v: (u, v) in edges or (v, u) in edges
    )
    assert label_components(20, *np.array(edges, int).reshape(-1, 2).T).tolist() == [
        min(component) for component in components
    ]


def test_hash_index_returns_all_matches():
    query_indices, match_indices = HashIndex(np.array([5, -9, 5])).find(
        np.array([1, 5, 5 + 2**40, -9])
    )
    assert list(zip(query_indices, match_indices)) == [(1, 0), (1, 2), (3, 1)]


def test_simhash_depends_only_on_distinct_words_in_long_texts():
    words = [f"w{i}".encode() for i in range(900)]
    lines = [
        b" ".join(variant)
        for variant in (words, words[::-1] + words[:50], words[1:], words[:3])
    ]
    original, reordered, near_duplicate, dissimilar = simhash.simhashes(
        word_hashes(lines, ALPHANUMERIC)
    ).tolist()
    assert (
        original == reordered
        and (original ^ near_duplicate).bit_count()
        <= 3
        < (original ^ dissimilar).bit_count()
    )


@pytest.mark.parametrize("directly", [4, 512])
def test_pigeonhole_search_finds_all_pairs_within_hamming_distance(
    monkeypatch, directly
):
    monkeypatch.setattr(simhash, "COMPARED_DIRECTLY", directly)
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(12)]
    fingerprints = list(
        {
            c ^ sum(1 << bit for bit in rng.sample(range(64), n % 4))
            for c in centres
            for n in range(8)
        }
    )
    bucket = RaggedArray(np.arange(len(fingerprints)), np.array([0, len(fingerprints)]))
    pair_batches = simhash.find_close_pairs(
        np.array(fingerprints, np.uint64), bucket, simhash.ALL_BITS, 3
    )
    expected = {
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    }
    assert {
        tuple(sorted(pair)) for batch in pair_batches for pair in zip(*batch)
    } == expected


@property_settings
@given(
    st.lists(st.text("aB7 ,\n\r\x00Éß«語。", max_size=30).map(str.encode), max_size=4)
)
def test_batch_normalization_matches_per_line_normalization(documents):
    normalized_lines = {
        normalize_line(line) for text in documents for line in text.split(b"\n")
    }
    assert sorted(distinct_lines(documents)) == sorted(normalized_lines - {b""})
