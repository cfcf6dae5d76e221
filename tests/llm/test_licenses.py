import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimhouse.llm.license_rules import RULES
from claimhouse.llm.licenses import detect_licenses, scan_licenses
from claimhouse.llm.queries import document_licenses
from tests.llm.support import run_with_empty_input_check

LICENSE_CASES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License version 3 or later": ["agpl-3.0"],
    "the Lesser General Public Licence": ["lgpl"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Creative Commons Attribution-NonCommercial-ShareAlike": ["cc-by-nc-sa"],
    "see https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Dual: GPLv2 or the 3-clause BSD license. All rights reserved.": [
        "gpl-2.0",
        "bsd-3-clause",
        "proprietary",
    ],
    "Tous droits réservés": ["proprietary"],
    "This is not licensed under the MIT license.": [],
    "Er fährt mit dem Apache, permit licenses apply, in general.": [],
}


@pytest.mark.parametrize("text", LICENSE_CASES)
def test_most_specific_rule_takes_precedence(text):
    assert [
        match["label"]
        for match in detect_licenses(text.encode(), RULES)
        if not match["suppressed"]
    ] == LICENSE_CASES[text]


def test_no_rule_can_match_without_its_keyword():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 200
    for rule in RULES:
        outside_groups = rule.pattern
        while "(" in outside_groups:
            outside_groups = re.sub(r"\([^()]*\)(\{\d+,\d+\})?\??", " ", outside_groups)
        assert (
            rule.keyword in outside_groups.replace("licen[sc]e", "").split()
            and "|" not in outside_groups
        ), rule


def test_prefilter_has_no_false_negatives(spark):
    texts = [*LICENSE_CASES, None, "", "filler " * 100_000 + " ".join(LICENSE_CASES)]
    scan_col = scan_licenses("text").alias("scan")
    scans = run_with_empty_input_check(
        spark, "text string", list(zip(texts)), lambda docs: docs.select(scan_col)
    )
    for text, (scan,) in zip(texts, scans):
        assert [match.asDict() for match in scan.detections] == detect_licenses(
            (text or "").encode(), RULES
        )


def test_base_phrases_match_on_consecutive_words(spark, tmp_path):
    rng = random.Random(0)
    phrases = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    fragments = [
        "MIT",
        "apache",
        "General-public",
        "License",
        "license",
        "lesser",
        "not licensed under",
        "é",
        "2",
    ]
    separators = [" ", "_\n", ". ", ""]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(n % 40))
        for n in range(200)
    ]
    texts = [None, *texts, texts[-1]]
    docs = pa.table({"doc_id": range(len(texts)), "text": texts, "scan": texts})
    pq.write_table(docs, tmp_path / "documents.parquet")

    for text, row in zip(
        texts, document_licenses(spark, str(tmp_path)).orderBy("doc_id").collect()
    ):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        label_by_position = {
            start: label
            for start in range(len(words))
            for phrase, label in phrases.items()
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        base_labels = sorted(set(label_by_position.values()))
        first = min(label_by_position, default=None)
        last = max(label_by_position, default=None)
        assert row[1:6] == (
            len(words),
            len(label_by_position),
            first,
            last,
            ",".join(base_labels),
        )
        assert set(base_labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
