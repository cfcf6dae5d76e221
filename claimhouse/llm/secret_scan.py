"""Detect credentials in text, using a random forest to filter out false positives.

A broad regex extracts candidates. The forest is trained with MLlib on manually labelled findings, and its trees are
then evaluated with array functions, so scanning a corpus requires only DataFrame expressions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    transform,
    when,
    xxhash64,
)

from claimhouse.session import materialize_with_metric, new_scratch_path

# Credential name suffixes, and the maximum number of characters between a name and its unquoted value.
CREDENTIAL_KEYWORDS = "auth authorization credential credentials key pass passphrase passwd password pwd secret token"
MAX_ASSIGNMENT_WIDTH = 32

# The match must contain only the value, and lookbehinds are fixed-width, so each keyword and distance needs its own.
_KEYWORD_LOOKBEHIND = (
    "(?i:"
    + "|".join(f"(?<={keyword})" for keyword in CREDENTIAL_KEYWORDS.split())
    + ")"
)
_ASSIGNMENT_LOOKBEHIND = "|".join(
    rf"""(?<=(?=["']?[ \t]*+[=:]){_KEYWORD_LOOKBEHIND}["'=: \t]{{{width}}})"""
    for width in range(1, MAX_ASSIGNMENT_WIDTH + 1)
)
_CREDENTIAL_LOOKBEHIND = rf"(?:(?<=[=:])|(?<=[=: \t][ \t]))(?:{_ASSIGNMENT_LOOKBEHIND})|(?<=(?i:bearer)[ \t])"

CANDIDATE_PATTERN = "|".join(
    [
        # A quoted value of at least eight characters in an assignment.
        r"""(?<=["'])(?:(?<=[=:].)|(?<=[=:] .))[^\s"']{8,}+(?=["'])""",
        # An unquoted value after a credential name, up to whitespace or the next key-value pair.
        rf"""(?<=[=: \t])(?=[^\s"'=]\S{{7}})(?:{_CREDENTIAL_LOOKBEHIND})(?:(?![&;,]\w++=|[,;](?!\S))[^\s"']){{8,}}+""",
        # The password in a URL.
        r"""(?<=:)(?<!mailto:)[^\s"'/:]+(?=@[\w\[])""",
        # Any long run of base64 or base64url characters.
        r"(?<![\w+/-])[\w+/-]{16,}+={0,2}",
    ]
)

CONTEXT_CHARACTERS = 40

# Words that are common in placeholder values and identifiers.
CODE_WORDS = """
    access account admin api auth change changeme client config data default demo dummy enter example fake file here
    insert key local name none null password placeholder private redacted replace sample secret server service string
    test the this todo token user value xxx your
""".split()

# Keyword patterns by category, matched against a candidate's surrounding text and its file path.
CONTEXT_HINTS = {
    "credential": "auth|authorization|bearer|credentials?|key|apikey|pass|passwd|password|pwd|secret|token",
    "identifier": "checksum|commit|digest|etag|hash|id|integrity|md|order|revision|sha|uuid|version",
    "illustration": "demo|dummy|example|fake|mock|placeholder|sample|test",
}
PATH_HINTS = {
    "settings": "cfg|conf|config|credentials|deploy|env|ini|prod|properties|secrets|settings|tfvars|ya?ml",
    "illustration": "demo|docs?|examples?|fixtures?|md|mocks?|readme|samples?|spec|tests?",
    "generated": "build|dist|lock|log|map|min|sum|vendor",
}


@dataclass(frozen=True)
class TreeNode:
    """A decision tree node: go `left` if the `feature` value is at most `cut`, else `right`. A leaf points to itself."""

    chance: float
    left: int
    right: int
    feature: int = 0
    cut: float = 0.0


@dataclass(frozen=True)
class SecretForest:
    """A trained forest: the dictionary of known words, and each tree's nodes (root first) with secret probabilities."""

    dictionary: tuple[str, ...]
    trees: Sequence[Sequence[TreeNode]]
    depth: int


def find_common_words(
    docs: DataFrame, count: int = 500, text_col: str = "text"
) -> list[str]:
    """Return the most frequent words of three or more ASCII letters, for use as a dictionary. Ties sort alphabetically."""
    matches = regexp_extract_all(col(text_col).cast("string"), lit("[A-Za-z]{3,}+"), 0)
    word_counts = (
        docs.select(explode(matches).alias("word"))
        .groupBy(lower("word").alias("word"))
        .count()
    )
    return [row.word for row in word_counts.orderBy(desc("count"), "word").take(count)]


def find_candidates(
    docs: DataFrame, path: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each candidate's `id`, `path`, `start` (0-based character offset), `value`, and `before`/`after` context."""
    text = col(text_col).cast("string")
    df = docs.select(
        col(id_col).alias("id"), path.cast("string").alias("path"), text.alias("text")
    )
    df = df.withColumn("values", regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0))
    df = df.withColumn(
        "gaps", when(array_size("values") > 0, F.split("text", CANDIDATE_PATTERN))
    )
    before, after = (
        F.slice("gaps", start_index, array_size("values")) for start_index in (1, 2)
    )
    matches_with_context = arrays_zip(
        before.alias("before"), col("values").alias("value"), after.alias("after")
    )
    df = df.select(
        "id",
        "path",
        xxhash64("text").alias("text_hash"),
        matches_with_context.alias("found"),
    )

    # Use an outer explode: with an inner one, Spark would add a filter that re-evaluates both regular expressions.
    doc_keys = ["id", "path", "text_hash"]
    candidates = df.select(
        *doc_keys, posexplode_outer("found").alias("nth", "one")
    ).where(col("nth").isNotNull())
    candidates = candidates.select(
        *doc_keys,
        "nth",
        "one.value",
        (F.length("one.before") + F.length("one.value")).alias("advance"),
        F.right("one.before", lit(CONTEXT_CHARACTERS)).alias("before"),
        F.left("one.after", lit(CONTEXT_CHARACTERS)).alias("after"),
    )
    start = F.sum("advance").over(
        Window.partitionBy(*doc_keys).orderBy("nth")
    ) - F.length("value")
    return candidates.distinct().select(
        "id", "path", start.alias("start"), "value", "before", "after"
    )


def _build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    value, path, before, after = (
        coalesce(name, lit("")) for name in ("value", "path", "before", "after")
    )
    before, after = substring_index(before, "\n", -1), substring_index(after, "\n", 1)
    length = greatest(F.length(value), lit(1))
    dictionary_pattern = "|".join(
        rf"\Q{word.lower()}\E"
        for word in sorted(set(dictionary), key=lambda word: (-len(word), word))
    )

    def match_coverage(pattern: str, text: Column = value) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / length

    def contains_keyword(text: Column, keywords: str) -> Column:
        camel_case_split = regexp_replace(text, "(?<=[a-z])(?=[A-Z])", " ")
        return camel_case_split.rlike(f"(?i)(?<![a-z])(?:{keywords})(?![a-z])")

    features = {
        "length": length,
        "class_transitions": regexp_count(
            value, lit("[a-z]++|[A-Z]++|[0-9]++|[^a-zA-Z0-9]++")
        )
        / length,
        "letter_digit_transitions": regexp_count(
            value, lit("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])")
        )
        / length,
        "same_character_transitions": match_coverage(r"(.)(?=\1)"),
        "digit_share": match_coverage("[0-9]"),
        "dictionary_coverage": match_coverage(dictionary_pattern, lower(value)),
        "is_assigned": before.rlike(r"""[=:]\s*["']?$"""),
        **{
            f"{hint}_before": contains_keyword(before, keywords)
            for hint, keywords in CONTEXT_HINTS.items()
        },
        **{
            f"{hint}_after": contains_keyword(after, keywords)
            for hint, keywords in CONTEXT_HINTS.items()
        },
        **{
            f"{hint}_path": contains_keyword(path, keywords)
            for hint, keywords in PATH_HINTS.items()
        },
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _parse_tree_node(row: Row) -> TreeNode:
    probability = round(row.impurityStats[1] / (sum(row.impurityStats) or 1), 4)
    if row.leftChild < 0:
        return TreeNode(probability, row.id, row.id)
    split = row.split
    return TreeNode(
        probability,
        row.leftChild,
        row.rightChild,
        split.featureIndex,
        split.leftCategoriesOrThreshold[0],
    )


def fit_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = (),
    trees: int = 24,
    depth: int = 6,
    max_findings: int = 20_000,
) -> SecretForest:
    """Train a random forest on findings with `value`, `path`, `before`, `after` and the label `is_secret`.

    Larger inputs are downsampled by hash to about `max_findings` rows. `dictionary` extends `CODE_WORDS`. Null strings
    are treated as empty, and unlabelled findings are dropped. If none remain, the forest flags every candidate.
    """
    spark = findings.sparkSession
    dictionary = (*CODE_WORDS, *dictionary)
    labelled = findings.select("value", "path", "before", "after", "is_secret").dropna(
        subset="is_secret"
    )
    sample_key = pmod(xxhash64(*labelled.columns), lit(2**32)) / 2**32
    features = _build_features(dictionary)
    label = (
        col("is_secret")
        .cast("double")
        .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}})
    )
    sampled = labelled.where(sample_key * labelled.count() < max_findings)
    examples = sampled.select(
        sample_key.alias("lot"),
        label,
        *(feature.alias(name) for name, feature in features.items()),
    )
    examples, num_examples = materialize_with_metric(
        examples, "labelled-findings", F.count("*")
    )
    if not num_examples:
        return SecretForest(dictionary, [[TreeNode(1.0, 0, 0)]], 0)

    # Bagging samples by row position, so sort the bounded sample in a single partition to make training reproducible.
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=0
    )
    model_path = new_scratch_path(spark, "secret-forest")
    classifier.fit(vectors.coalesce(1).sortWithinPartitions("lot")).save(model_path)
    node_rows = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    node_rows.sort(key=lambda node: node.id)
    nodes = [
        [_parse_tree_node(node) for node in node_rows if node.treeID == tree_id]
        for tree_id in range(trees)
    ]
    return SecretForest(dictionary, nodes, depth)


def score_findings(findings: DataFrame, forest: SecretForest) -> DataFrame:
    """Add or overwrite `score`, the probability that a finding is a secret, averaged over all trees."""
    trees_json = json.dumps(
        [[asdict(node) for node in tree] for tree in forest.trees],
        separators=(",", ":"),
    )
    trees = from_json(
        lit(trees_json),
        "array<array<struct<chance:double,left:int,right:int,feature:int,cut:double>>>",
    )

    def predict_probability(features: Column) -> Column:
        def find_leaf(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                goes_left = get(features, node["feature"]) <= node["cut"]
                return get(tree, when(goes_left, node["left"]).otherwise(node["right"]))

            return aggregate(array_repeat(lit(0), forest.depth), get(tree, 0), descend)

        return aggregate(
            trees, lit(0.0), lambda total, tree: total + find_leaf(tree)["chance"]
        ) / len(forest.trees)

    # Bind the features to a lambda variable so they are evaluated once rather than at every node.
    features = array(*_build_features(forest.dictionary).values())
    return findings.withColumn(
        "score", F.round(transform(array(features), predict_probability)[0], 6)
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: Column,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per candidate with the document ID, `start`, `length`, `preview`, `score` and `is_secret`.

    Candidates scoring at least `threshold` are flagged. Previews show at most four characters to avoid leaking secrets.

    Texts are scanned in full regardless of length. Null texts and texts without candidates produce no rows. A null path
    matches no path hints, and null IDs are preserved. Rows are deduplicated by ID, path and text. Other columns are
    ignored.
    """
    preview_length = least(lit(4), expr("CAST(length(value) DIV 4 AS INT)"))
    return score_findings(find_candidates(docs, path, id_col, text_col), forest).select(
        col("id").alias(id_col),
        "start",
        F.length("value").alias("length"),
        concat(F.left("value", preview_length), lit("...")).alias("preview"),
        "score",
        (col("score") >= threshold).alias("is_secret"),
    )
