"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Texts with the
same set size and prefix are filtered as one group and expanded only for verification (Bouros, Ge and Mamoulis,
"Spatio-textual similarity joins", 2012).

1. Compute each shingle's document frequency. A shingle unique to one text cannot match and only takes up a prefix
   position, which prunes most texts.
2. Assign each group a primary bucket (`home`), keyed by a prefix shingle that near duplicates usually share.
3. Replicate each group to the lower-keyed buckets where it shares a prefix shingle with a group of compatible size.
4. Within each tile of a bucket, filter group pairs, expand them to their members and compute intersection sizes.

When only connected components are needed, large buckets skip pairs that are already connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from claimhouse.llm.arrays import (
    HashIndex,
    RaggedArray,
    sizes_to_bounds,
    mix64,
    run_bounds,
)
from claimhouse.llm.batches import (
    assign_all_pairs_slices,
    encode_utf8,
    column_to_numpy,
    map_groups,
    map_tiles,
    pack_lists,
    iter_text_chunks,
    to_list_array,
    unpack_lists,
)
from claimhouse.llm.components import (
    LINKS_SCHEMA,
    SpanningForest,
    assign_duplicate_groups,
)
from claimhouse.llm.crowds import find_spanning_links
from claimhouse.llm.words import SPACE_SEPARATED, shingle_sets, word_hashes
from claimhouse.operators.joins import lookup_join
from claimhouse.session import (
    materialize,
    materialize_with_metric,
    get_shuffle_partitions,
    run_in_parallel,
)

# Fraction of documents sampled to estimate the workload. Affects shingle partitioning only, never the result.
ESTIMATE_SHARE = 0.01
POSTINGS_PER_BUCKET = 1 << 20
POSTING_CHUNK_BYTES = 1 << 21

# The bucket id already encodes part of a shingle's hash, so only this many bytes need to be shuffled.
SHINGLE_BYTES = 6

# Approximate limits on texts and shingles per bucket slice, whichever is reached first.
SLICE_TEXTS = 1024
SHINGLES_PER_SLICE = 1 << 19

# A token is a shingle's sort key: its level (log2 of its frequency) followed by the high bits of its hash.
# No shingle token has level 0, so a text's set size can be encoded as its first token.
HASH_BITS = 58
HOT_LEVEL = 31

# Tokens in more than 1 / DENSE_ONE_IN of pairs are cheaper to count by matrix product than with an inverted index.
DENSE_ONE_IN = 512
DENSE_COLUMNS = 2048

_POSTINGS_SCHEMA = "bucket int, keys binary, tokens binary"
_PROFILES_SCHEMA = (
    "key long, size long, group long, home long, prefix array<long>, tokens binary"
)


def _shingle_texts(texts: list[bytes], width: int) -> RaggedArray:
    return shingle_sets(word_hashes(texts, SPACE_SEPARATED), width)


def _encode_tokens(shingles: np.ndarray, levels: np.ndarray | int) -> np.ndarray:
    return (shingles.view(np.uint64) >> (64 - HASH_BITS)).view(np.int64) | (
        levels << HASH_BITS
    )


def _prefix_sizes(
    sizes: np.ndarray, shared_counts: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the number of shared shingles in each text's prefix. A text with none cannot match another."""
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    return np.clip(shared_counts - min_overlap + 1, 0, shared_counts)


def _estimate(texts: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """Estimate the bucket count from a sample and find hot shingles that would each fill over half a partition.

    The number of hot shingles is less than twice the number of partitions.
    """

    def emit_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, chunk in iter_text_chunks(batch["text"]):
                yield pa.record_batch(
                    {"shingle": _shingle_texts(chunk, width).values.view(np.int64)}
                )

    num_partitions = get_shuffle_partitions(texts.sparkSession)
    sample = (
        texts.sample(ESTIMATE_SHARE, seed=0)
        .select("text")
        .mapInArrow(emit_shingles, "shingle long")
    )
    sample, sample_size = materialize_with_metric(sample, "shingle-sample", count("*"))
    hot_cutoff = (
        max(sample_size / num_partitions, POSTINGS_PER_BUCKET * ESTIMATE_SHARE) / 2
    )
    hot = (
        sample.groupBy("shingle").count().where(col("count") > hot_cutoff).collect()
        if sample_size > hot_cutoff
        else []
    )
    buckets_per_partition = math.ceil(
        sample_size / ESTIMATE_SHARE / POSTINGS_PER_BUCKET / num_partitions
    )
    return num_partitions * max(buckets_per_partition, 1), np.array(
        [row.shingle for row in hot], np.int64
    )


def _pack_postings(
    buckets: np.ndarray, keys: np.ndarray, tokens: np.ndarray, width: int = 8
) -> pa.RecordBatch:
    """Pack postings into one row per bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bounds = run_bounds(buckets[order])
    columns = {
        "keys": pack_lists(RaggedArray(keys[order], bounds)),
        "tokens": pack_lists(RaggedArray(tokens[order], bounds), width),
    }
    return pa.record_batch(
        {"bucket": buckets[order[bounds[:-1]]].astype(np.int32)} | columns
    )


def _emit_postings(
    batches: Iterable[pa.RecordBatch], width: int, buckets: int, hot: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Hash-partition shingles for counting. Set sizes and hot shingles bypass counting via bucket ids >= `buckets`."""
    hot_index = HashIndex(hot)
    for batch in batches:
        for rows, chunk in iter_text_chunks(batch["text"], POSTING_CHUNK_BYTES):
            keys, first_idx = np.unique(
                column_to_numpy(batch, "key")[rows], return_index=True
            )
            sets = _shingle_texts([chunk[row] for row in first_idx], width)
            shingles = sets.values.view(np.int64)
            text_keys = np.repeat(keys, sets.sizes)
            hot_positions, _ = hot_index.find(shingles)
            bypass_keys = np.concatenate([keys, text_keys[hot_positions]])
            bypass_tokens = np.concatenate(
                [sets.sizes, _encode_tokens(shingles[hot_positions], HOT_LEVEL)]
            )
            yield _pack_postings(
                buckets + bypass_keys % buckets, bypass_keys, bypass_tokens
            )
            shingles = np.delete(shingles, hot_positions)
            text_keys = np.delete(text_keys, hot_positions)
            yield _pack_postings(shingles % buckets, text_keys, shingles, SHINGLE_BYTES)


def _distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((minor, major))
    order = order[run_bounds(major[order], minor[order])[:-1]]
    return major[order], minor[order]


def _find_shared_shingles(
    table: pa.Table, bounds: np.ndarray, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Encode shingles that occur in multiple texts as tokens and re-bucket them by text key."""
    for start, end in pairwise(bounds):
        bucket = table["bucket"][start].as_py()
        keys = unpack_lists(table["keys"][start:end]).values
        if bucket >= buckets:
            tokens = unpack_lists(table["tokens"][start:end]).values
        else:
            shingles = mix64(
                unpack_lists(table["tokens"][start:end], SHINGLE_BYTES).values + bucket
            )
            ordered = np.sort(shingles)
            duplicate_idx, _ = HashIndex(
                np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
            ).find(shingles)
            shingles, keys = _distinct_pairs(
                shingles[duplicate_idx], keys[duplicate_idx]
            )
            doc_freqs = np.diff(run_bounds(shingles))
            levels = np.repeat(
                np.minimum(np.log2(doc_freqs).astype(np.int64), HOT_LEVEL), doc_freqs
            )
            keys = keys[levels > 0]
            tokens = _encode_tokens(shingles, levels)[levels > 0]
        yield _pack_postings(keys % buckets, keys, tokens)


def _compute_profile_batches(
    table: pa.Table, bounds: np.ndarray, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Sort each text's tokens and compute its prefix, group and primary bucket."""
    for start, end in pairwise(bounds):
        keys, tokens = _distinct_pairs(
            *(
                unpack_lists(table[name][start:end]).values
                for name in ("keys", "tokens")
            )
        )
        text_tokens = RaggedArray(tokens, run_bounds(keys))
        sizes = tokens[text_tokens.starts]
        shared_tokens = text_tokens.where(tokens >> HASH_BITS > 0)
        all_rows = np.arange(len(shared_tokens))
        prefixes = shared_tokens.take(
            all_rows, _prefix_sizes(sizes, shared_tokens.sizes, threshold)
        )
        is_candidate = prefixes.sizes > 0

        # The primary bucket is the first token at the prefix's highest level, with the level inverted to sort first.
        level_starts = run_bounds(prefixes.owners(), prefixes.values >> HASH_BITS)
        last_level_starts = level_starts[
            np.searchsorted(level_starts, prefixes.bounds[1:][is_candidate]) - 1
        ]
        primary_buckets = np.zeros(len(shared_tokens), np.int64)
        primary_buckets[is_candidate] = prefixes.values[last_level_starts] ^ (
            HOT_LEVEL << HASH_BITS
        )
        groups = RaggedArray(mix64(prefixes.values), prefixes.bounds).sums() + mix64(
            sizes
        )
        yield pa.record_batch(
            {
                "key": keys[text_tokens.starts],
                "size": sizes,
                "group": pa.array(groups.view(np.int64), mask=~is_candidate),
                "home": primary_buckets,
                "prefix": to_list_array(prefixes),
                "tokens": pack_lists(
                    shared_tokens.take(all_rows, shared_tokens.sizes * is_candidate)
                ),
            }
        )


def _build_profiles(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Materialize one profile per distinct text. `group` is null if the text has too few shared shingles to match."""
    buckets, hot = _estimate(texts, width)
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    rows = texts.select("key", "text").mapInArrow(
        partial(_emit_postings, width=width, buckets=buckets, hot=hot), _POSTINGS_SCHEMA
    )
    steps = (partial(_find_shared_shingles, buckets=buckets), _POSTINGS_SCHEMA), (
        partial(_compute_profile_batches, threshold=threshold),
        _PROFILES_SCHEMA,
    )
    for step_fn, schema in steps:
        rows = map_groups(
            rows.repartitionById(num_partitions, "bucket"), ["bucket"], step_fn, schema
        )
    return materialize(rows, "shingle-profiles")


def _slice_load() -> Column:
    """Return the fraction of a slice's capacity that a text uses."""
    return greatest(lit(1 / SLICE_TEXTS), col("size") / SHINGLES_PER_SLICE)


def _assign_group_buckets(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each group's primary and replica buckets, with the number of `slices` per bucket."""
    groups = candidates.groupBy("group", "home", "size", "prefix").agg(
        count("*").alias("texts"), F.sum(_slice_load()).alias("load")
    )
    groups = materialize(groups, "prefix-groups")
    postings = groups.select(
        "group", "home", "size", "texts", "load", explode("prefix").alias("token")
    )
    size_ranges = postings.groupBy("token", col("home").alias("bucket")).agg(
        F.min("size").alias("least"), F.max("size").alias("most")
    )
    size = col("size")
    numerator = threshold.numerator
    denominator = threshold.denominator
    size_filter = (size * numerator <= col("most") * denominator) & (
        col("least") * numerator <= size * denominator
    )
    replicas = postings.join(size_ranges, "token").where(
        (col("bucket") < col("home")) & size_filter
    )

    columns = ["group", "bucket", "texts", "load"]
    primaries = groups.withColumnRenamed("home", "bucket")
    assignments = materialize(
        primaries.select(columns).union(replicas.select(columns).distinct()), "visits"
    )
    buckets = assignments.groupBy("bucket").agg(
        F.sum("texts").alias("texts"), ceil(F.sum("load")).alias("slices")
    )
    multi_text_buckets = materialize(
        buckets.where("texts > 1").drop("texts"), "buckets"
    )
    return lookup_join(
        assignments.select("group", "bucket"),
        multi_text_buckets,
        "bucket",
        "group",
        "inner",
    )


def _intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the sets in `left` and `right`."""
    vocabulary, ids = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left, right = RaggedArray(ids[: len(left.values)], left.bounds), RaggedArray(
        ids[len(left.values) :], right.bounds
    )
    left_counts, right_counts = (
        np.bincount(side.values, minlength=len(vocabulary)) for side in (left, right)
    )
    is_dense = left_counts * right_counts * DENSE_ONE_IN > len(left) * len(right)
    columns = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    num_dense = int(is_dense.sum())

    def build_incidence_matrix(side: RaggedArray, offset: int) -> np.ndarray:
        matrix = np.zeros(
            (len(side), min(DENSE_COLUMNS, num_dense - offset)), np.float32
        )
        col_idx = columns[side.values] - offset
        entries = RaggedArray(col_idx, side.bounds).where(
            (col_idx >= 0) & (col_idx < DENSE_COLUMNS)
        )
        matrix[entries.owners(), entries.values] = 1
        return matrix

    overlap = np.zeros((len(left), len(right)), np.int64)
    for offset in range(0, num_dense, DENSE_COLUMNS):
        overlap += (
            build_incidence_matrix(left, offset)
            @ build_incidence_matrix(right, offset).T
        ).astype(np.int64)

    sparse_tokens = left.where((~is_dense & (right_counts > 0))[left.values])
    if len(sparse_tokens.values):
        inverted_index = RaggedArray(
            right.owners()[np.argsort(right.values)], sizes_to_bounds(right_counts)
        )
        for row in np.flatnonzero(sparse_tokens.sizes):
            overlap[row] += np.bincount(
                inverted_index.take(sparse_tokens[row]).values, minlength=len(right)
            )
    return overlap


def _verify_pairs(
    table: pa.Table, bounds: np.ndarray, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Link similar pairs in each tile. Pairs of replicas are skipped, as one of their primary buckets covers them."""
    sets = unpack_lists(table["tokens"])
    sizes, groups, sides = (
        column_to_numpy(table, name) for name in ("size", "group", "side")
    )
    is_primary = column_to_numpy(table, "home") == column_to_numpy(table, "bucket")
    prefix_sizes = _prefix_sizes(sizes, sets.sizes, threshold)
    numerator = threshold.numerator
    denominator = threshold.denominator
    forest = SpanningForest(
        column_to_numpy(table, "key"), column_to_numpy(table, "copies")
    )

    def collapse_groups(rows: np.ndarray) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
        _, first_idx, group_idx = np.unique(
            groups[rows], return_index=True, return_inverse=True
        )
        return (
            sets.take(rows[first_idx], prefix_sizes[rows[first_idx]]),
            sizes[rows[first_idx]],
            group_idx,
        )

    def find_candidates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        prefixes, group_sizes, group_idx = zip(
            collapse_groups(left), collapse_groups(right)
        )
        size_filter = (
            np.maximum.outer(*group_sizes) * numerator
            <= np.minimum.outer(*group_sizes) * denominator
        )
        return (size_filter & (_intersection_sizes(*prefixes) > 0))[np.ix_(*group_idx)]

    for start, end in pairwise(bounds):
        left, right = start + np.flatnonzero(
            sides[start:end] <= 0
        ), start + np.flatnonzero(sides[start:end] >= 0)
        pairs = find_candidates(left, right) & np.logical_or.outer(
            is_primary[left], is_primary[right]
        )
        if sides[start] == 0:
            pairs = np.triu(pairs, 1)
        has_candidate = pairs.any(axis=1), pairs.any(axis=0)
        left, right, pairs = (
            left[has_candidate[0]],
            right[has_candidate[1]],
            pairs[np.ix_(*has_candidate)],
        )
        overlap = _intersection_sizes(sets.take(left), sets.take(right))
        i, j = np.nonzero(
            pairs
            & (
                overlap * denominator
                >= (np.add.outer(sizes[left], sizes[right]) - overlap) * numerator
            )
        )
        forest.add_tile(start, end, left[i] - start, right[j] - start)
    yield forest.to_batch()


def _find_links(
    profiles: DataFrame, deduped: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Materialize `SpanningForest` output: every link once if `count_links`, else enough to preserve connectivity."""
    candidates = profiles.where(col("group").isNotNull())
    assignments = candidates.select("key", "group").join(
        _assign_group_buckets(candidates, threshold), "group"
    )
    payloads = candidates.drop("group", "prefix")
    verify_tiles = partial(
        map_tiles, work=partial(_verify_pairs, threshold=threshold), schema=LINKS_SCHEMA
    )
    if count_links:
        bucketed = assignments.join(deduped.select("key", "copies"), "key").join(
            payloads, "key"
        )
        return materialize(
            verify_tiles(assign_all_pairs_slices(bucketed, "key")), "links"
        )

    # A probe row may be a replica, so treat every text in a large bucket as primary. Duplicate links are harmless.
    primary_bucket = when(col("slices") > 1, col("bucket")).otherwise(col("home"))
    bucketed = assignments.join(payloads, "key").withColumns(
        {"home": primary_bucket, "copies": lit(1)}
    )
    return find_spanning_links(
        materialize(bucketed, "visitors"), "key", _slice_load(), verify_tiles
    )


def _classify_duplicates(
    docs: DataFrame,
    threshold: float,
    width: int,
    id_col: str,
    text_col: str,
    count_links: bool = False,
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs at least one word."
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    text = encode_utf8(text_col)
    texts = docs.select(
        col(id_col).alias("id"), xxhash64(text).alias("key"), text.alias("text")
    )
    profiles, doc_keys = run_in_parallel(
        docs.sparkSession,
        lambda: _build_profiles(texts, width, ratio),
        lambda: materialize(texts.drop("text"), "text-keys"),
    )
    deduped = doc_keys.groupBy("key").agg(
        count("*").alias("copies"), F.min("id").alias("first_id")
    )
    deduped = materialize(
        deduped.join(profiles.select("key", "size"), "key"), "originals"
    )
    links = _find_links(profiles, deduped, ratio, count_links)

    has_words = col("size") > 0
    link_count_cols = (
        [when(has_words, col("n_links")).otherwise(0).alias("n_links")]
        if count_links
        else []
    )
    is_canonical = col("id").eqNullSafe(col("component_id")) & (
        col("key") == col("component_key")
    )
    return lookup_join(
        doc_keys, assign_duplicate_groups(deduped, links), "key", "id"
    ).select(
        "id",
        "key",
        col("size").alias("n_shingles"),
        when(has_words, col("component_id")).otherwise(col("id")).alias("component_id"),
        *link_count_cols,
        (is_canonical | ~has_words).alias("kept"),
    )


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Link all documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns each row's id, `n_shingles`, `component_id` (the minimum id in its connected component), `n_links` (the
    number of directly linked rows) and `kept` (whether it is the component's canonical document).

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than `width` words forms one
    shingle. Texts that are null or have no words never link, even to identical texts. Each row is a document: duplicate
    rows link to each other and get the same result. Rows with a null id link normally, but `component_id` is null only
    if every id in the component is null. Other columns are ignored. Texts are never truncated.

    The result is exact barring hash collisions (64 bits for texts, over 48 for shingles). Identical texts are compared
    once. For distinct but mutually similar texts, runtime is linear in the number of links and spread over many tasks.
    """
    classified = _classify_duplicates(
        docs, threshold, width, id_col, text_col, count_links=True
    )
    return classified.drop("key").withColumnRenamed("id", id_col)


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the `jaccard_join` result without `n_links`, with the same handling of nulls, duplicates and long texts.

    Because links are not counted, runtime is linear in the number of near duplicates of a template.
    """
    return (
        _classify_duplicates(docs, threshold, width, id_col, text_col)
        .drop("key")
        .withColumnRenamed("id", id_col)
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `jaccard_join` marks as `kept`, with all input columns, deduplicated by id and text."""
    duplicates = _classify_duplicates(docs, threshold, width, id_col, text_col).where(
        "NOT kept"
    )
    doc_key = xxhash64(id_col, xxhash64(encode_utf8(text_col)))
    tiebreaker = to_json(
        struct(lit(0), *(f"`{name}`" for name in docs.columns if name != text_col))
    )
    rows = docs.select(
        struct("*").alias("row"), doc_key.alias("document"), tiebreaker.alias("others")
    )
    ranked = rows.withColumn(
        "nth", row_number().over(Window.partitionBy("document").orderBy("others"))
    )
    duplicate_keys = duplicates.select(
        xxhash64("id", "key").alias("document")
    ).distinct()
    return (
        ranked.where("nth = 1")
        .join(duplicate_keys, "document", "left_anti")
        .select("row.*")
    )
