"""Remove exact and near-duplicate lines across a corpus.

1. Normalize and fingerprint every line, so that later steps can shuffle two integers instead of the text.
2. Cluster lines that share a key from `compute_blocking_keys` or, optionally, have close SimHash fingerprints.
3. Fetch the text of only those candidates, and link pairs within a cluster that meet the edit similarity threshold.
4. Keep the first occurrence in each connected component, and remove the others from their documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    greatest,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from claimhouse.llm.arrays import (
    RaggedArray,
    label_components,
    mix64,
    concat_ranges,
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
    unpack_lists,
)
from claimhouse.llm.components import components
from claimhouse.llm.crowds import find_spanning_links
from claimhouse.llm.edit_distance import (
    SimilarityPrefilter,
    are_similar,
    to_code_points,
)
from claimhouse.llm.line_keys import compute_blocking_keys
from claimhouse.llm.simhash import (
    ALL_BITS,
    find_close_pairs,
    split_block_masks,
    simhashes,
)
from claimhouse.llm.words import (
    ALPHANUMERIC,
    SPACE,
    fold,
    sequence_hashes,
    split_words,
    word_hashes,
)
from claimhouse.operators.joins import lookup_join
from claimhouse.session import materialize, get_shuffle_partitions, under_settings

# Map every digit to 0, so that boilerplate differing only in dates or counters still matches.
ALPHABET = ALPHANUMERIC.translate(bytes.maketrans(b"123456789", b"0" * 9))
_ALPHABET_WITH_NEWLINE = ALPHABET[: ord("\n")] + b"\n" + ALPHABET[ord("\n") + 1 :]

# A posting packs a blocking key's high bits and this many bits of a line hash into one integer. The key's low bits
# select the shard. Collisions in the truncated keys or hashes only cost an extra comparison.
FINGERPRINT_BITS = 36
FINGERPRINT_MASK = (1 << FINGERPRINT_BITS) - 1

# Target number of lines per postings shard, and the number of postings a task buffers before flushing.
LINES_PER_SHARD = 2048
MAX_BUFFERED_POSTINGS = 1 << 20

# Target number of fingerprints per slice of a SimHash bucket, and the sample fraction used to estimate bucket sizes.
SLICE_PRINTS = 1 << 21
ESTIMATE_SHARE = 0.01

# Target size of a cluster slice in lines or bytes, whichever is reached first.
SLICE_LINES = 4096
SLICE_BYTES = 1 << 23

# Approximate number of candidate pairs to prefilter per batch.
MAX_BUFFERED_PAIRS = 1 << 18

# Every step is materialized, so Spark can delete its shuffle files without waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def normalize_line(line: bytes) -> bytes:
    """Normalize a line for comparison: fold case, strip punctuation, collapse whitespace and map digits to 0."""
    return b" ".join(split_words(fold(line), ALPHABET))


def distinct_lines(texts: Iterable[bytes]) -> list[bytes]:
    """Return the distinct non-empty lines across all texts, normalized as in `normalize_line`."""
    data = np.frombuffer(
        b"\n".join(map(fold, texts)).translate(_ALPHABET_WITH_NEWLINE), np.uint8
    )
    keep_mask = data != SPACE
    keep_mask[1:] |= data[:-1] > SPACE
    return list(
        {line.rstrip(b" ") for line in data[keep_mask].tobytes().split(b"\n")} - {b""}
    )


def _fingerprint_lines(
    batches: Iterable[pa.RecordBatch], by_simhash: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            lines_by_doc = [fold(text).split(b"\n") for text in texts]
            line_counts = np.array([len(lines) for lines in lines_by_doc])
            words = word_hashes(list(chain.from_iterable(lines_by_doc)), ALPHABET)
            nonempty_indices = np.flatnonzero(words.sizes)
            words = RaggedArray(
                words.values,
                np.append(words.starts[nonempty_indices], len(words.values)),
            )
            doc_indices = np.repeat(np.arange(rows.start, rows.stop), line_counts)[
                nonempty_indices
            ]
            hashes = sequence_hashes(words)
            yield pa.record_batch(
                {
                    "id": batch["id"].take(doc_indices),
                    "document": batch["document"].take(doc_indices),
                    "line_no": concat_ranges(0, line_counts)[nonempty_indices].astype(
                        np.int32
                    ),
                    "line": hashes.view(np.int64),
                    "print": (
                        simhashes(words) if by_simhash else hashes & FINGERPRINT_MASK
                    ).view(np.int64),
                }
            )


def _pack_postings_by_shard(
    buffer: list[tuple[np.ndarray, np.ndarray]], shards: int
) -> pa.RecordBatch:
    keys, fingerprints = map(np.concatenate, zip(*buffer))
    shard_ids = ((keys & FINGERPRINT_MASK) % shards).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    postings = RaggedArray(
        (keys >> FINGERPRINT_BITS << FINGERPRINT_BITS | fingerprints)[order],
        run_bounds(shard_ids[order]),
    )
    return pa.record_batch(
        {
            "shard": shard_ids[order[postings.starts]].astype(np.int64),
            "postings": pack_lists(postings),
        }
    )


def _emit_postings(
    batches: Iterable[pa.RecordBatch], similarity: float, shards: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            if lines := distinct_lines(texts):
                rows, keys = compute_blocking_keys(
                    to_code_points([line.decode() for line in lines]), similarity
                )
                buffer.append(
                    (
                        keys,
                        sequence_hashes(word_hashes(lines, ALPHABET))[rows]
                        & FINGERPRINT_MASK,
                    )
                )
            if sum(len(keys) for keys, _ in buffer) >= MAX_BUFFERED_POSTINGS:
                yield _pack_postings_by_shard(buffer, shards)
                buffer = []
    if buffer:
        yield _pack_postings_by_shard(buffer, shards)


def _assign_key_clusters(
    table: pa.Table, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Label lines that share a key with their minimum fingerprint, so that near-duplicates produce few clusters."""
    for start, end in pairwise(bounds.tolist()):
        postings = np.sort(unpack_lists(table["postings"][start:end]).values)
        postings = postings[run_bounds(postings)[:-1]]
        posting_lists = RaggedArray(
            postings & FINGERPRINT_MASK, run_bounds(postings >> FINGERPRINT_BITS)
        )
        clusters = posting_lists.take(np.flatnonzero(posting_lists.sizes > 1))
        cluster_ids = clusters.values[clusters.starts]
        yield pa.record_batch(
            {"bucket": cluster_ids[clusters.owners()], "print": clusters.values}
        )


def _build_key_clusters(
    texts: DataFrame, lines: DataFrame, similarity: float
) -> DataFrame:
    """Return a row per fingerprint and cluster (`bucket`) for lines that share a blocking key or a fingerprint."""
    spark = texts.sparkSession
    shards = max(lines.count() // LINES_PER_SHARD, 8 * get_shuffle_partitions(spark))
    emit_postings = partial(_emit_postings, similarity=similarity, shards=shards)
    postings = (
        texts.select("text")
        .mapInArrow(emit_postings, "shard long, postings binary")
        .repartition("shard")
    )
    collisions = (
        lines.groupBy("print")
        .count()
        .where("count > 1")
        .select(col("print").alias("bucket"), "print")
    )
    return map_groups(
        postings, ["shard"], _assign_key_clusters, "bucket long, print long"
    ).union(collisions)


def _assign_simhash_clusters(
    table: pa.Table, bounds: np.ndarray, distance: int
) -> Iterator[pa.RecordBatch]:
    """Cluster close fingerprints, deriving each id from the members so identical clusters match across blocks."""
    fingerprints = column_to_numpy(table, "print").view(np.uint64)
    tiles = RaggedArray(np.arange(len(fingerprints)), bounds)
    block_masks = split_block_masks(ALL_BITS, distance)
    tile_to_block = column_to_numpy(table, "bucket")[tiles.starts] % len(block_masks)
    pairs = [(tiles.values[:0], tiles.values[:0])]
    for i, mask in enumerate(block_masks):
        pairs += find_close_pairs(
            fingerprints,
            tiles.take(np.flatnonzero(tile_to_block == i)),
            ALL_BITS & ~mask,
            distance,
        )
    roots = label_components(len(fingerprints), *map(np.concatenate, zip(*pairs)))

    cluster_ids = np.zeros(len(fingerprints), np.uint64)
    np.add.at(cluster_ids, roots, mix64(fingerprints))
    is_candidate = (np.bincount(roots)[roots] > 1) | column_to_numpy(table, "ambiguous")
    yield pa.record_batch(
        {
            "bucket": cluster_ids[roots][is_candidate].view(np.int64),
            "print": fingerprints[is_candidate].view(np.int64),
        }
    )


def _block_bucket_id(block_mask: int, number: int, num_blocks: int) -> Column:
    lowest_bit = (block_mask & -block_mask).bit_length() - 1
    return (
        shiftrightunsigned("print", lowest_bit).bitwiseAND(block_mask >> lowest_bit)
        * num_blocks
        + number
    )


def _build_simhash_clusters(lines: DataFrame, distance: int) -> DataFrame:
    """Return a row per fingerprint and cluster (`bucket`) for lines with close or identical SimHash fingerprints."""
    block_masks = split_block_masks(ALL_BITS, distance)
    bucket = explode(
        array(
            *(
                _block_bucket_id(mask, i, len(block_masks))
                for i, mask in enumerate(block_masks)
            )
        )
    )
    fingerprints = (
        lines.groupBy("print")
        .agg((F.count("*") > 1).alias("ambiguous"))
        .withColumn("bucket", bucket)
    )

    sample = fingerprints.where(
        pmod(xxhash64("print"), lit(round(1 / ESTIMATE_SHARE))) == 0
    )
    slice_counts = sample.groupBy("bucket").agg(
        ceil(F.count("*") / (ESTIMATE_SHARE * SLICE_PRINTS)).alias("slices")
    )
    sliced = lookup_join(
        fingerprints,
        materialize(slice_counts.where("slices > 1"), "hot-blocks"),
        "bucket",
        "print",
    ).fillna(1, "slices")
    assign_clusters = partial(_assign_simhash_clusters, distance=distance)
    return map_tiles(
        assign_all_pairs_slices(sliced, "print"),
        assign_clusters,
        "bucket long, print long",
    )


def _deduplicate_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows by `document` within a partition.

    The upstream join colocates duplicates in one task, or spreads them over a few if the key is heavily skewed.
    """
    seen: set[int] = set()
    for batch in batches:
        row_by_doc = {
            doc_hash: row
            for row, doc_hash in enumerate(batch["document"].to_pylist())
            if doc_hash not in seen
        }
        seen.update(row_by_doc)
        if row_by_doc:
            yield (
                batch
                if len(row_by_doc) == len(batch)
                else batch.take(list(row_by_doc.values()))
            )


def _extract_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _deduplicate_documents(batches):
        for rows, texts in iter_text_chunks(batch["text"]):
            candidates, normalized_lines = batch["wanted"][rows].flatten(), []
            line_numbers = iter(candidates.field("line_no").to_pylist())
            for text, count in zip(
                texts, batch["wanted"][rows].value_lengths().to_pylist()
            ):
                lines = text.split(b"\n")
                normalized_lines += [
                    normalize_line(lines[line_no])
                    for line_no in islice(line_numbers, count)
                ]
            passthrough_columns = {
                name: candidates.field(name) for name in ("buckets", "print", "line")
            }
            yield pa.record_batch(
                passthrough_columns | {"text": pa.array(normalized_lines, pa.string())}
            )


def _iter_unconnected_pairs(
    bounds: np.ndarray, sides: np.ndarray, trees: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of candidate row pairs that share a tile but belong to different components.

    The caller updates the component labels in `trees` between batches. The first batches are small because they
    usually connect near-duplicates, whose remaining pairs can then be skipped.
    """
    rows = np.arange(len(sides))
    tile_ends = np.repeat(bounds[1:], np.diff(bounds))
    buffer = []
    count = 0
    max_offset = np.diff(bounds).max() - 1
    for offset in range(1, max_offset + 1):
        rows = rows[rows + offset < tile_ends[rows]]
        left_rows = rows[
            (trees[rows] != trees[offset:][rows])
            & (sides[rows] == -sides[offset:][rows])
        ]
        buffer.append(np.stack([left_rows, left_rows + offset]))
        count += len(left_rows)
        if count >= MAX_BUFFERED_PAIRS or offset in (1, 3, 16, max_offset):
            yield np.hstack(buffer)
            buffer, count = [], 0


def _deduplicate_pairs(pairs: np.ndarray, count: int) -> np.ndarray:
    return np.stack(
        np.divmod(np.unique(pairs.min(axis=0) * count + pairs.max(axis=0)), count)
    )


def _root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _verify_pairs(
    table: pa.Table, bounds: np.ndarray, distance: int | None, similarity: float
) -> Iterator[pa.RecordBatch]:
    """Verify the tiles' candidate pairs and yield a spanning forest of the matches, skipping already connected lines.

    Pairs that the fast prefilter cannot decide are buffered until they outnumber the lines, then checked as a batch.
    """
    line_hashes, first_rows, row_to_line = np.unique(
        column_to_numpy(table, "line"), return_index=True, return_inverse=True
    )
    fingerprints = column_to_numpy(table, "print").view(np.uint64)[first_rows]
    texts = table["text"].take(first_rows).to_pylist()
    prefilter = SimilarityPrefilter(texts, similarity)
    roots = np.arange(len(line_hashes))
    row_roots = row_to_line.copy()

    def merge_components(
        pairs: np.ndarray, passed: np.ndarray, confirmed: np.ndarray
    ) -> None:
        pairs, parents = pairs[:, passed], {}
        for is_confirmed, left, right, *pair_roots in zip(
            confirmed[passed].tolist(), *pairs.tolist(), *roots[pairs].tolist()
        ):
            parent, child = sorted(_root(parents, node) for node in pair_roots)
            if parent != child and (
                is_confirmed or are_similar(texts[left], texts[right], similarity)
            ):
                parents[child] = parent
        if parents:
            roots[:] = label_components(
                len(line_hashes), *np.array(list(parents.items())).T
            )[roots]
            row_roots[:] = roots[row_to_line]

    def verify_pending(pairs: np.ndarray) -> None:
        pairs = _deduplicate_pairs(
            pairs[:, roots[pairs[0]] != roots[pairs[1]]], len(line_hashes)
        )
        merge_components(pairs, *prefilter.measure(*pairs))

    pending = np.empty((2, 0), np.int64)
    for row_pairs in _iter_unconnected_pairs(
        bounds, column_to_numpy(table, "side"), row_roots
    ):
        pairs = _deduplicate_pairs(row_to_line[row_pairs], len(line_hashes))
        if distance is not None:
            pairs = pairs[
                :,
                np.bitwise_count(fingerprints[pairs[0]] ^ fingerprints[pairs[1]])
                <= distance,
            ]
        passed, confirmed = prefilter.glance(*pairs)
        merge_components(pairs, confirmed, confirmed)
        pending = np.hstack([pending, pairs[:, passed & ~confirmed]])
        if pending.shape[1] > len(line_hashes):
            verify_pending(pending)
            pending = pending[:, :0]
    verify_pending(pending)
    is_non_root = line_hashes[roots] != line_hashes
    yield pa.record_batch(
        {"line": line_hashes[is_non_root], "root": line_hashes[roots][is_non_root]}
    )


def _find_links(
    texts: DataFrame, lines: DataFrame, distance: int | None, similarity: float
) -> DataFrame:
    """Return materialized edges between distinct lines that preserve the similarity graph's connected components."""
    clusters = (
        _build_key_clusters(texts, lines, similarity)
        if distance is None
        else _build_simhash_clusters(lines, distance)
    )
    # Near-duplicates share most of their keys, and distinct() drops the repeated rows much faster than collect_set().
    clusters = clusters.repartition("print").distinct()
    clusters = materialize(
        clusters.groupBy("print").agg(collect_list("bucket").alias("buckets")),
        "clusters",
    )
    candidates = lines.join(clusters.hint("shuffle_hash"), "print")
    candidates_by_doc = candidates.groupBy("first.document").agg(
        collect_list(struct("buckets", "print", "line", "first.line_no")).alias(
            "wanted"
        )
    )
    candidate_docs = texts.select("document", "text").join(
        candidates_by_doc.hint("shuffle_hash"), "document"
    )
    candidate_lines = candidate_docs.mapInArrow(
        _extract_lines, "buckets array<long>, print long, line long, text string"
    )
    candidate_lines = materialize(candidate_lines, "suspect-lines")
    candidate_lines = candidate_lines.select(
        explode("buckets").alias("bucket"), "print", "line", "text"
    )

    row_weight = greatest(lit(1 / SLICE_LINES), octet_length("text") / SLICE_BYTES)
    slice_counts = candidate_lines.groupBy("bucket").agg(
        ceil(F.sum(row_weight)).alias("slices")
    )
    sliced = lookup_join(
        candidate_lines,
        materialize(slice_counts.where("slices > 1"), "hot-clusters"),
        "bucket",
        "line",
    ).fillna(1, "slices")
    verify = partial(_verify_pairs, distance=distance, similarity=similarity)
    find_tile_links = partial(map_tiles, work=verify, schema="line long, root long")
    return find_spanning_links(sliced, "line", row_weight, find_tile_links)


def _find_lines_to_remove(
    texts: DataFrame, distance: int | None, similarity: float
) -> DataFrame:
    """Return the line numbers to remove from each affected document."""
    schema = f"id {texts.schema['id'].dataType.simpleString()}, document long, line_no int, line long, print long"
    fingerprint_lines = partial(_fingerprint_lines, by_simhash=distance is not None)
    occurrences = materialize(
        texts.mapInArrow(fingerprint_lines, schema), "line-occurrences"
    )
    sort_key = struct(isnull("id").alias("nameless"), "id", "document", "line_no")
    lines = occurrences.groupBy("line", "print").agg(
        F.min(sort_key).alias("first"), (F.count("*") > 1).alias("repeats")
    )
    lines = materialize(lines, "lines")

    line_components = components(_find_links(texts, lines, distance, similarity)).toDF(
        "line", "component"
    )
    duplicates = lines.join(line_components, "line", "left").where(
        "repeats OR component IS NOT NULL"
    )
    duplicates = materialize(
        duplicates.select(
            "line", "first", coalesce("component", "line").alias("group")
        ),
        "groups",
    )
    canonical = duplicates.groupBy("group").agg(F.min("first").alias("keeper"))
    canonical = materialize(
        lookup_join(duplicates, canonical, "group", "line").select("line", "keeper"),
        "keepers",
    )

    removals = lookup_join(occurrences, canonical, "line", "document", "inner").where(
        sort_key != col("keeper")
    )
    return removals.groupBy("document").agg(collect_set("line_no").alias("removed"))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the given zero-based positions from the text.

    The split result is bound to a lambda variable. If it were a column, a downstream filter would make Spark
    re-evaluate the split for every line.
    """

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), array_size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda number: get(lines, number)), "\n"
        )

    return transform(array(split(text, "\n")), join_remaining_lines)[0]


def dedup_lines(
    docs: DataFrame,
    distance: int | None = None,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate similar lines, keeping the occurrence with the lowest id, then the lowest line number.

    Lines are split on line feeds and compared after `normalize_line`. Two lines are linked if they are clustered by
    their keys from `compute_blocking_keys` and their edit similarity is at least `similarity`. Each connected
    component is one duplicate group. At thresholds of 0.8 and above, similar lines of up to 14 characters always share
    a key, and longer ones nearly always do if words were replaced, inserted or deleted. Lines with edits spread across
    most of their words may share no key.

    Setting `distance` enables a cheaper search instead, which compares only lines whose 64-bit SimHash fingerprints
    are within that Hamming distance. It misses most short lines with a changed word.

    Returns every row with its text rewritten and a `lines_removed` column, replacing any existing column of that name.
    Lines without words are always kept, null text stays null, and a text with all lines removed becomes empty. Null
    ids sort last. Rows with the same id and text count as one document and get the same result; different texts with
    the same id are ordered by hash. Lines and texts are never truncated and are identified by 64-bit hashes.
    """
    if (distance is not None and not 1 <= distance < 32) or not 0 <= similarity <= 1:
        raise ValueError(
            "The distance must lie between 1 and 31 bits, and the similarity between 0 and 1."
        )
    doc_hash = xxhash64(id_col, encode_utf8(text_col)).alias("document")
    texts = docs.select(
        col(id_col).alias("id"), doc_hash, encode_utf8(text_col).alias("text")
    )
    with under_settings(texts, SHUFFLE_CLEANUP_CONF) as scoped_texts:
        removals = materialize(
            _find_lines_to_remove(scoped_texts, distance, similarity), "removed-lines"
        )

    text = col("row")[text_col].cast("string")
    removed = col("removed")
    joined = docs.select(struct("*").alias("row"), doc_hash).join(
        removals.hint("shuffle_hash"), "document", "left"
    )
    deduplicated_text = when(removed.isNull(), text).otherwise(
        _remove_lines(text, removed)
    )
    row = col("row").withField(f"`{text_col}`", deduplicated_text)
    row = row.withField(
        "lines_removed", coalesce(array_size(removed), lit(0)).cast("long")
    )
    return joined.select(row.alias("row")).select("row.*")
