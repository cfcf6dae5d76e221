"""Detect benchmark contamination in training documents using MinHash containment search.

An item fully contained in a long document still has a very low Jaccard similarity with it. Both sides are therefore
partitioned by size, and each partition pair uses the shortest signatures that detect the minimum similarity implied by
the containment threshold (Zhu et al., "LSH Ensemble", 2016). A signature holds the minimum shingle hash per bin
(Li, Owen and Zhang, "One permutation hashing", 2012). Candidate pairs that collide in any bin are verified exactly.
Items shorter than one shingle are matched against the document's word n-grams of the same length.

The benchmark is broadcast in blocks of bounded size, so the corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from claimhouse.llm.arrays import HashIndex, RaggedArray, run_bounds
from claimhouse.llm.batches import encode_utf8, iter_text_chunks
from claimhouse.llm.words import ALPHANUMERIC, fold, shingle_sets, word_hashes
from claimhouse.session import materialize

# Approximate size of each broadcast benchmark block. Every block requires a full pass over the corpus.
BLOCK_BYTES = 1 << 24


def _hash_normalized_words(texts: list[bytes]) -> RaggedArray:
    return word_hashes([fold(text) for text in texts], ALPHANUMERIC)


def _partition_by_size(sets: RaggedArray) -> dict[int, np.ndarray]:
    """Group the indices of non-empty sets by the smallest power of two greater than the set size."""
    limits = 1 << np.frexp(sets.sizes)[1].astype(np.int64)
    return {
        limit: np.flatnonzero(limits == limit)
        for limit in np.unique(limits[sets.sizes > 0]).tolist()
    }


def _minhash_signatures(sets: RaggedArray, bits: int) -> RaggedArray:
    """Split each set into `2 ** bits` bins by leading hash bits and return the minimum of each non-empty bin."""
    bins = sets.values >> (64 - bits)
    is_bin_min = np.append(True, bins[1:] != bins[:-1])
    is_bin_min[sets.starts] = True
    return sets.where(is_bin_min)


def min_signature_bits(overlap: int, union: int, miss_rate: float) -> int:
    """Return the fewest bits that keep the false negative rate within `miss_rate` for this overlap and union size."""

    def prob_not_bin_min(hashes_per_bin: float) -> float:
        return 1 + math.expm1(-hashes_per_bin) / hashes_per_bin

    return next(
        bits
        for bits in count(1)
        if bits == 63 or prob_not_bin_min(union / 2**bits) ** overlap <= miss_rate
    )


class _LSHEnsemble:
    """Containment search over a block of items, with a lazily built index per size partition and signature length."""

    def __init__(self, items: RaggedArray, threshold: float, miss_rate: float):
        self.items = items
        self.threshold = threshold
        self.miss_rate = miss_rate
        self.partitions = _partition_by_size(items)
        self.indexes: dict[tuple[int, int], tuple[HashIndex, np.ndarray]] = {}

    def _index(self, limit: int, bits: int) -> tuple[HashIndex, np.ndarray]:
        if (limit, bits) not in self.indexes:
            signatures = _minhash_signatures(
                self.items.take(self.partitions[limit]), bits
            )
            self.indexes[limit, bits] = (
                HashIndex(signatures.values),
                self.partitions[limit][signatures.owners()],
            )
        return self.indexes[limit, bits]

    def _candidates(self, docs: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        pairs = [np.zeros(0, np.int64)]
        for doc_limit, doc_idx in _partition_by_size(docs).items():
            partition = docs.take(doc_idx)
            for item_limit in self.partitions:
                min_overlap = math.ceil(self.threshold * item_limit / 2)
                if min_overlap < doc_limit:
                    bits = min_signature_bits(
                        min_overlap, doc_limit + item_limit, self.miss_rate
                    )
                    (index, item_idx), signatures = self._index(
                        item_limit, bits
                    ), _minhash_signatures(partition, bits)
                    doc_hits, item_hits = index.find(signatures.values)
                    pairs.append(
                        doc_idx[signatures.owner_at(doc_hits)] * len(self.items)
                        + item_idx[item_hits]
                    )
        return np.divmod(np.unique(np.concatenate(pairs)), max(len(self.items), 1))

    def search(self, docs: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return document index, item index and exact containment for pairs meeting the threshold, in document order."""
        doc_idx, item_idx = self._candidates(docs)
        containment = np.zeros(len(doc_idx))
        for start, end in pairwise(run_bounds(doc_idx)):
            doc_set = docs[doc_idx[start]]
            item_sets = self.items.take(item_idx[start:end])
            in_doc = (
                doc_set.take(np.searchsorted(doc_set, item_sets.values), mode="clip")
                == item_sets.values
            )
            containment[start:end] = item_sets.where(in_doc).sizes / item_sets.sizes
        is_leak = containment >= self.threshold
        return doc_idx[is_leak], item_idx[is_leak], containment[is_leak]


class _PhraseIndex:
    """Exact-match index over the items in a block that have exactly `width` words."""

    def __init__(self, words: RaggedArray, width: int):
        self.width = width
        self.items = np.flatnonzero(words.sizes == width)
        self.index = HashIndex(shingle_sets(words.take(self.items), width).values)

    def search(self, words: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return document index, item index and containment (always 1) for each exact phrase match."""
        ngrams = shingle_sets(words, self.width)
        doc_hits, item_hits = self.index.find(ngrams.values)
        return ngrams.owner_at(doc_hits), self.items[item_hits], np.ones(len(doc_hits))


def _find_block_leaks(
    text: Column, block: DataFrame, threshold: float, width: int, miss_rate: float
) -> Column:
    items = block.toArrow()
    item_words = _hash_normalized_words(items["text"].to_pylist())
    sets = shingle_sets(item_words, width)
    is_short = item_words.sizes < width
    sets = sets.where(~is_short[sets.owners()])
    short_indexes = [
        _PhraseIndex(item_words, size)
        for size in np.unique(item_words.sizes[is_short]).tolist()
        if size
    ]
    broadcast = block.sparkSession.sparkContext.broadcast(
        (items["item_id"].combine_chunks(), sets, short_indexes)
    )

    @arrow_udf("array<struct<item_id: long, containment: double>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        item_ids, item_sets, phrase_indexes = broadcast.value
        ensemble = _LSHEnsemble(item_sets, threshold, miss_rate)

        def find_leaks(texts: list[bytes]) -> pa.Array:
            words = _hash_normalized_words(texts)
            matches = [
                ensemble.search(shingle_sets(words, width)),
                *(index.search(words) for index in phrase_indexes),
            ]
            doc_idx, item_idx, containment = map(np.concatenate, zip(*matches))
            order = np.argsort(doc_idx)
            doc_idx = doc_idx[order]
            item_idx = item_idx[order]
            containment = containment[order]
            leaks = pa.StructArray.from_arrays(
                [item_ids.take(item_idx), containment], ["item_id", "containment"]
            )
            return pa.ListArray.from_arrays(
                np.searchsorted(doc_idx, np.arange(len(texts) + 1)).astype(np.int32),
                leaks,
            )

        for batch in batches:
            yield pa.concat_arrays(
                [find_leaks(texts) for _, texts in iter_text_chunks(batch)]
            )

    return search(text)


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    miss_rate: float = 1e-6,
    text_col: str = "text",
    output: str = "leaks",
) -> DataFrame:
    """Add an array of (item_id, containment) for the `benchmark` items (`item_id`, `text`) found in each document.

    Containment is the fraction of an item's distinct `width`-word shingles present in the document, ignoring case and
    punctuation. Pairs below `threshold` are never reported, and the false negative rate is at most about `miss_rate`.
    Items shorter than `width` words require an exact phrase match. In Chinese, Japanese, Thai and other scripts
    without spaces, each character counts as a word.

    All rows are returned. The array is sorted by item ID and replaces any existing column of the same name. Texts on
    either side that are null or have no words never match. Duplicate items count once, and items without an ID are
    reported with a null `item_id`. Texts are never truncated.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1].")
    items = benchmark.select(
        col("item_id").cast("long"), encode_utf8("text").alias("text")
    )
    total_bytes = items.agg(F.sum(length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / BLOCK_BYTES)
    for block_idx in range(num_blocks):
        block = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_idx
        ).distinct()
        leaks = _find_block_leaks(
            encode_utf8(text_col), block, threshold, width, miss_rate
        )
        if block_idx:
            docs = materialize(docs, "leaks")
            leaks = concat(output, leaks)
        docs = docs.withColumn(output, sort_array(leaks))
    return docs


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **settings: float
) -> DataFrame:
    """Drop rows in which `with_leaks` finds a benchmark item, preserving all input columns."""
    rows = docs.select(struct("*").alias("row"))
    annotated = with_leaks(rows, benchmark, text_col=f"row.`{text_col}`", **settings)
    return annotated.where(coalesce(array_size("leaks"), lit(0)) == 0).select("row.*")
