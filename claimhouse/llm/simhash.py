"""Compute 64-bit SimHash fingerprints and find pairs within a small Hamming distance.

Two fingerprints that differ in at most `k` bits match on at least one of any `k + 1` disjoint bit blocks (Manku, Jain
and Das Sarma, "Detecting near-duplicates for web crawling", 2007).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from claimhouse.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    run_bounds,
)

ALL_BITS = (1 << 64) - 1

# Buckets with more fingerprints than this are split on additional blocks before pairwise comparison.
COMPARED_DIRECTLY = 512

# Word hashes are truncated to this many bits, so the line index and the hash can be packed into a single sort key.
_WORD_BITS = 36

# Each byte of a 64-bit sum counts the votes for one bit, so a sum can cover this many words without overflowing.
_LOWEST_BITS = 0x0101010101010101
_VOTES_PER_BYTE = 255


def simhashes(words: RaggedArray) -> np.ndarray:
    """Compute each list's fingerprint by a bitwise majority vote of its distinct words. Lists must be non-empty."""
    packed_keys = np.sort(
        words.owners().view(np.uint64) << _WORD_BITS | words.values >> (64 - _WORD_BITS)
    )
    packed_keys = packed_keys[run_bounds(packed_keys)[:-1]]
    hashes = RaggedArray(
        mix64(packed_keys & ((1 << _WORD_BITS) - 1)),
        run_bounds(packed_keys >> _WORD_BITS),
    )

    chunk_counts = -(-hashes.sizes // _VOTES_PER_BYTE)
    chunk_starts = np.repeat(
        hashes.starts, chunk_counts
    ) + _VOTES_PER_BYTE * concat_ranges(0, chunk_counts)
    lanes = [
        np.add.reduceat(hashes.values >> shift & _LOWEST_BITS, chunk_starts)
        for shift in range(8)
    ]
    chunk_votes = np.stack(lanes, axis=1).view(np.uint8)
    chunk_bounds = sizes_to_bounds(chunk_counts)
    votes = chunk_votes[chunk_bounds[:-1]].astype(np.int32)
    for line in np.flatnonzero(chunk_counts > 1):
        votes[line] = chunk_votes[chunk_bounds[line] : chunk_bounds[line + 1]].sum(
            axis=0
        )
    return (
        np.packbits(votes > (hashes.sizes // 2).astype(np.int32)[:, None], axis=1)
        .view(np.uint64)
        .ravel()
    )


def split_block_masks(free_bits: int, distance: int) -> list[int]:
    """Return bitmasks that partition the set bits of `free_bits` into `distance + 1` blocks."""
    bits = [1 << position for position in range(64) if free_bits >> position & 1]
    bounds = [index * len(bits) // (distance + 1) for index in range(distance + 2)]
    return [sum(bits[start:end]) for start, end in pairwise(bounds)]


def find_close_pairs(
    fingerprints: np.ndarray, buckets: RaggedArray, free_bits: int, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of `fingerprints` that share a bucket and differ in at most `distance` bits. Pairs may repeat.

    Fingerprints within a bucket must be distinct and differ only in `free_bits`.
    """
    is_large = (buckets.sizes > COMPARED_DIRECTLY) & (free_bits.bit_count() > distance)
    small_buckets = buckets.take(np.flatnonzero(~is_large))
    small_buckets = small_buckets.take(np.argsort(-small_buckets.sizes))
    values = fingerprints[small_buckets.values]
    bucket_ids = small_buckets.owners()
    shifts = np.arange(1, small_buckets.sizes.max(initial=0))
    for shift, end in zip(
        shifts, small_buckets.bounds[np.searchsorted(-small_buckets.sizes, -shifts)]
    ):
        matches = np.flatnonzero(
            np.bitwise_count(values[: end - shift] ^ values[shift:end]) <= distance
        )
        matches = matches[bucket_ids[matches] == bucket_ids[matches + shift]]
        yield small_buckets.values[matches], small_buckets.values[matches + shift]

    if is_large.any():
        large_buckets = buckets.take(np.flatnonzero(is_large))
        for block_mask in split_block_masks(free_bits, distance):
            block_keys = fingerprints[large_buckets.values] & np.uint64(block_mask)
            bucket_ids = large_buckets.owners()
            order = np.lexsort((block_keys, bucket_ids))
            sub_buckets = RaggedArray(
                large_buckets.values[order],
                run_bounds(bucket_ids[order], block_keys[order]),
            )
            yield from find_close_pairs(
                fingerprints, sub_buckets, free_bits & ~block_mask, distance
            )
