"""Blocking keys that are likely to match for lines within a small edit distance, but not for unrelated lines.

Changing one word affects a short line much more than a long one, so the blocking strategy depends on line length.
The length ranges overlap, so that any two lines with an edit similarity of 0.8 have a strategy in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np

from claimhouse.llm.arrays import RaggedArray, sizes_to_bounds, mix64, run_bounds
from claimhouse.llm.edit_distance import max_allowed_edits

# Lines of up to TINY characters are keyed by their deletion neighborhood: all variants with up to DELETIONS deletions.
TINY, DELETIONS = 14, 2

# Short lines are keyed by MinHash LSH bands. Maps each line length range to (n-gram size, MinHashes per band).
SHORT_LINE_PARAMS = {
    range(12, 30): (3, 5),
    range(24, 65): (5, 4),
    range(52, 150): (8, 3),
}
MINHASHES, BANDS = 96, 48

# Lines of at least LONG characters are split into quarters, each keeping the minimum character n-gram hash per bin.
# Each key combines two non-adjacent quarters, so that lines that only quote the same passage rarely share a key.
LONG, LONG_RUN, BIN_BITS = 120, 10, 4

# Hash long lines in chunks of about this many characters to keep the hashes in the CPU cache.
_HASH_CHUNK_CHARS = 1 << 15

_HASH_BASE = 0x9E3779B97F4A7C15
_EMPTY_BIN = np.iinfo(np.uint64).max
_MULTIPLIERS = mix64(np.arange(1, MINHASHES + 1)).astype(np.uint32) | 1
_BAND_MEMBERS = np.argsort(mix64(np.arange(BANDS * MINHASHES)).reshape(BANDS, -1))

KeyBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def _rolling_hashes(code_points: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` characters by repeatedly doubling the window size."""
    hashes = code_points.astype(np.uint64)
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        combined = hashes[:-step] * pow(_HASH_BASE, window_size, 1 << 64)
        combined += hashes[step:]
        hashes, window_size = combined, window_size + step
    hashes *= _HASH_BASE
    return hashes


def _line_ngram_hashes(lines: RaggedArray, width: int) -> RaggedArray:
    """Hash the character n-grams within each line. Every line must have at least `width` characters."""
    hashes = _rolling_hashes(lines.values, width)
    ngram_counts = lines.sizes - width + 1
    is_within_line = np.ones(len(lines.values), bool)
    is_within_line[lines.bounds[1:, None] - np.arange(1, width)] = False
    return RaggedArray(
        hashes[is_within_line[: len(hashes)]], sizes_to_bounds(ngram_counts)
    )


def _hash_column_combinations(
    matrix: np.ndarray, column_combinations: np.ndarray
) -> np.ndarray:
    """Return a flat array with one hash per matrix row and column combination."""
    keys = np.full(
        (len(matrix), len(column_combinations)), column_combinations.shape[1], np.uint64
    )
    for column_indices in column_combinations.T:
        keys *= _HASH_BASE
        keys += matrix[:, column_indices]
    return keys.ravel()


def _tiny_line_keys(lines: RaggedArray, similarity: float) -> KeyBatches:
    for size in np.unique(lines.sizes[lines.sizes <= TINY]).tolist():
        rows = np.flatnonzero(lines.sizes == size)
        code_points = lines.take(rows).values.reshape(-1, size)
        for num_deletions in range(
            min(max_allowed_edits(size, similarity), DELETIONS) + 1
        ):
            remaining_indices = np.array(
                list(combinations(range(size), size - num_deletions)), np.int64
            )
            yield np.repeat(rows, len(remaining_indices)), _hash_column_combinations(
                code_points, remaining_indices
            )


def _short_line_keys(lines: RaggedArray) -> KeyBatches:
    for size_range, (ngram_size, band_size) in SHORT_LINE_PARAMS.items():
        rows = np.flatnonzero(
            (lines.sizes >= size_range.start) & (lines.sizes < size_range.stop)
        )
        if len(rows):
            ngrams = _line_ngram_hashes(lines.take(rows), ngram_size)
            hashes = mix64(ngrams.values).astype(np.uint32)
            minhashes = np.stack(
                [
                    np.minimum.reduceat(hashes * factor, ngrams.starts)
                    for factor in _MULTIPLIERS
                ],
                axis=1,
            )
            yield np.repeat(rows, BANDS), _hash_column_combinations(
                minhashes, _BAND_MEMBERS[:, :band_size]
            )


def _quarter_minhashes(
    lines: list[np.ndarray], segment_sizes: np.ndarray
) -> np.ndarray:
    """Return the minimum n-gram hash per line, quarter and bin.

    A fifth segment per line collects the n-grams that cross the line boundary and is discarded.
    """
    hashes = _rolling_hashes(np.concatenate(lines), LONG_RUN)
    bin_indices = np.repeat(
        np.arange(segment_sizes.size) << BIN_BITS, segment_sizes.ravel()
    )[: len(hashes)]
    bin_indices |= (hashes >> (64 - BIN_BITS)).view(np.int64)
    minhashes = np.full(segment_sizes.size << BIN_BITS, _EMPTY_BIN, np.uint64)
    np.minimum.at(minhashes, bin_indices, hashes)
    return minhashes.reshape(*segment_sizes.shape, -1)[:, :4]


def _long_line_keys(lines: RaggedArray) -> KeyBatches:
    rows = np.flatnonzero(lines.sizes >= LONG)
    if len(rows):
        starts = lines.starts[rows]
        sizes = lines.sizes[rows]
        long_lines = [
            lines.values[start : start + size]
            for start, size in zip(starts.tolist(), sizes.tolist())
        ]
        segment_sizes = np.diff(
            (sizes[:, None] - LONG_RUN + 1) * np.arange(5) // 4, append=sizes[:, None]
        )
        chunks = pairwise(run_bounds(np.cumsum(sizes) // _HASH_CHUNK_CHARS).tolist())
        minhashes = np.concatenate(
            [
                _quarter_minhashes(long_lines[start:end], segment_sizes[start:end])
                for start, end in chunks
            ]
        )
        first_half, second_half = minhashes.reshape(len(rows), 2, -1).swapaxes(0, 1)
        both_nonempty = (first_half != _EMPTY_BIN) & (second_half != _EMPTY_BIN)
        yield rows[np.nonzero(both_nonempty)[0]], mix64(
            first_half[both_nonempty]
        ) + second_half[both_nonempty]


def compute_blocking_keys(
    lines: RaggedArray, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of line indices and blocking keys. Requires at least one line, given as code points."""
    rows, keys = zip(
        *_tiny_line_keys(lines, similarity),
        *_short_line_keys(lines),
        *_long_line_keys(lines),
    )
    return np.concatenate(rows), mix64(np.concatenate(keys))
