"""Vectorized NumPy helpers that let a task process thousands of lists at once."""

from __future__ import annotations

from itertools import pairwise

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets: the start of each list in a flat array, followed by the total length."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows with equal values in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


class RaggedArray:
    """Variable-length lists stored in one flat array: list `i` is `values[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        self.values, self.bounds = values, bounds
        self.starts = bounds[:-1]
        self.sizes = bounds[1:] - bounds[:-1]

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def owner_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def take(self, indices: np.ndarray, sizes: np.ndarray | None = None) -> RaggedArray:
        """Select the lists at `indices`, optionally keeping only the first `sizes` values of each."""
        sizes = self.sizes[indices] if sizes is None else sizes
        return RaggedArray(
            self.values[concat_ranges(self.starts[indices], sizes)],
            sizes_to_bounds(sizes),
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        positions = np.flatnonzero(mask)
        return RaggedArray(
            self.values[positions], np.searchsorted(positions, self.bounds)
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each list. Sums of hashes wrap around on overflow."""
        non_empty = self.sizes > 0
        sums = np.zeros(len(self), self.values.dtype)
        sums[non_empty] = np.add.reduceat(self.values, self.starts[non_empty])
        return sums

    def as_sets(self) -> RaggedArray:
        """Return a copy with each list sorted in ascending order and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first_occurrence = np.ones(len(values) + 1, bool)
        is_first_occurrence[1:-1] = values[1:] != values[:-1]
        is_first_occurrence[self.bounds] = True
        return RaggedArray(values, self.bounds).where(is_first_occurrence[:-1])


class HashIndex:
    """A small hash set for bulk lookups. A bitmap of the low bits rejects most misses before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes, kind="stable")
        self.known = hashes[self.order]
        self.mask = (1 << (len(hashes).bit_length() + 4)) - 1
        self.occupied = np.zeros(self.mask + 1, bool)
        self.occupied[hashes.view(np.int64) & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's position in `hashes` and in the array that the index was built from."""
        candidates = np.flatnonzero(self.occupied[hashes.view(np.int64) & self.mask])
        starts, ends = (
            np.searchsorted(self.known, hashes[candidates], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(candidates, ends - starts),
            self.order[concat_ranges(starts, ends - starts)],
        )


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes `0..num_nodes - 1` with the smallest node in their connected component, given edges `(src, dst)`."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return parent
