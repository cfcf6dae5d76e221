"""Check whether pairs of lines are within a character-level edit distance threshold."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise, product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from claimhouse.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    concat_ranges,
    run_bounds,
)

# Word offsets to try on each side when realigning after a mismatch, smallest first.
_SKIP_OFFSETS = sorted(
    product(range(5), repeat=2), key=lambda skip: (max(skip), -min(skip))
)[1:]

# Each 64-bit block reserves one bit for the carry. Characters are mapped to classes, with one extra class for padding.
_BLOCK, _CLASSES = 63, 48
_RARE_CHAR_CLASS = _CLASSES - 1
_BIT_MASKS = np.uint64(1) << np.arange(_BLOCK + 1, dtype=np.uint64)

# Batch size in characters, and the minimum pairs per batch. Smaller batches are faster to compare pair by pair.
_BATCH_CHARACTERS, _LEAST_PAIRS = 1 << 24, 8

# Approximate number of blocks processed together, chosen to fit in the CPU cache.
_BLOCKS_PER_SWEEP = 1 << 11

# Characters read per stride, lookahead per side after a mismatch, and pairs per greedy alignment batch.
_STRIDE = _BLOCK + 1
_LOOKAHEAD = 32
_WALKED_PAIRS = 1 << 12
_PROXIMITY_SCORES = (
    (_LOOKAHEAD - np.maximum.outer(np.arange(_LOOKAHEAD), np.arange(_LOOKAHEAD)))
    .astype(np.uint8)
    .ravel()
)

# Mask of the block bit that a diagonal crosses at each step of a stride. Column `_STRIDE + n` starts at bit `n`.
_DIAGONAL_MASKS = sliding_window_view(
    np.pad(_BIT_MASKS[:_BLOCK], _STRIDE), 2 * _STRIDE
).copy()


def to_code_points(texts: Sequence[str]) -> RaggedArray:
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return RaggedArray(
        np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32),
        sizes_to_bounds(sizes),
    )


def max_allowed_edits(length: np.ndarray | int, similarity: float) -> np.ndarray:
    """Return the maximum edit distance that satisfies `similarity`, given the length of the longer line."""
    return np.int64((1 - similarity) * length + 1e-9)


def levenshtein(left: str, right: str) -> int:
    """Compute the Levenshtein distance using the bit-parallel algorithm (Myers, 1999)."""
    match_masks: dict[str, int] = {}
    for position, character in enumerate(left):
        match_masks[character] = match_masks.get(character, 0) | 1 << position
    full_mask = (1 << len(left)) - 1
    v_pos, v_neg = full_mask, 0
    for character in right:
        equal = match_masks.get(character, 0) | v_neg
        diag_zero = (((equal & v_pos) + v_pos) ^ v_pos) | equal
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
    return len(right) + v_pos.bit_count() - v_neg.bit_count()


def _edit_distance_upper_bound(left: list[str], right: list[str]) -> int:
    """Bound the edit distance in linear time by summing the cost of replacing each mismatched span of words."""

    def replacement_cost(*spans: list[str]) -> int:
        return max(sum(map(len, words)) + len(words) for words in spans)

    i = j = cost = 0
    while i < len(left) and j < len(right):
        a = b = 1
        if left[i] != right[j]:
            alignments = (
                (a, b)
                for a, b in _SKIP_OFFSETS
                if left[i + a : i + a + 2] == right[j + b : j + b + 2]
            )
            a, b = next(alignments, (1, 1))
            cost += replacement_cost(left[i : i + a], right[j : j + b])
        i, j = i + a, j + b
    return cost + replacement_cost(left[i:], right[j:])


def are_similar(left: str, right: str, similarity: float) -> bool:
    """Return whether the normalized similarity, `1 - edit distance / max length`, is at least `similarity`."""
    max_edits = int(max_allowed_edits(max(len(left), len(right)), similarity))
    if abs(len(left) - len(right)) > max_edits:
        return False
    return (
        _edit_distance_upper_bound(left.split(" "), right.split(" ")) <= max_edits
        or levenshtein(left, right) <= max_edits
    )


def _sweep(
    match_masks: np.ndarray, state: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Advance the blockwise `levenshtein` recurrence by one step per row of `match_masks`.

    `match_masks` is overwritten with the cells whose diagonal delta is zero. The rows of `state` are the positive and
    negative vertical deltas, then each block's carry-in for non-positive and negative horizontal deltas. The result
    has the same layout but holds the carry-out. Each block runs one step behind the block that supplies its carries.
    """
    v_pos = state[0]
    v_neg = state[1]
    carries = state[2:].ravel()
    shifts = np.tile(_BLOCK + is_first, 2).astype(np.uint64)
    padded = np.zeros(len(carries) + 1, np.uint64)
    scratch = np.empty_like(v_pos)
    h_deltas = padded[1:]
    prev_block_deltas = padded[:-1]
    h_neg_carry = carries[len(v_pos) :]
    not_h_pos, h_neg = h_deltas.reshape(2, -1)
    for diag_zero in match_masks:
        diag_zero |= v_neg
        diag_zero |= h_neg_carry
        np.bitwise_and(diag_zero, v_pos, scratch)
        scratch += v_pos
        scratch ^= v_pos
        diag_zero |= scratch
        np.bitwise_or(diag_zero, v_pos, not_h_pos)
        not_h_pos ^= v_neg
        np.bitwise_and(diag_zero, v_pos, h_neg)
        h_deltas += h_deltas
        h_deltas |= carries
        np.right_shift(prev_block_deltas, shifts, carries)
        np.bitwise_and(diag_zero, not_h_pos, scratch)
        np.bitwise_xor(diag_zero, scratch, v_neg)
        np.bitwise_xor(not_h_pos, scratch, v_pos)
        v_pos |= h_neg
    return np.stack([v_pos, v_neg, not_h_pos >> _BLOCK, h_neg >> _BLOCK])


def _count_diagonal_edits(
    diag_zeros: np.ndarray, start_bit: np.ndarray, bit_bounds: np.ndarray
) -> np.ndarray:
    """Count each swept block's edits along the diagonal starting at `start_bit`, within `bit_bounds`."""
    crossed_blocks = np.flatnonzero(abs(start_bit) < _STRIDE)
    edits = np.zeros(len(start_bit), np.int64)
    cells = _DIAGONAL_MASKS.take(start_bit[crossed_blocks] + _STRIDE, axis=1)
    cells &= ~diag_zeros.take(crossed_blocks, axis=1)
    low, high = _BIT_MASKS.take(bit_bounds[:, crossed_blocks], mode="clip")
    edits[crossed_blocks] = np.bitwise_count(np.bitwise_or.reduce(cells) & (high - low))
    return edits


class SimilarityPrefilter:
    """Vectorized prefilter that resolves most line pairs consistently with `are_similar`. Lines must be non-empty.

    Character counts reject dissimilar pairs, greedy alignment confirms near-duplicates, and banded edit distance
    handles the rest. Rare characters share one class, which can only underestimate the distance, and only when both
    lines contain them. In the private comparison methods, `left` is the longer line of each pair.
    """

    def __init__(self, texts: Sequence[str], similarity: float):
        lines = to_code_points(texts)
        frequencies = np.bincount(lines.values, minlength=_RARE_CHAR_CLASS)
        char_to_class = np.full(len(frequencies), _RARE_CHAR_CLASS, np.uint8)
        char_to_class[np.argsort(-frequencies)[:_RARE_CHAR_CLASS]] = np.arange(
            _RARE_CHAR_CLASS
        )
        classes = char_to_class.take(lines.values)
        bins = np.repeat(np.arange(len(lines)) * _CLASSES, lines.sizes)
        bins += classes
        self.counts = (
            np.bincount(bins, minlength=len(lines) * _CLASSES)
            .astype(np.int32)
            .reshape(-1, _CLASSES)
        )
        self.lines = RaggedArray(np.pad(classes, _STRIDE), lines.bounds + _STRIDE)
        self.strides = sliding_window_view(self.lines.values, _STRIDE)
        self.allowed = max_allowed_edits(lines.sizes, similarity)

    def _walk(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Greedily align each pair and return whether replacing its short mismatched spans fits the edit budget."""
        eight_grams = np.ndarray(
            len(self.lines.values) - 7, np.uint64, self.lines.values, strides=(1,)
        )
        anchors = sliding_window_view(eight_grams, _LOOKAHEAD)
        confirmed = np.zeros(len(left), bool)
        pairs = np.arange(len(left))
        budget = self.allowed[left]
        cursors, ends = (
            self.lines.bounds[np.stack([left, right]) + side] for side in (0, 1)
        )
        while len(pairs):
            differs = self.strides[cursors[0]] != self.strides[cursors[1]]
            has_mismatch = differs.any(axis=1)
            cursors += np.minimum(
                np.where(has_mismatch, differs.argmax(axis=1), _STRIDE),
                (ends - cursors).min(axis=0),
            )

            matches = (
                anchors[cursors[0, has_mismatch]][:, :, None]
                == anchors[cursors[1, has_mismatch]][:, None, :]
            )
            skips = np.zeros_like(cursors)
            skips[:, has_mismatch] = np.divmod(
                (
                    matches.reshape(-1, len(_PROXIMITY_SCORES)) * _PROXIMITY_SCORES
                ).argmax(axis=1),
                _LOOKAHEAD,
            )
            skips = np.minimum(skips, ends - cursors)
            cursors = cursors + skips
            budget = budget - skips.max(axis=0)

            remaining = ends - cursors
            confirmed[pairs] = remaining.max(axis=0) <= budget
            active = (
                ~confirmed[pairs]
                & (abs(remaining[0] - remaining[1]) <= budget)
                & (~has_mismatch | skips.any(axis=0))
            )
            pairs = pairs[active]
            budget = budget[active]
            cursors = cursors[:, active]
            ends = ends[:, active]
        return confirmed

    def _agreeing(
        self, starts: np.ndarray, step: int, max_len: np.ndarray
    ) -> np.ndarray:
        """Count matching characters from `starts` in direction `step`, in whole blocks and up to `max_len`."""
        match_len = np.zeros_like(max_len)
        pairs = np.arange(len(max_len))
        while len(pairs := pairs[match_len[pairs] + _BLOCK <= max_len[pairs]]):
            left, right = self.strides[
                starts[:, pairs] + step * match_len[pairs], :_BLOCK
            ]
            pairs = pairs[(left == right).all(axis=1)]
            match_len[pairs] += _BLOCK
        return match_len

    def _match_table(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the match bitmasks per block and character class, and the index of each line's first block."""
        lines, inverse = np.unique(lines, return_inverse=True)
        num_blocks = -(-self.lines.sizes[lines] // _BLOCK)
        classes = self.strides[
            np.repeat(self.lines.starts[lines], num_blocks)
            + _BLOCK * concat_ranges(0, num_blocks),
            :_BLOCK,
        ]
        table = np.zeros((len(classes), _CLASSES + 1), np.uint64)
        bits = np.tile(_BIT_MASKS[:_BLOCK], _BLOCKS_PER_SWEEP)
        offsets = np.arange(_BLOCKS_PER_SWEEP)[:, None] * (_CLASSES + 1)
        for start in range(0, len(classes), _BLOCKS_PER_SWEEP):
            cells = (
                classes[start : start + _BLOCKS_PER_SWEEP]
                + offsets[: len(classes) - start]
            )
            np.add.at(table[start:].ravel(), cells.ravel(), bits[: cells.size])
        return table, sizes_to_bounds(num_blocks)[inverse]

    def _classes(self, starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Read a stride of classes at each `starts + offsets`, one row per step, padding positions before `starts`."""
        classes = self.strides[np.clip(starts + offsets, 0, len(self.strides) - 1)]
        pad_rows = np.flatnonzero(offsets < 0)
        classes[pad_rows] = np.where(
            np.arange(_STRIDE) < -offsets[pad_rows, None], _CLASSES, classes[pad_rows]
        )
        return np.ascontiguousarray(classes.T)

    def _within_edits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair's Levenshtein distance over character classes is within its edit budget.

        Common prefixes and suffixes are skipped. All pairs advance along `right` one stride at a time, computing only
        the band of blocks reachable within their budget. Edit counts never decrease along the final diagonal
        (Ukkonen, 1985), so a pair exits early once it exceeds its budget or can no longer exceed it.
        """
        lines = np.stack([left, right])
        max_edits = self.allowed[left]
        starts = self.lines.starts[lines]
        sizes = self.lines.sizes[lines]
        prefix_len = self._agreeing(starts, 1, sizes[1])
        left_len, remaining = (
            sizes
            - prefix_len
            - self._agreeing(starts + sizes - _BLOCK, -1, sizes[1] - prefix_len)
        )
        len_diff = left_len - remaining
        num_blocks = -(-left_len // _BLOCK)
        band_below, band_above = (
            -(-((max_edits + sign * len_diff) // 2) // _STRIDE) for sign in (1, -1)
        )
        table, table_starts = self._match_table(left)
        table_starts = table_starts + prefix_len // _BLOCK
        starts = starts[1] + prefix_len
        state_starts = sizes_to_bounds(num_blocks)
        state = np.zeros((4, state_starts[-1]), np.uint64)
        state[0], state[2] = _BIT_MASKS[_BLOCK] - 1, 1

        edits = len_diff.copy()
        pairs = np.arange(len(left))
        stride = 0
        while len(
            pairs := pairs[
                (edits[pairs] <= max_edits[pairs])
                & (edits[pairs] + remaining[pairs] > max_edits[pairs])
            ]
        ):
            first_block = np.maximum(stride - band_above[pairs], 0)
            counts = (
                np.minimum(stride + band_below[pairs] + 1, num_blocks[pairs])
                - first_block
            )
            for start, end in pairwise(
                run_bounds(np.cumsum(counts) // _BLOCKS_PER_SWEEP).tolist()
            ):
                count = counts[start:end]
                pair = np.repeat(pairs[start:end], count)
                block = concat_ranges(first_block[start:end], count)
                rows = table_starts[pair] + block
                slots = state_starts[pair] + block
                diag_zeros = table.take(
                    self._classes(starts[pair], _STRIDE * stride - block)
                    + rows * (_CLASSES + 1)
                )
                prev_state = np.vstack(
                    [
                        state[:2].take(slots, axis=1),
                        state[2:].take(slots - 1, axis=1) * (block > 0),
                    ]
                )
                state[:, slots] = _sweep(
                    diag_zeros, prev_state, concat_ranges(0, count) == 0
                )
                bit_bounds = np.stack([len_diff[pair], left_len[pair]]) - _BLOCK * block
                np.add.at(
                    edits,
                    pair,
                    _count_diagonal_edits(
                        diag_zeros,
                        len_diff[pair] + _STRIDE * (stride - block),
                        bit_bounds,
                    ),
                )
            stride += 1
            remaining[pairs] = np.maximum(
                left_len[pairs]
                - len_diff[pairs]
                + len_diff[pairs] // _STRIDE
                - _BLOCK * stride,
                0,
            )
        return edits <= max_edits

    def _longer_first(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(
            self.lines.sizes[left] >= self.lines.sizes[right],
            [left, right],
            [right, left],
        )

    def _hides_no_edit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (self.counts[left, _RARE_CHAR_CLASS] == 0) | (
            self.counts[right, _RARE_CHAR_CLASS] == 0
        )

    def glance(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the linear-time first stage of `passes`: the character count filter and greedy alignment."""
        left, right = self._longer_first(left, right)
        overlap = np.minimum(self.counts[left], self.counts[right]).sum(axis=1)
        confirmed = np.zeros(len(left), bool)
        passed = self.lines.sizes[left] - overlap <= self.allowed[left]
        for pairs in np.array_split(
            np.flatnonzero(passed), passed.sum() // _WALKED_PAIRS + 1
        ):
            confirmed[pairs] = self._walk(left[pairs], right[pairs])
        return passed, confirmed & self._hides_no_edit(left, right)

    def measure(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the edit distance stage of `passes` on pairs that passed `glance`. Larger batches cost less per pair."""
        left, right = self._longer_first(left, right)
        passed = np.ones(len(left), bool)
        computed = np.zeros(len(left), bool)
        order = np.lexsort((left, -self.lines.sizes[left]))
        for start, end in pairwise(
            run_bounds(
                np.cumsum(self.lines.sizes[left[order]]) // _BATCH_CHARACTERS
            ).tolist()
        ):
            if len(pairs := order[start:end]) >= _LEAST_PAIRS:
                passed[pairs], computed[pairs] = (
                    self._within_edits(left[pairs], right[pairs]),
                    True,
                )
        return passed, passed & computed & self._hides_no_edit(left, right)

    def passes(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two boolean masks over the pairs of line indices: possibly similar and confirmed similar."""
        passed, confirmed = self.glance(left, right)
        unresolved = np.flatnonzero(passed & ~confirmed)
        passed[unresolved], confirmed[unresolved] = self.measure(
            left[unresolved], right[unresolved]
        )
        return passed, confirmed
