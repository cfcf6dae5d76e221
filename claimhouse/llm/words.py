"""Vectorized tokenization and word shingling, producing 64-bit hashes.

Texts are UTF-8 bytes. Tokenization uses a `bytes.translate` table that maps every word separator to a space.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

import numpy as np

from claimhouse.llm.arrays import RaggedArray, sizes_to_bounds, mix64, concat_ranges

SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators)).lower()


# Both tables lowercase A-Z and treat all non-ASCII characters as word characters.
SPACE_SEPARATED = _build_translation_table(string.whitespace.encode())
ALPHANUMERIC = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)

# Latin-1 symbols and general, CJK and full-width punctuation, with their UTF-8 lead bytes.
_UNICODE_PUNCTUATION = re.compile(
    r"[\x80-\xbf\u2000-\u206f\u3000-\u3003\u3008-\u301f\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]"
)
_PUNCTUATION_LEAD_BYTES = b"\xc2\xe2\xe3\xef"

# Scripts written without spaces (Thai, Lao, Burmese, Khmer, kana and CJK ideographs), with their UTF-8 lead bytes.
_UNSPACED_SCRIPTS = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]+"
)
_UNSPACED_LEAD_BYTES = b"\xe0\xe1\xe3\xe4\xe5\xe6\xe7\xe8\xe9"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def fold(text: bytes) -> bytes:
    """Case-fold non-ASCII text and replace Unicode punctuation with spaces, which a translation table cannot do.

    Scripts written without spaces are split into single characters. Otherwise a whole sentence would be one token.
    """
    if text.isascii():
        return text
    folded = text.decode(errors="replace").casefold()
    if any(lead_byte in text for lead_byte in _PUNCTUATION_LEAD_BYTES):
        folded = _UNICODE_PUNCTUATION.sub(" ", folded)
    if any(lead_byte in text for lead_byte in _UNSPACED_LEAD_BYTES):
        folded = _UNSPACED_SCRIPTS.sub(lambda match: f" {' '.join(match[0])} ", folded)
    return folded.encode()


def split_words(text: bytes, translation_table: bytes) -> list[bytes]:
    """Split one text into words, using the same tokenization as `word_hashes`."""
    return text.translate(translation_table).split()


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans of `data` in 8-byte blocks. At least seven bytes of padding must follow the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * _GOLDEN_RATIO
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(1, extra_blocks)
    span_ids = np.repeat(long_spans, extra_blocks)
    hashes[long_spans] += RaggedArray(
        hash_blocks(starts[span_ids] + offsets, lengths[span_ids] - offsets),
        sizes_to_bounds(extra_blocks),
    ).sums()
    return hashes


def word_hashes(texts: Sequence[bytes], translation_table: bytes) -> RaggedArray:
    """Tokenize each text and return its word hashes in order."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != SPACE
    word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = np.ascontiguousarray(word_bounds[::2])
    text_bounds = sizes_to_bounds(
        np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    )
    return RaggedArray(
        _hash_spans(data, starts, word_bounds[1::2] - starts),
        np.searchsorted(starts, text_bounds),
    )


def sequence_hashes(words: RaggedArray) -> np.ndarray:
    """Return one order-sensitive hash per word sequence."""
    positions = concat_ranges(1, words.sizes).view(np.uint64)
    return RaggedArray(
        mix64(words.values + positions * _GOLDEN_RATIO), words.bounds
    ).sums()


def shingle_sets(words: RaggedArray, width: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    A text with fewer than `width` words produces one shingle, and a text with no words produces none.
    """
    padded = np.zeros(len(words.values) + width * (len(words) + 1), np.uint64)
    starts = words.starts + width * np.arange(len(words))
    padded[concat_ranges(starts, words.sizes)] = words.values

    rolling_hashes = padded[:-width].copy()
    for shift in range(1, width):
        rolling_hashes *= _GOLDEN_RATIO
        rolling_hashes += padded[shift : shift - width]
    counts = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    return RaggedArray(
        mix64(rolling_hashes[concat_ranges(starts, counts)]), sizes_to_bounds(counts)
    ).as_sets()
