"""Vectorized 64-bit hashing of words and shingles over batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallylog.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    to_ragged_bytes,
    to_code_points,
    mix64,
    sizes_to_offsets,
    deterministic_random_uint64,
    get_positions_in_row,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators)).lower()


# Tables for ``bytes.translate`` that lowercase A-Z and map word separators to spaces.
WHITESPACE_SPLIT_TABLE = _build_translation_table(b"\t\n\v\f\r ")
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


class WordSpans(NamedTuple):
    """Word spans in a buffer of normalized bytes, with offsets delimiting each text's words."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray


def find_word_spans(texts: pa.Array, translation_table: bytes) -> WordSpans:
    """Normalize texts with one of the ``*_SPLIT_TABLE`` tables and split them into words."""
    data, offsets = to_ragged_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    is_word_byte = data != ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends - starts, np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each byte span in 8-byte blocks. Spans must be non-empty."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    block_counts = (sizes + 7) >> 3
    block_offsets = sizes_to_offsets(block_counts)
    byte_offsets = get_positions_in_row(block_offsets) << 3
    remaining = np.repeat(sizes, block_counts) - byte_offsets
    blocks = (
        sliding_view[np.repeat(starts, block_counts) + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix64(blocks + remaining.view(np.uint64) * GOLDEN_GAMMA), block_offsets[:-1]
    )


def word_shingles(texts: pa.Array, width: int) -> RaggedArray:
    """Hash every ``width``-word shingle, after lowercasing A-Z and splitting on ASCII whitespace.

    A text with fewer words yields one shingle, and a text with no words yields none.
    """
    words = find_word_spans(texts, WHITESPACE_SPLIT_TABLE)
    return _hash_sliding_windows(
        hash_spans(words.data, words.starts, words.sizes), words.offsets, width
    )


def character_shingles(texts: pa.Array, width: int) -> RaggedArray:
    """Hash every ``width``-character shingle, after lowercasing A-Z and trimming whitespace.

    A shorter text yields one shingle, and a blank text yields none.
    """
    code_points, offsets = to_code_points(
        pc.ascii_lower(pc.ascii_trim_whitespace(texts))
    )
    return _hash_sliding_windows(
        np.add(code_points, 1, dtype=np.uint64), offsets, width
    )


def _hash_sliding_windows(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> RaggedArray:
    sizes = np.diff(offsets)
    padding = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
    if padding.any():
        values = np.insert(values, np.repeat(offsets[1:], padding), 0)
        sizes = sizes + padding

    hashes, hashed_width = values, 1
    for multiplier in deterministic_random_uint64((width - 1).bit_length()) | 1:
        step = min(hashed_width, width - hashed_width)
        hashes = hashes[:-step] * multiplier + hashes[step:]
        hashed_width = hashed_width + step
    within_row = np.ones(len(values), bool)
    within_row[np.cumsum(sizes)[sizes > 0, None] - np.arange(1, width)] = False
    return mix64(hashes[within_row[: len(hashes)]]), sizes_to_offsets(
        np.maximum(sizes - width + 1, 0)
    )
