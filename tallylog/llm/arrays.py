"""Ragged arrays stored as flat NumPy arrays with offsets, and conversions to and from Arrow."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RaggedArray = tuple[np.ndarray, np.ndarray]
"""Values and offsets: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def deterministic_random_uint64(count: int) -> np.ndarray:
    """Generate pseudo-random uint64 values that are reproducible across machines and runs."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs over which all ``keys`` are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def to_ragged_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes of a null-free string or binary array, with offsets."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offset_width = 8 if texts.type in (pa.large_string(), pa.large_binary()) else 4
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, f"i{offset_width}", len(texts) + 1, texts.offset * offset_width
    ).astype("i8")
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> RaggedArray:
    """Convert a null-free string array to a ragged array of Unicode code points."""
    utf32_bytes = str(to_ragged_bytes(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def ragged_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert each row of a ragged array to one binary value without copying the data."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Convert each row of a matrix to one binary value."""
    return ragged_to_binary(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def binary_to_matrix(rows: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length binary values to a uint64 matrix."""
    return to_ragged_bytes(rows)[0].view(np.uint64).reshape(len(rows), -1)


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield slices within the byte and row limits. An oversized text gets its own slice."""
    offsets = to_ragged_bytes(texts)[1]
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = max(start + 1, min(byte_limit_end, start + max_rows))
        yield slice(start, end)
        start = end
