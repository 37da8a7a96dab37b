"""Wire formats for keys (UTF-8 text) and counts (signed big-endian 8-byte integers)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_BYTES = 8


def encode_text(column: str) -> Column:
    """Encode a column's string value as UTF-8 bytes."""
    return F.col(column).cast("string").cast("binary")


def decode_text(column: str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def encode_count(column: str) -> Column:
    """Encode a BIGINT as 8 big-endian bytes in two's complement."""
    return F.unhex(F.lpad(F.hex(column), 2 * COUNT_BYTES, "0"))


def decode_count(column: str) -> Column:
    """Decode the output of :func:`encode_count`; return null unless it is exactly 8 bytes."""
    return F.when(
        F.length(column) == COUNT_BYTES, F.conv(F.hex(column), 16, -10).cast("long")
    )


def is_count_or_tombstone(column: str) -> Column:
    """Check whether a count log value is an 8-byte count or a tombstone (null)."""
    return F.col(column).isNull() | (F.length(column) == COUNT_BYTES)
