"""Serialize WARC 1.1 records (ISO 28500) and recover valid records from possibly corrupt files."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_LINES = b"WARC/1.0\r\n", b"WARC/1.1\r\n"
_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES)))
)
_BLANK_LINE = b"\r\n\r\n"
_BLOCK_BYTES = 4 << 20
_STEP_BYTES = 1 << 14
# Gzip writes incompressible data verbatim, in stored blocks smaller than this.
_STORED_BLOCK_BYTES = 1 << 16


class Entry(NamedTuple):
    """The byte range ``[start, end)`` of a file: a record, or a gap with its error in ``damage``."""

    start: int
    end: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    damage: str | None = None


class _CorruptRecordError(Exception):
    """Raised when the bytes at an offset are not a valid record."""


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize an uncompressed record, adding its content length and block digest headers."""
    integrity_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    fields = "\r\n".join(
        f"{name}: {value}" for name, value in {**headers, **integrity_headers}.items()
    )
    return b"".join(
        [_VERSION_LINES[-1], fields.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def compress_gzip_member(content: bytes, level: int) -> bytes:
    """Compress ``content`` into a single gzip member with no filename or timestamp."""
    return zlib.compress(content, level, _GZIP_WBITS)


def recover_records(
    file: pa.NativeFile,
    max_bytes: int,
    byte_range: range | None = None,
    *,
    inflate: bool = True,
) -> Iterator[Entry]:
    """Yield every valid record in a file and the gaps between them. Header names are lowercased.

    After a failed check, reading resumes at the next gzip member or version line that passes all
    checks. Each gap reports its first error. Entries from a gzip member have that member's offsets.
    Records larger than ``max_bytes`` become gaps, but gzip members can be any size.

    ``byte_range`` limits the output to entries that start in that range. Scanning then begins
    ``max_bytes`` earlier, so a record embedded in another's payload is not mistaken for a real one.
    If that offset may be inside a larger gzip member, scanning begins at the start of the file.
    """
    source = _BlockReader(file)
    byte_range = range(source.size) if byte_range is None else byte_range
    position = max(0, byte_range.start - max_bytes)
    if position and _may_be_inside_member(
        source, range(position, byte_range.start), max_bytes
    ):
        position = 0
    return _scan_entries(source, position, byte_range, max_bytes, inflate)


def _may_be_inside_member(
    source: _BlockReader, byte_range: range, max_bytes: int
) -> bool:
    """Return whether ``byte_range`` may lie inside a gzip member.

    In a member's raw bytes, consecutive valid records never span more than one stored block.
    """
    valid_start = byte_range.start
    for entry in _scan_entries(
        source, byte_range.start, byte_range, max_bytes, inflate=True
    ):
        if entry.damage:
            valid_start = entry.end
        elif entry.end - valid_start > _STORED_BLOCK_BYTES:
            return False
    return True


def _scan_entries(
    source: _BlockReader,
    position: int,
    byte_range: range,
    max_bytes: int,
    inflate: bool,
) -> Iterator[Entry]:
    gap = None

    def get_scan_limit() -> int:
        """Return the stop offset, which extends past the range only for a gap that starts in it."""
        return (
            source.size
            if gap and gap.start in byte_range
            else min(source.size, byte_range.stop)
        )

    while position < get_scan_limit():
        try:
            if inflate and source.read(position, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                end, entries = _read_gzip_member(source, position, max_bytes)
            else:
                record = _read_record(source, position, max_bytes)
                end, entries = record.end, [record]
        except _CorruptRecordError as error:
            gap = gap or Entry(position, position, damage=str(error))
            position = source.find(
                _RECORD_START_PATTERN, position + 1, get_scan_limit()
            )
            continue
        if gap and gap.start in byte_range:
            yield gap._replace(end=position)
        if position in byte_range:
            yield from entries
        position, gap = end, None
    if gap and gap.start in byte_range:
        yield gap._replace(end=position)


class _BlockReader:
    """A random-access file reader that buffers one block at a time."""

    def __init__(self, file: pa.NativeFile):
        self.size = file.size()
        self._file, self._base, self._block = file, 0, b""

    def read(self, position: int, count: int) -> bytes:
        count = max(0, min(count, self.size - position))
        if (
            count
            and not self._base <= position <= self._base + len(self._block) - count
        ):
            read_size = min(max(count, _BLOCK_BYTES), self.size - position)
            self._base, self._block = position, self._file.read_at(read_size, position)
        return self._block[position - self._base : position - self._base + count]

    def find(self, pattern: re.Pattern, start: int, end: int) -> int:
        """Return the offset of the first match of ``pattern``, or ``end`` if there is none.

        Matches must be no longer than a version line.
        """
        for position in range(start, end, _STEP_BYTES):
            if match := pattern.search(
                self.read(position, _STEP_BYTES + len(_VERSION_LINES[0]))
            ):
                return min(position + match.start(), end)
        return end


class _InflatedFile:
    """A file-like view of a decompressed gzip member. Reads may seek back at most ``reach`` bytes."""

    def __init__(self, chunks: Iterator[tuple[bytes, int]], size: int, reach: int):
        self._pieces = chunks
        self._size = size
        self._reach = reach
        self._held: deque[tuple[int, bytes]] = deque()
        self._end = 0

    def size(self) -> int:
        return self._size

    def read_at(self, count: int, position: int) -> bytes:
        while len(self._held) > 1 and self._held[1][0] <= position - self._reach:
            self._held.popleft()
        while self._end < position + count:
            chunk, _ = next(self._pieces)
            self._held.append((self._end, chunk))
            self._end += len(chunk)
        return b"".join(
            chunk[max(0, position - offset) : position + count - offset]
            for offset, chunk in self._held
            if position - len(chunk) < offset < position + count
        )


def _inflate(source: _BlockReader, position: int) -> Iterator[tuple[bytes, int]]:
    """Yield a gzip member's decompressed chunks, each with the file offset reached so far."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        if not (compressed := source.read(position, _STEP_BYTES)):
            raise _CorruptRecordError("truncated")
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error as error:
            raise _CorruptRecordError("bad_gzip") from error
        position += len(compressed) - len(decompressor.unused_data)
        yield chunk, position


def _read_gzip_member(
    source: _BlockReader, start: int, max_bytes: int
) -> tuple[int, Iterable[Entry]]:
    """Return a gzip member's end offset and entries.

    The checksum is in the trailer, so a member too large to buffer is decompressed twice.
    """
    content, size, end = bytearray(), 0, start
    for chunk, end in _inflate(source, start):
        size += len(chunk)
        if size <= max_bytes:
            content += chunk
    if not size:
        return end, [Entry(start, end)]

    if size <= max_bytes:
        file = pa.BufferReader(content)
    else:
        content.clear()
        file = _InflatedFile(_inflate(source, start), size, reach=max_bytes)
    entries = recover_records(file, max_bytes, inflate=False)
    # Gaps are never consecutive, so if there is any valid record, the first two entries include one.
    head = list(islice(entries, 2))
    if all(entry.damage for entry in head):
        raise _CorruptRecordError(head[0].damage)
    return end, (entry._replace(start=start, end=end) for entry in chain(head, entries))


def _read_record(source: _BlockReader, start: int, max_bytes: int) -> Entry:
    if source.read(start, len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise _CorruptRecordError("no_version_line")
    limit = min(source.size, start + max_bytes)
    header_end = source.find(re.compile(_BLANK_LINE), start, limit)
    if header_end == limit:
        raise _CorruptRecordError("truncated" if limit == source.size else "too_large")
    headers = _parse_headers(
        source.read(start, header_end - start)[len(_VERSION_LINES[0]) :]
    )

    block_start = header_end + len(_BLANK_LINE)
    length = int(headers["content-length"])
    end = block_start + length + len(_BLANK_LINE)
    if end > limit:
        raise _CorruptRecordError("truncated" if end > source.size else "too_large")
    block = source.read(block_start, length)
    if source.read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("bad_length")
    _check_digest(headers.get("warc-block-digest", ""), block)
    is_http = headers.get("content-type", "").startswith("application/http")
    return Entry(
        start, end, headers, block.partition(_BLANK_LINE)[2] if is_http else block
    )


def _parse_headers(fields: bytes) -> dict[str, str]:
    # A truncated header runs into the next record. Reject it so that record can still be recovered.
    if (
        any(line in fields for line in _VERSION_LINES)
        and fields.lower().count(b"warc-type:") > 1
    ):
        raise _CorruptRecordError("truncated")
    headers = {}
    for line in re.sub(r"\r\n[ \t]+", " ", fields.decode(errors="replace")).split(
        "\r\n"
    ):
        name, colon, value = line.partition(":")
        if not colon:
            raise _CorruptRecordError("bad_header")
        headers[name.lower()] = value.strip()
    has_length = re.fullmatch("[0-9]{1,18}", headers.get("content-length", ""))
    if not (has_length and {"warc-type", "warc-record-id"} <= headers.keys()):
        raise _CorruptRecordError("bad_header")
    return headers


def _check_digest(digest_header: str, block: bytes) -> None:
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, block).digest()
        if expected != digest.hex():
            if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
                "="
            ):
                raise _CorruptRecordError("bad_digest")
