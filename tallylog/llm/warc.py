"""Write pages as WARC archives, and read archives with recovery from corrupt records."""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallylog.llm.arrays import iter_chunk_slices
from tallylog.llm.frames import Batches, Workspace, text_of
from tallylog.llm.warc_records import (
    compress_gzip_member,
    serialize_record,
    recover_records,
)
from tallylog.operators.joins import lookup_join
from tallylog.sources.files import Folder
from tallylog.sources.output import Output
from tallylog.sources.scratch import materialize

PAGE_ID_HEADER = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RUN_BYTES, _RUN_RECORDS = 1 << 20, 1024
_BATCH_BYTES = 8 << 20
_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "damage": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    file_megabytes: int = 48,
    level: int = 4,
) -> None:
    """Write one record per page to ``*.warc.gz`` files in the new directory ``path``.

    Each record is a gzip member, with the page id in the ``Page-ID`` header. Identical payloads of
    at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as a
    response and the rest as revisit records. Each file holds at most about ``file_megabytes`` of
    payload. Spark's built-in writer commits the files, so task retries do not duplicate records.

    Null HTML becomes an empty payload, and a null URL an empty target URI. Whitespace and other
    unsafe characters in URLs are percent-encoded. Duplicate rows produce duplicate records. A page
    with a null id has no ``Page-ID`` header and is never the target of a revisit. Other columns
    are ignored, and an empty DataFrame produces a directory with no records.
    """
    payload = text_of(html_col).cast("binary")
    records = pages.select(
        F.col(id_col).alias("id"),
        text_of(url_col).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    by_digest = records.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(
        F.min("id").alias("original"), F.count("*").alias("n")
    ).where("n > 1")
    original_id = F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original"))
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    with Workspace(pages.sparkSession) as workspace:
        records = workspace.lookup(records, originals.drop("n"), "digest", "left")
        records = records.withColumn("original", original_id.cast("string"))
        records = records.withColumn("id", F.col("id").cast("string"))
        chunks = records.mapInArrow(
            partial(_encode_batches, date=date, level=level), "run BINARY"
        )
        # The text writer passes bytes through unchanged. lineSep restores each chunk's final zero byte.
        writer = chunks.select(F.col("run").cast("string")).write
        writer.option("maxRecordsPerFile", file_megabytes).text(
            path, "none", lineSep="\0"
        )

    folder = Folder(pages.sparkSession, path)
    for name in folder.children():
        if name.endswith(".txt"):
            (folder / name).rename(folder / f"{name.removesuffix('.txt')}.warc.gz")


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    max_record_bytes: int = 256 << 20,
    stream_from_bytes: int = 64 << 20,
    split_bytes: int = 2 << 30,
) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files under ``path``, one row per record or gap.

    Every row has ``file``, ``start`` and ``end``. A record also has ``record_type``, ``record_id``,
    ``url``, ``refers_to``, ``headers`` with lowercased names, and ``payload`` without HTTP headers.
    A gap is a corrupt byte range whose ``damage`` identifies the failed check: gzip member, version
    line, headers, length or block digest. Reading resumes at the next offset that passes all checks.
    Records larger than ``max_record_bytes`` also become gaps, but gzip members can be any size.
    Empty files and directories produce no rows.

    Files are read in parallel, and Spark loads small ones directly. Files of ``stream_from_bytes``
    or more are streamed through PyArrow filesystems to bound task memory, and split into ranges of
    ``split_bytes`` to spread very large files across tasks. The result does not depend on the split
    boundaries, but each boundary causes ``max_record_bytes`` to be read twice. Gzip members are not
    splittable: one task emits all of a member's records, and a split that starts deep inside one
    has to read the file from the beginning.
    """
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    files = spark.read.format("binaryFile").options(**options).load(path)
    is_small = F.col("length") < stream_from_bytes
    full_range = F.lit(0).alias("start"), F.col("length").alias("stop")
    splits = (
        files.where(is_small)
        .select("path", *full_range, "content")
        .unionByName(
            _ranges(files.where(~is_small), split_bytes), allowMissingColumns=True
        )
    )
    decode = partial(_decode_batches, max_bytes=max_record_bytes)
    column_to_header = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
        "refers_to": "warc-refers-to",
    }
    entries = splits.mapInArrow(decode, from_arrow_schema(_ENTRY_SCHEMA))
    return entries.withColumns(
        {name: F.col("headers")[header] for name, header in column_to_header.items()}
    )


def quarantine_gaps(entries: DataFrame, output: Output) -> DataFrame:
    """Save the gaps in ``entries`` to the ``warc_gaps`` table and return the valid records.

    ``entries`` is materialized to read the archives only once, so select the needed columns first.
    """
    entries = materialize(entries)
    is_gap = F.col("damage").isNotNull()
    output.save(
        "warc_gaps", entries.where(is_gap).select("file", "start", "end", "damage")
    )
    return entries.where(~is_gap).drop("damage")


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct holding ``columns`` from each record's original response.

    A response resolves to itself, and a revisit to the response it refers to, or null if that is
    missing. ``records`` is scanned several times, so it should be materialized first.
    """
    responses = records.where(F.col("record_type") == "response")
    originals = responses.groupBy(F.col("record_id").alias("original_id"))
    originals = materialize(
        originals.agg(F.any_value(F.struct(*columns)).alias("original"))
    )
    keyed = records.drop("original").withColumn(
        "original_id", F.coalesce("refers_to", "record_id")
    )
    return lookup_join(keyed, originals, "original_id", "left").drop("original_id")


def _build_record_id(page_id: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _serialize_page(page: dict, date: str) -> bytes:
    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _build_record_id(page["id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["id"] is not None:
        headers[PAGE_ID_HEADER] = quote(page["id"], string.punctuation)
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _build_record_id(page["original"], page["digest"])
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_headers += b"Content-Length: %d\r\n\r\n" % len(page["payload"])
    return serialize_record(
        headers, http_headers if is_revisit else http_headers + page["payload"]
    )


def _encode_batches(batches: Batches, date: str, level: int) -> Batches:
    """Encode pages as chunks of concatenated gzip members, dropping each chunk's final zero byte."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["payload"], _RUN_BYTES, _RUN_RECORDS):
            records = (_serialize_page(page, date) for page in batch[chunk].to_pylist())
            compressed = b"".join(
                compress_gzip_member(record, level) for record in records
            )
            # A member ends with the high byte of its uncompressed size, which is zero below 16 MB.
            # If it is nonzero, pad with an empty member.
            if compressed[-1]:
                compressed += compress_gzip_member(b"", level)
            yield pa.record_batch({"run": [compressed[:-1]]})


def _ranges(files: DataFrame, split_bytes: int) -> DataFrame:
    """Split files into byte ranges (``path``, ``start``, ``stop``), about one per partition."""
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes)
    )
    splits = files.select("path", F.explode(starts).alias("start"))
    splits = splits.withColumn("stop", F.col("start") + split_bytes)
    num_splits = splits.count()
    return (
        splits.repartitionByRange(num_splits, "path", "start")
        if num_splits
        else splits.limit(0)
    )


def _decode_batches(batches: Batches, max_bytes: int) -> Batches:
    def to_record_batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)

    rows, buffered_bytes = [], 0
    for row in _iter_entries(batches, max_bytes):
        rows.append(row)
        buffered_bytes += len(row["payload"] or b"") + 2048
        if buffered_bytes >= _BATCH_BYTES:
            yield to_record_batch(rows)
            rows, buffered_bytes = [], 0
    yield to_record_batch(rows)


def _iter_entries(batches: Batches, max_bytes: int) -> Iterator[dict]:
    for batch in batches:
        split_columns = (batch[name].to_pylist() for name in ("path", "start", "stop"))
        for uri, start, stop, content in zip(*split_columns, batch["content"]):
            with (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else _open_input_file(uri)
            ) as file:
                for entry in recover_records(file, max_bytes, range(start, stop)):
                    if entry.headers or entry.damage:
                        yield {"file": uri, **entry._asdict()}


def _open_input_file(uri: str) -> pa.NativeFile:
    scheme, _, location = uri.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    filesystem, path = FileSystem.from_uri(f"{scheme}:{quote(location, '/:@')}")
    return filesystem.open_input_file(path)
