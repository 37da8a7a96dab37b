"""Tests for WARC round trips and corruption recovery. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallylog.llm import warc_records
from tallylog.llm.warc import quarantine_gaps, read_warc, resolve_revisits, write_warc
from tallylog.llm.warc_records import (
    compress_gzip_member,
    serialize_record,
    recover_records,
)
from tallylog.sources.output import Output
from tests.llm.support import random_text
from tests.support import row_multiset, make_df, collect_tuples

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_resource_record(payload):
    return serialize_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "<urn:test>"}, payload
    )


def entries(content, max_bytes=1 << 20):
    return list(recover_records(pa.BufferReader(content), max_bytes))


def test_pages_round_trip_through_standard_warc_files(spark, tmp_path):
    shared_html = "é" * 50
    nested_record = make_resource_record(b"not a record of its own").decode()
    pages = [
        (5, "http://a/", shared_html),
        (3, "http://b/ c\r\nX: y", shared_html),
        (None, None, shared_html),
    ]
    pages += [
        (6, "", "x" * 99),
        (7, "", "x" * 99),
        (8, "", None),
        (9, "", ""),
        (10, "", nested_record),
    ]
    pages += [(11, "", "long " * 3_500_000), pages[0], pages[1]]
    archive_dir = str(tmp_path / "archives")
    write_warc(
        make_df(spark, pages, PAGES_SCHEMA).withColumn("digest", F.lit("mine")),
        archive_dir,
    )

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    )
    assert (
        decompressed.count(b"WARC-Date: ") == len(pages)
        and b"URI: http://b/%20c%0D%0AX:%20y" in decompressed
    )

    raw_df = read_warc(spark, archive_dir).withColumn(
        "id", F.col("headers")["page-id"].cast("long")
    )
    records_df = resolve_revisits(
        quarantine_gaps(raw_df, Output(spark)), ["id", "payload"]
    )
    assert row_multiset(
        records_df.select("id", "record_type", "original.*").toDF(*"abcd")
    ) == Counter(
        (
            (page_id, "revisit", 3, html.encode())
            if html == shared_html and page_id != 3
            else (page_id, "response", page_id, (html or "").encode())
        )
        for page_id, _, html in pages
    )


@pytest.mark.parametrize("compressed", [False, True])
@pytest.mark.parametrize("seed", range(20))
def test_corruption_does_not_affect_intact_records(seed, compressed, monkeypatch):
    monkeypatch.setattr(warc_records, "_BLOCK_BYTES", 300)
    monkeypatch.setattr(warc_records, "_STEP_BYTES", 64)
    rng = random.Random(seed)
    payloads = [random_text(rng, rng.randint(40, 90)).encode() for _ in range(30)]
    parts = [
        (
            compress_gzip_member(make_resource_record(payload), 6)
            if compressed
            else make_resource_record(payload)
        )
        for payload in payloads
    ]
    corrupt_indices = range(seed % 3, 30, 3)
    for i in corrupt_indices:
        part = parts[i]
        offset = rng.randrange(1, len(parts[i]) - 4)
        bit_flipped = part[:-30] + bytes([part[-30] ^ 1]) + part[-29:]
        parts[i] = rng.choice(
            [part[:offset], part[offset:], bit_flipped, rng.randbytes(offset)]
        )

    recovered = entries(b"".join(parts))
    byte_ranges = pairwise(accumulate(map(len, parts), initial=0))
    assert [(entry.start, entry.end) for entry in recovered] == list(byte_ranges)
    expected = [None if i in corrupt_indices else payloads[i] for i in range(30)]
    assert [entry.payload for entry in recovered] == expected


def test_each_validation_failure_reports_its_reason():
    valid_record = make_resource_record(b"payload")
    cases = {
        "no_version_line": b"noise",
        "bad_header": valid_record.replace(b"Content-Length: 7", b"Content-Length: -7"),
        "bad_length": valid_record.replace(b"Content-Length: 7", b"Content-Length: 9"),
        "truncated": valid_record.replace(
            b"Content-Length: 7", b"Content-Length: 7000000"
        ),
        "bad_digest": valid_record.replace(b"payload", b"paylord"),
        "bad_gzip": compress_gzip_member(valid_record, 6)[:-8] + b"checksum",
        "too_large": compress_gzip_member(make_resource_record(b"x" * 5000), 6),
    }
    for reason, content in cases.items():
        assert [entry.damage for entry in entries(content + valid_record, 1000)] == [
            reason,
            None,
        ]


def test_reads_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"old").digest())
    legacy_record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test>\r\nNote: one\r\n\ttwo\r\n"
    legacy_record += (
        b"WARC-Block-Digest: sha1:%s\r\nContent-Length: 3\r\n\r\nold\r\n\r\n" % digest
    )
    recovered = entries(
        gzip.compress(legacy_record + b"noise" + make_resource_record(b"new"))
    )
    assert [entry.payload for entry in recovered] == [b"old", None, b"new"]
    assert recovered[0].headers["note"] == "one two"


@pytest.mark.parametrize("stream_from_bytes", [1, 1 << 20])
def test_gaps_are_quarantined_for_whole_file_and_streamed_reads(
    spark, tmp_path, stream_from_bytes
):
    member = compress_gzip_member(make_resource_record(b"page"), 6)
    archive_dir = tmp_path / "a crawl"
    archive_dir.mkdir()
    (archive_dir / "1.warc.gz").write_bytes(member + b"noise" + member)
    (archive_dir / "empty.warc").write_bytes(b"")
    raw_df = read_warc(spark, str(archive_dir), stream_from_bytes=stream_from_bytes)
    records_df = quarantine_gaps(raw_df, Output(spark, tmp_path / "out"))
    assert collect_tuples(records_df.select("payload")) == [(b"page",)] * 2
    gaps_df = spark.read.parquet(f"{tmp_path}/out/warc_gaps").drop("file")
    assert collect_tuples(gaps_df) == [
        (len(member), len(member) + 5, "no_version_line")
    ]


def make_corrupt_archive(seed):
    """Build an archive mixing uncompressed, gzipped, nested and truncated records with random bytes."""
    rng, parts = random.Random(seed), []
    for _ in range(40):
        record = make_resource_record(random_text(rng, rng.randint(0, 20)).encode())
        member = compress_gzip_member(record, 6)
        outer_record = make_resource_record(record + b"between" + member)
        intact = [
            record,
            member,
            outer_record,
            compress_gzip_member(outer_record, 0),
            compress_gzip_member(record + b"noise", 6),
        ]
        corrupt = [
            record[:-9],
            member[:-9],
            outer_record[5:],
            rng.randbytes(rng.choice([3, 2500])),
        ]
        parts.append(rng.choice(intact + corrupt))
    return b"".join(parts)


@pytest.mark.parametrize("size", [97, 1000, 4096])
@pytest.mark.parametrize("seed", range(10))
def test_split_reads_match_full_read_for_any_split_size(seed, size):
    content = make_corrupt_archive(seed)
    splits = (range(start, start + size) for start in range(0, len(content), size))
    recovered = [
        entry
        for split in splits
        for entry in recover_records(pa.BufferReader(content), 1000, split)
    ]
    assert recovered == entries(content, 1000)


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("seed", range(3))
def test_size_limit_applies_per_record_not_per_gzip_member(seed, level, monkeypatch):
    monkeypatch.setattr(warc_records, "_BLOCK_BYTES", 300)
    monkeypatch.setattr(warc_records, "_STEP_BYTES", 64)
    uncompressed = (
        make_resource_record(b"x" * 5000)
        + make_corrupt_archive(seed)
        + make_resource_record(b"last")
    )
    member = compress_gzip_member(uncompressed, level)
    expected = recover_records(pa.BufferReader(uncompressed), 1000, inflate=False)
    recovered = entries(member, 1000)
    assert recovered == [entry._replace(start=0, end=len(member)) for entry in expected]
    assert (recovered[0].damage, recovered[-1].payload) == ("too_large", b"last")


@pytest.mark.parametrize("level", [0, 6])
def test_splits_inside_large_gzip_member_do_not_drop_or_duplicate_records(level):
    rng = random.Random(level)
    payloads = [rng.randbytes(2000) for _ in range(600)]
    records = [make_resource_record(payload) for payload in payloads]
    parts = [*records[:150], b"".join(records[150:400]), *records[400:]]
    content = b"".join(compress_gzip_member(part, level) for part in parts)
    splits = (range(start, start + 70_000) for start in range(0, len(content), 70_000))
    recovered = [
        entry
        for split in splits
        for entry in recover_records(pa.BufferReader(content), 100_000, split)
    ]
    assert [entry.payload for entry in recovered] == payloads


def test_split_with_small_gzip_members_does_not_read_from_file_start():
    class TailOnlyReader(pa.BufferReader):
        def read_at(self, nbytes, offset):
            assert offset >= 200_000
            return super().read_at(nbytes, offset)

    outer_record = make_resource_record(make_resource_record(b"quoted") * 5)
    content = (outer_record + compress_gzip_member(outer_record, 0)) * 200
    recovered = list(
        recover_records(TailOnlyReader(content), 100_000, range(300_000, len(content)))
    )
    assert recovered and recovered == [
        entry for entry in entries(content) if entry.start >= 300_000
    ]


def test_large_file_is_split_across_tasks(spark, tmp_path):
    content = make_corrupt_archive(seed=0)
    (tmp_path / "large.warc").write_bytes(content)
    read_options = {
        "max_record_bytes": 1000,
        "stream_from_bytes": 1,
        "split_bytes": len(content) // 6,
    }
    raw_df = read_warc(spark, str(tmp_path), **read_options)
    rows = raw_df.select(
        "start", "end", "payload", "damage", F.spark_partition_id()
    ).collect()
    assert Counter(row[:-1] for row in rows) == Counter(
        (entry.start, entry.end, entry.payload, entry.damage)
        for entry in entries(content, 1000)
    )
    assert len({row[-1] for row in rows}) >= 5
