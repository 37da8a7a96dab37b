"""Tests for count stores, table stores, sinks, replays and the smaller streaming jobs."""

import os
import random
from collections import Counter
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallylog.errors import StateMismatchError
from tallylog.functions.json_records import IntField, RecordFormat, TextField
from tallylog.operators.upserts import build_snapshot
from tallylog.sources.files import Folder
from tallylog.sources.output import Output
from tallylog.streaming.archive import ArchiveJob
from tallylog.streaming.count_store import CountStore
from tallylog.streaming.counting import CountJob, CountOnceJob, SavedCounts
from tallylog.streaming.enrichment import EnrichCountJob, Lookup, Names
from tallylog.streaming.replay import Replay, SegmentedLog
from tallylog.streaming.sinks import FolderSink
from tallylog.streaming.table_store import (
    FILE_ROWS_SETTING,
    SMALL_SETTING,
    SNAPSHOT_SETTING,
    TableStore,
)
from tallylog.streaming.tables import DropAlertJob, UpsertJob, ValueCountJob
from tests.support import (
    SAMPLE_BOOKINGS,
    SAMPLE_REFERENCES,
    FileStreamSource,
    as_dict,
    at,
    row_multiset,
    drop_last_commit,
    make_df,
    random_log,
    record,
    collect_tuples,
    value_at,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def sink(spark, tmp_path):
    return FolderSink(spark, tmp_path / "sink")


def entries(store, max_batch_id=None):
    return as_dict(store.contents(max_batch_id).select("msg_key", "msg_value"))


def test_count_job_publishes_only_changed_counts_and_retains_history(
    spark, app, inbox, sink
):
    original_conf = spark.conf.getAll
    job = CountJob(app, inbox.stream, sink, "COUNTS")
    assert job.counts.contents().isEmpty() and job.counts.history().isEmpty()
    inbox.send([record(0, 0, "a", ""), record(1, 0, "b", "v"), record(2, 0, None, "v")])
    job.drain()
    inbox.send([record(3, -(10**8), "a", "years late"), record(4, 0, "b", None)])
    job.drain()

    expected = Counter([("a", 1, 0), ("b", 1, 0), ("a", 2, 1)])
    assert row_multiset(sink.read().drop("generation")) == expected
    assert row_multiset(CountStore.open(app, "COUNTS").history()) == expected
    assert spark.conf.getAll == original_conf


def test_new_file_with_old_mtime_is_counted(app, inbox, sink):
    job = CountJob(app, inbox.stream, sink, "COUNTS")
    inbox.send([record(0, 0, "a", "/")])
    job.drain()
    os.utime(inbox.send([record(1, 0, "a", "/")]), (10**9, 10**9))
    job.drain()
    assert as_dict(sink.latest("msg_key")) == {"a": 2}


def test_deduplicates_across_batches_restarts_and_crashes(app, inbox, sink):
    clicks = [record(seq, 0, "a", "/") for seq in (0, 1, 63, 64, -1, 2**40 + 63)]
    other_partition_click = clicks[0]._replace(part_no=1, msg_key="b")
    for batch in (clicks[::2] * 3, [*clicks[1:], other_partition_click], clicks):
        inbox.send(batch)
        job = CountOnceJob(
            app, inbox.stream, sink, seen_store="S", handoff="H", count_store="C"
        )
        job.drain()
        drop_last_commit(job.stages[0])
    assert (
        as_dict(sink.latest("msg_key"))
        == as_dict(job.counts.contents())
        == {"a": 6, "b": 1}
    )
    assert job.seen.contents().count() == 5


def test_updates_from_newer_state_supersede_older_updates(app, inbox, sink):
    for seq in range(2):
        inbox.send([record(seq, 0, "a", "/")])
        CountJob(app, inbox.stream, sink, "OLD").drain()
    old_counts = sink.latest("msg_key")
    CountJob(app, inbox.stream, sink, "NEW", keep=F.col("seq") == 0).drain()
    assert collect_tuples(
        old_counts.union(sink.latest("msg_key")).sort(F.desc("n"))
    ) == [("a", 2), ("a", 1)]


def test_open_validates_store_name_and_type(app, inbox):
    UpsertJob(app, inbox.stream, "TABLE")
    assert TableStore.open(app, "TABLE").contents().isEmpty()
    with pytest.raises(StateMismatchError, match="is a table store, not a count store"):
        CountStore.open(app, "TABLE")
    with pytest.raises(StateMismatchError, match="only \\['TABLE'\\]"):
        TableStore.open(app, "OTHER")


def test_table_store_matches_reference_model_across_snapshots(spark, app):
    keys = [*"abcdef", ""]
    log = random_log(random.Random(3), 60, [*keys, None], ["x", "y", None])
    spark.conf.set(SNAPSHOT_SETTING, "2")
    try:
        store = TableStore.declare(app, "TABLE", make_df(spark, []).schema)
    finally:
        spark.conf.unset(SNAPSHOT_SETTING)
    initial_values = {"a": "seeded", "untouched": "seeded"}
    store.seed(
        make_df(spark, list(initial_values.items()), "msg_key STRING, msg_value STRING")
    )

    merged, expected_tables = [], []
    for batch_id in range(7):
        merged += log[batch_id::7]
        store.merge(make_df(spark, log[batch_id::7]), batch_id)
        values = {
            key: value_at(merged, key, at(999), initial_values.get(key))
            for key in (*keys, *initial_values)
        }
        expected_tables.append(
            {key: value for key, value in values.items() if value is not None}
        )

    assert [entries(store, batch_id) for batch_id in range(7)] == expected_tables
    snapshot_dir = Path(store.state.folder.path, "snapshots")
    assert sorted(path.name for path in snapshot_dir.iterdir()) == [
        "batch=3",
        "batch=5",
    ]
    assert row_multiset(store.history().filter("batch >= 0")) == Counter(
        (key, batch_id, new.get(key), old.get(key))
        for batch_id, (old, new) in enumerate(
            zip([initial_values, *expected_tables], expected_tables)
        )
        for key in keys
        if old.get(key) != new.get(key)
    )


def test_upsert_job_ignores_replayed_batches_and_stale_records(app, inbox):
    job = UpsertJob(app, inbox.stream, "TABLE")
    inbox.send(SAMPLE_REFERENCES[2:])
    job.drain()
    drop_last_commit(job.stages[0])
    inbox.send(SAMPLE_REFERENCES[:2])
    job.drain()
    assert job.table.last_batch() == 1
    assert entries(job.table) == {"D1": "summer", "D3": "summer"}


def test_value_count_job_publishes_counts_that_drop_to_zero(app, inbox, sink):
    job = ValueCountJob(
        app, inbox.stream, sink, table_store="T", handoff="H", count_store="C"
    )
    inbox.send(SAMPLE_REFERENCES[:2])
    job.drain()
    assert as_dict(sink.latest("msg_value")) == {"winter": 2}
    inbox.send(SAMPLE_REFERENCES)
    job.drain()
    drop_last_commit(job.stages[0])
    job.drain()
    assert as_dict(sink.latest("msg_value")) == {"winter": 0, "summer": 2}


def test_drop_alerts_span_batches_and_are_emitted_once(spark, app, sink, tmp_path):
    schema = (
        "part_no BIGINT, seq BIGINT, ts TIMESTAMP, msg_key STRING, msg_value BIGINT"
    )
    source = FileStreamSource(spark, tmp_path / "counts", schema)
    log = [record(seq, 0, "k", n) for seq, n in enumerate([5, 1, 4, None, 2, 2, 3])]
    job = DropAlertJob(app, source.stream, sink, "LAST")
    for batch in (log[:3], log):
        source.send(batch)
        job.drain()
    drop_last_commit(job.stages[0])
    job.drain()
    assert as_dict(sink.read().select("seq", "previous_n")) == {1: 5, 4: 4}


def test_archive_writes_exactly_once_and_preserves_source_duplicates(
    app, inbox, tmp_path
):
    rows = [
        record(0, 0, None, None),
        record(1, 90_000, "k", "v"),
        record(1, 90_000, "k", "v"),
    ]
    job = ArchiveJob(app, inbox.stream, str(tmp_path / "archive"), "ARCHIVE")
    for batch in (rows[1:], rows[:1]):
        inbox.send(batch)
        job.drain()
        drop_last_commit(job.stages[0])
    job.drain()
    assert row_multiset(job.read()) == Counter((*row, row.ts.date()) for row in rows)


def test_streaming_join_accepts_custom_payload_key_joiner_and_grouping(
    spark, app, inbox, sink
):
    order_format = RecordFormat(
        IntField("customer", "customer", "bad_customer"), TextField("in", "shop")
    )

    def joiner(fact, plan):
        return F.struct(F.concat_ws("/", fact["shop"], plan).alias("segment"))

    plans = FileStreamSource(spark, Path(inbox.path).with_name("plans"))
    plans.send([record(0, 0, "7", "free"), record(1, 5, "7", "paid")])
    inbox.send(
        [record(seq, 2 * seq, None, "{customer: 7.0, in: 'web'}") for seq in range(4)]
    )
    lookup = Lookup(order_format, "customer", joiner, carry=["shop"])
    streams = (inbox.stream, plans.stream)
    EnrichCountJob(
        app, *streams, lookup, Names(*"ABCD"), group_by="segment", sink=sink
    ).drain()
    assert as_dict(sink.latest("segment")) == {"web/free": 3, "web/paid": 1}


def test_replay_emits_upserts_by_effective_time(spark, app, tmp_path):
    logs = (make_df(spark, SAMPLE_BOOKINGS), make_df(spark, SAMPLE_REFERENCES))
    replay = Replay.in_time_order(
        Folder(spark, tmp_path / "replay"), *logs, [at(3), at(4), at(12)]
    )
    job = UpsertJob(app, replay.streams()[1], "TABLE")
    snapshots = []
    for _ in replay:
        job.drain()
        snapshots.append(entries(job.table))
    assert snapshots == [
        {"D1": "winter"},
        {"D1": "winter"},
        {"D1": "summer"},
        {"D1": "summer", "D3": "summer"},
    ]
    with pytest.raises(Exception, match="has not read the segments before 3"):
        UpsertJob(app, replay.streams(3)[0], "LATECOMER").drain()


def test_segment_bounds_are_pushed_down_to_scan(spark, inbox, capsys):
    inbox.send(SAMPLE_BOOKINGS)
    SegmentedLog.at(spark.read.parquet(inbox.path), "seq", [F.lit(2), F.lit(5)]).only(
        1
    ).explain()
    assert "GreaterThanOrEqual(seq,2), LessThan(seq,5)" in capsys.readouterr().out


def test_count_history_is_kept_beyond_spark_state_retention(spark, app, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.minBatchesToRetain", "2")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    source = FileStreamSource(session, tmp_path / "in")
    sink = FolderSink(session, tmp_path / "out")
    job = CountJob(replace(app, spark=session), source.stream, sink, "COUNTS")
    with job.running() as running:
        for seq in range(8):
            source.send([record(seq, 0, "a", "/")])
            running.catch_up()
    assert sorted(collect_tuples(job.counts.history())) == [
        ("a", batch_id + 1, batch_id) for batch_id in range(8)
    ]


def test_counts_and_source_offsets_migrate_between_stores(
    spark, app, inbox, sink, tmp_path
):
    build_job = partial(CountJob, app, inbox.stream, sink)
    saved = None
    for seq, name in enumerate(["FIRST", "SECOND", "THIRD"]):
        inbox.send([record(seq, 0, "a", "/")])
        build_job(name, start_from=saved)
        build_job(name).drain()
        saved = SavedCounts.export(app, Output(spark, tmp_path / name), name)
        assert (
            as_dict(saved.counts) == as_dict(sink.latest("msg_key")) == {"a": seq + 1}
        )

    with pytest.raises(StateMismatchError, match="needs .msg_key string, n bigint"):
        build_job(
            "MISFIT", start_from=replace(saved, counts=saved.counts.toDF("item", "n"))
        )
    with pytest.raises(StateMismatchError, match="from the beginning"):
        build_job("FIRST", start_from=saved)
    assert "MISFIT" not in app.names()


def test_small_batch_lookup_prunes_files_of_large_table(spark, app):
    session = spark.newSession()
    session.conf.set(SMALL_SETTING, "1000")
    session.conf.set(FILE_ROWS_SETTING, "500")
    store = TableStore.declare(
        replace(app, spark=session), "TABLE", make_df(session, []).schema
    )
    store.seed(
        session.range(20_000).selectExpr("string(id) AS msg_key", "'old' AS msg_value")
    )
    for batch_id, (key, value) in enumerate(
        [("7", "new"), ("8", None), ("15000", "newer")]
    ):
        store.merge(make_df(session, [record(batch_id, 0, key, value)]), batch_id)

    keys = make_df(
        session, list(zip(["7", "8", "15000", "19999", "x", None])), "msg_key STRING"
    )
    candidates = store.records_for(keys, before=3)
    assert len(candidates.inputFiles()) <= 5 < 40 <= len(store.records().inputFiles())
    expected = {"7": "new", "15000": "newer", "19999": "old"}
    assert (
        as_dict(build_snapshot(candidates).select("msg_key", "msg_value")) == expected
    )


def test_archive_limits_files_per_day_for_unordered_input(app, inbox, tmp_path):
    for part_no in range(8):
        inbox.send(
            [record(day, day * 86_400, "k", "v", part_no=part_no) for day in range(3)]
        )
    ArchiveJob(
        app, inbox.stream, str(tmp_path / "archive"), "ARCHIVE", files_per_day=2
    ).drain()
    assert 3 <= len(list(tmp_path.glob("archive/day=*/*.parquet"))) <= 6
