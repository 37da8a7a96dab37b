"""Tests that large micro-batches use all cores and avoid redundant computation."""

import random
from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallylog.plans.bookings import BOOKING_FORMAT
from tallylog.sources.files import Folder
from tallylog.sources.tables import TEXT_LOG_SCHEMA, read_table
from tallylog.streaming.job import Job, Stage
from tallylog.streaming.replay import Replay
from tallylog.streaming.table_store import SMALL_SETTING, TableStore
from tests.support import (
    SAMPLE_BOOKINGS,
    row_multiset,
    make_df,
    random_log,
    record,
    to_arrow,
    write_tables,
)


@pytest.fixture
def session(spark):
    return spark.newSession()


@pytest.fixture
def large_store(session, app):
    """Return a table store that filters on read regardless of its actual size."""
    session.conf.set(SMALL_SETTING, "1")
    return TableStore.declare(
        replace(app, spark=session), "TABLE", make_df(session, []).schema
    )


def test_filter_on_parsed_fields_does_not_revalidate_payload(spark, tmp_path, capsys):
    def count_regex_calls(df):
        df.explain()
        return capsys.readouterr().out.count("regexp_extract(")

    tables = write_tables(tmp_path, booking_log=SAMPLE_BOOKINGS)
    parsed = BOOKING_FORMAT.parse(read_table(spark, tables, "booking_log"))
    filtered = parsed.filter("delivery_id IS NOT NULL OR reason IS NOT NULL")
    assert count_regex_calls(filtered) == count_regex_calls(parsed) > 0


def test_ordered_log_segments_are_read_by_all_cores(session, app, tmp_path):
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    cores = session.sparkContext.defaultParallelism
    original_conf = session.conf.getAll
    partition_counts = []
    log = to_arrow(
        [record(seq, seq, "k", "v") for seq in range(8000 * cores)], TEXT_LOG_SCHEMA
    )
    pq.write_table(log, tmp_path / "click_log.parquet", row_group_size=500)

    def record_partition_count(batch_df, _):
        partition_counts.append(
            batch_df.select(F.spark_partition_id()).distinct().count()
        )

    def build_job(state, stream):
        return Job(
            [Stage(state, stream.writeStream.foreachBatch(record_partition_count))]
        )

    click_log = read_table(session, str(tmp_path), "click_log")
    replay = Replay.in_order_of(
        Folder(session, tmp_path / "replay"), click_log, "seq", 4
    )
    replay.run(partial(build_job, replace(app, spark=session).claim("READER", None)))
    assert len(partition_counts) == 4 and min(partition_counts) >= cores
    assert session.conf.getAll == original_conf


def test_large_batch_keys_are_not_collected_to_driver(
    session, large_store, monkeypatch
):
    entries = session.range(400_000).selectExpr(
        "string(id) AS msg_key", "'v' AS msg_value"
    )
    large_store.seed(entries)
    key_filter = "int(msg_key) % 2 = 0"
    monkeypatch.setattr(
        type(entries), "toArrow", lambda _: pytest.fail("keys were collected")
    )
    candidates = large_store.records_for(entries.filter(key_filter), before=0)
    assert candidates.filter(key_filter).count() == 200_000
    assert candidates.count() < 204_000


def test_history_equals_union_of_batch_changes(session, large_store):
    log = random_log(random.Random(5), 40, [*"abcdef", "", None], ["x", "y", None])
    seed_rows = [("a", "x"), ("a", "y"), ("b", None), ("untouched", "x"), (None, "x")]
    large_store.seed(make_df(session, seed_rows, "msg_key STRING, msg_value STRING"))
    changes = row_multiset(large_store.changes(-1))
    for batch_id in range(3):
        large_store.merge(make_df(session, log[batch_id::3]), batch_id)
        changes += row_multiset(large_store.changes(batch_id))
    assert changes == row_multiset(large_store.history())
    assert {batch_id for _, batch_id, *_ in changes} >= {-1, 0, 1}
