"""Tests that jobs over stored logs resume after a crash and migrate or restore state correctly."""

from collections import Counter
from pathlib import Path

import pytest

from tallylog.errors import StateMismatchError, TallylogError, UnnamedStateWarning
from tallylog.operators.changelogs import rebuild_stores
from tallylog.plans import (
    clicks,
    clicks_sql,
    item_counts_sql,
    saved_state_sql,
    takeovers,
)
from tallylog.plans.bookings_sql import REJECTED_BOOKINGS
from tallylog.plans.deployment import Deployment, expect_refusal
from tallylog.plans.live_counts import (
    APP_ID,
    deliveries_per_item_stream,
    deploy,
    stream_inputs,
)
from tallylog.plans.saved_state import backfill_then_stream
from tallylog.plans.upgrades import regroup_by_destination_stream
from tallylog.sources.tables import stream_table
from tallylog.streaming.changelog import Changelog
from tallylog.streaming.count_store import CountStore
from tallylog.streaming.job import Stage
from tests.support import (
    SAMPLE_BOOKINGS,
    SAMPLE_COUNTS,
    SAMPLE_REFERENCES,
    as_dict,
    at,
    row_multiset,
    run_duckdb,
    drop_last_commit,
    record,
    write_tables,
)


class SimulatedCrashError(Exception):
    """Test-only error that aborts a run after a batch is written but before it is committed."""


@pytest.fixture
def interrupt(monkeypatch):
    def run_until_crash(num_drains, job, *args, **kwargs):
        remaining_drains = iter(range(num_drains - 1, -1, -1))
        original_drain = Stage.drain

        def drain_and_maybe_crash(stage):
            original_drain(stage)
            if next(remaining_drains) == 0:
                drop_last_commit(stage)
                raise SimulatedCrashError

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrashError):
            patch.setattr(Stage, "drain", drain_and_maybe_crash)
            job(*args, **kwargs)

    return run_until_crash


@pytest.fixture
def story(tmp_path):
    return write_tables(
        tmp_path / "in",
        booking_log=SAMPLE_BOOKINGS,
        item_ref_log=SAMPLE_REFERENCES,
        click_log=[record(seq, 0, key, "/") for seq, key in enumerate("aaba")],
        offset_commits=[("click_log", 0, at(0), 2)],
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_click_count_resumes_and_rejects_changed_input(
    spark, small_tables, out, interrupt
):
    for _ in range(2):
        interrupt(1, clicks.total_clicks_stream, spark, small_tables, out)
    expected = row_multiset(run_duckdb(small_tables, clicks_sql.TOTAL_CLICKS))
    for _ in range(2):
        assert (
            row_multiset(clicks.total_clicks_stream(spark, small_tables, out))
            == expected
        )

    deployment = Deployment(spark, out, clicks.APP_ID)
    assert deployment.updates.read().select("batch").distinct().count() == 2
    assert not list(Path(out, "replay").rglob("*.parquet"))
    with pytest.raises(StateMismatchError, match="CLICK_COUNT_STORE: source was"):
        clicks.count_clicks(deployment, stream_table(spark, small_tables, "click_log"))
    with pytest.raises(StateMismatchError, match="differs in its request"):
        clicks.total_clicks_stream(spark, small_tables, out, runs=3)


@pytest.mark.parametrize(
    "job, statement, drains",
    [
        (deliveries_per_item_stream, item_counts_sql.BOOKINGS_PER_ITEM, 5),
        (backfill_then_stream, saved_state_sql.COUNTS_AROUND_BACKFILL, 3),
    ],
    ids=["live", "backfilled"],
)
def test_deliveries_job_resumes(
    spark, small_tables, out, interrupt, job, statement, drains
):
    interrupt(drains, job, spark, small_tables, out)
    assert row_multiset(job(spark, small_tables, out)) == row_multiset(
        run_duckdb(small_tables, statement)
    )

    deployment = Deployment(spark, out, APP_ID)
    rejects = row_multiset(deployment.quarantine.read().drop("generation", "batch"))
    if job is backfill_then_stream:
        rejects += row_multiset(
            spark.read.parquet(f"{out}/backfill/booking_quarantine")
        )
    assert rejects == row_multiset(run_duckdb(small_tables, REJECTED_BOOKINGS))
    assert deployment.updates.read().select("batch").distinct().count() == 2
    with pytest.raises(StateMismatchError, match="source was"):
        deploy(deployment, *stream_inputs(spark, small_tables))


def test_direct_read_job_resumes_and_rejects_changed_source(
    spark, story, small_tables, out
):
    for _ in range(2):
        assert as_dict(clicks.valid_clicks_stream(spark, story, out)) == {
            "a": 3,
            "b": 1,
        }
    with pytest.raises(StateMismatchError, match="source was"):
        clicks.valid_clicks_stream(spark, small_tables, out)


def test_regrouping_rejects_old_counts_and_leaves_them_intact(
    spark, story, out, caplog
):
    with caplog.at_level("INFO", "tallylog"):
        regroup_by_destination_stream(spark, story, out)
    assert "Cannot resume ITEM_COUNT_STORE: key was 'item'" in caplog.text
    original_job = deploy(Deployment(spark, out, APP_ID), *stream_inputs(spark, story))
    assert as_dict(original_job.counts.contents()) == SAMPLE_COUNTS


def test_migration_to_named_state_is_idempotent_and_preserves_old_state(
    spark, story, out
):
    with pytest.warns(UnnamedStateWarning) as caught:
        migrated = row_multiset(
            takeovers.unnamed_jobs_to_named_state(spark, story, out, cut=at(7))
        )
    assert migrated["ITEM_REF_STORE", "D2", "winter", None, None, None] == 1
    assert migrated["CLICK_COUNT_STORE", "a", None, None, 2, 3] == 1
    assert (
        row_multiset(
            takeovers.unnamed_jobs_to_named_state(spark, story, out, cut=at(7))
        )
        == migrated
    )

    warning_text = " ".join(str(warning.message) for warning in caught)
    for app_id, num_names, counts in [
        (APP_ID, 4, {"winter": 3}),
        (clicks.APP_ID, 1, {"a": 2}),
    ]:
        app = Deployment(spark, f"{out}/{app_id}", app_id).app
        auto_names = [name for name in app.names() if name.startswith("auto-")]
        assert len(auto_names) == num_names and all(
            name in warning_text for name in auto_names
        )
        assert as_dict(CountStore.open(app, auto_names[0]).contents()) == counts


def test_restore_and_batch_replay_do_not_duplicate_changelog_records(
    spark, story, out, interrupt
):
    job = takeovers.deliveries_restore_from_own_changelog
    settings = {"cuts": [at(6), at(9)], "lost_after": 1}
    interrupt(6, job, spark, story, out, **settings)
    records = job(spark, story, out, **settings)
    changes = Counter(
        {("D1",): 2, ("D2",): 2, ("D3",): 1, ("winter",): 1, ("summer",): 2}
    )
    assert row_multiset(records.select("msg_key")) == changes
    assert (
        records.select("store", "part_no", "seq").dropna().distinct().count()
        == changes.total()
    )
    assert records.select("msg_key", "part_no").distinct().count() == len(changes)

    rebuilt = rebuild_stores(Changelog(spark, f"{out}/changelog").read()).select(
        "msg_key", "msg_value"
    )
    restored = Deployment(spark, out, APP_ID, state="restored_state")
    store = CountStore.open(restored.app, "ITEM_COUNT_STORE")
    counts = {item: n.to_bytes(8) for item, n in as_dict(store.contents()).items()}
    assert as_dict(rebuilt) == {"D1": b"summer", "D3": b"summer", **counts}


def test_expect_refusal_fails_when_no_error_is_raised():
    with pytest.raises(TallylogError, match="was accepted"), expect_refusal(
        StateMismatchError
    ):
        pass
