"""Tests for the deliveries job on two independent streams: state naming, recovery and migration."""

import random
import shutil
import warnings
from collections import Counter
from dataclasses import astuple, dataclass, replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallylog.errors import (
    InvalidRecordError,
    StateLossError,
    StateMismatchError,
    UnnamedStateError,
    UnnamedStateWarning,
)
from tallylog.plans.live_counts import NAMES, build_deliveries_job
from tallylog.plans.saved_state import SavedState, reprocess_history_to_commits
from tallylog.sources.output import Output
from tallylog.streaming.application import Application
from tallylog.streaming.enrichment import Names
from tallylog.streaming.sinks import FolderSink
from tests.support import (
    SAMPLE_BOOKINGS,
    SAMPLE_COUNTS,
    SAMPLE_REFERENCES,
    FileStreamSource,
    as_dict,
    at,
    booking,
    drop_last_commit,
    record,
    collect_tuples,
    value_at,
    write_tables,
)

ROLES = "join_handoff, table_store, group_handoff, count_store"


@dataclass
class Service:
    app: Application
    bookings: FileStreamSource
    references: FileStreamSource
    sink: FolderSink
    quarantine: FolderSink

    def job(self, require_names=True, **options):
        app = replace(self.app, require_names=require_names)
        options = {"sink": self.sink, "quarantine": self.quarantine, **options}
        return build_deliveries_job(
            app, self.bookings.stream, self.references.stream, **options
        )

    def tell_story(self, start=0, end=99):
        self.bookings.send([r for r in SAMPLE_BOOKINGS if at(start) <= r.ts < at(end)])
        self.references.send(
            [r for r in SAMPLE_REFERENCES if at(start) <= r.ts < at(end)]
        )

    @property
    def counts(self):
        return as_dict(self.sink.latest("item"))


@pytest.fixture
def service(spark, app, tmp_path):
    sources = (
        FileStreamSource(spark, tmp_path / name) for name in ("bookings", "references")
    )
    sinks = (FolderSink(spark, tmp_path / name) for name in ("updates", "quarantine"))
    return Service(app, *sources, *sinks)


@pytest.mark.parametrize("enforced", [False, True])
def test_named_state_emits_no_warning(service, enforced):
    with warnings.catch_warnings(action="error", category=UnnamedStateWarning):
        service.job(require_names=enforced)
    assert service.app.names() == sorted(astuple(NAMES))


def test_require_names_reports_all_unnamed_state_before_writing(service, tmp_path):
    with pytest.raises(UnnamedStateError, match=f"no name for: {ROLES}\\."):
        service.job(names=Names())
    with pytest.raises(UnnamedStateError, match="no name for: group_handoff\\."):
        service.job(names=replace(NAMES, group_handoff=None))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "bookings",
        "references",
    ]


def test_generated_state_names_warn_and_change_with_topology(service):
    def get_store_name(**options):
        with pytest.warns(
            UnnamedStateWarning, match=f"no name for: {ROLES}\\."
        ) as caught:
            job = service.job(require_names=False, names=Names(), **options)
        assert sum(warning.category is UnnamedStateWarning for warning in caught) == 1
        assert all(name in str(caught[0].message) for name in astuple(job.names))
        return job.counts.state.name

    assert get_store_name() == get_store_name() != get_store_name(keep=F.lit(True))


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", NAMES.table_store])
def test_rejects_unsafe_and_duplicate_state_names(service, name):
    with pytest.raises(ValueError):
        service.job(names=replace(NAMES, count_store=name))


def test_adding_filter_preserves_counts_and_reference_entries(service):
    service.tell_story(end=7)
    service.job().drain()
    assert service.counts == {"winter": 3}

    service.tell_story(start=7)
    service.bookings.send([booking(20, 20, "D1")._replace(msg_key="closed depot")])
    filtered_job = service.job(keep=F.col("msg_key") != "closed depot")
    filtered_job.drain()
    assert service.counts == as_dict(filtered_job.counts.contents()) == SAMPLE_COUNTS
    entries = filtered_job.table.contents().select("msg_key", "msg_value")
    assert as_dict(entries) == {"D1": "summer", "D3": "summer"}


def test_late_records_are_applied_on_arrival(service):
    service.bookings.send([booking(0, 5, "late"), booking(1, 5, "D1")])
    service.references.send(
        [record(0, 1, "D1", "winter"), record(1, 9, "D1", "summer")]
    )
    job = service.job()
    job.drain()
    # The dropped booking is not reprocessed, the duplicate upsert is ignored as stale, and the
    # late booking joins against the current reference value.
    service.references.send([record(2, 1, "late", "mud"), record(0, 1, "D1", "winter")])
    service.bookings.send([booking(2, 2, "D1")])
    job.drain()
    assert service.counts == {"winter": 1, "summer": 1}


def test_all_stages_recover_from_crash_between_write_and_commit(service):
    service.tell_story()
    service.bookings.send([record(8, 1, "depot", None)])
    job = service.job()
    for stage in job.stages:
        stage.drain()
    for stage in job.stages:
        drop_last_commit(stage)
    service.job().drain()
    assert service.counts == as_dict(job.counts.contents()) == SAMPLE_COUNTS
    assert service.sink.read().count() == len(SAMPLE_COUNTS)
    assert service.quarantine.read().count() == 1


def test_partially_written_batch_is_ignored(service):
    service.tell_story()
    job = service.job()
    for table in (job.intake.handoff, job.enriched):
        staging_dir = Path(table.folder.path, "_draft-of-a-dead-run")
        staging_dir.mkdir(parents=True)
        (staging_dir / "part-0.parquet").write_text(
            "made up for the test: not even Parquet"
        )
    job.drain()
    assert service.counts == SAMPLE_COUNTS


def test_strict_mode_failure_preserves_progress_and_failed_batch(service):
    service.tell_story(end=5)
    service.job(quarantine=None).drain()
    service.tell_story(start=5)
    invalid = record(8, 6, "depot", "made up for the test: not JSON")
    service.bookings.send([invalid])
    with pytest.raises(InvalidRecordError, match="offset 8: not_object"):
        with service.job(quarantine=None).running() as running:
            running.wait()
    assert service.counts == {"winter": 2}
    assert not service.app.spark.streams.active

    service.job().drain()
    assert service.counts == SAMPLE_COUNTS
    rejects = service.quarantine.read().drop("generation", "batch")
    assert collect_tuples(rejects) == [(*invalid, "not_object")]


def test_lagging_lookup_stage_merges_by_event_time(service):
    job = service.job()
    for start, end in [(0, 4), (4, 8), (8, 99)]:
        service.tell_story(start, end)
        job.intake.stage.drain()
    job.drain()
    assert service.counts == SAMPLE_COUNTS


def test_purge_removes_only_consumed_batches_from_current_run(service):
    service.tell_story(end=4)
    service.job().drain()
    job = service.job()
    with job.running() as running:
        for start, end in [(4, 6), (6, 9)]:
            service.bookings.send(
                [r for r in SAMPLE_BOOKINGS if at(start) <= r.ts < at(end)]
            )
            running.catch_up()
            running.purge_handoffs()
    assert job.intake.handoff.batches() == job.enriched.batches() == [0, 2]

    service.bookings.send([booking(30, 30, "D1")])
    service.job().drain()
    assert service.counts == {"winter": 4}

    recount_job = service.job(names=replace(NAMES, count_store="RECOUNT"))
    with pytest.raises(StateLossError, match="Batch 1 of GROUP_BY_ITEM"):
        recount_job.drain()
    assert service.counts == {"winter": 4}


@pytest.mark.parametrize("lost", ["file", "folder"])
def test_missing_unread_batch_fails_downstream_stage(service, tmp_path, lost):
    service.tell_story()
    job = service.job()
    for writer, reader, handoff in zip(job.stages, job.stages[1:], job.handoffs):
        writer.drain()
        batch_dir = Path(handoff.place(0).path)
        missing_path = (
            batch_dir if lost == "folder" else next(batch_dir.glob("*.parquet"))
        )
        missing_path.rename(tmp_path / "mislaid")
        with pytest.raises(StateLossError, match=f"Batch 0 of {handoff.state.name}"):
            reader.drain()
        (tmp_path / "mislaid").rename(missing_path)
    assert service.counts == {}
    job.drain()
    assert service.counts == SAMPLE_COUNTS


def test_count_stage_publishes_nothing_if_file_is_lost_mid_run(service, monkeypatch):
    service.tell_story()
    job = service.job()
    job.intake.stage.drain()
    job.lookup_stage.drain()
    original_begin = job.count_stage.reading.begin

    def begin_then_rename_file():
        original_begin()
        batch_dir = Path(job.enriched.place(0).path)
        next(batch_dir.glob("*.parquet")).rename(
            batch_dir / "made-up-for-the-test.parquet"
        )

    monkeypatch.setattr(job.count_stage.reading, "begin", begin_then_rename_file)
    with pytest.raises(Exception, match="Batch 0 of GROUP_BY_ITEM is needed"):
        job.count_stage.drain()
    assert service.counts == {}


def test_inputs_at_different_rates_merge_by_event_time_across_restarts(
    spark, service, tmp_path
):
    rng = random.Random(5)
    times = sorted(rng.choices(range(60), k=120))
    delivery_ids = [rng.choice("ABC") for _ in times]
    bookings = [
        booking(seq, *pair) for seq, pair in enumerate(zip(times, delivery_ids))
    ]
    items = rng.choices([*"xyz", None], k=120)
    upserts = [
        record(seq, seq // 2, rng.choice("ABC"), item) for seq, item in enumerate(items)
    ]
    # A backdated correction must not take effect before the upsert that precedes it in the log.
    upserts[60] = upserts[60]._replace(
        ts=at(0), msg_key=upserts[59].msg_key, msg_value="corrected"
    )
    expected = Counter(
        value_at(upserts, key, at(time)) for key, time in zip(delivery_ids, times)
    )
    del expected[None]

    service.bookings.send(bookings[:30])
    service.job(in_step=True).drain()
    service.references.send(upserts[:70])
    job = service.job(in_step=True)
    job.drain()
    assert 0 < sum(service.counts.values()) < 30 < job.alignment.waiting().count()

    exported = SavedState.export(service.app, Output(spark, tmp_path / "export"))
    with pytest.raises(StateMismatchError, match="must merge by time"):
        exported.seed(service.job(names=Names(*"ABCD")))
    job = service.job(names=Names(*"EFGH"), in_step=True)
    exported.seed(job)
    service.bookings.send(bookings[30:])
    job.drain()
    drop_last_commit(job.lookup_stage)
    service.references.send(upserts[70:])
    job.alignment.flush()
    job.drain()
    assert service.counts == expected


def test_running_job_times_out_idle_input_without_dropping_late_bookings(service):
    service.references.send(SAMPLE_REFERENCES[:1])
    service.bookings.send([booking(0, 5, "D1")])
    job = service.job(in_step=True)
    with job.running() as running:
        for idle_timeout, expected in [(3600, {}), (0, {"winter": 1})]:
            job.alignment.flush_if_stalled(idle_timeout)
            running.catch_up()
            assert service.counts == expected
    service.references.send([record(1, 9, "D2", "summer")])
    service.bookings.send([booking(1, 3, "D1"), booking(2, 9, "D2")])
    job.drain()
    assert service.counts == {"winter": 2}


def test_incompatible_export_is_rejected_before_seeding(spark, service, tmp_path):
    service.tell_story()
    service.job().drain()
    exported = SavedState.export(service.app, Output(spark, tmp_path / "export"))
    int_export = replace(
        exported, references=exported.references.withColumn("msg_value", F.lit(1))
    )
    other_service = replace(
        service, bookings=FileStreamSource(spark, tmp_path / "copy of the bookings")
    )
    mismatch_cases = [
        (
            exported,
            service.job(names=Names(*"ABCD"), group_by="destination"),
            "needs .destination",
        ),
        (int_export, service.job(names=Names(*"EFGH")), "msg_value int"),
        (exported, other_service.job(names=Names(*"IJKL")), "its source was"),
    ]
    for state, job, error_pattern in mismatch_cases:
        with pytest.raises(StateMismatchError, match=error_pattern):
            state.seed(job)
        assert (
            job.table.last_batch() is None
            and not job.intake.stage.state.checkpoint.exists()
        )


def test_incompatible_job_cannot_reuse_state(service):
    build_job = partial(service.job, carry=["delivery_id", "destination"])
    build_job()
    with pytest.raises(
        StateMismatchError, match="key was 'item' and is now 'destination'"
    ):
        build_job(group_by="destination")
    with pytest.raises(StateMismatchError, match="distinct was None"):
        build_job(distinct="delivery_id")
    with pytest.raises(StateMismatchError, match="columns was"):
        build_job(
            group_by="truck_id", names=replace(NAMES, count_store="TRUCK_COUNT_STORE")
        )
    for role in ("join_handoff", "table_store", "group_handoff"):
        with pytest.raises(StateMismatchError, match="source was"):
            build_job(names=replace(NAMES, **{role: f"NEW_{role}"}))


def test_missing_checkpoint_raises_state_loss_error(service):
    job = service.job()
    job.drain()
    shutil.rmtree(job.counts.state.checkpoint.path)
    with pytest.raises(
        StateLossError, match="ITEM_COUNT_STORE has lost its checkpoint"
    ):
        job.drain()


def test_export_requires_drained_job_and_new_directory(spark, service, tmp_path):
    job = service.job()
    out = Output(spark, tmp_path / "export")
    job.drain()
    service.tell_story()
    job.intake.stage.drain()
    with pytest.raises(StateLossError, match="Drain the job first"):
        SavedState.export(service.app, out)
    job.drain()
    assert as_dict(SavedState.export(service.app, out).counts) == SAMPLE_COUNTS
    with pytest.raises(StateMismatchError, match="already holds an export"):
        SavedState.export(service.app, out)


def test_state_migration_is_validated_idempotent_and_allows_rollback(
    spark, service, tmp_path
):
    service.tell_story(end=9)
    service.job().drain()
    exported = SavedState.export(service.app, Output(spark, tmp_path / "export"))

    new_service = replace(service, sink=FolderSink(spark, tmp_path / "new updates"))
    new_names = Names(*(f"NEW_{name}" for name in astuple(NAMES)))
    job = new_service.job(names=new_names)
    exported.seed(job)
    exported.require_held_by(job)
    with pytest.raises(StateLossError, match="NEW_ITEM_COUNT_STORE.*2 changed"):
        replace(
            exported, counts=exported.counts.withColumn("n", F.lit(9))
        ).require_held_by(job)

    service.tell_story(start=9)
    service.references.send([SAMPLE_REFERENCES[1]])
    restarted_job = new_service.job(names=new_names)
    exported.seed(restarted_job)
    restarted_job.drain()
    assert new_service.counts == SAMPLE_COUNTS
    assert restarted_job.enriched.read().count() == 1

    old_job = service.job()
    old_job.drain()
    assert service.counts == SAMPLE_COUNTS
    with pytest.raises(StateMismatchError, match="already run"):
        exported.seed(old_job)


def test_job_seeded_from_recomputed_state_skips_processed_records(
    spark, service, tmp_path
):
    tables = write_tables(
        tmp_path / "history",
        booking_log=SAMPLE_BOOKINGS,
        item_ref_log=SAMPLE_REFERENCES,
        offset_commits=[("booking_log", 0, at(5), 4), ("item_ref_log", 0, at(5), 2)],
    )
    reprocess_history_to_commits(spark, tables, str(tmp_path / "recomputed"))
    SavedState.load(spark, tmp_path / "recomputed").seed(service.job())

    service.tell_story()
    service.job().drain()
    assert service.counts == SAMPLE_COUNTS
