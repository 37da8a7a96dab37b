"""Tests for batch job outputs, failure modes, and invariants across job results."""

import shutil
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallylog.errors import (
    InvalidRecordError,
    StateLossError,
    StateMismatchError,
    TallylogError,
)
from tallylog.operators.changelogs import (
    find_backup_mismatches,
    compact_changelog,
    rebuild_stores,
    repartition,
)
from tallylog.operators.counts import repair_counter_resets
from tallylog.operators.reconcile import reconcile, require_same_state
from tallylog.operators.renames import resolve_rename_chains
from tallylog.operators.upserts import build_snapshot
from tallylog.plans import (
    changelogs,
    item_counts,
    migration,
    published_counts,
    saved_state,
)
from tallylog.plans.bookings import (
    booked_deliveries,
    booking_json_parse,
    booking_rekey_export,
)
from tallylog.sources import scratch
from tallylog.sources.files import Folder, TempFolder
from tallylog.sources.tables import SCHEMAS, read_table
from tallylog.streaming.increments import IncrementalCounts
from tests.awkward_tables import STORES
from tests.support import (
    SAMPLE_BOOKINGS,
    SAMPLE_COUNTS,
    SAMPLE_REFERENCES,
    as_dict,
    at,
    row_multiset,
    make_df,
    record,
    collect_tuples,
    write_tables,
)

# Synthetic invalid records: a truncated payload and a null payload.
INVALID_BOOKINGS = [record(8, 14, "depot", '{"deliveryId":'), record(9, 15, None, None)]


@pytest.fixture
def story(tmp_path):
    bookings = SAMPLE_BOOKINGS + INVALID_BOOKINGS
    return write_tables(
        tmp_path / "in", booking_log=bookings, item_ref_log=SAMPLE_REFERENCES
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_rerun_overwrites_only_job_outputs(spark, story, out):
    Path(out).mkdir()
    Path(out, "notes.txt").write_text("not the job's")
    for _ in range(2):
        item_counts.deliveries_per_item_batch(spark, story, out)
    assert as_dict(spark.read.parquet(f"{out}/item_counts")) == SAMPLE_COUNTS
    assert row_multiset(spark.read.parquet(f"{out}/booking_quarantine")) == Counter(
        [(*INVALID_BOOKINGS[0], "not_object"), (*INVALID_BOOKINGS[1], "no_value")]
    )
    assert Path(out, "notes.txt").exists()


@pytest.mark.parametrize(
    "job", [item_counts.deliveries_per_item_batch, booking_json_parse]
)
def test_strict_mode_failure_preserves_previous_output(spark, story, out, job):
    previous_df = job(spark, story, out)
    rows_before = row_multiset(previous_df)
    with pytest.raises(InvalidRecordError):
        job(spark, story, out, strict=True)
    assert row_multiset(previous_df.select("*")) == rows_before


def test_strict_mode_accepts_valid_input(spark, tmp_path):
    tables = write_tables(
        tmp_path, booking_log=SAMPLE_BOOKINGS, item_ref_log=SAMPLE_REFERENCES
    )
    counts_df = item_counts.deliveries_per_item_batch(spark, tables, strict=True)
    assert as_dict(counts_df) == SAMPLE_COUNTS


def test_rekey_export_writes_binary_and_preserves_null_values(spark, story, out):
    booking_rekey_export(spark, story, out)
    payloads = as_dict(
        spark.read.parquet(f"{out}/bookings_by_delivery").select("seq", "msg_value")
    )
    assert payloads[1] == b'{"deliveryId":"D1","item":"stale"}'
    assert payloads[6] == b"{}" and payloads[9] is None
    assert collect_tuples(
        spark.read.parquet(f"{out}/booking_quarantine").select("seq")
    ) == [(8,)]


def test_incremental_runs_are_idempotent_and_reject_gaps(spark, app):
    def run_increment(run_number, start, end):
        logs = (SAMPLE_BOOKINGS, SAMPLE_REFERENCES)
        inputs = (
            make_df(spark, [r for r in log if at(start) <= r.ts < at(end)])
            for log in logs
        )
        incremental = IncrementalCounts(app, "ITEMS", "COUNTS")
        incremental.run(
            run_number, *inputs, key="delivery_id", prepare=booked_deliveries
        )
        return sorted(collect_tuples(incremental.counts("item")))

    assert run_increment(1, 0, 5) == run_increment(1, 0, 5) == [("winter", 2, 1, 1)]
    with pytest.raises(StateMismatchError):
        run_increment(3, 9, 99)
    second_run_counts = run_increment(2, 5, 9)
    assert second_run_counts == [("summer", 1, 2, 2), ("winter", 3, 1, 2)]

    # Simulate a crash between writing the table and writing the counts.
    shutil.rmtree(Path(app.find("COUNTS").folder.path, "changelog", "batch=1"))
    assert run_increment(2, 5, 9) == run_increment(1, 0, 5) == second_run_counts
    assert run_increment(3, 9, 99) == [("summer", 2, 2, 3), ("winter", 3, 1, 2)]


def test_migration_partitions_by_store_and_is_idempotent(spark, awkward_tables, out):
    source_bytes = Path(awkward_tables, "store_changelog.parquet").read_bytes()
    first_run_rows = row_multiset(
        changelogs.changelog_migrate(spark, awkward_tables, out)
    )
    assert (
        row_multiset(changelogs.changelog_migrate(spark, awkward_tables, out))
        == first_run_rows
    )
    partition_dirs = list(Path(out, "migrated_changelog").glob("store_folder=*"))
    assert (
        len(partition_dirs)
        == len({row[0] for row in first_run_rows})
        == len(STORES) - 2
    )
    assert Path(awkward_tables, "store_changelog.parquet").read_bytes() == source_bytes


def test_compaction_preserves_state_and_is_idempotent(spark, awkward_tables):
    changelog_df = read_table(spark, awkward_tables, "store_changelog")
    horizon = datetime(2024, 2, 20, tzinfo=UTC)
    compacted_df = compact_changelog(changelog_df, horizon)
    assert compacted_df.count() < changelog_df.distinct().count()
    assert row_multiset(rebuild_stores(compacted_df)) == row_multiset(
        rebuild_stores(changelog_df)
    )
    assert row_multiset(compact_changelog(compacted_df, horizon)) == row_multiset(
        compacted_df
    )


def test_repartition_with_custom_partitioner_preserves_state(
    spark, awkward_tables, out
):
    def length_partitioner(key, partitions):
        return F.length(key) % partitions

    changelogs.changelog_repartition(
        spark, awkward_tables, out, length_partitioner, partitions=3
    )
    assert {path.name[-1] for path in Path(out).glob("*/*/part_no=*")} == {
        "0",
        "1",
        "2",
    }
    old_df = read_table(spark, awkward_tables, "store_changelog")
    new_df = spark.read.parquet(f"{out}/repartitioned_changelog")
    state_cols = ("store", "msg_key", "msg_value")
    assert row_multiset(rebuild_stores(new_df).select(*state_cols)) == row_multiset(
        rebuild_stores(old_df).select(*state_cols)
    )
    with pytest.raises(Exception, match="not placed in a partition from 0 to 1"):
        repartition(old_df, 2, lambda key, _: F.length(key))


@pytest.mark.parametrize(
    "job",
    [item_counts.deliveries_per_item_batch, booking_json_parse, booking_rekey_export],
)
def test_job_avoids_caching_and_cleans_up_scratch_tables(
    spark, story, out, job, monkeypatch
):
    root = Folder(spark, f"{out}/scratch")
    monkeypatch.setattr(
        scratch, "scratch_folder", lambda _, kind: TempFolder(root, kind)
    )
    monkeypatch.setattr(type(spark.range(0)), "persist", None)
    job(spark, story, out).collect()
    assert root.children() == []


def test_out_of_range_cutoff_rebuilds_full_or_empty_state(spark, awkward_tables):
    changelog_df = read_table(spark, awkward_tables, "store_changelog")
    assert row_multiset(
        rebuild_stores(changelog_df, before=datetime(2030, 1, 1))
    ) == row_multiset(rebuild_stores(changelog_df))
    assert rebuild_stores(changelog_df, before=datetime(2020, 1, 1)).isEmpty()


def test_consistent_backup_differs_only_in_empty_partitions(spark, awkward_tables):
    changelog_df = read_table(spark, awkward_tables, "store_changelog")
    key_cols = ["store", "part_no", "msg_key"]
    backup_df = build_snapshot(changelog_df.filter("seq <= 15"), key_cols)
    diff_df = find_backup_mismatches(
        backup_df.selectExpr("*", "15L AS upto_seq"), changelog_df
    )
    # A partition that was empty at backup time records no offset, so it looks like a lost one.
    missing_df = build_snapshot(changelog_df, key_cols).join(
        backup_df, ["store", "part_no"], "left_anti"
    )
    assert row_multiset(diff_df.select(*key_cols, "status")) == row_multiset(
        missing_df.selectExpr(*key_cols, "'missing'")
    )


def test_reconcile_detects_missing_changed_and_extra_rows(spark):
    schema = "k STRING, v BIGINT"
    old_df = make_df(
        spark, [("same", 1), ("null", None), ("lost", 2), ("edited", 3)], schema
    )
    new_df = make_df(
        spark, [("same", 1), ("null", None), ("edited", None), ("added", 4)], schema
    )
    diff_df = reconcile(old_df, new_df, ["k"], "v").select("k", "status")
    assert as_dict(diff_df) == {
        "lost": "missing",
        "edited": "changed",
        "added": "extra",
    }
    require_same_state("STORE", old_df, old_df, "k", "v")
    with pytest.raises(StateLossError, match="1 missing, such as 'lost'"):
        require_same_state("STORE", old_df, new_df, "k", "v")


def test_resolves_long_rename_chains_and_detects_cycles(spark):
    chain = [(f"c{n}", f"c{n + 1}", "shifted") for n in range(150)]
    cycle = [(f"r{n}", f"r{(n + 1) % 70}", "shifted") for n in range(70)]
    renames_df = make_df(
        spark, [*chain, *cycle, ("lead-in", "r3", None)], SCHEMAS["store_renames"]
    )
    resolved = collect_tuples(resolve_rename_chains(renames_df))
    assert {
        store: None if is_cyclic else successors
        for store, successors, is_cyclic in resolved
    } == {
        **{f"c{n}": [f"c{i}" for i in range(n + 1, 151)] for n in range(150)},
        **{old_name: None for old_name, *_ in cycle},
        "lead-in": None,
    }


def test_cyclic_stores_are_reported(spark, awkward_tables, out):
    changelogs.recover_lost_counts(spark, awkward_tables, out)
    reported = sorted(
        store for (store,) in collect_tuples(spark.read.parquet(f"{out}/cyclic_stores"))
    )
    assert reported == ["auto-count-into-loop", "auto-count-loop", "auto-count-self"]


def test_repaired_count_is_exact_beyond_int64_range(spark):
    int64_max = 2**63 - 1
    rows = [(0, seq, "k", n) for seq, n in enumerate([int64_max, 0, 1, -5])]
    counts_df = make_df(
        spark, rows, "part_no BIGINT, seq BIGINT, msg_key STRING, msg_value BIGINT"
    )
    repaired_df = (
        repair_counter_resets(counts_df).sort("seq").select("restarts", "repaired_n")
    )
    assert collect_tuples(repaired_df) == [
        (0, int64_max),
        (1, int64_max),
        (1, int64_max + 1),
        (2, int64_max - 4),
    ]


def test_invalid_counts_are_quarantined_unchanged(spark, awkward_tables, out):
    published_counts.count_log_import(spark, awkward_tables, out)
    expected = Counter(
        (*position, key, value, "no_key" if key is None else "bad_length")
        for *position, key, value in collect_tuples(
            read_table(spark, awkward_tables, "published_counts")
        )
        if key is None or (value is not None and len(value) != 8)
    )
    assert row_multiset(spark.read.parquet(f"{out}/count_quarantine")) == expected


def test_invalid_handoffs_are_quarantined(spark, awkward_tables, out):
    migration.handoff_drain(spark, awkward_tables, out)
    decoded_df = migration.handoff_decode(spark, awkward_tables)
    invalid_df = decoded_df.filter(
        "stage <> 'other' AND (status <> 'ok' OR msg_key IS NULL)"
    )
    position_cols = ("stage", "part_no", "seq")
    quarantined_df = spark.read.parquet(f"{out}/handoff_quarantine")
    assert row_multiset(quarantined_df.select(*position_cols)) == row_multiset(
        invalid_df.select(*position_cols)
    )


def test_reprocessing_writes_cutoff_offsets(spark, story, out):
    commits = [
        ("booking_log", 0, at(1), 7),
        ("booking_log", 0, at(2), 2),
        ("booking_log", 0, at(2), 3),
        ("item_ref_log", 0, at(1), 4),
    ]
    uncommitted = record(0, 1, "D1", "never read", part_no=1)
    write_tables(
        story, offset_commits=commits, item_ref_log=[*SAMPLE_REFERENCES, uncommitted]
    )
    state_df = saved_state.reprocess_history_to_commits(spark, story, out)
    assert row_multiset(state_df) == Counter(
        [
            ("ITEM_REF_STORE", "D1", "summer", None),
            ("ITEM_COUNT_STORE", "winter", None, 2),
        ]
    )
    assert row_multiset(spark.read.parquet(f"{out}/cuts")) == Counter(
        [("booking_log", 0, 3), ("item_ref_log", 0, 4), ("item_ref_log", 1, None)]
    )


def test_scratch_folder_uses_session_checkpoint_dir():
    class FakeSession:
        conf = {"spark.checkpoint.dir": "hdfs://cluster/shared"}

    assert scratch.scratch_folder(FakeSession, "x").path.startswith(
        "hdfs://cluster/shared/"
    )


def test_scratch_folder_needs_no_config_in_local_mode():
    class FakeContext:
        master = "local[2]"
        getCheckpointDir = staticmethod(lambda: None)

    class FakeSession:
        conf = {}
        sparkContext = FakeContext

    assert scratch.scratch_folder(FakeSession, "x").path.startswith("file://")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    class FakeContext:
        master = "yarn"
        getCheckpointDir = staticmethod(lambda: None)

    class FakeSession:
        conf = {}
        sparkContext = FakeContext

    with pytest.raises(TallylogError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(FakeSession, "x")
