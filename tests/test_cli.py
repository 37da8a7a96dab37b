"""End-to-end CLI tests, from argument parsing to output tables."""

import re
import shutil

import pytest

from tallylog.cli import main
from tallylog.errors import UnnamedStateWarning
from tallylog.plans.catalog import JOBS
from tallylog.streaming.sinks import FolderSink
from tests.support import (
    SAMPLE_BOOKINGS,
    SAMPLE_COUNTS,
    SAMPLE_REFERENCES,
    FileStreamSource,
    as_dict,
    at,
    booking,
    record,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a temp directory with sample logs in ``~/in``."""
    write_tables(
        tmp_path / "in", booking_log=SAMPLE_BOOKINGS, item_ref_log=SAMPLE_REFERENCES
    )
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def log_args(log_dir):
    return f"--bookings {log_dir}/booking_log.parquet --references {log_dir}/item_ref_log.parquet"


def test_jobs_lists_every_job(capsys):
    assert main(["jobs"]) == 0
    listing = capsys.readouterr().out
    assert all(f"\n  {name}" in listing for name in JOBS)


def test_count_deliveries(spark, run, tmp_path):
    assert run(f"count-deliveries {log_args('~/in')} --output ~/out --strict") == 0
    assert as_dict(spark.read.parquet(f"{tmp_path}/out/item_counts")) == SAMPLE_COUNTS


def test_run_saves_result_when_job_writes_no_output(spark, run, tmp_path):
    assert run("run item_ref_latest --tables ~/in --output ~/o") == 0
    result_df = spark.read.parquet(f"{tmp_path}/o/result").select("delivery_id", "item")
    assert as_dict(result_df) == {"D1": "summer", "D3": "summer"}


def test_run_passes_settings(spark, run, tmp_path):
    redrive_cmd = "run dropped_booking_redrive --tables ~/in --output ~/o --save-result"
    for hours, recovered in [("1", [(0,)]), ("0.0001", [])]:
        assert run(f"{redrive_cmd} --set grace={hours}") == 0
        assert (
            collect_tuples(spark.read.parquet(f"{tmp_path}/o/result").select("seq"))
            == recovered
        )


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("run nothing --tables ~/in --output ~/o", "no job nothing"),
        (
            "run changelog_compact --tables ~/in --output ~/o --set cut=2024-01-01",
            "no setting",
        ),
        (
            "run changelog_compact --tables ~/in --output ~/o --set horizon=soon",
            "Cannot read",
        ),
        (
            "export-state --app-id a --state-dir ~/s --output ~/o",
            "No state ITEM_REF_STORE",
        ),
        (
            "stream-clicks --clicks ~/in --sink ~/o --app-id a --state-dir ~ --count-store=",
            "name",
        ),
    ],
)
def test_invalid_command_prints_error_and_exits_nonzero(run, capsys, line, complaint):
    assert run(line) == 1
    assert complaint in capsys.readouterr().err


def test_new_app_bootstraps_from_exported_state(spark, run, tmp_path, capsys):
    stream_args = "--sink ~/counts --state-dir ~/state --strict --final"
    assert run(f"stream-deliveries {log_args('~/in')} {stream_args} --app-id old") == 0
    assert run("list-state --app-id old --state-dir ~/state") == 0
    assert "ITEM_COUNT_STORE: kind=count store, key=item" in capsys.readouterr().out

    assert run("export-state --app-id old --state-dir ~/state --output ~/export") == 0
    write_tables(tmp_path / "next", booking_log=[booking(9, 20, "D3")], item_ref_log=[])
    bootstrap_cmd = f"stream-deliveries {log_args('~/next')} {stream_args} --app-id new --start-from ~/export"
    assert run(bootstrap_cmd) == 1
    assert "its source was" in capsys.readouterr().err
    assert run(f"{bootstrap_cmd} --new-input") == 0
    published_df = FolderSink(spark, tmp_path / "counts").latest("item")
    assert as_dict(published_df) == {"winter": 3, "summer": 3}


def test_stream_with_unaligned_inputs_matches_batch_after_state_restore(
    spark, run, tmp_path
):
    sources = [FileStreamSource(spark, tmp_path / name) for name in ("b", "r")]
    stream_cmd = (
        "stream-deliveries --bookings ~/b --references ~/r --sink ~/counts --strict"
    )
    state_args = "--state-dir ~/state --changelog ~/changelog"
    sources[0].send(SAMPLE_BOOKINGS[:3])
    sources[1].send(SAMPLE_REFERENCES[:4])
    assert run(f"{stream_cmd} {state_args} --app-id old --drain") == 0
    sink = FolderSink(spark, tmp_path / "counts")
    assert as_dict(sink.latest("item")) == {"winter": 1}

    for store in ("ITEM_REF_STORE", "ITEM_COUNT_STORE"):
        shutil.rmtree(tmp_path / "state" / "old" / store)
    assert run(f"restore-state {state_args} --app-id old --output ~/restored") == 0
    sources[0].send(SAMPLE_BOOKINGS[3:])
    sources[1].send(SAMPLE_REFERENCES[4:])
    assert (
        run(f"{stream_cmd} {state_args} --app-id new --start-from ~/restored --final")
        == 0
    )
    assert as_dict(sink.latest("item")) == SAMPLE_COUNTS


def test_unnamed_click_state_migrates_to_named_store(spark, run, tmp_path):
    source = FileStreamSource(spark, tmp_path / "web")
    state_args = "--app-id web --state-dir ~/state"
    stream_cmd = f"stream-clicks --clicks ~/web --sink ~/counts --drain {state_args}"
    source.send([record(0, 0, "a", "/")])
    with pytest.warns(UnnamedStateWarning) as caught:
        assert run(f"{stream_cmd} --count-store= --allow-unnamed") == 0
    generated_name = re.search(r"auto-[\w-]+", str(caught[0].message))[0]
    assert (
        run(
            f"export-state {state_args} --click-store {generated_name} --output ~/export"
        )
        == 0
    )
    source.send([record(1, 0, "a", "/")])
    assert run(f"{stream_cmd} --start-from ~/export") == 0
    assert as_dict(FolderSink(spark, tmp_path / "counts").latest("msg_key")) == {"a": 2}


@pytest.mark.parametrize("flag, count", [("", 40), ("--with-handoffs", 42)])
def test_migrate_state(spark, run, tmp_path, flag, count):
    write_tables(
        tmp_path / "old",
        store_changelog=[
            ("auto-table-1", 0, 0, at(0), "D1", b"winter"),
            ("auto-count-2", 0, 0, at(0), "winter", (40).to_bytes(8)),
        ],
        handoff_log=[
            ("auto-rekey-3", 0, 0, at(0), "D1", b"{}"),
            ("auto-rekey-3", 0, 1, at(0), "unknown", b"{}"),
            ("auto-group-4", 0, 0, at(0), "winter", b"{}"),
        ],
        store_renames=[
            ("auto-table-1", "ITEM_REF_STORE", "named"),
            ("auto-count-2", "ITEM_COUNT_STORE", "named"),
            ("auto-rekey-3", "JOIN_DELIVERY_BOOKED_ITEM", "named"),
            ("auto-group-4", "GROUP_BY_ITEM", "named"),
        ],
    )
    assert run(f"migrate-state --tables ~/old --output ~/out {flag}") == 0
    assert as_dict(spark.read.parquet(f"{tmp_path}/out/ITEM_REF_STORE")) == {
        "D1": "winter"
    }
    assert as_dict(spark.read.parquet(f"{tmp_path}/out/ITEM_COUNT_STORE")) == {
        "winter": count
    }


def test_stream_clicks_and_archive(spark, run, tmp_path):
    clicks = [
        record(0, 0, "a", "/"),
        record(1, 0, "a", "junk"),
        record(1, 0, "a", "junk"),
    ]
    write_tables(tmp_path / "web", click_log=clicks)
    state_args = "--app-id web --state-dir ~/state --drain"
    assert (
        run(
            f"stream-clicks --clicks ~/web --sink ~/counts --keep msg_value='/' {state_args}"
        )
        == 0
    )
    assert (
        run(
            f"stream-clicks --clicks ~/web --sink ~/once --once --count-store ONCE {state_args}"
        )
        == 0
    )
    assert run(f"archive --log ~/web --output ~/archive {state_args}") == 0
    assert as_dict(FolderSink(spark, tmp_path / "counts").latest("msg_key")) == {"a": 1}
    assert as_dict(FolderSink(spark, tmp_path / "once").latest("msg_key")) == {"a": 2}
    assert spark.read.parquet(f"{tmp_path}/archive").count() == 3


def test_archive_can_be_replayed_in_batch_and_streaming(spark, run, tmp_path):
    state_args = "--app-id archiver --state-dir ~/state --drain"
    assert (
        run(f"archive --log ~/in/booking_log.parquet --output ~/archive {state_args}")
        == 0
    )
    input_args = "--bookings ~/archive --references ~/in/item_ref_log.parquet"
    assert run(f"count-deliveries {input_args} --output ~/out") == 0
    assert (
        run(
            f"stream-deliveries {input_args} --sink ~/counts --strict --final {state_args}"
        )
        == 0
    )
    assert as_dict(spark.read.parquet(f"{tmp_path}/out/item_counts")) == SAMPLE_COUNTS
    assert (
        as_dict(FolderSink(spark, tmp_path / "counts").latest("item")) == SAMPLE_COUNTS
    )


def test_watch_counts(spark, run, tmp_path):
    log = [
        record(seq, 0, b"winter", n.to_bytes(8)) for seq, n in enumerate([200, 201, 1])
    ]
    write_tables(tmp_path / "published", published_counts=log)
    state_args = "--app-id watch --state-dir ~/state --drain"
    assert run(f"watch-counts --counts ~/published --output ~/alerts {state_args}") == 0
    alerts_df = spark.read.parquet(f"{tmp_path}/alerts").select(
        "msg_key", "previous_n", "msg_value"
    )
    assert collect_tuples(alerts_df) == [("winter", 201, 1)]
