"""Enrich and count keyed logs on Spark, and manage the resulting state.

A LOCATION is a Parquet file or folder, or kafka://host:port/topic.
"""

from __future__ import annotations

import inspect
import logging
import signal
import sys
import threading
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import datetime, timedelta
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.errors import TallylogError
from tallylog.operators.counts import decode_counts
from tallylog.plans import catalog
from tallylog.plans.bookings import BOOKING_FORMAT
from tallylog.plans.clicks import CLICK_STORE, DEDUP_COUNT_NAMES
from tallylog.plans.item_counts import count_deliveries
from tallylog.plans.live_counts import NAMES, build_deliveries_job
from tallylog.plans.migration import migrate_state
from tallylog.plans.published_counts import LAST_COUNT_STORE
from tallylog.plans.saved_state import SavedState
from tallylog.plans.takeovers import restore_state
from tallylog.session import build_session
from tallylog.sources.output import Output
from tallylog.sources.topics import Topic, read_log, stream_binary_log, stream_log
from tallylog.streaming.application import Application
from tallylog.streaming.archive import ArchiveJob
from tallylog.streaming.changelog import Changelog
from tallylog.streaming.counting import CountJob, CountOnceJob, SavedCounts
from tallylog.streaming.enrichment import Names
from tallylog.streaming.job import Job
from tallylog.streaming.sinks import FolderSink, Sink, sink_at
from tallylog.streaming.tables import DropAlertJob

log = logging.getLogger(__name__)

Saved = TypeVar("Saved", SavedState, SavedCounts)

# Default topic for each CLI option, matching those used by existing producers and consumers.
DELIVERY_TOPICS = {
    "bookings": "delivery_booked_topic",
    "references": "item_ref_topic",
    "sink": "delivery_booked_by_item_topic",
}
CLICK_TOPICS = {"clicks": "clicks", "sink": "total-clicks"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    for option, topic in args.topics.items():
        if getattr(args, option) is None:
            if not args.bootstrap_servers:
                parser.error(f"give --{option} or --bootstrap-servers")
            setattr(args, option, f"kafka://{args.bootstrap_servers}/{topic}")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallylog").setLevel(logging.INFO)
    try:
        args.command(args)
    except TallylogError as error:
        print(f"tallylog: {error}", file=sys.stderr)
        return 1
    return 0


def _list_jobs(_: Namespace) -> None:
    """List the jobs available to `run` and their settings."""
    for module in catalog.MODULES:
        print(_get_doc_summary(module))
        for name, job in catalog.discover_jobs(module).items():
            settings = "".join(
                f" [{setting}]" for setting in _get_default_settings(job)
            )
            print(f"  {name}{settings}\n      {_get_doc_summary(job)}")
        print()


def _run(args: Namespace) -> None:
    """Run a job on a directory of tables, write to OUTPUT and show the result."""
    job = catalog.JOBS.get(args.job)
    if job is None:
        raise TallylogError(f"There is no job {args.job}; see `tallylog jobs`")
    settings = {name: _parse_setting(job, name, text) for name, text in args.set}
    if "output" in inspect.signature(job).parameters:
        settings["output"] = args.output
    spark = _get_spark_session()
    result_df = job(spark, args.tables, **settings)
    if args.save_result or "output" not in settings:
        result_df = Output(spark, args.output).save("result", result_df)
    result_df.show()


def _count_deliveries(args: Namespace) -> None:
    """Count bookings per item in batch, into OUTPUT/item_counts."""
    spark = _get_spark_session()
    options = dict(args.source_option)
    logs = (
        read_log(spark, location, **options)
        for location in (args.bookings, args.references)
    )
    count_deliveries(*logs, Output(spark, args.output), strict=args.strict)


def _stream_deliveries(args: Namespace) -> None:
    """Publish a running count of bookings per item."""
    app = _build_application(args)
    merge_mode = args.merge or ("arrival" if Topic.at(args.bookings) else "time")
    job = build_deliveries_job(
        app,
        _read_source_stream(args, args.bookings),
        _read_source_stream(args, args.references),
        _build_sink(args),
        _build_state_names(args),
        args.group_by,
        args.carry,
        keep=args.keep and F.expr(args.keep),
        quarantine=args.quarantine and FolderSink(app.spark, args.quarantine),
        in_step=merge_mode == "time",
        changelog=args.changelog and Changelog(app.spark, args.changelog),
    )
    if saved_state := _load_saved_state(SavedState, args):
        saved_state.seed(job)
        saved_state.require_held_by(job)
    if not job.alignment:
        _run_streaming_job(job, args)
        return
    if args.final:
        job.alignment.flush()
    _run_streaming_job(
        job, args, partial(job.alignment.flush_if_stalled, args.flush_after)
    )
    if buffered_count := job.alignment.waiting().count():
        log.info(
            "%d records wait for the other input to catch up; --final takes them.",
            buffered_count,
        )


def _stream_clicks(args: Namespace) -> None:
    """Publish a running count of clicks per key."""
    job_args = (
        _build_application(args),
        _read_source_stream(args, args.clicks),
        _build_sink(args),
    )
    store_name = args.count_store or None
    predicate = args.keep and F.expr(args.keep)
    if not args.once:
        job = CountJob(
            *job_args,
            store_name,
            keep=predicate,
            start_from=_load_saved_state(SavedCounts, args),
        )
    elif args.start_from:
        raise TallylogError(
            "--once cannot start from counts, which do not say what has been seen"
        )
    else:
        job = CountOnceJob(
            *job_args,
            keep=predicate,
            **{**DEDUP_COUNT_NAMES, "count_store": store_name},
        )
    _run_streaming_job(job, args)


def _watch_counts(args: Namespace) -> None:
    """Monitor a binary count log and append an alert to OUTPUT whenever a count decreases."""
    app = _build_application(args)
    counts_df = decode_counts(
        stream_binary_log(app.spark, args.counts, **dict(args.source_option))
    )
    _run_streaming_job(
        DropAlertJob(app, counts_df, FolderSink(app.spark, args.output), args.name),
        args,
    )


def _archive(args: Namespace) -> None:
    """Append a log, unchanged, to a table partitioned by day."""
    _run_streaming_job(
        ArchiveJob(
            _build_application(args),
            _read_source_stream(args, args.log),
            args.output,
            args.name,
        ),
        args,
    )


def _list_state(args: Namespace) -> None:
    """List an application's state stores and hand-offs."""
    app = _build_application(args)
    for name in app.names():
        properties = (
            f"{key}={value}"
            for key, value in app.find(name).definition.items()
            if value
        )
        print(f"{name}: {', '.join(properties)}")


def _export_state(args: Namespace) -> None:
    """Export the state stores and source offsets of a drained job, for use with --start-from."""
    app = _build_application(args)
    output = Output(_get_spark_session(), args.output)
    if args.click_store:
        SavedCounts.export(app, output, args.click_store)
    else:
        SavedState.export(app, output, _build_state_names(args))


def _restore_state(args: Namespace) -> None:
    """Restore a drained item count job's lost state stores from its changelog, for --start-from."""
    app = _build_application(args)
    output = Output(_get_spark_session(), args.output)
    restore_state(
        Changelog(app.spark, args.changelog), app, output, _build_state_names(args)
    )


def _migrate_state(args: Namespace) -> None:
    """Rebuild both state stores from a legacy deployment's changelogs, for --start-from."""
    spark = _get_spark_session()
    output = Output(spark, args.output)
    migrate_state(spark, args.tables, output, args.with_handoffs).save(output)


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session("tallylog")


def _build_application(args: Namespace) -> Application:
    return Application(
        _get_spark_session(), args.app_id, args.state_dir, not args.allow_unnamed
    )


def _read_source_stream(args: Namespace, location: str) -> DataFrame:
    return stream_log(_get_spark_session(), location, **dict(args.source_option))


def _build_sink(args: Namespace) -> Sink:
    return sink_at(_get_spark_session(), args.sink, **dict(args.sink_option))


def _build_state_names(args: Namespace) -> Names:
    return Names(**{role: getattr(args, role) or None for role in asdict(NAMES)})


def _load_saved_state(state_cls: type[Saved], args: Namespace) -> Saved | None:
    saved_state = args.start_from and state_cls.load(
        _get_spark_session(), args.start_from
    )
    return (
        replace(saved_state, positions=None)
        if saved_state and args.new_input
        else saved_state
    )


def _run_streaming_job(
    job: Job, args: Namespace, *periodic_tasks: Callable[[], None]
) -> None:
    if args.drain or args.final:
        job.drain()
        return
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    with job.running(args.interval) as running_job:
        running_job.wait(
            stop_event,
            (
                [*periodic_tasks, running_job.purge_handoffs]
                if args.purge
                else periodic_tasks
            ),
        )


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "`")


def _get_default_settings(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}


def _parse_setting(job: Callable, name: str, text: str) -> object:
    defaults = _get_default_settings(job)
    if name not in defaults:
        raise TallylogError(
            f"{job.__name__} has no setting {name}, only {list(defaults)}"
        )
    try:
        return _parse_as_type_of(defaults[name], text)
    except (KeyError, ValueError) as error:
        raise TallylogError(f"Cannot read {text!r} as a value of {name}") from error


def _parse_as_type_of(default: object, text: str) -> object:
    match default:
        case bool():
            return {"true": True, "false": False}[text.lower()]
        case datetime():
            return datetime.fromisoformat(text)
        case timedelta():
            return timedelta(hours=float(text))
        case tuple():
            return tuple(
                _parse_as_type_of(default[0], part) for part in text.split(",")
            )
        case _:
            return type(default)(text)


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("tallylog", description=__doc__)
    parser.set_defaults(topics={}, allow_unnamed=False, purge=False, final=False)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("jobs", _list_jobs)

    run_parser = add_command("run", _run)
    run_parser.add_argument("job")
    _add_path_args(run_parser, "tables", "output")
    run_parser.add_argument(
        "--save-result",
        action="store_true",
        help="write OUTPUT/result even if the job writes tables of its own",
    )
    _add_key_value_arg(
        run_parser,
        "--set",
        "a job's setting: ISO times, spans in hours, lists with commas",
    )

    batch_parser = add_command("count-deliveries", _count_deliveries)
    _add_location_args(
        batch_parser,
        {name: DELIVERY_TOPICS[name] for name in ("bookings", "references")},
    )
    _add_path_args(batch_parser, "output")
    batch_parser.add_argument(
        "--strict", action="store_true", help="fail at an invalid payload"
    )

    stream_parser = add_command("stream-deliveries", _stream_deliveries)
    _add_location_args(stream_parser, DELIVERY_TOPICS)
    _add_streaming_args(stream_parser)
    _add_state_name_args(stream_parser)
    error_mode_group = stream_parser.add_mutually_exclusive_group(required=True)
    error_mode_group.add_argument(
        "--quarantine", metavar="FOLDER", help="where invalid payloads go"
    )
    error_mode_group.add_argument(
        "--strict", action="store_true", help="fail at an invalid payload"
    )
    stream_parser.add_argument("--keep", metavar="SQL", help="a filter on raw bookings")
    field_kwargs = {"choices": BOOKING_FORMAT.columns, "metavar": "FIELD"}
    stream_parser.add_argument(
        "--group-by", default="item", help="default: item", **field_kwargs
    )
    stream_parser.add_argument(
        "--carry",
        nargs="*",
        default=BOOKING_FORMAT.columns,
        help="default: all",
        **field_kwargs,
    )
    stream_parser.add_argument(
        "--purge", action="store_true", help="remove hand-off batches once read"
    )
    stream_parser.add_argument(
        "--changelog", metavar="FOLDER", help="where to log the stores' changes"
    )
    stream_parser.add_argument(
        "--merge",
        choices=["time", "arrival"],
        help="hold back the input that runs ahead (default for files), or not (default for topics)",
    )
    stream_parser.add_argument(
        "--final", action="store_true", help="like --drain, but hold nothing back"
    )
    stream_parser.add_argument(
        "--flush-after",
        type=float,
        default=300,
        metavar="SECONDS",
        help="how long a running job waits for a silent input; default: 300",
    )
    _add_start_args(stream_parser)

    clicks_parser = add_command("stream-clicks", _stream_clicks)
    _add_location_args(clicks_parser, CLICK_TOPICS)
    _add_streaming_args(clicks_parser)
    clicks_parser.add_argument("--count-store", default=CLICK_STORE, metavar="NAME")
    clicks_parser.add_argument("--keep", metavar="SQL", help="which clicks are valid")
    clicks_parser.add_argument(
        "--once", action="store_true", help="count copies of a record once"
    )
    _add_start_args(clicks_parser)

    watch_parser = add_command("watch-counts", _watch_counts)
    _add_location_args(watch_parser, {"counts": DELIVERY_TOPICS["sink"]})
    _add_path_args(watch_parser, "output")
    _add_streaming_args(watch_parser)
    watch_parser.add_argument(
        "--name", default=LAST_COUNT_STORE, help="the name of its store"
    )

    archive_parser = add_command("archive", _archive)
    _add_location_args(archive_parser, {"log": DELIVERY_TOPICS["bookings"]})
    _add_path_args(archive_parser, "output")
    _add_streaming_args(archive_parser)
    archive_parser.add_argument(
        "--name", default="ARCHIVE", help="the name of its saved offsets"
    )

    _add_application_args(add_command("list-state", _list_state))

    export_parser = add_command("export-state", _export_state)
    _add_application_args(export_parser)
    _add_path_args(export_parser, "output")
    _add_state_name_args(export_parser)
    export_parser.add_argument(
        "--click-store", metavar="NAME", help="export this click count instead"
    )

    restore_parser = add_command("restore-state", _restore_state)
    _add_application_args(restore_parser)
    _add_path_args(restore_parser, "changelog", "output")
    _add_state_name_args(restore_parser)

    migrate_parser = add_command("migrate-state", _migrate_state)
    _add_path_args(migrate_parser, "tables", "output")
    migrate_parser.add_argument(
        "--with-handoffs", action="store_true", help="count bookings in flight"
    )
    return parser


def _add_path_args(parser: ArgumentParser, *options: str) -> None:
    for option in options:
        parser.add_argument(f"--{option}", required=True)


def _add_key_value_arg(parser: ArgumentParser, option: str, help_text: str) -> None:
    parser.add_argument(
        option,
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _add_location_args(parser: ArgumentParser, topics: dict[str, str]) -> None:
    parser.set_defaults(topics=topics)
    for option, topic in topics.items():
        parser.add_argument(
            f"--{option}", metavar="LOCATION", help=f"default: the topic {topic}"
        )
    parser.add_argument(
        "--bootstrap-servers", metavar="HOSTS", help="for the default topics"
    )
    _add_key_value_arg(
        parser, "--source-option", "an option for Spark's reader, such as a rate limit"
    )
    if "sink" in topics:
        _add_key_value_arg(parser, "--sink-option", "an option for a topic sink")


def _add_application_args(parser: ArgumentParser) -> None:
    parser.add_argument("--app-id", required=True)
    parser.add_argument(
        "--state-dir", required=True, help="a folder that all executors share"
    )


def _add_streaming_args(parser: ArgumentParser) -> None:
    _add_application_args(parser)
    parser.add_argument(
        "--allow-unnamed", action="store_true", help="only warn of unnamed state"
    )
    parser.add_argument(
        "--drain", action="store_true", help="stop when all input is processed"
    )
    parser.add_argument("--interval", default="1 minute", help="time between batches")


def _add_start_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start-from", metavar="FOLDER", help="exported state to begin with"
    )
    parser.add_argument(
        "--new-input",
        action="store_true",
        help="the input is not the one that the exported job read, and has none of its records",
    )


def _add_state_name_args(parser: ArgumentParser) -> None:
    for role, name in asdict(NAMES).items():
        option = f"--{role.replace('_', '-')}"
        parser.add_argument(
            option, default=name, metavar="NAME", help=f"default: {name}"
        )
