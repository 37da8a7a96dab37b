"""The main streaming job: parse bookings, look up each delivery's item, publish counts per item."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.errors import UnnamedStateError
from tallylog.functions.binary import decode_text
from tallylog.operators.counts import count_by, decode_counts
from tallylog.operators.enrich import overwrite_field, rekey
from tallylog.operators.offsets import get_max_committed_offsets
from tallylog.operators.upserts import build_snapshot
from tallylog.plans.bookings import BOOKING_FORMAT, BOOKING_COLUMNS
from tallylog.plans.deployment import Deployment, expect_refusal
from tallylog.plans.item_counts import COUNT_STORE
from tallylog.plans.lookups import read_inputs
from tallylog.plans.reference_table import REFERENCE_STORE
from tallylog.sources.tables import POSITION, read_table, stream_table
from tallylog.sources.topics import Topic, stream_log
from tallylog.streaming.application import Application
from tallylog.streaming.enrichment import EnrichCountJob, EnrichJob, Lookup, Names
from tallylog.streaming.handoff import Handoff
from tallylog.streaming.job import Job
from tallylog.streaming.replay import Replay
from tallylog.streaming.sinks import BinaryFolderSink, Sink, TopicSink

APP_ID = "deliveries"
ITEM_LOOKUP = Lookup(
    BOOKING_FORMAT,
    key="delivery_id",
    joiner=overwrite_field("item"),
    carry=BOOKING_FORMAT.columns,
)
# Explicit state names used by deployments of the main job.
NAMES = Names(
    join_handoff="JOIN_DELIVERY_BOOKED_ITEM",
    table_store=REFERENCE_STORE,
    group_handoff="GROUP_BY_ITEM",
    count_store=COUNT_STORE,
)


def build_deliveries_job(
    app: Application,
    bookings: DataFrame,
    references: DataFrame | None,
    sink: Sink,
    names: Names = NAMES,
    group_by: str = "item",
    carry: Collection[str] = tuple(BOOKING_FORMAT.columns),
    distinct: str | None = None,
    **options,
) -> EnrichCountJob:
    """Build the main job from two streams. See :class:`EnrichCountJob` for the ``options``.

    By default, hand-offs store all booking fields, so bookings can be exported or counted by
    another field. A narrower ``carry`` stores only those fields plus the ones the aggregation uses.
    """
    agg_columns = {group_by, distinct} - {"item", None}
    lookup = replace(ITEM_LOOKUP, carry={*agg_columns, *carry})
    options = {"group_by": group_by, "sink": sink, "distinct": distinct, **options}
    return EnrichCountJob(app, bookings, references, lookup, names, **options)


def deploy(
    site: Deployment, bookings: DataFrame, references: DataFrame | None, **options
) -> EnrichCountJob:
    """Build the main job, defaulting to the update and quarantine sinks of ``site``."""
    options = {"sink": site.updates, "quarantine": site.quarantine, **options}
    return build_deliveries_job(site.app, bookings, references, **options)


def stream_inputs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """Read the stored booking and reference logs in place as streams."""
    return stream_table(spark, tables, "booking_log"), stream_table(
        spark, tables, "item_ref_log"
    )


def read_handoff_records(app: Application, names: Names = NAMES) -> DataFrame:
    """Read all bookings written to a job's two hand-offs, as a binary JSON log per ``stage``."""

    def to_log_records(stage: str, bookings: DataFrame) -> DataFrame:
        value = BOOKING_FORMAT.to_json().cast("binary").alias("msg_value")
        return bookings.select(F.lit(stage).alias("stage"), *POSITION, "msg_key", value)

    rekeyed = (
        Handoff.open(app, names.join_handoff)
        .read_all()
        .filter("is_fact AND reason IS NULL")
    )
    matched = rekey(Handoff.open(app, names.group_handoff).read_all(), "item")
    return to_log_records(names.join_handoff, rekeyed).union(
        to_log_records(names.group_handoff, matched)
    )


def deliveries_per_item_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    runs: int = 2,
    strict: bool = False,
) -> DataFrame:
    """Stream both logs through the main job in time order, restarting it between ``runs``."""
    deployment = Deployment(spark, output, APP_ID)
    replay = Replay.in_time_order(
        deployment.replay, *read_inputs(spark, tables), runs=runs
    )
    replay.run(
        partial(
            deploy, deployment, quarantine=None if strict else deployment.quarantine
        )
    )
    return deployment.updates.latest("item")


def deliveries_per_item_offset_order(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    cuts: Sequence[datetime] = (
        datetime(2024, 3, 17, tzinfo=UTC),
        datetime(2024, 3, 19, tzinfo=UTC),
        datetime(2024, 3, 22, tzinfo=UTC),
    ),
) -> DataFrame:
    """Run the main job in offset order, as a broker delivers records, regardless of event time.

    Each batch ends at the highest offsets committed before one of the ``cuts``, and a final batch
    reads the rest. A booking sees all upserts from earlier batches, and those from its own batch
    up to its timestamp.
    """
    deployment = Deployment(spark, output, APP_ID)
    commits = read_table(spark, tables, "offset_commits")
    logs = {
        name: read_table(spark, tables, name)
        for name in ("booking_log", "item_ref_log")
    }
    end_offsets = {
        f"before {cutoff}": get_max_committed_offsets(commits, cutoff)
        for cutoff in sorted(cuts)
    }
    Replay.in_offset_order(deployment.replay, logs, end_offsets).run(
        partial(deploy, deployment)
    )
    return deployment.updates.latest("item")


def deliveries_per_item_unnamed(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Check that unnamed state is rejected when names are required, then run with a warning."""
    deployment = Deployment(spark, output, APP_ID, require_names=False)
    streams = stream_inputs(spark, tables)
    with expect_refusal(UnnamedStateError):
        build_deliveries_job(
            replace(deployment.app, require_names=True),
            *streams,
            deployment.updates,
            Names(),
        )
    deploy(deployment, *streams, names=Names()).drain()
    return deployment.updates.latest("item")


def deliveries_per_item_live_topics(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    bookings: str = "",
    references: str = "",
    sink: str = "",
) -> DataFrame:
    """Run all stages until they have caught up, and publish the counts as binary records.

    ``bookings``, ``references`` and ``sink`` are topics (``kafka://...``) or directories,
    defaulting to the stored logs and ``count_records``. Input is processed in arrival order.
    Returns the final counts as seen by a consumer of the sink.
    """
    deployment = Deployment(spark, output, APP_ID)
    bookings = bookings or f"{tables}/booking_log.parquet"
    references = references or f"{tables}/item_ref_log.parquet"
    topic = Topic.at(sink)
    folder_sink = (
        None
        if topic
        else BinaryFolderSink(spark, sink or deployment.out.path("count_records"))
    )
    streams = (stream_log(spark, source) for source in (bookings, references))
    with deploy(
        deployment, *streams, sink=folder_sink or TopicSink(topic)
    ).running() as job:
        job.catch_up()
    records = (
        build_snapshot(topic.read(spark)) if topic else folder_sink.latest("msg_key")
    )
    return decode_counts(records).select("msg_key", "msg_value").toDF("item", "n")


def deliveries_per_item_fixed_table_stream(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count streamed bookings per item using a preloaded, static reference table."""
    deployment = Deployment(spark, output, APP_ID)
    job = deploy(deployment, stream_table(spark, tables, "booking_log"), None)
    job.table.seed(build_snapshot(read_table(spark, tables, "item_ref_log").drop("ts")))
    job.drain()
    return deployment.updates.latest("item")


def enrich_bookings_stream(
    spark: SparkSession, tables: str, output: str | None = None, *, runs: int = 3
) -> DataFrame:
    """Enrich streamed bookings with their item as of booking time, and append them to a table."""
    deployment = Deployment(spark, output, APP_ID)
    build_job = partial(
        EnrichJob,
        deployment.app,
        lookup=ITEM_LOOKUP,
        names=NAMES,
        quarantine=deployment.quarantine,
    )
    job = Replay.in_time_order(
        deployment.replay, *read_inputs(spark, tables), runs=runs
    ).run(build_job)
    return job.enriched.read_all().select(*BOOKING_COLUMNS)


def handoff_log_export(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the main job, and export the full bookings in its two hand-offs as a binary JSON log.

    The result has the written value decoded as text in ``payload``. The job remains resumable.
    """
    deployment = Deployment(spark, output, APP_ID)
    deploy(deployment, *stream_inputs(spark, tables)).drain()
    written = deployment.out.save_per_name(
        "handoff_log", read_handoff_records(deployment.app), "stage"
    )
    return written.select(
        "stage", *POSITION, "msg_key", decode_text("msg_value").alias("payload")
    )


def staged_item_counts_stream(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the stages independently, restarting the count stage while the others keep running.

    ``staged`` is the row count per item in the hand-off that the count stage reads.
    """
    deployment = Deployment(spark, output, APP_ID)
    replay = Replay.in_time_order(
        deployment.replay, *read_inputs(spark, tables), runs=2
    )
    job = deploy(deployment, *replay.streams())
    with Job([job.intake.stage, job.lookup_stage]).running() as upstream:
        for _ in replay:
            upstream.catch_up()
            job.count_stage.drain()
    staged_counts = count_by(job.enriched.read_all(), "item").withColumnRenamed(
        "n", "staged"
    )
    return staged_counts.join(deployment.updates.latest("item"), "item", "full_outer")


def distinct_deliveries_per_item_stream(
    spark: SparkSession, tables: str, output: str | None = None, *, runs: int = 2
) -> DataFrame:
    """Publish each item's approximate distinct delivery count and exact booking count."""
    deployment = Deployment(spark, output, APP_ID)
    replay = Replay.in_time_order(
        deployment.replay, *read_inputs(spark, tables), runs=runs
    )
    replay.run(partial(deploy, deployment, distinct="delivery_id"))
    return deployment.updates.latest("item").withColumnRenamed(
        "est_distinct", "est_deliveries"
    )
