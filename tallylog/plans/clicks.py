"""Batch and streaming click counts per visitor, with and without a validity filter."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.operators.counts import (
    join_previous_counts,
    with_running_count,
    get_invalid_count_records,
)
from tallylog.operators.offsets import get_latest_committed_offsets
from tallylog.operators.upserts import LOG_ORDER, filter_keyed_records
from tallylog.plans.deployment import Deployment
from tallylog.plans.migration import (
    COUNT_QUARANTINE,
    OLD_CLICK_STORE,
    filter_by_store,
    get_stored_counts,
)
from tallylog.sources.output import Output
from tallylog.sources.tables import POSITION, read_table, stream_table
from tallylog.streaming.counting import CountJob, CountOnceJob, SavedCounts
from tallylog.streaming.replay import Replay

APP_ID = "clicks"
CLICK_STORE = "CLICK_COUNT_STORE"
DEDUP_COUNT_NAMES = {
    "seen_store": "SEEN_CLICK_STORE",
    "handoff": "NEW_CLICKS",
    "count_store": CLICK_STORE,
}
IS_PATH = "startswith(msg_value, '/')"


def count_clicks(site: Deployment, clicks: DataFrame, **options) -> CountJob:
    """Create the click count job with a named store. See :class:`CountJob` for ``options``."""
    return CountJob(site.app, clicks, site.updates, CLICK_STORE, **options)


def replay_around_commits(site: Deployment, tables: str) -> Replay:
    """Build a replay of the click log, split into two segments at the latest committed offsets."""
    log, commits = (
        read_table(site.app.spark, tables, table)
        for table in ("click_log", "offset_commits")
    )
    cutoffs = {"at the last commits": get_latest_committed_offsets(commits)}
    return Replay.in_offset_order(site.replay, {"click_log": log}, cutoffs)


def _read_clicks(spark: SparkSession, tables: str) -> DataFrame:
    return filter_keyed_records(read_table(spark, tables, "click_log")).filter(
        F.col("msg_value").isNotNull()
    )


def click_counts_batch(
    spark: SparkSession, tables: str, output: str | None = None, *, valid: str = IS_PATH
) -> DataFrame:
    """Count each visitor's total clicks and those matching the SQL predicate ``valid``."""
    counts = (
        _read_clicks(spark, tables)
        .groupBy("msg_key")
        .agg(F.count("*").alias("n_total"), F.count_if(F.expr(valid)).alias("n_valid"))
    )
    return Output(spark, output).save("click_counts", counts)


def click_count_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Return every count update: the visitor's running count after each click, in log order."""
    clicks = _read_clicks(spark, tables).drop("msg_value")
    return with_running_count(clicks, "msg_key", LOG_ORDER).select(
        "msg_key", "n", *POSITION
    )


def total_clicks_stream(
    spark: SparkSession, tables: str, output: str | None = None, *, runs: int = 2
) -> DataFrame:
    """Publish a running count of clicks per visitor, restarting the job between ``runs``."""
    deployment = Deployment(spark, output, APP_ID)
    replay = Replay.in_any_order(
        deployment.replay, read_table(spark, tables, "click_log"), runs
    )
    replay.run(partial(count_clicks, deployment))
    return deployment.updates.latest("msg_key")


def valid_clicks_stream(
    spark: SparkSession, tables: str, output: str | None = None, *, valid: str = IS_PATH
) -> DataFrame:
    """Publish a running count per visitor of the clicks matching the SQL predicate ``valid``."""
    deployment = Deployment(spark, output, APP_ID)
    count_clicks(
        deployment, stream_table(spark, tables, "click_log"), keep=F.expr(valid)
    ).drain()
    return deployment.updates.latest("msg_key")


def click_counts_once_stream(
    spark: SparkSession, tables: str, output: str | None = None, *, runs: int = 3
) -> DataFrame:
    """Count clicks from an at-least-once source, deduplicating records across restarts."""
    deployment = Deployment(spark, output, APP_ID)
    replay = Replay.in_any_order(
        deployment.replay, read_table(spark, tables, "click_log"), runs
    )
    replay.run(
        partial(
            CountOnceJob, deployment.app, sink=deployment.updates, **DEDUP_COUNT_NAMES
        )
    )
    return deployment.updates.latest("msg_key")


def clicks_resume_with_filter(
    spark: SparkSession, tables: str, output: str | None = None, *, valid: str = IS_PATH
) -> DataFrame:
    """Stop the click count job at its committed offsets, add the filter ``valid``, and resume."""
    deployment = Deployment(spark, output, APP_ID)
    replay = replay_around_commits(deployment, tables)
    replay.run(partial(count_clicks, deployment), until=1)
    counts_at_stop = deployment.counts_so_far("at_stop", "msg_key")
    replay.run(partial(count_clicks, deployment, keep=F.expr(valid)))
    return join_previous_counts(
        deployment.updates.latest("msg_key"), counts_at_stop, "n_at_stop"
    )


def click_counts_from_old_state(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    valid: str = IS_PATH,
    old_store: str = OLD_CLICK_STORE,
    runs: int = 2,
) -> DataFrame:
    """Count valid clicks in a named store bootstrapped from the retired deployment's counts."""
    deployment = Deployment(spark, output, APP_ID)
    old_records = filter_by_store(
        read_table(spark, tables, "store_changelog"), old_store
    )
    deployment.out.save(COUNT_QUARANTINE, get_invalid_count_records(old_records))
    initial_counts = get_stored_counts(old_records, "msg_key")
    replay = Replay.in_any_order(
        deployment.replay, read_table(spark, tables, "click_log"), runs
    )
    replay.run(
        partial(
            count_clicks,
            deployment,
            keep=F.expr(valid),
            start_from=SavedCounts(initial_counts),
        )
    )
    return join_previous_counts(
        deployment.updates.latest("msg_key"), initial_counts, "carried"
    )
