"""Upgrade or recover the running main job without data loss or duplicate processing."""

from __future__ import annotations

import logging
from dataclasses import astuple, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.errors import InvalidRecordError, StateMismatchError
from tallylog.operators.counts import join_previous_counts
from tallylog.plans.deployment import Deployment, expect_refusal
from tallylog.plans.live_counts import APP_ID, NAMES, deploy, stream_inputs
from tallylog.plans.lookups import read_inputs
from tallylog.plans.saved_state import SavedState
from tallylog.streaming.enrichment import Names
from tallylog.streaming.replay import Replay

log = logging.getLogger(__name__)


def deliveries_resume_after_edit(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    cut: datetime = datetime(2024, 3, 15, tzinfo=UTC),
    keep: str = "true",
) -> DataFrame:
    """Stop the main job at ``cut``, add the SQL filter ``keep``, and resume from its state."""
    deployment = Deployment(spark, output, APP_ID)
    replay = Replay.in_time_order(deployment.replay, *read_inputs(spark, tables), [cut])
    replay.run(partial(deploy, deployment), until=1)
    counts_at_stop = deployment.counts_so_far("at_stop", "item")
    replay.run(partial(deploy, deployment, keep=F.expr(keep)))
    return join_previous_counts(
        deployment.updates.latest("item"), counts_at_stop, "n_at_stop"
    )


def deliveries_resume_after_failure(
    spark: SparkSession, tables: str, output: str | None = None, *, runs: int = 2
) -> DataFrame:
    """Run the main job in fail-fast mode, resuming with a quarantine if a payload is invalid."""
    deployment = Deployment(spark, output, APP_ID)
    replay = Replay.in_time_order(
        deployment.replay, *read_inputs(spark, tables), runs=runs
    )
    try:
        replay.run(partial(deploy, deployment, quarantine=None))
    except InvalidRecordError as exc:
        log.warning("%s. Resuming with a quarantine.", exc)
        replay.run(partial(deploy, deployment))
    n_quarantined = (
        deployment.quarantine.read().count()
        if deployment.quarantine.folder.children()
        else 0
    )
    return deployment.updates.latest("item").withColumn(
        "quarantined", F.lit(n_quarantined).cast("long")
    )


def deliveries_state_handover(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    cut: datetime = datetime(2024, 3, 11, tzinfo=UTC),
    suffix: str = "_V2",
) -> DataFrame:
    """Migrate the running job to new state names at ``cut``, without reprocessing history."""
    deployment = Deployment(spark, output, APP_ID)
    replay = Replay.in_time_order(deployment.replay, *read_inputs(spark, tables), [cut])
    replay.run(partial(deploy, deployment), until=1)
    saved_state = SavedState.load(
        spark, deployment.once("export", partial(SavedState.export, deployment.app))
    )
    new_names = Names(*(name + suffix for name in astuple(NAMES)))
    replay.run(partial(saved_state.deploy, deployment, verify=True, names=new_names))
    return join_previous_counts(
        deployment.updates.latest("item"), saved_state.counts, "carried"
    )


def regroup_by_destination_stream(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Change the grouping key from item to destination, using a new count store.

    The old count store is rejected as incompatible and left intact. The new store recounts all
    matched bookings from the hand-off, which retains the full records.
    """
    deployment = Deployment(spark, output, APP_ID)
    streams = stream_inputs(spark, tables)
    deploy(deployment, *streams).drain()

    regroup_options = {
        "group_by": "destination",
        "sink": deployment.sink("destination_updates"),
    }
    with expect_refusal(StateMismatchError):
        deploy(deployment, *streams, **regroup_options)
    new_names = replace(NAMES, count_store="DESTINATION_COUNT_STORE")
    deploy(deployment, *streams, names=new_names, **regroup_options).drain()
    return regroup_options["sink"].latest("destination")
