"""Cut over from a running job to a new one, using the old job's state exports or changelog."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylog.errors import UnnamedStateError
from tallylog.operators.counts import join_previous_counts
from tallylog.plans import clicks
from tallylog.plans.deployment import Deployment, expect_refusal
from tallylog.plans.item_counts import COUNT_STORE
from tallylog.plans.live_counts import APP_ID, NAMES, deploy
from tallylog.plans.lookups import read_inputs
from tallylog.plans.migration import get_stored_counts, get_stored_items
from tallylog.plans.reference_table import REFERENCE_STORE
from tallylog.plans.saved_state import SavedState
from tallylog.sources.output import Output
from tallylog.sources.tables import POSITION
from tallylog.streaming.application import Application
from tallylog.streaming.changelog import Changelog
from tallylog.streaming.counting import CountJob, SavedCounts
from tallylog.streaming.enrichment import Names
from tallylog.streaming.replay import Replay

_EVERY_FOURTH_DAY = tuple(datetime(2024, 3, day, tzinfo=UTC) for day in range(4, 29, 4))


def unnamed_jobs_to_named_state(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    cut: datetime = datetime(2024, 3, 18, tzinfo=UTC),
) -> DataFrame:
    """Enable name enforcement and migrate the main and click count jobs to explicitly named state.

    The main job cuts over at ``cut`` and the click count job at its committed offsets. The result
    has the migrated value and the final value for each store and key.
    """
    out = Output(spark, output)
    references, item_counts = _migrate_deliveries_to_named_state(
        spark, tables, out.path(APP_ID), cut
    )
    click_counts = _migrate_clicks_to_named_state(
        spark, tables, out.path(clicks.APP_ID)
    )

    def tag_store(store: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(store), "*").toDF("store", "state_key", *df.columns[1:])

    counts = tag_store(COUNT_STORE, item_counts).union(
        tag_store(clicks.CLICK_STORE, click_counts)
    )
    return tag_store(REFERENCE_STORE, references).unionByName(
        counts, allowMissingColumns=True
    )


def deliveries_restore_from_own_changelog(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    cuts: Sequence[datetime] = _EVERY_FOURTH_DAY,
    lost_after: int = 5,
) -> DataFrame:
    """Write a binary changelog of the main job's stores, and restore from it after state loss.

    The input is split into batches at ``cuts``. After ``lost_after`` batches, the job resumes in a
    new state folder using only the changelog and its read positions. The result is the changelog,
    with ``change_no`` numbering each key's records.
    """
    deployment = Deployment(spark, output, APP_ID)
    changelog = Changelog(spark, deployment.out.path("changelog"))
    replay = Replay.in_time_order(deployment.replay, *read_inputs(spark, tables), cuts)
    replay.run(partial(deploy, deployment, changelog=changelog), until=lost_after)

    state_path = deployment.once(
        "rebuilt", partial(restore_state, changelog, deployment.app)
    )
    new_deployment = Deployment(
        spark, deployment.out.folder.path, APP_ID, state="restored_state"
    )
    replay.run(
        partial(
            SavedState.load(spark, state_path).deploy,
            new_deployment,
            changelog=changelog,
        )
    )

    # Each key has at most one record per batch, so there are no hot keys to skew this window.
    change_no = F.row_number().over(
        Window.partitionBy("store", "msg_key").orderBy("seq")
    )
    derived_columns = change_no.alias("change_no"), F.hex("msg_value").alias(
        "value_hex"
    )
    return changelog.read().select("store", "msg_key", *derived_columns, *POSITION)


def restore_state(
    changelog: Changelog, app: Application, out: Output, names: Names = NAMES
) -> SavedState:
    """Rebuild both stores of a drained job from its changelog and export them to seed a new job."""
    references = get_stored_items(changelog.read(names.table_store))
    counts = get_stored_counts(changelog.read(names.count_store), "item")
    return SavedState(references, counts).export_for(app, out, names)


def _migrate_deliveries_to_named_state(
    spark: SparkSession, tables: str, output: str, cut: datetime
) -> tuple[DataFrame, DataFrame]:
    lenient, strict = (
        Deployment(spark, output, APP_ID, enforced) for enforced in (False, True)
    )
    replay = Replay.in_time_order(strict.replay, *read_inputs(spark, tables), [cut])
    unnamed_job = replay.run(partial(deploy, lenient, names=Names()), until=1)
    with expect_refusal(UnnamedStateError):
        deploy(strict, *replay.streams(), names=Names())

    state_path = strict.once(
        "export", lambda out: SavedState.export(strict.app, out, unnamed_job.names)
    )
    saved_state = SavedState.load(spark, state_path)
    named_job = replay.run(partial(saved_state.deploy, strict, verify=True))

    migrated_items = saved_state.entries().toDF("msg_key", "carried_item")
    current_items = named_job.table.contents().select(
        "msg_key", F.col("msg_value").alias("item")
    )
    counts = join_previous_counts(
        strict.updates.latest("item"), saved_state.counts, "carried_n"
    )
    return migrated_items.join(current_items, "msg_key", "full_outer"), counts


def _migrate_clicks_to_named_state(
    spark: SparkSession, tables: str, output: str
) -> DataFrame:
    lenient, strict = (
        Deployment(spark, output, clicks.APP_ID, enforced) for enforced in (False, True)
    )
    replay = clicks.replay_around_commits(strict, tables)
    unnamed_job = replay.run(
        partial(CountJob, lenient.app, sink=lenient.updates), until=1
    )
    with expect_refusal(UnnamedStateError):
        CountJob(strict.app, *replay.streams(), strict.updates)

    def export_counts(out: Output) -> None:
        SavedCounts.export(strict.app, out, unnamed_job.counts.state.name)

    saved_state = SavedCounts.load(spark, strict.once("export", export_counts))
    replay.run(partial(clicks.count_clicks, strict, start_from=saved_state))
    return join_previous_counts(
        strict.updates.latest("msg_key"), saved_state.counts, "carried_n"
    )
