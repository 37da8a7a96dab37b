"""Export or recompute the main job's two state stores as tables, and seed a job from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.errors import StateMismatchError
from tallylog.operators.counts import join_previous_counts
from tallylog.operators.offsets import (
    PARTITION_COLUMNS,
    get_latest_committed_offsets,
    mark_consumed,
    union_log_positions,
)
from tallylog.operators.reconcile import require_same_state
from tallylog.operators.upserts import filter_keyed_records, get_latest_records
from tallylog.plans.deployment import Deployment
from tallylog.plans.item_counts import COUNT_STORE, count_deliveries
from tallylog.plans.live_counts import APP_ID, NAMES, deploy, stream_inputs
from tallylog.plans.lookups import read_inputs
from tallylog.plans.reference_table import REFERENCE_STORE
from tallylog.sources.files import Folder
from tallylog.sources.output import Output
from tallylog.sources.tables import read_table
from tallylog.streaming.alignment import TimeAlignment
from tallylog.streaming.application import Application, require_columns
from tallylog.streaming.count_store import CountStore
from tallylog.streaming.enrichment import EnrichCountJob, Names
from tallylog.streaming.handoff import Handoff
from tallylog.streaming.job import require_drained
from tallylog.streaming.positions import ReadPositions
from tallylog.streaming.replay import Replay
from tallylog.streaming.table_store import TableStore

_CUTS, _WAITING = "cuts", "waiting"


@dataclass(frozen=True)
class SavedState:
    """A snapshot of the main job's reference and count stores.

    ``references`` holds the latest record per delivery, including tombstones, and ``counts`` holds
    ``item`` and ``n``. The input offsets they cover, if known, are in ``positions`` (from a live
    job) or ``cuts`` (a ``cut_seq`` per ``log_name`` and ``part_no``). ``waiting`` holds any records
    that the job had read but was buffering to keep its inputs time-aligned.
    """

    references: DataFrame
    counts: DataFrame
    positions: ReadPositions | None = None
    cuts: DataFrame | None = None
    waiting: DataFrame | None = None

    @classmethod
    def export(cls, app: Application, out: Output, names: Names = NAMES) -> SavedState:
        """Export a drained job's stores and read positions to a new folder, leaving it unchanged."""
        table_store = TableStore.open(app, names.table_store)
        count_store = CountStore.open(app, names.count_store)
        return cls(
            get_latest_records(table_store.records()), count_store.contents()
        ).export_for(app, out, names)

    @classmethod
    def recompute(
        cls, booking_log: DataFrame, reference_log: DataFrame, out: Output
    ) -> SavedState:
        """Recompute in batch and save the stores the job would have after consuming these logs."""
        references = out.save(
            REFERENCE_STORE,
            get_latest_records(filter_keyed_records(reference_log).drop("ts")),
        )
        return cls(
            references, count_deliveries(booking_log, reference_log, out, COUNT_STORE)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SavedState:
        """Read state that was exported, recomputed or migrated into a folder."""
        folder = Folder(spark, path)
        if not {REFERENCE_STORE, COUNT_STORE} <= set(
            existing_names := folder.children()
        ):
            raise StateMismatchError(
                f"{path} does not hold {REFERENCE_STORE} and {COUNT_STORE}"
            )
        references, counts, cutoffs, buffered = (
            spark.read.parquet((folder / name).path) if name in existing_names else None
            for name in (REFERENCE_STORE, COUNT_STORE, _CUTS, _WAITING)
        )
        return cls(references, counts, ReadPositions.load(folder), cutoffs, buffered)

    def export_for(
        self, app: Application, out: Output, names: Names = NAMES
    ) -> SavedState:
        """Write these stores to a new folder with the read positions of the given drained job."""
        handoff = Handoff.open(app, names.join_handoff)
        require_drained(handoff.state, names.count_store)
        positions = ReadPositions.of(handoff.state).save(out.folder)
        buffered = TimeAlignment(handoff, names.table_store).waiting()
        buffered = None if buffered.isEmpty() else out.save(_WAITING, buffered)
        return replace(self, positions=positions, waiting=buffered).save(out)

    def save(self, out: Output) -> SavedState:
        """Write one table per store, and return the state as written."""
        references = out.save(REFERENCE_STORE, self.references)
        return replace(
            self, references=references, counts=out.save(COUNT_STORE, self.counts)
        )

    def seed(self, job: EnrichCountJob) -> None:
        """Idempotently seed a job with this state so it resumes after the input already covered.

        A job with a different grouping, lookup or input is rejected before any state is written.
        """
        reader_state = job.intake.stage.state
        job.table.check_seed(self.references)
        job.counts.check_seed(self.counts)
        if self.positions:
            definition = reader_state.definition
            self.positions.require_fit(
                source=definition["source"], key=definition["key"]
            )
        if self.waiting is not None:
            if not job.alignment:
                raise StateMismatchError(
                    "Records are waiting, so the job must merge by time"
                )
            require_columns(reader_state.name, self.waiting, job.intake.handoff.schema)
            job.alignment.seed(self.waiting)

        job.table.seed(self.references)
        job.counts.seed(self.counts)
        if self.positions:
            self.positions.hand_to(reader_state)
        if self.cuts is not None:
            is_fact = F.col("log_name") == "booking_log"
            job.intake.skip_below(self.cuts.withColumn("is_fact", is_fact))

    def require_held_by(self, job: EnrichCountJob) -> None:
        """Raise ``StateLossError`` if a seeded job with no input yet does not match this state."""
        table, counts = job.table, job.counts
        if table.state.last_begun() is not None:
            return
        job.count_stage.drain()
        entries = self.entries()
        require_same_state(
            table.state.name, entries, table.contents(), "msg_key", "msg_value"
        )
        require_same_state(
            counts.state.name, self.counts, counts.contents(), counts.key, "n"
        )

    def deploy(
        self,
        deployment: Deployment,
        *streams: DataFrame,
        verify: bool = False,
        **options,
    ) -> EnrichCountJob:
        """Create the main job and seed it with this state, checking the result if ``verify``."""
        job = deploy(deployment, *streams, **options)
        self.seed(job)
        if verify:
            self.require_held_by(job)
        return job

    def entries(self) -> DataFrame:
        """Return ``msg_key`` and ``msg_value`` of the reference records, excluding tombstones."""
        return self.references.select("msg_key", "msg_value").filter(
            "msg_value IS NOT NULL"
        )

    def as_rows(self) -> DataFrame:
        """Union both stores into one table of ``store``, ``state_key``, and ``item`` or ``n``."""
        return _union_stores(self.entries(), self.counts)


def state_store_export(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the main job, stop it, and export its two named stores to ``export-<last batch>``."""
    deployment = Deployment(spark, output, APP_ID)
    job = deploy(deployment, *stream_inputs(spark, tables))
    job.drain()
    name = f"export-{job.intake.stage.state.last_committed()}"
    return SavedState.load(
        spark, deployment.once(name, partial(SavedState.export, deployment.app))
    ).as_rows()


def state_change_history(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    cuts: Sequence[datetime] = (
        datetime(2024, 3, 8, tzinfo=UTC),
        datetime(2024, 3, 15, tzinfo=UTC),
        datetime(2024, 3, 22, tzinfo=UTC),
    ),
) -> DataFrame:
    """Run the main job in batches split at ``cuts``, and export each batch's state changes."""
    deployment = Deployment(spark, output, APP_ID)
    Replay.in_time_order(deployment.replay, *read_inputs(spark, tables), cuts).run(
        partial(deploy, deployment)
    )

    batch_no = F.col("batch").cast("int").alias("batch_no")
    references = TableStore.open(deployment.app, REFERENCE_STORE).history()
    references = references.select("msg_key", batch_no, "msg_value")
    counts = (
        CountStore.open(deployment.app, COUNT_STORE)
        .history()
        .select("item", batch_no, "n")
    )
    changes = _union_stores(
        deployment.out.save(f"{REFERENCE_STORE}-changelog", references),
        deployment.out.save(f"{COUNT_STORE}-changelog", counts),
    )
    is_deleted = F.col("item").isNull() & F.col("n").isNull()
    return changes.select(
        "store", "state_key", "batch_no", is_deleted.alias("deleted"), "item", "n"
    )


def reprocess_history_to_commits(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Recompute both lost stores exactly up to the stopped job's committed offsets.

    The ``cuts`` table records the offset used for each partition, or null if none was committed.
    """
    return _recompute_to_commits(spark, tables, Output(spark, output)).as_rows()


def deliveries_resume_from_commits(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Recompute the lost stores up to the committed offsets, then stream the remaining input.

    Committed offsets are not a consistent point in time. If a booking and an upsert with similar
    timestamps fall on opposite sides of them, counts can differ from those of an uninterrupted run.
    """
    deployment = Deployment(spark, output, APP_ID)
    recomputed = _recompute_to_commits(spark, tables, deployment.out)
    recomputed.deploy(deployment, *stream_inputs(spark, tables)).drain()
    return join_previous_counts(
        deployment.updates.latest("item"), recomputed.counts, "n_at_commits"
    )


def backfill_then_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    cut: datetime = datetime(2024, 3, 22, tzinfo=UTC),
    runs: int = 2,
) -> DataFrame:
    """Recover from total state loss: backfill up to ``cut`` in batch, then stream from there."""
    deployment = Deployment(spark, output, APP_ID)
    replay = Replay.in_time_order(
        deployment.replay, *read_inputs(spark, tables), [cut], runs
    )
    recompute = partial(SavedState.recompute, *replay.take_first())
    backfilled = SavedState.load(spark, deployment.once("backfill", recompute))
    replay.run(partial(backfilled.deploy, deployment))
    return join_previous_counts(
        deployment.updates.latest("item"), backfilled.counts, "n_backfilled"
    )


def _recompute_to_commits(spark: SparkSession, tables: str, out: Output) -> SavedState:
    committed_offsets = get_latest_committed_offsets(
        read_table(spark, tables, "offset_commits")
    )
    logs = {
        name: read_table(spark, tables, name)
        for name in ("booking_log", "item_ref_log")
    }
    partitions = union_log_positions(logs).select(*PARTITION_COLUMNS).distinct()
    cutoffs = out.save(
        _CUTS, partitions.join(committed_offsets, PARTITION_COLUMNS, "left")
    )
    consumed_logs = (
        mark_consumed(log, committed_offsets, name).filter("consumed").drop("consumed")
        for name, log in logs.items()
    )
    return replace(SavedState.recompute(*consumed_logs, out), cuts=cutoffs)


def _union_stores(references: DataFrame, counts: DataFrame) -> DataFrame:
    references = references.withColumnsRenamed(
        {"msg_key": "state_key", "msg_value": "item"}
    )
    counts = counts.withColumnRenamed("item", "state_key")
    return references.select(F.lit(REFERENCE_STORE).alias("store"), "*").unionByName(
        counts.withColumn("store", F.lit(COUNT_STORE)), allowMissingColumns=True
    )
