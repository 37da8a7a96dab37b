"""Streaming record counts per key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.errors import StateLossError, StateMismatchError
from tallylog.operators.counts import count_by
from tallylog.operators.offsets import offset_bit, offset_block
from tallylog.operators.reconcile import require_same_state
from tallylog.operators.upserts import filter_keyed_records, get_latest_records
from tallylog.sources.files import Folder
from tallylog.sources.output import Output
from tallylog.sources.scratch import cached
from tallylog.sources.tables import get_origin, stream_files
from tallylog.streaming.application import Application, NamedState, require_columns
from tallylog.streaming.count_store import CountStore
from tallylog.streaming.handoff import Handoff
from tallylog.streaming.job import Job, Stage, require_drained
from tallylog.streaming.positions import ReadPositions
from tallylog.streaming.sinks import Sink
from tallylog.streaming.table_store import TableStore

_COUNTS = "counts"
_RELAY_SUFFIX = "-input"


@dataclass(frozen=True)
class SavedCounts:
    """A snapshot of a :class:`CountJob`'s counts and, if known, the matching source offsets."""

    counts: DataFrame
    positions: ReadPositions | None = None

    @classmethod
    def export(cls, app: Application, output: Output, store: str) -> SavedCounts:
        """Export a drained job's counts and offsets to a new folder without modifying the job."""
        count_store = CountStore.open(app, store)
        reader_state = _find_upstream_handoff(app, store) or count_store.state
        if reader_state.name not in (store, store + _RELAY_SUFFIX):
            raise StateMismatchError(
                f"{store} cannot move without the state behind {reader_state.name}"
            )
        require_drained(reader_state, store)
        positions = ReadPositions.of(reader_state).save(output.folder)
        return cls(output.save(_COUNTS, count_store.contents()), positions)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SavedCounts:
        """Load exported counts and any source offsets from ``path``."""
        folder = Folder(spark, path)
        if not (folder / _COUNTS).exists():
            raise StateMismatchError(f"{folder.path} is not an export of counts alone")
        return cls(
            spark.read.parquet((folder / _COUNTS).path), ReadPositions.load(folder)
        )


class CountJob(Job):
    """Publish a running count per ``msg_key`` of the rows with a non-null key and value.

    ``keep`` filters the rows and may change between runs. ``start_from`` restores another job's
    counts, validates them, and resumes from that job's offsets; once restored, it can be passed
    again or omitted with no effect. Spark only lets a stateless query reuse source offsets, so a
    job restored with offsets reads through a handoff table named ``<store>-input``.
    """

    def __init__(
        self,
        app: Application,
        log: DataFrame,
        sink: Sink,
        store: str | None = None,
        *,
        keep: Column | None = None,
        start_from: SavedCounts | None = None,
    ):
        name = app.resolve_names({"count_store": store}, f"{keep}")["count_store"]
        records = _filter_countable(log, keep)
        origin = get_origin(log)
        schema = count_by(records, "msg_key").schema
        positions = start_from and start_from.positions
        if start_from:
            require_columns(name, start_from.counts, schema)
        if positions:
            positions.require_fit(source=origin)

        if _find_upstream_handoff(app, name) if name in app.names() else positions:
            handoff = Handoff.declare(app, name + _RELAY_SUFFIX, schema, origin)
            if not (positions or handoff.state.checkpoint.exists()):
                raise StateLossError(
                    f"{name} has yet to take over the export that it starts from"
                )
            self.counts = CountStore.declare(
                app, name, schema["msg_key"], handoff.state
            )
            count_stage = self.counts.stage(handoff, sink, weight=F.col("n"))
            super().__init__(
                [_build_relay_stage(records, handoff), count_stage], [handoff]
            )
        elif positions:
            raise StateMismatchError(
                f"{name} already reads its input from the beginning"
            )
        else:
            self.counts = CountStore.declare(app, name, schema["msg_key"], origin)
            super().__init__([self.counts.stage(records, sink)])
        if start_from:
            self._take_over(start_from)

    def _take_over(self, snapshot: SavedCounts) -> None:
        self.counts.seed(snapshot.counts)
        reader_state = self.stages[0].state
        if snapshot.positions and not reader_state.checkpoint.exists():
            self.stages[-1].drain()
            restored = self.counts.contents()
            require_same_state(
                self.counts.state.name, snapshot.counts, restored, "msg_key", "n"
            )
            snapshot.positions.hand_to(reader_state)


class CountOnceJob(Job):
    """Like :class:`CountJob`, but deduplicates rows by partition and offset, with no time limit.

    This requires tracking every offset indefinitely. Spark's streaming deduplication would keep
    one state row per offset and send all duplicates of a record to one task. This job merges
    duplicates before the shuffle and keeps one bit per offset in the ``seen`` store.
    """

    def __init__(
        self,
        app: Application,
        log: DataFrame,
        sink: Sink,
        *,
        seen_store: str | None = None,
        handoff: str | None = None,
        count_store: str | None = None,
        keep: Column | None = None,
    ):
        roles = {
            "seen_store": seen_store,
            "handoff": handoff,
            "count_store": count_store,
        }
        names = app.resolve_names(roles, f"{keep} once")
        block = F.struct("part_no", offset_block().alias("block")).alias("block")
        records = _filter_countable(log, keep).select(
            block, offset_bit().alias("bit"), "msg_key"
        )
        mask_schema = records.select("block", "bit").toDF("msg_key", "msg_value").schema
        counts_schema = count_by(records, "msg_key").schema

        self.seen = TableStore.declare(
            app, names["seen_store"], mask_schema, get_origin(log)
        )
        self.additions = Handoff.declare(
            app, names["handoff"], counts_schema, self.seen.state
        )
        self.counts = CountStore.declare(
            app, names["count_store"], counts_schema["msg_key"], self.additions.state
        )
        dedup_stage = Stage(
            self.seen.state, records.writeStream.foreachBatch(self._sift)
        )
        count_stage = self.counts.stage(self.additions, sink, weight=F.col("n"))
        super().__init__([dedup_stage, count_stage], [self.additions])

    def _sift(self, batch_df: DataFrame, batch_id: int) -> None:
        # A block has at most 64 distinct records.
        grouped = batch_df.groupBy(F.col("block").alias("msg_key")).agg(
            F.collect_set(F.struct("bit", "msg_key")).alias("records"),
            F.bit_or("bit").alias("mask"),
        )
        old_mask = F.zeroifnull("msg_value")
        new_mask = old_mask.bitwiseOR(F.col("mask"))
        with cached(grouped) as blocks:
            stored_masks = get_latest_records(
                self.seen.records_for(blocks, before=batch_id)
            )
            with cached(blocks.join(stored_masks, "msg_key", "left")) as joined:
                exploded = joined.select(
                    F.inline("records"), old_mask.alias("old_mask")
                )
                new_records = exploded.filter("bit & old_mask = 0")
                self.additions.hand_on(count_by(new_records, "msg_key"), batch_id)
                self.seen.put(
                    joined.select("msg_key", new_mask.alias("msg_value")), batch_id
                )


def _find_upstream_handoff(app: Application, store: str) -> NamedState | None:
    """Return a saved count store's upstream handoff, or None if it reads its source directly."""
    source = app.find(store).definition["source"] or ""
    name = source.partition("@")[0]
    return app.find(name) if name in app.names() else None


def _build_relay_stage(df: DataFrame, handoff: Handoff) -> Stage:
    def write_batch_counts(batch_df: DataFrame, batch_id: int) -> None:
        handoff.hand_on(count_by(batch_df, "msg_key"), batch_id)

    # The restored offsets come from a query with two sources; the second held its seed counts.
    empty_seed_folder = (handoff.state.folder / "seed").create()
    combined = df.union(
        stream_files(df.sparkSession, empty_seed_folder.path, df.schema)
    )
    return Stage(
        handoff.state,
        combined.select("msg_key").writeStream.foreachBatch(write_batch_counts),
    )


def _filter_countable(log: DataFrame, keep: Column | None) -> DataFrame:
    records = filter_keyed_records(log).filter(F.col("msg_value").isNotNull())
    return records if keep is None else records.filter(keep)
