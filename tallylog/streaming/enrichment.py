"""Join a stream of JSON facts with a changing lookup table and count the matches.

::

    facts -- parse, re-key -+
                            +--> join handoff --> lookup --> group handoff --> count --> sink
    upserts ----------------+                   table store                 count store

Within a micro-batch, facts and upserts are merged in time order. Across batches they are applied
in arrival order, unless time alignment is enabled. Upserts are not retroactive: they never update
a fact that was already joined or recover one that was dropped as unmatched.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylog.functions.json_records import RecordFormat
from tallylog.operators.enrich import Joiner, enrich
from tallylog.sources.scratch import scratch_scope
from tallylog.sources.tables import ENVELOPE
from tallylog.streaming.alignment import FLUSH, TimeAlignment
from tallylog.streaming.application import Application
from tallylog.streaming.changelog import Changelog
from tallylog.streaming.count_store import CountStore
from tallylog.streaming.handoff import Handoff, DataLossGuard
from tallylog.streaming.intake import Ingestion
from tallylog.streaming.job import Job, Stage, run_concurrently
from tallylog.streaming.sinks import FolderSink, Sink
from tallylog.streaming.table_store import TableStore


@dataclass(frozen=True)
class Names:
    """Names of a job's stores and handoffs. Omitted names are generated, if allowed."""

    join_handoff: str | None = None
    table_store: str | None = None
    group_handoff: str | None = None
    count_store: str | None = None


@dataclass(frozen=True)
class Lookup:
    """Lookup join configuration: the fact payload format, join key, and joiner for matched rows.

    Only a fact's position and the fields in ``carry`` are passed downstream to the joiner.
    """

    payload: RecordFormat
    key: str
    joiner: Joiner
    carry: Collection[str] = ()


class EnrichJob(Job):
    """The ingestion and lookup stages, which write matched facts to the ``enriched`` table.

    ``keep`` filters raw facts and may change between runs. Invalid payloads go to ``quarantine``,
    or fail the job if there is none. Without ``upserts``, the lookup table keeps its seed data.
    With ``in_step``, the job's ``alignment`` buffers whichever input is ahead until the other
    catches up or the buffer is flushed. ``changelog`` receives every change to the job's stores.
    """

    def __init__(
        self,
        app: Application,
        facts: DataFrame,
        upserts: DataFrame | None,
        lookup: Lookup,
        names: Names = Names(),
        *,
        keep: Column | None = None,
        quarantine: FolderSink | None = None,
        in_step: bool = False,
        changelog: Changelog | None = None,
    ):
        roles = {
            role: name for role, name in asdict(names).items() if role != "count_store"
        }
        names = Names(**app.resolve_names(roles, f"{keep} {lookup.key}"))
        self._joiner = lookup.joiner
        self._changelog = changelog
        self.intake = Ingestion(
            app,
            names.join_handoff,
            facts if keep is None else facts.filter(keep),
            upserts,
            payload=lookup.payload,
            key=lookup.key,
            carry=lookup.carry,
            quarantine=quarantine,
        )

        join_handoff = self.intake.handoff
        records = join_handoff.stream()
        joined_col = lookup.joiner(
            F.struct(*self.intake.fact_columns), F.col("msg_value")
        )
        enriched_schema = records.select(joined_col).schema[0].dataType
        merge_mode = "by time" if in_step else "by arrival"
        self.table = TableStore.declare(
            app,
            names.table_store,
            join_handoff.schema,
            join_handoff.state,
            merge=merge_mode,
        )
        self.enriched = Handoff.declare(
            app, names.group_handoff, enriched_schema, self.table.state
        )
        self.alignment = (
            TimeAlignment(join_handoff, names.table_store) if in_step else None
        )
        self._reading = DataLossGuard(join_handoff, self.table.state)

        batch_id_stream = records.select("batch")
        if self.alignment:
            batch_id_stream = batch_id_stream.union(self.alignment.requests())
        writer = batch_id_stream.writeStream.foreachBatch(self._look_up)
        self.lookup_stage = Stage(self.table.state, writer, self._reading)
        super().__init__(
            [self.intake.stage, self.lookup_stage], [join_handoff, self.enriched]
        )

    @scratch_scope()
    def _look_up(self, batch_df: DataFrame, batch_id: int) -> None:
        # The join makes several passes, and Spark cannot prune the foreachBatch DataFrame. The
        # stream therefore only identifies new batch folders, and each pass reads what it needs.
        new_batch_ids = set(batch_df.agg(F.collect_set("batch")).first()[0])
        records = self.intake.handoff.read(sorted(new_batch_ids - {FLUSH})).filter(
            "reason IS NULL"
        )
        self._reading.confirm(batch_id)
        if self.alignment:
            records = self.alignment.release(
                records.drop("batch"), batch_id, flush=FLUSH in new_batch_ids
            )
        facts = records.filter("is_fact").select("msg_key", *self.intake.fact_columns)
        upserts = records.filter("NOT is_fact").select(*ENVELOPE)

        @scratch_scope()
        def enrich_facts() -> None:
            lookup_df = self.table.records_for(facts, before=batch_id)
            matched = enrich(
                facts, upserts, key="msg_key", joiner=self._joiner, initial=lookup_df
            )
            self.enriched.hand_on(matched, batch_id)

        def merge_upserts() -> None:
            self.table.merge(upserts, batch_id)
            if self._changelog:
                self._changelog.follow(self.table, batch_id)

        run_concurrently(records.sparkSession, enrich_facts, merge_upserts)


class EnrichCountJob(EnrichJob):
    """Adds a third stage that counts matched facts per ``group_by`` and publishes to ``sink``.

    With ``distinct``, updates include ``est_distinct``, the approximate distinct count of that
    column per key. A new count store on an existing handoff is backfilled from its full history,
    and fails if any of it was purged. See :class:`EnrichJob` for the other ``options``.
    """

    def __init__(
        self,
        app: Application,
        facts: DataFrame,
        upserts: DataFrame | None,
        lookup: Lookup,
        names: Names = Names(),
        *,
        group_by: str,
        sink: Sink,
        distinct: str | None = None,
        keep: Column | None = None,
        **options,
    ):
        names = Names(
            **app.resolve_names(asdict(names), f"{keep} {lookup.key} {group_by}")
        )
        super().__init__(app, facts, upserts, lookup, names, keep=keep, **options)
        self.names = names
        key_field = self.enriched.schema[group_by]
        self.counts = CountStore.declare(
            app, names.count_store, key_field, self.enriched.state, distinct
        )
        self.count_stage = self.counts.stage(
            self.enriched, sink, changelog=self._changelog
        )
        self.stages.append(self.count_stage)
