"""Streaming jobs that materialize upserts, count keys by value and alert on count decreases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.operators.counts import find_count_decreases
from tallylog.operators.upserts import get_latest_records
from tallylog.sources.scratch import cached
from tallylog.sources.tables import get_origin
from tallylog.streaming.application import Application
from tallylog.streaming.count_store import CountStore
from tallylog.streaming.handoff import Handoff
from tallylog.streaming.job import Job, Stage
from tallylog.streaming.sinks import FolderSink, Sink
from tallylog.streaming.table_store import TableStore


class UpsertJob(Job):
    """Merge a stream of upserts and deletes, in any order, into the stored table ``table``."""

    def __init__(
        self, app: Application, upserts_df: DataFrame, store: str | None = None
    ):
        name = app.resolve_names({"table_store": store}, "upsert")["table_store"]
        self.table = TableStore.declare(
            app, name, upserts_df.schema, get_origin(upserts_df)
        )
        writer = upserts_df.writeStream.foreachBatch(self.table.merge)
        super().__init__([Stage(self.table.state, writer)])


class ValueCountJob(Job):
    """Publish a changing table's key count per ``msg_value``, including counts that drop to 0.

    Updating a key decrements the count for its old value and increments the count for the new one.
    These deltas are summed per batch and passed to a count store as weights.
    """

    def __init__(
        self,
        app: Application,
        upserts_df: DataFrame,
        sink: Sink,
        *,
        table_store: str | None = None,
        handoff: str | None = None,
        count_store: str | None = None,
    ):
        names_by_role = {
            "table_store": table_store,
            "handoff": handoff,
            "count_store": count_store,
        }
        names = app.resolve_names(names_by_role, "value count")
        delta_schema = upserts_df.select(
            "msg_value", F.lit(0).cast("long").alias("move")
        ).schema
        origin = get_origin(upserts_df)
        self.table = TableStore.declare(
            app, names["table_store"], upserts_df.schema, origin
        )
        self.moves = Handoff.declare(
            app, names["handoff"], delta_schema, self.table.state
        )
        self.counts = CountStore.declare(
            app, names["count_store"], delta_schema["msg_value"], self.moves.state
        )
        delta_stage = Stage(
            self.table.state, upserts_df.writeStream.foreachBatch(self._move)
        )
        count_stage = self.counts.stage(self.moves, sink, weight=F.col("move"))
        super().__init__([delta_stage, count_stage], [self.moves])

    def _move(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df, batch_id)
        deltas_df = (
            self.table.changes(batch_id)
            .selectExpr("stack(2, old_value, -1, msg_value, 1) AS (msg_value, move)")
            .filter(F.col("msg_value").isNotNull())
            .groupBy("msg_value")
            .agg(F.sum("move").alias("move"))
        )
        self.moves.hand_on(deltas_df.filter(F.col("move") != 0), batch_id)


class DropAlertJob(Job):
    """Append a decoded count record to ``alerts`` when it is lower than the key's previous count.

    Each key's records must arrive in offset order across batches, as a broker delivers them.
    Redelivered records are ignored.
    """

    def __init__(
        self,
        app: Application,
        counts: DataFrame,
        alerts: FolderSink,
        store: str | None = None,
    ):
        name = app.resolve_names({"table_store": store}, "drop alert")["table_store"]
        counts = counts.filter(F.col("msg_value").isNotNull())
        self.last_seen = TableStore.declare(
            app, name, counts.schema, get_origin(counts)
        )
        alert_schema = counts.withColumn("previous_n", F.col("msg_value")).schema
        self._alerts = alerts.table(self.last_seen.state, alert_schema)
        writer = counts.writeStream.foreachBatch(self._watch)
        super().__init__([Stage(self.last_seen.state, writer)])

    def _watch(self, counts: DataFrame, batch_id: int) -> None:
        with cached(counts):
            previous_df = get_latest_records(
                self.last_seen.records_for(counts, before=batch_id)
            )
            self._alerts.append(find_count_decreases(counts, previous_df), batch_id)
            self.last_seen.merge(counts, batch_id)
