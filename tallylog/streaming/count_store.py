"""Running counts in Spark's built-in state store, under a stable name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallylog.errors import StateMismatchError
from tallylog.operators.sketches import distinct_sketch
from tallylog.sources.tables import empty_table
from tallylog.streaming.application import Application, NamedState, require_columns
from tallylog.streaming.batch_table import SEED_BATCH, BatchTable
from tallylog.streaming.changelog import Changelog
from tallylog.streaming.handoff import Handoff, DataLossGuard
from tallylog.streaming.job import Stage
from tallylog.streaming.sinks import Sink


class CountStore:
    """An all-time count per key, with no window, watermark or state expiry.

    Counts are a streaming ``sum`` of weights, so each task shuffles one row per key, even for hot
    keys. Initial counts are weighted rows from a second file source, read once per checkpoint.
    Spark retains few state versions, so each batch's updates are also written to a table.
    """

    KIND = "count store"

    def __init__(self, state: NamedState):
        self.state = state
        self.key = state.definition["key"]
        self.schema = StructType.fromDDL(
            f"`{self.key}` {state.definition['key_type']}, n BIGINT"
        )
        self._seed = BatchTable(state.folder / "seed", self.schema)
        self._updates = BatchTable(state.folder / "changelog", self.schema)

    @classmethod
    def declare(
        cls,
        app: Application,
        name: str,
        key: StructField,
        source: NamedState | str | None,
        distinct: str | None = None,
    ) -> CountStore:
        """Register ``name`` for counts per ``key``. Resuming with different arguments raises.

        ``source`` is the hand-off or input that the store reads. ``distinct`` is an optional column
        for an approximate distinct count. Initial counts do not contribute to that estimate.
        """
        state = app.claim(
            name,
            kind=cls.KIND,
            key=key.name,
            key_type=key.dataType.simpleString(),
            source=source,
            distinct=distinct,
        )
        return cls(state)

    @classmethod
    def open(cls, app: Application, name: str) -> CountStore:
        """Open the saved store ``name`` for reading."""
        return cls(app.find(name, cls.KIND))

    def check_seed(self, counts_df: DataFrame) -> None:
        """Raise if the seed schema does not match, or if the store has already run unseeded."""
        require_columns(self.state.name, counts_df, self.schema)
        if not self._seed.has(0) and self.state.last_begun() is not None:
            raise StateMismatchError(
                f"{self.state.name} has already run without starting counts"
            )

    def seed(self, counts_df: DataFrame) -> DataFrame:
        """Initialize the store from a table of key and ``n``, and return the saved initial counts.

        Seeding again, for example after a restart, is a no-op.
        """
        self.check_seed(counts_df)
        self._seed.append(counts_df, 0)
        return self._seed.read().drop("batch")

    def stage(
        self,
        source: DataFrame | Handoff,
        sink: Sink,
        weight: Column | None = None,
        changelog: Changelog | None = None,
    ) -> Stage:
        """Build the query that counts a stream or hand-off and publishes each batch's updates."""
        loss_guard = (
            DataLossGuard(source, self.state) if isinstance(source, Handoff) else None
        )
        totals_df = self._totals(source.stream() if loss_guard else source, weight)
        updates_table = BatchTable(self._updates.folder, totals_df.schema)
        publish = sink.publisher(totals_df, self.state)

        def process_batch(updates_df: DataFrame, batch_id: int) -> None:
            def check_data_loss(*_) -> None:
                if loss_guard:
                    loss_guard.confirm(batch_id)

            if not updates_table.append(updates_df, batch_id, check_data_loss):
                # Spark commits a batch's state only when the batch is fully consumed.
                updates_df.write.format("noop").mode("append").save()
                check_data_loss()
            publish(updates_table.read([batch_id]).drop("batch"), batch_id)
            if changelog:
                changelog.follow(self, batch_id)

        writer = totals_df.writeStream.outputMode("update").foreachBatch(process_batch)
        return Stage(self.state, writer, loss_guard)

    def contents(self) -> DataFrame:
        """Read each key and its last committed ``n`` from the checkpoint, in parallel."""
        spark = self.state.folder.spark
        last_batch_id = self.state.last_committed()
        if last_batch_id is None:
            return empty_table(spark, self.schema)
        state = spark.read.load(
            self.state.checkpoint.path, "statestore", batchId=last_batch_id
        )
        return state.select(
            F.col("key")[self.key].alias(self.key), F.col("value.sum").alias("n")
        )

    def history(self, since: int = 0) -> DataFrame:
        """Return key, ``n`` and ``batch`` for each committed update from batch ``since`` onward."""
        last_batch_id = self.state.last_committed()
        return self._updates.read(
            range(since, 0 if last_batch_id is None else last_batch_id + 1)
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return ``msg_key`` and ``msg_value`` of the counts changed by a batch or the seed."""
        seed_df = (
            self._seed.read().groupBy(self.key).agg(F.sum("n").alias("n")).dropna()
        )
        changes_df = (
            seed_df
            if batch_id == SEED_BATCH
            else self._updates.read([batch_id]).drop("batch")
        )
        if batch_id == 0:
            changes_df = changes_df.join(seed_df, self.schema.names, "left_anti")
        return changes_df.toDF("msg_key", "msg_value")

    def _totals(self, df: DataFrame, weight: Column | None) -> DataFrame:
        distinct = self.state.definition["distinct"]
        weight = F.lit(1) if weight is None else weight
        columns = [F.col(self.key), weight.cast("long").alias("n")]
        aggs = [F.sum("n").alias("n")]
        if distinct:
            columns.append(F.col(distinct).alias("_distinct"))
            aggs.append(
                F.hll_sketch_estimate(distinct_sketch("_distinct")).alias(
                    "est_distinct"
                )
            )
        return (
            df.select(*columns)
            .unionByName(self._seed.stream().drop("batch"), allowMissingColumns=True)
            .filter(F.col(self.key).isNotNull())
            .groupBy(self.key)
            .agg(*aggs)
        )
