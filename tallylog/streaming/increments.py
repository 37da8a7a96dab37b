"""Run the join and count as scheduled incremental batches when real-time results are not needed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylog.errors import StateMismatchError
from tallylog.operators.counts import count_by
from tallylog.operators.enrich import rekey
from tallylog.operators.joins import as_of_join
from tallylog.operators.slices import RowTransform, unchanged
from tallylog.operators.upserts import build_snapshot
from tallylog.sources.scratch import materialize, scratch_scope
from tallylog.sources.tables import TEXT_LOG_SCHEMA, repartition_if_needed
from tallylog.streaming.application import Application
from tallylog.streaming.table_store import TableStore

_COUNTS_SCHEMA = (
    "msg_key STRING, msg_value STRUCT<n: BIGINT, first_run: INT, last_run: INT>"
)


class IncrementalCounts:
    """A persisted lookup table and fact counts per lookup value, updated on each run."""

    def __init__(self, app: Application, table_store: str, count_store: str):
        self.table = TableStore.declare(
            app, table_store, StructType.fromDDL(TEXT_LOG_SCHEMA)
        )
        self._counts = TableStore.declare(
            app, count_store, StructType.fromDDL(_COUNTS_SCHEMA)
        )

    def run(
        self,
        run_number: int,
        facts: DataFrame,
        upserts: DataFrame,
        key: str,
        prepare: RowTransform = unchanged,
    ) -> None:
        """Process one run's new input. Runs are numbered consecutively from 1.

        Runs are idempotent: each reads the tables as of the previous run and writes the counts
        last, so a failed or completed run can safely be retried.
        """
        batch_id = run_number - 1
        if self._counts.has(batch_id):
            return
        if batch_id != 0 and not self._counts.has(batch_id - 1):
            raise StateMismatchError(
                f"Run {run_number} cannot start before run {batch_id} has finished"
            )

        updated_value = F.struct(
            (F.col("n") + F.zeroifnull("msg_value.n")).alias("n"),
            F.coalesce("msg_value.first_run", F.lit(run_number)).alias("first_run"),
            F.lit(run_number).alias("last_run"),
        )
        with scratch_scope():
            facts = materialize(
                rekey(prepare(repartition_if_needed(facts)), key).select(
                    "msg_key", "ts"
                )
            )
            lookup_df = self.table.records_for(facts, before=batch_id)
            enriched = as_of_join(
                facts, upserts, "msg_key", "_value", initial=lookup_df
            )
            batch_counts = materialize(
                count_by(enriched, F.col("_value").alias("msg_key"))
            )
            stored_counts = build_snapshot(
                self._counts.records_for(batch_counts, before=batch_id)
            )
            joined = batch_counts.join(stored_counts, "msg_key", "left")
            self.table.merge(upserts, batch_id)
            self._counts.put(joined.withColumn("msg_value", updated_value), batch_id)

    def counts(self, key: str) -> DataFrame:
        """Return each lookup value as ``key``, its count ``n``, and its first and last run."""
        return self._counts.contents().select(
            F.col("msg_key").alias(key), "msg_value.*"
        )
