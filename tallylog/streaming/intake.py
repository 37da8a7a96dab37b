"""Ingestion stage of the streaming join: read both inputs, parse, re-key and write to a handoff."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylog.functions.json_records import RecordFormat, fail_on_invalid
from tallylog.operators.enrich import rekey
from tallylog.operators.joins import broadcast_if_small
from tallylog.sources.tables import (
    ENVELOPE,
    POSITION,
    get_origin,
    repartition_if_needed,
)
from tallylog.streaming.application import Application
from tallylog.streaming.batch_table import BatchTable
from tallylog.streaming.handoff import Handoff
from tallylog.streaming.job import Stage
from tallylog.streaming.sinks import FolderSink

_CUTOFFS_SCHEMA = "is_fact BOOLEAN, part_no BIGINT, cut_seq BIGINT"


class Ingestion:
    """Appends valid facts, keyed by their ``key`` field, to the handoff ``name``.

    Upserts go through the same handoff, with ``is_fact`` set to false. If the lookup read them
    directly, they would get ahead of the facts whenever this stage lags or fails.

    Invalid payloads are also written to the handoff, tagged with a ``reason``, and then copied to
    ``quarantine``. This avoids caching or parsing twice. Without a quarantine, the stage fails on
    the first invalid payload, before that batch has any effect.
    """

    def __init__(
        self,
        app: Application,
        name: str,
        facts: DataFrame,
        upserts: DataFrame | None,
        *,
        payload: RecordFormat,
        key: str,
        carry: Collection[str],
        quarantine: FolderSink | None,
    ):
        self._key = key
        self._payload = payload.only(key, *carry)
        self.fact_columns = [
            *POSITION,
            *(column for column in payload.columns if column in carry),
        ]

        inputs = facts.select(*ENVELOPE, F.lit(True).alias("is_fact"))
        if upserts is not None:
            inputs = inputs.union(upserts.select(*ENVELOPE, F.lit(False)))
        parsed = self._parse(inputs)
        origins = ", ".join(
            str(get_origin(log)) for log in (facts, upserts) if log is not None
        )
        self.handoff = Handoff.declare(
            app, name, self._rekey(parsed).schema, origins, key
        )

        state = self.handoff.state
        rejected = parsed.select(*ENVELOPE, "reason")
        self._rejects = quarantine.table(state, rejected.schema) if quarantine else None
        self._cuts = BatchTable(
            state.folder / "cuts", StructType.fromDDL(_CUTOFFS_SCHEMA)
        )
        self.stage = Stage(state, inputs.writeStream.foreachBatch(self._hand_on))

    def skip_below(self, cutoffs: DataFrame) -> None:
        """Permanently skip offsets below ``cut_seq``, per log (``is_fact``) and ``part_no``."""
        self._cuts.append(cutoffs, 0)

    def _hand_on(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = self._parse(self._beyond_cuts(repartition_if_needed(batch_df)))
        if self._rejects:
            self.handoff.hand_on(self._rekey(parsed), batch_id)
            rejected = self.handoff.read([batch_id]).filter("reason IS NOT NULL")
            num_cores = batch_df.sparkSession.sparkContext.defaultParallelism
            self._rejects.append(rejected.coalesce(num_cores), batch_id)
        elif not self.handoff.hand_on(self._rekey(fail_on_invalid(parsed)), batch_id):
            # An earlier run may have crashed between its handoff and quarantine writes.
            fail_on_invalid(self.handoff.read([batch_id])).count()

    def _beyond_cuts(self, inputs: DataFrame) -> DataFrame:
        if not self._cuts.has(0):
            return inputs
        cutoffs = broadcast_if_small(self._cuts.read())
        with_cutoffs = inputs.join(cutoffs, ["is_fact", "part_no"], "left")
        return with_cutoffs.filter("cut_seq IS NULL OR seq >= cut_seq").select(
            *inputs.columns
        )

    def _parse(self, inputs: DataFrame) -> DataFrame:
        """Parse fact payloads. Raw values may be large, so only invalid ones are retained."""
        is_fact = F.col("is_fact")
        value = F.col("msg_value")
        return (
            self._payload.parse(inputs, F.when(is_fact, value))
            .withColumn("reason", F.when(is_fact, F.col("reason")))
            .withColumn(
                "msg_value", F.when(~is_fact | F.col("reason").isNotNull(), value)
            )
        )

    def _rekey(self, parsed: DataFrame) -> DataFrame:
        is_valid_fact = F.col("is_fact") & F.col("reason").isNull()
        join_key = F.when(is_valid_fact, F.col(self._key).cast("string")).otherwise(
            F.col("msg_key")
        )
        records = rekey(parsed, join_key).filter(
            "msg_key IS NOT NULL OR reason IS NOT NULL"
        )
        return records.select(
            "is_fact", "msg_key", "msg_value", "reason", *self.fact_columns
        )
