"""Align two input streams by event time, regardless of their arrival rates."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.operators.joins import lookup_join
from tallylog.operators.upserts import LOG_ORDER
from tallylog.sources.scratch import materialize
from tallylog.streaming.batch_table import SEED_BATCH, BatchTable
from tallylog.streaming.handoff import Handoff

FLUSH = -1


class TimeAlignment:
    """Buffers facts or upserts, whichever input is ahead, until the other catches up.

    The horizon acts as a watermark: it is the minimum of the two inputs' latest timestamps. If each
    input arrives in event-time order, all records before it have arrived, so the result matches the
    batch job. Late records are applied immediately, never dropped. The buffer is persisted with the
    hand-off, so it survives a restart and even the loss of the state stores.
    """

    def __init__(self, handoff: Handoff, consumer: str):
        buffer_dir = handoff.state.folder / "held_for" / consumer
        self._waiting = BatchTable(buffer_dir / "records", handoff.schema)
        self._requests = buffer_dir / "flushes"
        self._horizon: int | None = None
        self._stalled_since: float | None = time.monotonic()

    def waiting(self) -> DataFrame:
        """Return the currently buffered records."""
        return self._waiting.read(self._waiting.batches()[-1:]).drop("batch")

    def seed(self, buffered_df: DataFrame) -> None:
        """Initialize the buffer with another job's buffered records. Seeding again is a no-op."""
        self._waiting.append(buffered_df, SEED_BATCH)

    def flush(self) -> None:
        """Request that the next batch flush the buffer, because the input has ended or is idle."""
        self._requests.write_note(f"{uuid.uuid4().hex}.json", {})
        self._stalled_since = None

    def flush_if_stalled(self, timeout_seconds: float) -> None:
        """Flush if records may be buffered and the watermark has not moved within the timeout."""
        stalled_since = self._stalled_since
        if (
            stalled_since is not None
            and time.monotonic() - stalled_since >= timeout_seconds
        ):
            self.flush()

    def requests(self) -> DataFrame:
        """Return a stream with one row per flush request, with ``batch`` set to ``FLUSH``."""
        df = self._requests.spark.readStream.text(
            self._requests.create().path, wholetext=True
        )
        return df.select(F.lit(FLUSH).cast("long").alias("batch"))

    def release(self, batch_df: DataFrame, batch_id: int, flush: bool) -> DataFrame:
        """Combine new and buffered records, return those that are ready and buffer the rest."""
        previous_ids = (
            [batch_id - 1] if batch_id > 0 or self._waiting.has(SEED_BATCH) else []
        )
        pending_df = batch_df.unionByName(
            self._waiting.read(previous_ids).drop("batch")
        )
        self._waiting.discard_own(before=batch_id - 1)
        if flush:
            self._waiting.append(pending_df.limit(0), batch_id)
            return pending_df

        max_times = (
            pending_df.groupBy("is_fact").agg(F.max(F.unix_micros("ts"))).collect()
        )
        watermark = (
            min(micros for _, micros in max_times) if len(max_times) == 2 else None
        )
        if watermark != self._horizon or self._stalled_since is None:
            self._horizon, self._stalled_since = watermark, time.monotonic()
        is_early = F.coalesce(F.unix_micros("ts") >= F.lit(watermark), F.lit(True))

        # Preserve per-key log order: a buffered upsert blocks all later upserts for its key.
        upserts_df = pending_df.filter("NOT is_fact")
        position = F.struct(*LOG_ORDER)
        cutoff_df = (
            upserts_df.filter(is_early)
            .groupBy("msg_key")
            .agg(F.min(position).alias("stop"))
        )
        is_blocked = F.coalesce(position >= F.col("stop"), F.lit(False))
        upserts_df = lookup_join(upserts_df, cutoff_df, "msg_key", "left").withColumn(
            "waits", is_blocked
        )
        flagged_df = pending_df.filter("is_fact").withColumn("waits", is_early)
        flagged_df = flagged_df.unionByName(materialize(upserts_df.drop("stop")))
        self._waiting.append(flagged_df.filter("waits"), batch_id)
        return flagged_df.filter("NOT waits").drop("waits")
