"""Booking counts per item, computed in batch from stored logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.operators.counts import count_by, with_running_count, encode_counts
from tallylog.operators.joins import as_of_join
from tallylog.operators.upserts import split_by_time
from tallylog.plans.bookings import booked_deliveries, checked_bookings
from tallylog.plans.lookups import lookup_booked_items, read_inputs
from tallylog.plans.reference_table import REFERENCE_STORE
from tallylog.sources.output import Output
from tallylog.sources.scratch import materialize
from tallylog.sources.tables import POSITION
from tallylog.streaming.application import Application
from tallylog.streaming.increments import IncrementalCounts

COUNT_STORE = "ITEM_COUNT_STORE"


def count_deliveries(
    booking_log: DataFrame,
    reference_log: DataFrame,
    out: Output,
    table_name: str = "item_counts",
    strict: bool = False,
) -> DataFrame:
    """Count bookings by their delivery's item as of booking time, and write to ``table_name``.

    Invalid payloads are quarantined. With ``strict`` they raise an error instead, leaving the
    existing table unchanged.
    """
    with checked_bookings(booking_log, out, ["delivery_id", "ts"], strict) as bookings:
        joined = as_of_join(bookings, reference_log, "delivery_id", "item")
        return out.save(table_name, count_by(joined, "item"))


def deliveries_per_item_batch(
    spark: SparkSession, tables: str, output: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Count bookings per item from the stored logs, with the same result as the streaming job."""
    return count_deliveries(
        *read_inputs(spark, tables), Output(spark, output), strict=strict
    )


def count_log_export(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the counts per item as binary records, and return the written bytes as hex."""
    counts = count_by(lookup_booked_items(*read_inputs(spark, tables)), "item")
    written = Output(spark, output).save(
        "item_count_records", encode_counts(counts, "item")
    )
    return written.select(
        F.hex("msg_key").alias("key_hex"), F.hex("msg_value").alias("value_hex")
    )


def item_count_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the full update stream: the item's running count after each matched booking."""
    matched = materialize(lookup_booked_items(*read_inputs(spark, tables)))
    return with_running_count(matched, "item", ["ts", "part_no", "seq"]).select(
        "item", "n", *POSITION
    )


def item_count_inflation(spark: SparkSession, tables: str) -> DataFrame:
    """Measure overcounting of deliveries per item from duplicates, retries and repeat bookings."""

    def with_message_digest(log: DataFrame) -> DataFrame:
        # Shuffle a 32-byte hash instead of the key and payload, which may be large.
        key_length = F.coalesce(F.octet_length("msg_key"), F.lit(-1))
        message = F.concat_ws(":", key_length, "msg_key", "msg_value")
        return booked_deliveries(log).withColumn(
            "digest", F.unhex(F.sha2(message, 256))
        )

    return (
        as_of_join(
            *read_inputs(spark, tables),
            "delivery_id",
            "item",
            prepare=with_message_digest,
        )
        .filter(F.col("item").isNotNull())
        .groupBy("item")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("part_no", "seq").alias("n_records"),
            F.count_distinct("ts", "digest").alias("n_messages"),
            F.count_distinct("delivery_id").alias("n_deliveries"),
        )
    )


def item_counts_incremental_merge(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    cuts: Sequence[datetime] = (
        datetime(2024, 3, 11, tzinfo=UTC),
        datetime(2024, 3, 21, tzinfo=UTC),
    ),
) -> DataFrame:
    """Incrementally update the stored reference and count tables with one batch run per period.

    ``cuts`` are the period boundaries. Runs already committed to ``output`` are skipped.
    """
    app = Application(spark, "deliveries", Output(spark, output).path("state"))
    incremental = IncrementalCounts(app, REFERENCE_STORE, COUNT_STORE)
    for run_number, inputs in enumerate(
        split_by_time(*read_inputs(spark, tables), cuts), 1
    ):
        incremental.run(
            run_number, *inputs, key="delivery_id", prepare=booked_deliveries
        )
    return incremental.counts("item")
