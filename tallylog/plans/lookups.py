"""Look up items for stored bookings, and report dropped bookings and overwritten items."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.functions.times import to_micros, utc_day
from tallylog.operators.enrich import enrich, overwrite_field
from tallylog.operators.joins import as_of_join, lookup_join, next_change_join
from tallylog.operators.upserts import LOG_ORDER, build_snapshot, filter_keyed_records
from tallylog.plans.bookings import (
    BOOKING_FORMAT,
    BOOKING_COLUMNS,
    BOOKING_ID_FORMAT,
    booked_deliveries,
    valid_bookings,
)
from tallylog.sources.output import Output
from tallylog.sources.scratch import materialize
from tallylog.sources.tables import POSITION, read_table


def read_inputs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """Read the booking log and the reference log."""
    return read_table(spark, tables, "booking_log"), read_table(
        spark, tables, "item_ref_log"
    )


def lookup_booked_items(booking_log: DataFrame, reference_log: DataFrame) -> DataFrame:
    """Return the log position and ``item`` of each valid booking matched by the as-of join."""
    joined = as_of_join(
        booking_log, reference_log, "delivery_id", "item", prepare=booked_deliveries
    )
    return joined.filter(F.col("item").isNotNull()).select(*POSITION, "item")


def enrich_bookings_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich bookings with their delivery's item as of booking time, dropping unmatched rows."""
    logs = read_inputs(spark, tables)
    enriched = enrich(
        *logs, prepare=valid_bookings, key="delivery_id", joiner=overwrite_field("item")
    )
    return enriched.select(*BOOKING_COLUMNS)


def enrich_bookings_fixed_table(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich bookings with their delivery's item from the final reference snapshot."""
    booking_log, reference_log = read_inputs(spark, tables)
    joined = lookup_join(
        booking_log,
        _get_final_items(reference_log),
        "delivery_id",
        prepare=valid_bookings,
    )
    return joined.withColumn("item", F.col("final_item")).select(*BOOKING_COLUMNS)


def dropped_bookings(spark: SparkSession, tables: str) -> DataFrame:
    """List valid bookings the lookup drops, with the reason: no_id, unknown, not_yet or deleted."""
    outcomes = _classify_bookings(*read_inputs(spark, tables))
    dropped = outcomes.filter(~F.col("outcome").isin("invalid", "counted"))
    return dropped.select(*POSITION, "delivery_id", F.col("outcome").alias("reason"))


def booking_accounting_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Count all booking messages per day by outcome: invalid, dropped (by reason) or counted."""

    def count_outcome(outcome: str, alias: str | None = None) -> Column:
        return F.count_if(F.col("outcome") == outcome).alias(alias or outcome)

    return (
        _classify_bookings(*read_inputs(spark, tables))
        .groupBy(utc_day("ts").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            count_outcome("invalid"),
            count_outcome("no_id"),
            count_outcome("unknown", "unknown_id"),
            count_outcome("not_yet"),
            count_outcome("deleted"),
            count_outcome("counted"),
        )
    )


def dropped_booking_redrive(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    grace: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Recover unmatched bookings whose item arrived within the ``grace`` period."""
    joined = next_change_join(
        *read_inputs(spark, tables), "delivery_id", "change", prepare=booked_deliveries
    )
    # The next change has a null old value if and only if the booking was unmatched.
    was_dropped = F.col("change.old_value").isNull()
    wait_us = F.unix_micros("change.effective_ts") - F.unix_micros("ts")
    recovered = joined.filter(was_dropped & (wait_us <= to_micros(grace))).select(
        *POSITION,
        "delivery_id",
        F.col("change.msg_value").alias("item"),
        F.col("change.effective_ts").alias("matched_at"),
    )
    return Output(spark, output).save("recovered_bookings", recovered)


def as_of_vs_final_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Show how each item's count would change if reprocessed against the final snapshot."""
    booking_log, reference_log = read_inputs(spark, tables)
    joined = as_of_join(
        booking_log,
        reference_log,
        "delivery_id",
        "then_item",
        prepare=booked_deliveries,
    )
    delivery_counts = materialize(joined.groupBy("delivery_id", "then_item").count())
    comparison = lookup_join(
        delivery_counts, _get_final_items(reference_log), "delivery_id", "left"
    )
    unpivoted = comparison.select(
        F.expr(
            "stack(2, then_item, `count`, 0L, final_item, 0L, `count`) AS (item, was, ends)"
        ),
        (~F.col("then_item").eqNullSafe(F.col("final_item")))
        .cast("int")
        .alias("moved"),
    )
    return (
        unpivoted.filter(F.col("item").isNotNull())
        .groupBy("item")
        .agg(
            F.sum("was").alias("n_as_of"),
            F.sum("ends").alias("n_final"),
            F.sum(F.col("was") * F.col("moved")).alias("lost"),
            F.sum(F.col("ends") * F.col("moved")).alias("gained"),
        )
    )


def payload_item_overwrites(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize bookings whose payload item is overwritten by a different reference item."""

    def extract_payload_items(log: DataFrame) -> DataFrame:
        bookings = valid_bookings(log, BOOKING_FORMAT.only("delivery_id", "item"))
        bookings_with_item = bookings.dropna(subset=["delivery_id", "item"])
        return bookings_with_item.withColumnRenamed("item", "payload_item")

    return (
        as_of_join(
            *read_inputs(spark, tables),
            "delivery_id",
            "item",
            prepare=extract_payload_items,
        )
        .filter(F.col("item") != F.col("payload_item"))
        .groupBy("payload_item", "item")
        .agg(
            F.count("*").alias("n"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def reference_wait_quantiles(
    spark: SparkSession, tables: str, *, percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the wait between an early booking and its first reference entry."""
    booking_log, reference_log = read_inputs(spark, tables)
    first_entries = (
        filter_keyed_records(reference_log)
        .groupBy(F.col("msg_key").alias("delivery_id"))
        .agg(F.min(F.struct(*LOG_ORDER, "ts"))["ts"].alias("first_ts"))
    )
    wait_us = F.unix_micros("first_ts") - F.unix_micros("ts")
    summary = (
        lookup_join(
            booking_log, first_entries, "delivery_id", prepare=booked_deliveries
        )
        .filter(wait_us > 0)
        .agg(
            F.percentile_approx(wait_us, [pct / 100 for pct in percents], 1000).alias(
                "wait_us"
            ),
            F.count("*").alias("n_early"),
        )
    )
    quantiles = F.arrays_zip(F.lit(list(percents)).alias("pct"), "wait_us")
    return summary.select(F.inline(quantiles), "n_early")


def _get_final_items(reference_log: DataFrame) -> DataFrame:
    snapshot = build_snapshot(reference_log.drop("ts"))
    return snapshot.select("msg_key", "msg_value").toDF("delivery_id", "final_item")


def _classify_bookings(booking_log: DataFrame, reference_log: DataFrame) -> DataFrame:
    """Label every row of the booking log with its ``outcome``.

    The as-of join looks up outcome labels instead of items. Each known key starts as ``not_yet``.
    """
    reference_outcome = F.when(F.col("msg_value").isNull(), "deleted").otherwise(
        "counted"
    )
    known_keys = filter_keyed_records(reference_log).select("msg_key").distinct()
    joined = as_of_join(
        booking_log,
        reference_log.withColumn("msg_value", reference_outcome),
        "delivery_id",
        "outcome",
        prepare=BOOKING_ID_FORMAT.parse,
        initial=known_keys.withColumn("msg_value", F.lit("not_yet")),
    )
    outcome = (
        F.when(F.col("reason").isNotNull(), "invalid")
        .when(F.col("delivery_id").isNull(), "no_id")
        .otherwise(F.coalesce("outcome", F.lit("unknown")))
    )
    return joined.withColumn("outcome", outcome)
