"""Health metrics for the input logs: backlog, out-of-order records, state size and hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.functions.times import utc_day
from tallylog.operators.offsets import (
    compute_backlog,
    get_latest_committed_offsets,
    audit_ordering,
    union_log_positions,
)
from tallylog.operators.sketches import estimate_cumulative_distinct, find_heavy_hitters
from tallylog.plans.bookings import booked_deliveries
from tallylog.sources.tables import read_table, repartition_if_needed

INPUT_LOGS = ("booking_log", "item_ref_log", "click_log")


def _read_positions(spark: SparkSession, tables: str) -> DataFrame:
    return union_log_positions(
        {name: read_table(spark, tables, name) for name in INPUT_LOGS}
    )


def consumer_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a stopped job's consumer lag for each input partition."""
    committed_offsets = get_latest_committed_offsets(
        read_table(spark, tables, "offset_commits")
    )
    return compute_backlog(_read_positions(spark, tables), committed_offsets)


def log_order_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the duplicates and late records that make a live run differ from a replay."""
    return audit_ordering(_read_positions(spark, tables))


def state_key_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate cumulative distinct state store keys (deliveries, items and visitors) per day."""
    references = read_table(spark, tables, "item_ref_log").selectExpr(
        "stack(2, 'delivery', msg_key, 'item', msg_value) AS (kind, state_key)", "ts"
    )
    visitors = read_table(spark, tables, "click_log").selectExpr(
        "'visitor'", "msg_key", "ts"
    )
    keys = references.union(visitors).filter(F.col("state_key").isNotNull())
    return estimate_cumulative_distinct(
        keys.withColumn("day", utc_day("ts")), "kind", "day", "state_key"
    )


def hot_keys_estimate(
    spark: SparkSession, tables: str, *, share: float = 0.01
) -> DataFrame:
    """Find the deliveries and visitors that account for at least ``share`` of their log's rows."""
    bookings = booked_deliveries(
        repartition_if_needed(read_table(spark, tables, "booking_log"))
    )
    clicks = read_table(spark, tables, "click_log").filter(
        F.col("msg_value").isNotNull()
    )
    deliveries = bookings.selectExpr("'delivery' AS kind", "delivery_id AS hot_key")
    keys = deliveries.union(clicks.selectExpr("'visitor'", "msg_key"))
    return find_heavy_hitters(
        keys.filter(F.col("hot_key").isNotNull()), "kind", "hot_key", share
    )
