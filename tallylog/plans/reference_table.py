"""Build the reference table, which maps each delivery to its item, from a log of upserts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylog.functions.times import utc_day
from tallylog.operators.joins import bloom_prefilter
from tallylog.operators.upserts import (
    classify_changes,
    build_snapshot,
    filter_keyed_records,
    get_validity_periods,
)
from tallylog.plans.deployment import Deployment
from tallylog.sources.tables import read_table
from tallylog.streaming.replay import Replay
from tallylog.streaming.tables import UpsertJob, ValueCountJob

REFERENCE_STORE = "ITEM_REF_STORE"


def _delivery_id() -> Column:
    return F.col("msg_key").alias("delivery_id")


def _item() -> Column:
    return F.col("msg_value").alias("item")


def item_ref_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Return the current item for each delivery in the reference log."""
    snapshot = build_snapshot(read_table(spark, tables, "item_ref_log"))
    return snapshot.select(_delivery_id(), _item(), "seq", "ts")


def item_ref_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the reference log to validity periods (SCD Type 2) for point-in-time lookups."""
    history = get_validity_periods(read_table(spark, tables, "item_ref_log"))
    return history.select(_delivery_id(), "valid_from", "valid_to", _item())


def reference_state_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Report daily changes and live key counts for the reference store, which has no TTL."""
    change_types = ("inserted", "updated", "deleted", "unchanged")
    daily_changes = (
        classify_changes(read_table(spark, tables, "item_ref_log"))
        .groupBy(utc_day("effective_ts").alias("day"))
        .agg(
            *(
                F.count_if(F.col("effect") == change).alias(change)
                for change in change_types
            )
        )
    )
    # The unpartitioned window only processes one row per calendar day.
    live_keys = F.sum(F.col("inserted") - F.col("deleted")).over(Window.orderBy("day"))
    return daily_changes.withColumn("live_keys", live_keys)


def split_reference_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Find keys written to multiple partitions, where offsets cannot identify the latest value."""
    records = filter_keyed_records(read_table(spark, tables, "item_ref_log"))
    keys = records.groupBy("msg_key").agg(
        (F.min("part_no") < F.max("part_no")).alias("is_split")
    )
    partition_stats = (
        bloom_prefilter(records, keys.filter("is_split"), "msg_key")
        .groupBy("msg_key", "part_no")
        .agg(
            F.count_distinct("seq").alias("records"),
            F.max_by(F.struct("msg_value"), "seq").alias("ending"),
        )
    )
    return (
        partition_stats.groupBy(_delivery_id())
        .agg(
            F.count("*").alias("n_partitions"),
            F.sum("records").alias("n_records"),
            (F.min("ending") != F.max("ending")).alias("conflicting"),
        )
        .filter(F.col("n_partitions") > 1)
    )


def item_ref_upsert_stream(
    spark: SparkSession, tables: str, output: str | None = None, *, runs: int = 3
) -> DataFrame:
    """Maintain a stored reference table from a stream of upserts that may arrive out of order."""
    deployment = Deployment(spark, output, "reference-table")
    replay = Replay.in_any_order(
        deployment.replay, read_table(spark, tables, "item_ref_log"), runs
    )
    job = replay.run(partial(UpsertJob, deployment.app, store=REFERENCE_STORE))
    return job.table.contents().select(_delivery_id(), _item())


def live_deliveries_per_item_stream(
    spark: SparkSession, tables: str, output: str | None = None, *, runs: int = 3
) -> DataFrame:
    """Publish the delivery count per item, updating it as upserts and deletes arrive."""
    deployment = Deployment(spark, output, "live-deliveries")
    state_names = {
        "table_store": REFERENCE_STORE,
        "handoff": "ITEM_MOVES",
        "count_store": "LIVE_DELIVERY_COUNT_STORE",
    }
    replay = Replay.in_any_order(
        deployment.replay, read_table(spark, tables, "item_ref_log"), runs
    )
    replay.run(
        partial(ValueCountJob, deployment.app, sink=deployment.updates, **state_names)
    )
    published = deployment.updates.latest("msg_value").filter(F.col("n") > 0)
    return published.select(_item(), F.col("n").alias("n_deliveries"))
