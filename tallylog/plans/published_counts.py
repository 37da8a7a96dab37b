"""Import, reconcile and repair the binary log of counts published to consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.operators.counts import (
    decode_counts,
    repair_counter_resets,
    get_invalid_count_records,
)
from tallylog.operators.reconcile import reconcile
from tallylog.operators.upserts import build_snapshot
from tallylog.plans.deployment import Deployment
from tallylog.plans.migration import (
    COUNT_QUARANTINE,
    OLD_NAMES,
    filter_by_store,
    get_stored_counts,
)
from tallylog.sources.output import Output
from tallylog.sources.tables import POSITION, read_table
from tallylog.streaming.replay import Replay
from tallylog.streaming.tables import DropAlertJob

LAST_COUNT_STORE = "LAST_COUNT_STORE"

_ITEM_COUNT_RENAMES = {"msg_key": "item", "msg_value": "n"}


def count_log_import(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load a binary log of count updates into a table of the current count per item."""
    out = Output(spark, output)
    count_log = read_table(spark, tables, "published_counts")
    out.save(COUNT_QUARANTINE, get_invalid_count_records(count_log))
    counts = build_snapshot(decode_counts(count_log)).withColumnsRenamed(
        _ITEM_COUNT_RENAMES
    )
    return out.save("item_counts", counts.select("item", "n", "ts"))


def published_counts_reconcile(
    spark: SparkSession, tables: str, *, store: str = OLD_NAMES.count_store
) -> DataFrame:
    """Find items whose latest published count differs from the count in ``store``."""
    changelog = filter_by_store(read_table(spark, tables, "store_changelog"), store)
    published = get_stored_counts(read_table(spark, tables, "published_counts"), "item")
    differences = reconcile(
        get_stored_counts(changelog, "item"), published, ["item"], "n"
    )
    status_mapping = {"missing": "unpublished", "extra": "stale", "changed": "differs"}
    renamed = differences.toDF("item", "status", "stored", "published")
    return renamed.replace(status_mapping, subset="status")


def published_count_repair(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Correct the published count history for counter resets caused by state loss."""
    counts = decode_counts(read_table(spark, tables, "published_counts").drop("ts"))
    repaired = repair_counter_resets(counts.filter(F.col("msg_value").isNotNull()))
    history = repaired.withColumnsRenamed(_ITEM_COUNT_RENAMES).select(
        "part_no", "seq", "item", "n", "restarts", "repaired_n"
    )
    return Output(spark, output).save("repaired_counts", history)


def count_drop_alerts_stream(
    spark: SparkSession, tables: str, output: str | None = None, *, runs: int = 3
) -> DataFrame:
    """Monitor the published counts and alert on any decrease, which indicates state loss."""
    deployment = Deployment(spark, output, "count-watch")
    sink = deployment.sink("alerts")
    count_log = read_table(spark, tables, "published_counts")
    replay = Replay.in_order_of(deployment.replay, count_log, "seq", runs)
    replay.run(
        lambda df: DropAlertJob(
            deployment.app, decode_counts(df), sink, LAST_COUNT_STORE
        )
    )
    alerts = sink.read().withColumnsRenamed(_ITEM_COUNT_RENAMES)
    return alerts.select(*POSITION, "item", "previous_n", "n")
