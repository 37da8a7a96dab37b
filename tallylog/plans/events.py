"""The enrich-and-count job applied to a custom schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.operators.counts import count_by
from tallylog.operators.enrich import enrich, overwrite_field
from tallylog.sources.tables import read_table


def custom_enrich_count_events(spark: SparkSession, tables: str) -> DataFrame:
    """Count purchases and views by the user's latest signup properties as of the event time."""
    events = read_table(spark, tables, "events").filter(F.col("ts").isNotNull())
    signups = events.filter(F.col("event_type") == "signup").select(
        F.col("user_id").alias("msg_key"),
        F.col("props").alias("msg_value"),
        "event_id",
        "ts",
    )
    enriched = enrich(
        events,
        signups,
        keep=F.col("event_type").isin("purchase", "view"),
        key="user_id",
        joiner=overwrite_field("signup_props"),
        order=("event_id", "ts", "msg_value"),
    )
    return count_by(enriched, "event_type", "signup_props")
