"""Track consumer offsets and audit record ordering per partition across multiple logs.

Input logs are unioned, with ``log_name`` identifying the source. Rows with the same ``log_name``,
``part_no`` and ``seq`` are duplicates of one record.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylog.functions.times import instant, to_micros
from tallylog.operators.joins import broadcast_if_small
from tallylog.operators.running import KeyOrder, lag_row, running_max

PARTITION_COLUMNS = ["log_name", "part_no"]


def offset_block() -> Column:
    """Return the index of the row's 64-offset block. Offset sets use one 64-bit mask per block."""
    return F.shiftright("seq", 6)


def offset_bit() -> Column:
    """Return the row's bit in the bitmask of its :func:`offset_block`."""
    return F.expr("shiftleft(1L, CAST(seq & 63 AS INT))")


def count_records(logs: DataFrame, name: str) -> DataFrame:
    """Count distinct records per log as ``n``. ``name`` is the column that identifies the log."""
    masks = logs.groupBy(name, "part_no", offset_block()).agg(
        F.bit_or(offset_bit()).alias("mask")
    )
    return masks.groupBy(name).agg(F.sum(F.bit_count("mask")).alias("n"))


def union_log_positions(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the logs into one DataFrame of ``log_name``, ``part_no``, ``seq`` and ``ts``."""
    log_positions = (
        log.select(F.lit(name).alias("log_name"), "part_no", "seq", "ts")
        for name, log in logs.items()
    )
    return reduce(DataFrame.unionByName, log_positions)


def get_latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each partition's last committed offset as ``cut_seq``, even if it was a rewind."""
    latest_offset = F.max(F.struct("committed_at", "next_seq"))["next_seq"]
    return broadcast_if_small(
        commits.groupBy(*PARTITION_COLUMNS).agg(latest_offset.alias("cut_seq"))
    )


def get_max_committed_offsets(commits: DataFrame, before: datetime) -> DataFrame:
    """Return each partition's highest offset committed before the given time, as ``cut_seq``."""
    earlier_commits = commits.filter(F.col("committed_at") < instant(before))
    return earlier_commits.groupBy(*PARTITION_COLUMNS).agg(
        F.max("next_seq").alias("cut_seq")
    )


def mark_consumed(
    log: DataFrame, committed_offsets: DataFrame, log_name: str
) -> DataFrame:
    """Add ``consumed``: whether the row is below its partition's committed offset, if any."""
    log_offsets = committed_offsets.filter(F.col("log_name") == log_name).drop(
        "log_name"
    )
    is_consumed = F.coalesce(F.col("seq") < F.col("cut_seq"), F.lit(False))
    return log.join(log_offsets, "part_no", "left").select(
        *log.columns, is_consumed.alias("consumed")
    )


def compute_backlog(positions: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Count the distinct consumed and pending records in each partition.

    Offsets are aggregated into 64-bit masks before the shuffle. This deduplicates them exactly and
    shuffles one row per 64 offsets instead of one per offset.
    """
    is_pending = F.coalesce(F.col("seq") >= F.col("cut_seq"), F.lit(True))
    bit = offset_bit()
    blocks = (
        positions.join(committed_offsets, PARTITION_COLUMNS, "left")
        .groupBy(*PARTITION_COLUMNS, offset_block())
        .agg(
            F.max("cut_seq").alias("cut_seq"),
            F.max("seq").alias("max_seq"),
            F.bit_or(F.when(is_pending, 0).otherwise(bit)).alias("consumed"),
            F.bit_or(F.when(is_pending, bit).otherwise(0)).alias("pending"),
            F.min(F.when(is_pending, F.col("ts"))).alias("oldest_pending_ts"),
        )
    )
    return blocks.groupBy(*PARTITION_COLUMNS).agg(
        F.max("cut_seq").alias("cut_seq"),
        F.max("max_seq").alias("max_seq"),
        F.sum(F.bit_count("consumed")).alias("consumed"),
        F.sum(F.bit_count("pending")).alias("pending"),
        F.min("oldest_pending_ts").alias("oldest_pending_ts"),
    )


def audit_ordering(positions: DataFrame) -> DataFrame:
    """Report duplicates and timestamp lateness relative to offset order for each partition."""
    key_order = KeyOrder.plan(positions, PARTITION_COLUMNS, ["seq"])
    if key_order.slices.any_pile:
        weighted = positions.groupBy(*positions.columns).agg(
            F.count("*").alias("copies")
        )
    else:
        weighted = positions.withColumn("copies", F.lit(1))
    scanned = key_order.scan(weighted, newest=running_max("ts"), before=lag_row("seq"))

    is_first_occurrence = ~F.col("before.seq").eqNullSafe(F.col("seq"))
    lateness = F.unix_micros("newest") - F.unix_micros("ts")
    return scanned.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("copies").alias("n_rows"),
        F.count_if(is_first_occurrence).alias("n_records"),
        F.count_if(is_first_occurrence & (lateness > 0)).alias("late_records"),
        F.count_if(
            is_first_occurrence & (lateness > to_micros(timedelta(hours=1)))
        ).alias("late_over_hour"),
        F.max(lateness).alias("max_late_us"),
    )
