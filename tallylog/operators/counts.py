"""Compute total and running counts per key, and process logs of published counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylog.functions.binary import (
    decode_count,
    decode_text,
    encode_count,
    encode_text,
    is_count_or_tombstone,
)
from tallylog.operators.joins import lookup_join
from tallylog.operators.running import KeyOrder, with_row_number, lag_row, running_sum
from tallylog.operators.upserts import LOG_ORDER


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows per key as ``n``, skipping rows with a null in any key column."""
    keys_df = df.select(*keys)
    key_columns = keys_df.columns
    return (
        _drop_null_keys(keys_df, *key_columns)
        .groupBy(*key_columns)
        .agg(F.count("*").alias("n"))
    )


def with_running_count(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add ``n``, the running count per key in ``order``, including the current row."""
    return with_row_number(_drop_null_keys(df, key), [key], order, "n")


def sum_by_key(key: str, left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum each non-key column of two tables per key, using 0 where a table lacks the key."""
    combined = left.unionByName(right, allowMissingColumns=True)
    sums = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in combined.columns
        if name != key
    )
    return combined.groupBy(key).agg(*sums)


def join_previous_counts(
    counts: DataFrame, previous_counts: DataFrame, name: str
) -> DataFrame:
    """Merge two (key, ``n``) tables into key, the previous count as ``name``, and ``n``."""
    return sum_by_key(
        counts.columns[0], previous_counts.withColumnRenamed("n", name), counts
    )


def encode_counts(counts: DataFrame, key: str) -> DataFrame:
    """Encode counts as binary records with a UTF-8 ``msg_key`` and an 8-byte ``msg_value``."""
    return counts.select(
        encode_text(key).alias("msg_key"), encode_count("n").alias("msg_value")
    )


def decode_counts(log: DataFrame) -> DataFrame:
    """Decode valid binary count records into upserts with string keys and BIGINT values."""
    decoded_columns = {
        "msg_key": decode_text("msg_key"),
        "msg_value": decode_count("msg_value"),
    }
    return log.filter(_is_valid_count_record()).withColumns(decoded_columns)


def get_invalid_count_records(log: DataFrame) -> DataFrame:
    """Return the raw records that :func:`decode_counts` rejects, with a ``reason`` column."""
    reason = F.when(F.col("msg_key").isNull(), "no_key").otherwise("bad_length")
    return log.filter(~_is_valid_count_record()).withColumn("reason", reason)


def find_count_decreases(counts: DataFrame, last_seen: DataFrame) -> DataFrame:
    """Return distinct records whose count is below the key's previous count, ``previous_n``.

    ``counts`` is a decoded log without tombstones. ``last_seen`` supports incremental processing:
    it holds the last processed record per key, and records up to and including it are skipped.
    """
    key_order = KeyOrder.plan(counts, ["msg_key"], LOG_ORDER)
    position = F.struct(*LOG_ORDER)
    previous_state = last_seen.select(
        "msg_key", position.alias("_seen"), F.col("msg_value").alias("_n")
    )
    joined = lookup_join(counts, previous_state, "msg_key", "left")
    new_records = joined.filter(
        F.col("_seen").isNull() | (position > F.col("_seen"))
    ).drop("_seen")
    with_previous = _with_previous_count(new_records, key_order)
    with_previous = with_previous.withColumn(
        "previous_n", F.coalesce("previous_n", "_n")
    ).drop("_n")
    return with_previous.filter(F.col("msg_value") < F.col("previous_n"))


def repair_counter_resets(counts: DataFrame) -> DataFrame:
    """Deduplicate records and add cumulative ``restarts`` and the corrected count ``repaired_n``.

    A decrease is treated as a reset to zero, so the count before the reset is added to all later
    counts. ``repaired_n`` is a decimal because that sum may exceed 64 bits.
    """
    key_order = KeyOrder.plan(counts, ["msg_key"], LOG_ORDER)
    with_previous = key_order.settle(_with_previous_count(counts, key_order))
    is_reset = F.col("msg_value") < F.col("previous_n")
    running_totals = key_order.scan(
        with_previous,
        restarts=running_sum(F.when(is_reset, 1).otherwise(0)),
        _lost=running_sum(
            F.when(is_reset, F.col("previous_n")).otherwise(0).cast("decimal(28,0)")
        ),
    )
    repaired_count = (F.col("_lost") + F.col("msg_value")).cast("decimal(38,0)")
    return running_totals.withColumn("repaired_n", repaired_count).drop(
        "_lost", "previous_n"
    )


def _drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    for key in keys:
        df = df.filter(F.col(f"`{key}`").isNotNull())
    return df


def _is_valid_count_record() -> Column:
    return F.col("msg_key").isNotNull() & is_count_or_tombstone("msg_value")


def _with_previous_count(counts: DataFrame, key_order: KeyOrder) -> DataFrame:
    records = counts.distinct() if key_order.slices.any_pile else counts
    with_previous = key_order.scan(records, _before=lag_row(*LOG_ORDER, "msg_value"))
    is_duplicate = F.col("_before").eqNullSafe(F.struct(*LOG_ORDER, "msg_value"))
    with_previous = with_previous.filter(~is_duplicate).withColumn(
        "previous_n", F.col("_before.msg_value")
    )
    return with_previous.drop("_before")
