"""Build a table snapshot or change history from an upsert log.

Each key's records are applied in ``order`` (offset order by default), regardless of timestamp. A
null ``msg_value`` is a tombstone, and records with a null ``msg_key`` are skipped. A record cannot
take effect before its predecessors, so its *effective time* is the running maximum of ``ts``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.functions.times import in_time_range
from tallylog.operators.running import (
    KeyOrder,
    SlicedWindowFunction,
    lead_row,
    lag_row,
    running_max,
)
from tallylog.sources.scratch import materialize

LOG_ORDER = ("seq", "part_no")


def filter_keyed_records(log: DataFrame) -> DataFrame:
    """Return the records with a non-null key."""
    return log.filter(F.col("msg_key").isNotNull())


def get_latest_records(
    log: DataFrame, keys: Sequence[str] = ("msg_key",), order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the latest record per key, including tombstones, using map-side aggregation."""
    struct_cols = (
        name for name in dict.fromkeys([*order, *log.columns]) if name not in keys
    )
    latest = log.groupBy(*keys).agg(F.max(F.struct(*struct_cols)).alias("_last"))
    return latest.select(*keys, "_last.*")


def build_snapshot(
    log: DataFrame, keys: Sequence[str] = ("msg_key",), order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the final table state: the latest record per key, excluding deleted keys."""
    return get_latest_records(filter_keyed_records(log), keys, order).filter(
        F.col("msg_value").isNotNull()
    )


def with_effective_time(
    log: DataFrame, **window_funcs: SlicedWindowFunction
) -> DataFrame:
    """Deduplicate keyed records and add ``effective_ts`` and any ``window_funcs``, in log order."""
    key_order = KeyOrder.plan(filter_keyed_records(log), ["msg_key"], LOG_ORDER)
    records = _scan_records(
        log, key_order, _position=lag_row(*LOG_ORDER), **window_funcs
    )
    return records.filter(~F.col("_position").eqNullSafe(F.struct(*LOG_ORDER))).drop(
        "_position"
    )


def split_by_time(
    facts: DataFrame, upserts: DataFrame, cutoffs: Sequence[datetime]
) -> list[tuple[DataFrame, DataFrame]]:
    """Split facts by ``ts`` and upserts by effective time into periods bounded by ``cutoffs``."""
    effective_upserts = materialize(with_effective_time(upserts))
    return [
        (
            facts.filter(in_time_range("ts", start, end)),
            effective_upserts.filter(in_time_range("effective_ts", start, end)).drop(
                "effective_ts"
            ),
        )
        for start, end in pairwise([None, *sorted(cutoffs), None])
    ]


def get_visible_versions(
    log: DataFrame, key_order: KeyOrder | None = None, stored: bool = False
) -> DataFrame:
    """Return the versions visible to readers: the last record per key and ``effective_ts``.

    Pass ``key_order`` to reuse a plan if the log has already been sampled. See
    :meth:`KeyOrder.scan` for ``stored``.
    """
    key_order = key_order or KeyOrder.plan(
        filter_keyed_records(log), ["msg_key"], LOG_ORDER
    )
    records = _scan_records(log, key_order, stored, _next=lead_row("ts"))
    is_visible = F.col("_next").isNull() | (F.col("_next.ts") > F.col("effective_ts"))
    return records.filter(is_visible).drop("_next")


def get_value_changes(log: DataFrame) -> DataFrame:
    """Return one row per change in a key's value: msg_key, effective_ts, msg_value, old_value."""
    return _compute_value_changes(log, _plan_time_order(log))


def get_validity_periods(log: DataFrame) -> DataFrame:
    """Return the maximal intervals ``[valid_from, valid_to)`` with a constant value per key."""
    time_order = _plan_time_order(log)
    changes = time_order.settle(
        _compute_value_changes(log, time_order).drop("old_value")
    )
    return (
        time_order.scan(changes, _next=lead_row("effective_ts"))
        .filter(F.col("msg_value").isNotNull())
        .select(
            "msg_key",
            F.col("effective_ts").alias("valid_from"),
            F.col("_next.effective_ts").alias("valid_to"),
            "msg_value",
        )
    )


def classify_changes(log: DataFrame) -> DataFrame:
    """Deduplicate records and add ``effect``: inserted, updated, deleted or unchanged."""
    records = with_effective_time(log, _before=lag_row("msg_value"))
    old_value = F.col("_before.msg_value")
    new_value = F.col("msg_value")
    change_type = (
        F.when(old_value.eqNullSafe(new_value), "unchanged")
        .when(old_value.isNull(), "inserted")
        .when(new_value.isNull(), "deleted")
        .otherwise("updated")
    )
    return records.withColumn("effect", change_type).drop("_before")


def _scan_records(
    log: DataFrame,
    key_order: KeyOrder,
    stored: bool = False,
    **window_funcs: SlicedWindowFunction,
) -> DataFrame:
    # Callers deduplicate after the sort. Do it up front if duplicates would overload one task.
    records = (
        filter_keyed_records(log).distinct()
        if key_order.slices.any_pile
        else filter_keyed_records(log)
    )
    return key_order.scan(
        records, stored, effective_ts=running_max("ts"), **window_funcs
    )


def _plan_time_order(log: DataFrame) -> KeyOrder:
    # Each version takes effect at the ts of a different record, so boundaries based on the raw
    # timestamps are never too coarse, and planning them requires no shuffle.
    return replace(
        KeyOrder.plan(filter_keyed_records(log), ["msg_key"], ["ts"]),
        order=["effective_ts"],
    )


def _compute_value_changes(log: DataFrame, time_order: KeyOrder) -> DataFrame:
    versions = time_order.settle(
        get_visible_versions(log).select("msg_key", "effective_ts", "msg_value")
    )
    return (
        time_order.scan(versions, _before=lag_row("msg_value"))
        .select(*versions.columns, F.col("_before.msg_value").alias("old_value"))
        .filter(~F.col("old_value").eqNullSafe(F.col("msg_value")))
    )
