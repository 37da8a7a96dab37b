"""Join a fact log with a table, either as of each fact's timestamp or at its latest state.

Facts are shuffled once, and hot keys, including null, are spread across tasks. The joins detect hot
keys by counting and sampling their inputs, so inputs should be scans of materialized or cached
data. Pass expensive per-row work on the facts, such as parsing, as ``prepare`` so that it is not
repeated in full for the sample. As in any log, ``ts`` is never null.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylog.operators.running import KeyOrder, get_numeric_sort_prefix
from tallylog.operators.slices import (
    FIRST,
    SLICE,
    TASK,
    RowTransform,
    Sample,
    SamplingInput,
    Slices,
    unchanged,
)
from tallylog.operators.upserts import (
    LOG_ORDER,
    filter_keyed_records,
    get_value_changes,
    get_visible_versions,
)
from tallylog.sources.tables import repartition_if_needed

_BROADCAST_ROWS = 100_000
_BROADCAST_BYTES = 32 << 20
_FILTER_ROW_WORDS = 32

# For the same key and timestamp, table entries sort before facts.
_ENTRY, _FACT = 0, 1


def as_of_join(
    facts: DataFrame,
    upserts: DataFrame,
    key: str,
    alias: str,
    *,
    prepare: RowTransform = unchanged,
    order: Sequence[str] = LOG_ORDER,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Add a column ``alias`` with the value of each fact's ``key`` as of the fact's ``ts``.

    The value is null if the key had none. An upsert effective exactly at the fact's timestamp is
    included. ``initial`` holds the table's initial state: ``msg_key``, ``msg_value`` and, if it
    comes from the same log, the ``order`` columns, so that older upserts do not overwrite it.
    """
    event_time = F.unix_micros("ts")
    slices, upsert_order = _plan_slices(facts, upserts, key, event_time, prepare, order)

    # With hot keys, versions are read twice: to merge with the facts and to initialize each slice.
    entries = get_visible_versions(upserts, upsert_order, stored=slices.any_hot)
    entries = entries.withColumn("_time", F.unix_micros("effective_ts"))
    if initial is not None:
        initial_entries = initial.withColumn("_time", F.lit(FIRST))
        entries = entries.unionByName(initial_entries, allowMissingColumns=True)
    entry = F.struct(*dict.fromkeys([*order, "msg_value"])).alias("_entry")
    entries = entries.select(F.col("msg_key").alias(key), "_time", entry)

    joined = _attach_latest_entry(
        _prepare_facts(facts, prepare), entries, event_time, slices
    )
    return joined.withColumn(alias, F.col("_entry.msg_value")).drop("_entry")


def next_change_join(
    facts: DataFrame,
    upserts: DataFrame,
    key: str,
    alias: str,
    *,
    prepare: RowTransform = unchanged,
) -> DataFrame:
    """Join each fact with the first change to its key's value strictly after the fact's ``ts``.

    ``alias`` is a struct of ``effective_ts``, ``old_value`` and ``msg_value``, or null.
    """
    # Reuse the as-of join's merge, negating timestamps to reverse the sort order.
    entries = get_value_changes(upserts).withColumn(
        "_time", 1 - F.unix_micros("effective_ts")
    )
    entry = F.struct("_time", "effective_ts", "old_value", "msg_value").alias("_entry")
    entries = entries.select(F.col("msg_key").alias(key), "_time", entry)

    negated_time = -F.unix_micros("ts")
    slices, _ = _plan_slices(facts, upserts, key, negated_time, prepare, LOG_ORDER)
    joined = _attach_latest_entry(
        _prepare_facts(facts, prepare), entries, negated_time, slices
    )
    return joined.withColumn(alias, F.col("_entry").dropFields("_time")).drop("_entry")


def lookup_join(
    facts: DataFrame,
    lookup_table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    prepare: RowTransform = unchanged,
) -> DataFrame:
    """Inner- or left-join facts with a table that has one row per ``key``, salting hot keys.

    Adaptive query execution does not split a skewed join whose other side comes directly from an
    aggregation, as a log snapshot does. Instead, the facts of a hot key are salted by input
    partition, and its lookup row is replicated to each of its slices.
    """
    lower_bound = F.lit(_ENTRY)
    upper_bound = F.lit(_FACT)
    slices = Slices.plan([key], SamplingInput(facts, [upper_bound], prepare))
    facts = _prepare_facts(facts, prepare)
    _require_matching_key_types(facts, lookup_table, key)
    if slices.any_hot:
        slice_ids = F.sequence(slices.number(lower_bound), slices.number(upper_bound))
        lookup_table = lookup_table.withColumn(SLICE, F.explode(slice_ids))
    return (
        slices.scatter(facts, [lower_bound], [upper_bound])
        .join(lookup_table, slices.group, how)
        .drop(SLICE)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` and mark it for broadcast if it is small; otherwise return it unchanged.

    Intended for aggregates with one row per log partition, whose size Catalyst cannot estimate.
    """
    head = df.limit(_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > _BROADCAST_ROWS or head.nbytes > _BROADCAST_BYTES:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def bloom_prefilter(
    rows: DataFrame, target_keys: DataFrame, key: str, megabytes: int = 32
) -> DataFrame:
    """Filter ``rows`` to the keys in ``target_keys``, plus false positives, without shuffling it.

    Uses a blocked Bloom filter, so the broadcast is capped at about ``megabytes`` regardless of
    the number of keys. The false positive rate is about 1% at 300,000 keys per megabyte and 10% at
    1.5 million.
    """
    _require_matching_key_types(rows, target_keys, key)
    hash_sql = f"xxhash64(`{key}`)"
    bitmask = F.expr(
        f"shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(({hash_sql} >> 6) & 63))"
    )
    word_index = F.expr(f"int(({hash_sql} >>> 12) % {_FILTER_ROW_WORDS})")
    row_index = F.expr(
        f"({hash_sql} >>> 24) % {(megabytes << 20) // (8 * _FILTER_ROW_WORDS)}"
    )

    key_masks = target_keys.select(
        row_index.alias("_row"), word_index.alias("word"), bitmask.alias("bits")
    )
    words_sql = ", ".join(
        f"bit_or(if(word = {n}, bits, 0))" for n in range(_FILTER_ROW_WORDS)
    )
    bloom_filter = (
        key_masks.repartition("_row")
        .groupBy("_row")
        .agg(F.expr(f"array({words_sql})").alias("_words"))
    )
    might_contain = (row_index == F.col("_row")) & (
        bitmask.bitwiseAND(F.get("_words", word_index)) == bitmask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _prepare_facts(facts: DataFrame, prepare: RowTransform) -> DataFrame:
    return facts if prepare is unchanged else prepare(repartition_if_needed(facts))


def _require_matching_key_types(left: DataFrame, right: DataFrame, key: str) -> None:
    # Equal values of different types hash differently, so they would get different slices.
    left_type, right_type = (
        df.schema[key].dataType.simpleString() for df in (left, right)
    )
    if left_type != right_type:
        raise TypeError(
            f"The key is {left_type} on one side but {right_type} on the other; cast one of them"
        )


def _plan_slices(
    facts: DataFrame,
    upserts: DataFrame,
    key: str,
    sort_time: Column,
    prepare: RowTransform,
    order: Sequence[str],
) -> tuple[Slices, KeyOrder]:
    """Plan slices from a single sample: facts and upserts by time, and upserts by ``order``."""

    def select_keyed_upserts(df: DataFrame) -> DataFrame:
        return filter_keyed_records(df).select(
            F.col("msg_key").alias(key), *dict.fromkeys(["ts", *order])
        )

    sort_prefix = get_numeric_sort_prefix(upserts, order)
    sample = Sample.take(
        [key],
        SamplingInput(
            facts, [sort_time, F.lit(_FACT), *[F.lit(None)] * len(sort_prefix)], prepare
        ),
        SamplingInput(
            upserts, [sort_time, F.lit(_ENTRY), *sort_prefix], select_keyed_upserts
        ),
    )
    time_points = sample.points[:, :3]
    is_entry = sample.points[:, 2] == _ENTRY
    order_points = np.delete(sample.points[is_entry], [1, 2], axis=1)
    return sample.cut([key], time_points), KeyOrder(
        order, sample.cut(["msg_key"], order_points)
    )


def _attach_latest_entry(
    facts: DataFrame, entries: DataFrame, sort_time: Column, slices: Slices
) -> DataFrame:
    """Sort facts and entries together, and attach the maximum entry at or before each fact."""
    _require_matching_key_types(facts, entries, *slices.keys)
    if slices.any_pile:
        facts = slices.scatter(
            facts, [sort_time, F.lit(_ENTRY)], [sort_time, F.lit(_FACT)]
        )
    else:
        facts = slices.assign(facts, sort_time, F.lit(_FACT))
    entries = slices.assign(entries, F.col("_time"), F.lit(_ENTRY))
    if slices.any_hot:
        entries = entries.unionByName(_get_slice_start_entries(entries, slices))
    merged = facts.withColumns(
        {"_time": sort_time, "_is_fact": F.lit(True)}
    ).unionByName(
        entries.withColumn("_is_fact", F.lit(False)), allowMissingColumns=True
    )
    merged, window = slices.windowed(merged)
    cumulative_window = window.orderBy("_time", "_is_fact").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        merged.withColumn("_entry", F.max("_entry").over(cumulative_window))
        .filter("_is_fact")
        .drop("_time", "_is_fact", SLICE, TASK)
    )


def _get_slice_start_entries(entries: DataFrame, slices: Slices) -> DataFrame:
    """Return the entry in effect at the start of each slice of a hot key."""
    latest_per_slice = (
        entries.filter(slices.is_hot())
        .groupBy(*slices.group)
        .agg(F.max("_entry").alias("e"))
    )
    slice_window = Window.partitionBy(*slices.keys).orderBy(SLICE)
    last_slice_to_fill = F.coalesce(
        F.lead(SLICE).over(slice_window), slices.last_number()
    )
    return (
        latest_per_slice.withColumns(
            {"_entry": F.max("e").over(slice_window), "_reach": last_slice_to_fill}
        )
        .filter(F.col("_reach") > F.col(SLICE))
        .withColumn(SLICE, F.explode(F.sequence(F.col(SLICE) + 1, "_reach")))
        .select(*slices.group, F.lit(FIRST).alias("_time"), "_entry")
    )
