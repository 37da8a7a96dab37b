"""Compute key statistics with mergeable sketches, in a single pass and without shuffling keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2**14 registers give a 0.8% standard error in at most 16 KB, and much less at low cardinality.
_HLL_BITS = 14
_TRACKED_PER_REPORTED = 10
_MERGE_FAN_IN = 1024


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch of bounded size."""
    # Hash first to support any data type and count empty strings, which the sketch would ignore.
    return F.hll_sketch_agg(F.when(F.isnotnull(value), F.xxhash64(value)), _HLL_BITS)


def estimate_cumulative_distinct(
    df: DataFrame, group: str, period: str, value: str
) -> DataFrame:
    """Return ``n_rows`` and the cumulative distinct estimate ``est_keys`` per group and period."""
    sketches = df.groupBy(group, period).agg(
        F.count("*").alias("n_rows"), distinct_sketch(value).alias("sketch")
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy(group).orderBy(period)
    )
    return sketches.select(
        group,
        period,
        "n_rows",
        F.hll_sketch_estimate(cumulative_sketch).alias("est_keys"),
    )


def find_heavy_hitters(
    df: DataFrame, group: str, key: str, min_share: float
) -> DataFrame:
    """Return the keys that account for roughly ``min_share`` or more of each group's rows.

    Every key with at least ``min_share`` of ``total_rows`` is reported, and none with less than
    half of that. This holds for any input: the sketch is sized to keep the error in ``est_rows``
    below a quarter of ``min_share``, and the reporting threshold is three quarters of it.
    """
    num_candidates = math.ceil(2 / min_share)
    max_items_tracked = F.lit(_TRACKED_PER_REPORTED * num_candidates)
    # Merge sketches in two stages so that no task receives one from every input partition.
    partial_sketches = (
        df.withColumn("_merger", F.floor(F.spark_partition_id() / _MERGE_FAN_IN))
        .groupBy(group, "_merger")
        .agg(
            F.count("*").alias("n"),
            F.call_function(
                "approx_top_k_accumulate", F.col(key), max_items_tracked
            ).alias("sketch"),
        )
    )
    merged_sketches = partial_sketches.groupBy(group).agg(
        F.sum("n").alias("total_rows"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(num_candidates)
    )
    return merged_sketches.select(
        group, F.inline(top_k).alias(key, "est_rows"), "total_rows"
    ).filter(F.col("est_rows") >= 0.75 * min_share * F.col("total_rows"))
