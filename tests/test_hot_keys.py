"""Tests that slicing hot keys limits task skew without changing window function results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallylog.operators.joins import as_of_join, lookup_join
from tallylog.operators.running import (
    KeyOrder,
    lead_row,
    with_row_number,
    lag_row,
    running_max,
    running_sum,
)
from tallylog.operators.slices import HOT_KEY_SETTING, SamplingInput, Slices
from tallylog.operators.upserts import with_effective_time
from tests.support import row_multiset

ROWS = 60_000


def make_skewed_log(spark, hot_key="'hot'", hot_seq="id"):
    """Build a skewed log in which every third row has the hot key."""
    return spark.range(0, ROWS, 1, 32).selectExpr(
        f"if(id % 3 = 0, {hot_key}, string(id % 5000)) AS msg_key",
        f"if(id % 3 = 0, {hot_seq}, id) AS seq",
        "0L AS part_no",
        "timestamp_micros(seq) AS ts",
        "nullif(pmod(hash(seq), 1000), 0) AS msg_value",
    )


@pytest.fixture
def wide(spark):
    """Return a session with cluster-like shuffles: many partitions, no coalescing or broadcast."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, "100")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def max_task_share(df):
    """Return the largest final-stage task's share of rows, reading all columns to avoid pruning."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    assert len(partition_ids) == ROWS
    return max(partition_ids.value_counts().field("counts").to_pylist()) / ROWS


def test_uniformly_distributed_keys_are_not_sliced(wide):
    log_df = make_skewed_log(wide, hot_key="string(id % 5000)")
    assert not Slices.plan(["msg_key"], SamplingInput(log_df, [F.col("seq")])).any_hot


@pytest.mark.parametrize(
    "hot_seq", ["id", "id * id * id", "if(id < 100, id * 1e12, id)::long"]
)
def test_slice_size_is_bounded_regardless_of_offset_distribution(wide, hot_seq):
    log_df = make_skewed_log(wide, hot_seq=hot_seq)
    slices = Slices.plan(["msg_key"], SamplingInput(log_df, [F.col("seq")]))
    sizes_df = slices.assign(log_df, F.col("seq")).groupBy(*slices.group).count()
    assert sizes_df.agg(F.max("count")).first()[0] < 0.02 * ROWS


@pytest.mark.parametrize(
    "hot_key, hot_seq", [("'hot'", "id"), ("'hot'", "9L"), ("NULL", "id")]
)
def test_joins_distribute_hot_keys_and_duplicates_across_tasks(wide, hot_key, hot_seq):
    log_df = make_skewed_log(wide, hot_key, hot_seq)
    lookup_df = log_df.groupBy("msg_key").agg(F.max("msg_value").alias("found"))
    assert max_task_share(as_of_join(log_df, log_df, "msg_key", "found")) < 0.1
    assert max_task_share(lookup_join(log_df, lookup_df, "msg_key", "left")) < 0.1


@pytest.mark.parametrize("hot_seq", ["id", "9L"])
def test_hot_key_row_numbers_are_contiguous_across_tasks(wide, hot_seq):
    numbered_df = with_row_number(
        make_skewed_log(wide, hot_seq=hot_seq), ["msg_key"], ["seq"], "n"
    )
    assert max_task_share(numbered_df) < 0.1
    row_numbers = numbered_df.filter("msg_key = 'hot'").toArrow()["n"].to_pylist()
    assert sorted(row_numbers) == list(range(1, ROWS // 3 + 1))


def test_sliced_join_scans_upserts_three_times(wide):
    log_df = make_skewed_log(wide).coalesce(4)
    rows_read = wide.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    joined_df = as_of_join(
        log_df, log_df.mapInArrow(count_rows, log_df.schema), "msg_key", "found"
    )
    assert max_task_share(joined_df) < 0.1
    assert rows_read.value == 3 * ROWS


def test_effective_time_deduplicates_with_and_without_slicing(spark, wide):
    unsliced_df, sliced_df = (
        with_effective_time(make_skewed_log(session, hot_seq="9L"))
        for session in (spark, wide)
    )
    assert row_multiset(unsliced_df) == row_multiset(sliced_df)
    assert unsliced_df.count() == 2 * ROWS // 3 + 1


def test_sliced_windows_match_native_windows(wide):
    log_df = make_skewed_log(wide).filter("seq < 9000").drop("ts")
    key_order = KeyOrder.plan(log_df, ["msg_key"], ["seq"])
    sliced_df = key_order.scan(
        log_df,
        most=running_max("msg_value"),
        total=running_sum("seq"),
        before=lag_row("msg_value"),
        after=lead_row("msg_value"),
    )
    window = Window.partitionBy("msg_key").orderBy("seq")
    expected_df = log_df.withColumns(
        {
            "most": F.max("msg_value").over(window),
            "total": F.sum("seq").over(window),
            "before": F.lag(F.struct("msg_value")).over(window),
            "after": F.lead(F.struct("msg_value")).over(window),
        }
    )
    assert key_order.slices.any_hot
    assert sliced_df.sort("seq").collect() == expected_df.sort("seq").collect()


def test_results_are_independent_of_sampled_split_points(wide):
    log_df = make_skewed_log(wide).filter("seq < 3000")
    key_hash = wide.range(1).select(F.xxhash64(F.lit("hot"))).first()[0]
    split_points = [
        (key_hash, -5),
        (key_hash, 6),
        (key_hash, 6),
        (key_hash, 7),
        (key_hash, 10**9),
    ]
    unsliced = KeyOrder(["seq"], Slices(["msg_key"]))
    unevenly_sliced = KeyOrder(["seq"], Slices(["msg_key"], split_points))
    total = running_sum("seq")
    assert row_multiset(unevenly_sliced.scan(log_df, total=total)) == row_multiset(
        unsliced.scan(log_df, total=total)
    )


def lose_every_other_map_output(spark):
    """Simulate executor loss by unregistering half of the shuffle map outputs."""
    environment = spark.sparkContext._jsc.sc().env()
    tracker = environment.mapOutputTracker()
    executor = environment.blockManager().shuffleServerId()
    shuffles = tracker.shuffleStatuses().toList()
    for index in range(shuffles.size()):
        shuffle = shuffles.apply(index)
        for task in range(0, len(shuffle._2().mapStatuses()), 2):
            shuffle._2().removeMapOutput(task, executor)
    tracker.incrementEpoch()


def test_salted_rows_are_not_lost_or_duplicated_on_task_retry(wide):
    log_df = make_skewed_log(wide, hot_seq="9L").filter("seq < 6000")
    rows_read = wide.sparkContext.accumulator(0)

    def randomize_row_order(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch.take(np.random.default_rng().permutation(batch.num_rows))

    numbered_df = log_df.withColumn("row", F.monotonically_increasing_id())
    facts_df = numbered_df.mapInArrow(randomize_row_order, numbered_df.schema)
    joined_df = as_of_join(facts_df, log_df, "msg_key", "found").select("row", "found")
    first_run_rows = Counter(joined_df.collect())
    rows_read.value = 0
    lose_every_other_map_output(wide)
    assert Counter(joined_df.collect()) == first_run_rows
    assert 0 < rows_read.value < first_run_rows.total()
