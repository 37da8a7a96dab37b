"""Tests for upsert log operators and joins, checked against a record-at-a-time reference model."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tallylog.operators import joins
from tallylog.operators.counts import count_by
from tallylog.operators.enrich import enrich, overwrite_field
from tallylog.operators.joins import (
    as_of_join,
    lookup_join,
    bloom_prefilter,
    next_change_join,
)
from tallylog.operators.upserts import (
    classify_changes,
    build_snapshot,
    get_validity_periods,
)
from tallylog.plans.item_counts import deliveries_per_item_batch, item_count_updates
from tallylog.plans.lookups import dropped_bookings, enrich_bookings_fixed_table
from tests.support import (
    SAMPLE_BOOKINGS,
    SAMPLE_COUNTS,
    SAMPLE_REFERENCES,
    as_dict,
    at,
    row_multiset,
    make_df,
    in_log_order,
    random_log,
    record,
    collect_tuples,
    value_at,
    write_tables,
)

KEYS = ["hot", "hot", "hot", "a", "b", "", None]
END = at(1000)


@pytest.fixture(params=[1, 2])
def logs(request):
    rng = random.Random(request.param)
    facts = random_log(rng, 120, [*KEYS, "unknown"], ["fact"])
    return facts, random_log(rng, 90, KEYS, [*"xy", None])


def expected_changes(upserts, key):
    """Return (timestamp, old value, new value) for each change to a key in the reference model."""
    timestamps = sorted({upsert.ts for upsert in upserts})
    values = [None, *(value_at(upserts, key, ts) for ts in timestamps)]
    transitions = zip(timestamps, pairwise(values))
    return [(ts, old, new) for ts, (old, new) in transitions if old != new]


def test_batch_plans_on_sample_data(spark, tmp_path):
    tables = write_tables(
        tmp_path, booking_log=SAMPLE_BOOKINGS, item_ref_log=SAMPLE_REFERENCES
    )
    assert as_dict(deliveries_per_item_batch(spark, tables)) == SAMPLE_COUNTS
    assert as_dict(count_by(enrich_bookings_fixed_table(spark, tables), "item")) == {
        "summer": 5
    }
    dropped = dropped_bookings(spark, tables).select("seq", "reason")
    assert as_dict(dropped) == {0: "not_yet", 5: "deleted", 6: "no_id"}
    updates = item_count_updates(spark, tables).sort("seq").select("item", "n")
    assert collect_tuples(updates) == [
        *(("winter", n) for n in (1, 2, 3)),
        ("summer", 1),
        ("summer", 2),
    ]


def test_as_of_join(spark, logs, either_way):
    facts, upserts = logs
    joined = as_of_join(
        make_df(spark, facts), make_df(spark, upserts), "msg_key", "found"
    )
    assert row_multiset(joined) == Counter(
        (*f, value_at(upserts, f.msg_key, f.ts)) for f in facts
    )


def test_as_of_join_starts_from_initial_entries(spark, logs, either_way):
    facts, upserts = logs
    upserts = [upsert for upsert in upserts if upsert.ts > at(15)]
    initial_values = {"hot": "old", "unknown": "older"}
    initial = make_df(
        spark, list(initial_values.items()), "msg_key STRING, msg_value STRING"
    )
    joined = as_of_join(
        make_df(spark, facts), make_df(spark, upserts), "msg_key", "v", initial=initial
    )
    expected = (
        (*f, value_at(upserts, f.msg_key, f.ts, initial_values.get(f.msg_key)))
        for f in facts
    )
    assert row_multiset(joined) == Counter(expected)


def test_replayed_upsert_does_not_overwrite_initial_entry(spark):
    initial = make_df(
        spark, [record(5, 0, "kept", "new"), record(6, 0, "deleted", None)]
    )
    replayed = make_df(
        spark, [record(1, 0, "kept", "old"), record(2, 0, "deleted", "old")]
    )
    facts = make_df(spark, [record(0, 9, "kept", "f"), record(1, 9, "deleted", "f")])
    joined = as_of_join(facts, replayed, "msg_key", "found", initial=initial)
    assert as_dict(joined.select("msg_key", "found")) == {
        "kept": "new",
        "deleted": None,
    }


def test_next_change_join(spark, logs, either_way):
    facts, upserts = logs
    joined = next_change_join(
        make_df(spark, facts), make_df(spark, upserts), "msg_key", "change"
    )
    changes = {
        key: expected_changes(upserts, key) for key in {fact.msg_key for fact in facts}
    }
    expected = (
        (*f, *next((c for c in changes[f.msg_key] if c[0] > f.ts), [None] * 3))
        for f in facts
    )
    assert row_multiset(
        joined.select("*", "change.*").drop("change").toDF(*"abcdefgh")
    ) == Counter(expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_with_latest_snapshot(spark, logs, either_way, how):
    facts, upserts = logs
    snapshot = build_snapshot(make_df(spark, upserts)).select(
        "msg_key", F.col("msg_value").alias("found")
    )
    joined = lookup_join(make_df(spark, facts), snapshot, "msg_key", how).select(
        "seq", "found"
    )
    expected = [(fact.seq, value_at(upserts, fact.msg_key, END)) for fact in facts]
    assert row_multiset(joined) == Counter(
        row for row in expected if how == "left" or row[1]
    )


def test_get_validity_periods(spark, logs, either_way):
    _, upserts = logs
    expected = [
        (key, start, end, value)
        for key in set(KEYS)
        for (start, _, value), (end, *_) in pairwise(
            [*expected_changes(upserts, key), [None]]
        )
        if value is not None
    ]
    assert row_multiset(get_validity_periods(make_df(spark, upserts))) == Counter(
        expected
    )


def test_classify_changes(spark, logs, either_way):
    _, upserts = logs
    change_types = {
        (False, True): "inserted",
        (True, True): "updated",
        (True, False): "deleted",
    }
    expected = Counter(
        (key, "unchanged" if old == new else change_types[bool(old), bool(new)])
        for key in set(KEYS)
        for old, new in pairwise(
            [None, *(r.msg_value for r in in_log_order(upserts, key))]
        )
    )
    assert (
        row_multiset(
            classify_changes(make_df(spark, upserts)).select("msg_key", "effect")
        )
        == expected
    )


def test_enrich_accepts_custom_filter_key_and_joiner(spark):
    facts = [
        record(0, 7, "x", "d1"),
        record(1, 7, "skip", "d1"),
        record(2, 7, "x", "d9"),
    ]
    enriched = enrich(
        make_df(spark, facts),
        make_df(spark, SAMPLE_REFERENCES),
        keep=F.col("msg_key") != "skip",
        key=F.upper("msg_value"),
        joiner=lambda fact, item: F.struct(
            F.concat(fact["msg_value"], item).alias("both")
        ),
    )
    assert collect_tuples(enriched) == [("d1summer",)]


def test_enrich_accepts_facts_without_envelope_columns(spark):
    orders = make_df(
        spark, [(at(3), "D1"), (at(7), "D1"), (at(7), None)], "ts TIMESTAMP, id STRING"
    )
    enriched = enrich(
        orders,
        make_df(spark, SAMPLE_REFERENCES),
        key="id",
        joiner=overwrite_field("plan"),
    )
    assert as_dict(count_by(enriched, "plan")) == {"winter": 1, "summer": 1}


def test_joins_reject_mismatched_key_types(spark):
    log = make_df(spark, [record(0, 0, "1", "v")])
    int_keyed, long_keyed = (
        log.withColumn("msg_key", F.lit(1).cast(dtype)) for dtype in ("int", "long")
    )
    with pytest.raises(TypeError, match="int on one side but bigint on the other"):
        as_of_join(int_keyed, long_keyed, "msg_key", "found")
    with pytest.raises(TypeError):
        lookup_join(int_keyed, long_keyed, "msg_key")


@pytest.mark.parametrize("bound", ["_BROADCAST_ROWS", "_BROADCAST_BYTES"])
def test_broadcast_if_small_respects_size_limits(spark, monkeypatch, capsys, bound):
    keys = spark.range(10)

    def has_broadcast_hint():
        joins.broadcast_if_small(keys).explain(extended=True)
        return "broadcast" in capsys.readouterr().out

    assert has_broadcast_hint()
    monkeypatch.setattr(joins, bound, 9)
    assert not has_broadcast_hint()
    assert joins.broadcast_if_small(keys).count() == 10


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    keys = spark.range(0, 2_000_000, 4)
    filtered = bloom_prefilter(spark.range(2_000_000), keys.union(keys), "id")
    assert filtered.filter("id % 4 = 0").count() == 500_000
    assert filtered.filter("id % 4 > 0").count() < 1_500
