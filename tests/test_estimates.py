"""Tests that check estimates against error bounds and models against exact fits or holdout data."""

import random
from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallylog.operators.decision_list import DecisionList
from tallylog.operators.forecast import weekly_trend_forecast
from tallylog.operators.sketches import find_heavy_hitters
from tallylog.plans.bookings import valid_bookings
from tallylog.plans.live_counts import distinct_deliveries_per_item_stream
from tallylog.plans.live_counts_sql import EXACT_DELIVERIES_PER_ITEM
from tallylog.plans.log_health import hot_keys_estimate, state_key_estimate
from tallylog.plans.log_health_sql import EXACT_CUMULATIVE_KEYS, EXACT_ROWS_PER_KEY
from tallylog.plans.lookups import reference_wait_quantiles
from tallylog.plans.lookups_sql import EXACT_WAIT_TIMES
from tallylog.plans.predictions import dropped_booking_item_guess
from tallylog.plans.predictions_sql import BASELINE_PREDICTIONS
from tallylog.sources.tables import read_table
from tests.support import as_dict, row_multiset, run_duckdb, make_df, collect_tuples


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def by_key(table, width):
    return {row[:width]: row[width:] for row in collect_tuples(table)}


def assert_exact_count_and_close_estimate(actual, exact):
    assert actual.keys() == exact.keys()
    for key, (count, estimate) in actual.items():
        assert (count, estimate) == (
            exact[key][0],
            pytest.approx(exact[key][1], rel=0.05, abs=2),
        )


def test_cumulative_distinct_keys(spark, tables):
    assert_exact_count_and_close_estimate(
        by_key(state_key_estimate(spark, tables), 2),
        by_key(run_duckdb(tables, EXACT_CUMULATIVE_KEYS), 2),
    )


def test_distinct_deliveries_per_item(spark, tables):
    assert_exact_count_and_close_estimate(
        by_key(distinct_deliveries_per_item_stream(spark, tables), 1),
        by_key(run_duckdb(tables, EXACT_DELIVERIES_PER_ITEM), 1),
    )


def assert_hot_keys(reported, exact):
    assert reported and reported.keys() <= exact.keys()
    for key, (row_count, total) in exact.items():
        if key in reported:
            assert row_count >= 0.005 * total
            assert reported[key] == (
                pytest.approx(row_count, abs=0.0025 * total),
                total,
            )
        else:
            assert row_count < 0.01 * total


def test_hot_keys(spark, tables):
    exact = by_key(run_duckdb(tables, EXACT_ROWS_PER_KEY), 2)
    assert_hot_keys(by_key(hot_keys_estimate(spark, tables), 2), exact)


def test_hot_keys_at_thresholds_in_high_cardinality_data(spark):
    key_expr = (
        "CASE WHEN id % 100 < 30 THEN id % 100 WHEN id < 2100 THEN -1 ELSE id END"
    )
    df = spark.range(300_000).selectExpr("'kind' AS kind", f"string({key_expr}) AS key")
    exact_df = df.groupBy("kind", "key").count().withColumn("total", F.lit(300_000))
    assert_hot_keys(
        by_key(find_heavy_hitters(df, "kind", "key", 0.01), 2), by_key(exact_df, 2)
    )


def test_wait_quantiles(spark, tables):
    waits = run_duckdb(tables, EXACT_WAIT_TIMES)["wait_us"].to_pylist()
    quantiles = collect_tuples(reference_wait_quantiles(spark, tables))
    assert [pct for pct, *_ in quantiles] == [50, 90, 95, 99]
    for pct, wait, n_early in quantiles:
        rank_tolerance = 0.005 * n_early + 1
        assert n_early == len(waits) and wait in waits
        assert bisect_left(waits, wait) + 1 - rank_tolerance <= pct / 100 * n_early
        assert pct / 100 * n_early <= bisect_right(waits, wait) + rank_tolerance


@pytest.mark.parametrize("days", [13, 14, 17, 30])
def test_forecast_matches_least_squares_fit(spark, days):
    rng = random.Random(days)
    start_date = date(2024, 2, 20)
    counts = {
        "steady": [rng.randint(1, 50) for _ in range(days)],
        "rare": [rng.choice([0, 0, 3]) for _ in range(days)],
        "dying": [max(0, 40 - 4 * day) for day in range(days)],
    }
    daily = [
        (k, start_date + timedelta(d), n)
        for k in counts
        for d, n in enumerate(counts[k])
        if n
    ]
    forecast_df = weekly_trend_forecast(
        spark.createDataFrame(daily, "k STRING, day DATE, n LONG"), "k"
    )

    design = np.array(
        [[day, *(day % 7 == w for w in range(7))] for day in range(days + 7)], float
    )
    expected = {
        (key, start_date + timedelta(day)): (
            pytest.approx(max(0, design[day] @ weights), abs=6e-5),
        )
        for key, history in counts.items()
        for weights in [np.linalg.lstsq(design[:days], history)[0]]
        for day in range(days, days + 7)
    }
    assert by_key(forecast_df, 2) == (expected if days >= 14 else {})


def test_decision_list_prefers_high_support_rule(spark):
    def make_features_df(rows, extra_schema):
        df = make_df(spark, rows, f"a STRING, b STRING, {extra_schema}")
        return df.withColumn("features", F.struct("a", "b"))

    training_rows = [
        ("x", "p", "usual", 90),
        ("x", "q", "fluke", 1),
        ("y", None, "common", 200),
    ]
    model = DecisionList.fit(
        make_features_df(training_rows, "label STRING, n BIGINT"), [["a", "b"], ["a"]]
    )
    expected = [("x", "q", "usual"), ("new", "p", "common"), (None, None, "common")]
    predictions_df = model.predict(
        make_features_df(expected, "label STRING").select("features")
    )
    assert set(collect_tuples(predictions_df.select("features.*", "guess"))) == set(
        expected
    )


def accuracy(predictions):
    matches = [
        actual == predicted
        for *_, actual, predicted in collect_tuples(predictions)
        if actual is not None
    ]
    return sum(matches) / len(matches)


@pytest.mark.parametrize("size", ["small_tables", "medium_tables"])
def test_item_predictions_beat_baseline_on_holdout_bookings(
    spark, request, tmp_path, size
):
    tables = request.getfixturevalue(size)
    predictions_df = dropped_booking_item_guess(spark, tables, str(tmp_path))
    baseline = run_duckdb(tables, BASELINE_PREDICTIONS)
    assert row_multiset(predictions_df.drop("guessed_item")) == row_multiset(
        baseline.drop_columns("guessed_item")
    )
    assert predictions_df.filter("guessed_item IS NULL").isEmpty()
    assert accuracy(predictions_df) > accuracy(baseline)

    report_df = spark.read.parquet(str(tmp_path / "accuracy")).select(
        "decision_list", "baseline"
    )
    assert collect_tuples(report_df) == [
        pytest.approx((accuracy(predictions_df), accuracy(baseline)))
    ]

    bookings_df = valid_bookings(read_table(spark, tables, "booking_log"))
    feature_predictions_df = bookings_df.join(
        predictions_df, ["part_no", "seq"]
    ).select(
        F.to_json(F.struct("destination", "truck_id", "number_of_tires", "item")),
        "guessed_item",
    )
    assert as_dict(feature_predictions_df.distinct())
