"""Forecast daily counts per key using weekly seasonality and a linear trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7


def weekly_trend_forecast(
    daily_counts: DataFrame, key: str, horizon: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return a ``forecast`` per key and ``day`` for the ``horizon`` days after the history.

    ``daily_counts`` has ``key``, ``day`` and ``n`` columns and is read twice. The history spans
    the date range across all keys, and missing days count as 0. The model is a least-squares fit
    with one intercept per weekday and one slope. The result is empty if there is less than two
    weeks of history.

    All keys share the same date range, so the fit has a closed form using eight sums per key, and
    missing days never need to be filled in.
    """
    first_day, last_day = daily_counts.agg(
        F.min(F.unix_date("day")), F.max(F.unix_date("day"))
    ).first()
    num_days = 0 if first_day is None else last_day - first_day + 1
    if num_days < 2 * DAYS_PER_WEEK:
        return daily_counts.select(
            key, "day", F.col("n").cast("double").alias("forecast")
        ).limit(0)

    # Weekdays are numbered from the first day. Compute each one's sample size and mean day index.
    sample_sizes = [
        len(range(weekday, num_days, DAYS_PER_WEEK)) for weekday in range(DAYS_PER_WEEK)
    ]
    mean_indices = [
        weekday + DAYS_PER_WEEK * (size - 1) / 2
        for weekday, size in enumerate(sample_sizes)
    ]
    sum_of_squares = sum(
        DAYS_PER_WEEK**2 * size * (size**2 - 1) / 12 for size in sample_sizes
    )

    def center_by_weekday(day_index: Column) -> Column:
        return day_index - F.get(F.lit(mean_indices), F.pmod(day_index, DAYS_PER_WEEK))

    history_index = F.unix_date("day") - first_day
    weekday_totals = (
        F.sum(
            F.when(F.pmod(history_index, DAYS_PER_WEEK) == w, F.col("n")).otherwise(0)
        )
        for w in range(DAYS_PER_WEEK)
    )
    coefficients = daily_counts.groupBy(key).agg(
        F.array(
            *(total / size for total, size in zip(weekday_totals, sample_sizes))
        ).alias("levels"),
        (F.sum(center_by_weekday(history_index) * F.col("n")) / sum_of_squares).alias(
            "slope"
        ),
    )
    future_index = F.col("number")
    prediction = F.get("levels", F.pmod(future_index, DAYS_PER_WEEK)) + F.col(
        "slope"
    ) * center_by_weekday(future_index)
    return coefficients.withColumn(
        "number", F.explode(F.lit(list(range(num_days, num_days + horizon))))
    ).select(
        key,
        F.date_from_unix_date(future_index + first_day).alias("day"),
        F.round(F.greatest(prediction, F.lit(0.0)), 4).alias("forecast"),
    )
