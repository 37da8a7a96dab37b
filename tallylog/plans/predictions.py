"""Use matched bookings to forecast demand per item and predict the item of a booking."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.functions.times import instant, utc_day
from tallylog.operators.counts import count_by
from tallylog.operators.decision_list import DecisionList
from tallylog.operators.forecast import weekly_trend_forecast
from tallylog.operators.joins import as_of_join, lookup_join
from tallylog.plans.bookings import valid_bookings
from tallylog.plans.lookups import lookup_booked_items, read_inputs
from tallylog.sources.output import Output
from tallylog.sources.scratch import materialize

log = logging.getLogger(__name__)

_FEATURES = ("item", "destination", "number_of_tires")
_MODELS = {
    "decision_list": [("item",), ("destination", "number_of_tires"), ("destination",)],
    "baseline": [("destination",)],
}


def item_count_forecast(
    spark: SparkSession, tables: str, *, days: int = 7
) -> DataFrame:
    """Forecast each item's bookings for the next ``days`` from its weekly seasonality and trend."""
    matched = lookup_booked_items(*read_inputs(spark, tables))
    daily_counts = materialize(count_by(matched, "item", utc_day("ts").alias("day")))
    return weekly_trend_forecast(daily_counts, "item", days)


def dropped_booking_item_guess(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    train_before: datetime = datetime(2024, 3, 22, tzinfo=UTC),
) -> DataFrame:
    """Predict the item of each valid booking outside the training set, using only its payload.

    Bookings matched before ``train_before`` form the training set; later matches are held out.
    The ``accuracy`` table reports holdout accuracy for the model and for a baseline that predicts
    the most frequent item per destination.
    """
    joined = as_of_join(
        *read_inputs(spark, tables), "delivery_id", "label", prepare=valid_bookings
    )
    is_training = F.col("label").isNotNull() & (F.col("ts") < instant(train_before))
    features = F.struct(*_FEATURES).alias("features")
    bookings = materialize(
        joined.select("part_no", "seq", features, "label", is_training.alias("trains"))
    )
    examples = materialize(
        bookings.groupBy("trains", "features", "label").agg(F.count("*").alias("n"))
    )
    unseen = examples.filter("NOT trains")
    distinct_features = materialize(unseen.select("features").distinct())

    def fit_predict(model_name: str) -> DataFrame:
        model = DecisionList.fit(examples.filter("trains"), _MODELS[model_name])
        return model.predict(distinct_features).withColumnRenamed("guess", model_name)

    predictions = materialize(
        fit_predict("decision_list").join(fit_predict("baseline"), "features")
    )
    accuracy = Output(spark, output).save(
        "accuracy", _compute_accuracy(unseen, predictions)
    )
    log.info("Accuracy on held-out bookings: %s", accuracy.first().asDict())

    return lookup_join(bookings.filter("NOT trains"), predictions, "features").select(
        "part_no",
        "seq",
        F.col("label").alias("actual_item"),
        F.col("decision_list").alias("guessed_item"),
    )


def _compute_accuracy(examples: DataFrame, predictions: DataFrame) -> DataFrame:
    held_out = lookup_join(
        examples.filter(F.col("label").isNotNull()), predictions, "features"
    )
    correct = {
        m: F.sum(F.when(F.col(m) == F.col("label"), F.col("n")).otherwise(0))
        for m in _MODELS
    }
    accuracies = (
        (count / F.sum("n")).alias(model_name) for model_name, count in correct.items()
    )
    return held_out.agg(F.zeroifnull(F.sum("n")).alias("held_out"), *accuracies)
