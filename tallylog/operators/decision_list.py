"""A multiclass classifier for categorical features, implemented with aggregations and joins.

The model is a decision list (Rivest, 1987; Yarowsky, 1994). Each combination of values in a feature
group becomes a rule that predicts its most frequent label, and the most reliable matching rule is
used. Unlike a model with a weight per feature value and label, it remains a distributed table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylog.operators.joins import lookup_join

_Z_SCORE = 1.96


@dataclass(frozen=True)
class DecisionList:
    """A model with ``rules`` over the feature groups in ``contexts`` and a fallback label."""

    contexts: Sequence[Sequence[str]]
    rules: DataFrame
    default: str | None

    @classmethod
    def fit(
        cls, examples: DataFrame, contexts: Sequence[Sequence[str]]
    ) -> DecisionList:
        """Train on rows with a ``features`` struct, a string ``label`` and an example count ``n``.

        Ties are broken by ascending label order.
        """
        total = F.sum("n").alias("n")
        most_frequent = (
            examples.groupBy("label").agg(total).orderBy(F.desc("n"), "label").first()
        )
        label_counts = (
            _explode_conditions(examples, contexts)
            .groupBy("condition", "label")
            .agg(total)
        )
        rules = label_counts.groupBy("condition").agg(
            F.min(F.struct(-F.col("n"), "label"))["label"].alias("label"),
            _wilson_lower_bound(F.max("n"), F.sum("n")).alias("reliability"),
        )
        return cls(contexts, rules, most_frequent and most_frequent["label"])

    def predict(self, inputs: DataFrame) -> DataFrame:
        """Predict a label, as ``guess``, for a materialized table of distinct ``features``."""
        matched_rules = lookup_join(
            inputs,
            self.rules,
            "condition",
            "left",
            prepare=lambda df: _explode_conditions(df, self.contexts),
        )
        rule = F.when(
            F.col("label").isNotNull(), F.struct(-F.col("reliability"), "label")
        )
        prediction = F.coalesce(F.min(rule)["label"], F.lit(self.default))
        return matched_rules.groupBy("features").agg(prediction.alias("guess"))


def _explode_conditions(df: DataFrame, contexts: Sequence[Sequence[str]]) -> DataFrame:
    """Explode to one row per null-free context, or one with a null ``condition`` if none exist."""
    conditions = (
        F.array(
            F.lit(",".join(feature_names)),
            *(F.col("features")[name].cast("string") for name in feature_names),
        )
        for feature_names in contexts
    )
    complete_conditions = F.filter(
        F.array(*conditions), lambda values: ~F.exists(values, F.isnull)
    )
    return df.withColumn("condition", F.explode_outer(complete_conditions))


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval, which penalizes low-support rules."""
    proportion = successes / trials
    margin = _Z_SCORE * F.sqrt(trials * proportion * (1 - proportion) + _Z_SCORE**2 / 4)
    return (successes + _Z_SCORE**2 / 2 - margin) / (trials + _Z_SCORE**2)
