"""Compare two copies of keyed state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.errors import StateLossError


def reconcile(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return the keys that are ``missing``, ``extra`` or ``changed`` in ``actual``.

    Each input must have one row per non-null key. The result contains the keys, ``status`` and the
    two values as ``expected`` and ``actual``.
    """
    left = expected.select(
        *keys, F.col(value).alias("expected"), F.lit(True).alias("_expected")
    )
    right = actual.select(
        *keys, F.col(value).alias("actual"), F.lit(True).alias("_actual")
    )
    status = (
        F.when(F.col("_actual").isNull(), "missing")
        .when(F.col("_expected").isNull(), "extra")
        .when(~F.col("expected").eqNullSafe(F.col("actual")), "changed")
    )
    return (
        left.join(right, list(keys), "full_outer")
        .select(*keys, status.alias("status"), "expected", "actual")
        .filter(F.col("status").isNotNull())
    )


def require_same_state(
    name: str, expected: DataFrame, actual: DataFrame, key: str, value: str
) -> None:
    """Raise ``StateLossError`` with mismatch counts and sample keys if the two states differ."""
    mismatches = reconcile(expected, actual, [key], value)
    status_counts = mismatches.groupBy("status").agg(F.count("*"), F.min(key)).collect()
    if status_counts:
        summary = "; ".join(
            f"{count} {status}, such as {sample_key!r}"
            for status, count, sample_key in sorted(status_counts)
        )
        raise StateLossError(
            f"Keys of {name} differ from the state that it was made from: {summary}"
        )
