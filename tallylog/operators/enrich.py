"""Enrich facts using caller-supplied filter, re-key, lookup and transform steps."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylog.operators.joins import as_of_join
from tallylog.operators.slices import RowTransform, unchanged
from tallylog.operators.upserts import LOG_ORDER, filter_keyed_records

Joiner = Callable[[Column, Column], Column]


def overwrite_field(field: str) -> Joiner:
    """Return a joiner that sets ``field`` to the lookup value and keeps all other fields."""
    return lambda fact, value: fact.withField(field, value)


def rekey(df: DataFrame, key: Column | str) -> DataFrame:
    """Replace each record's key with the given column or expression."""
    return df.withColumn("msg_key", F.col(key) if isinstance(key, str) else key)


def enrich(
    facts: DataFrame,
    upserts: DataFrame,
    *,
    key: Column | str,
    joiner: Joiner,
    keep: Column | None = None,
    prepare: RowTransform = unchanged,
    order: Sequence[str] = LOG_ORDER,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Inner-join each fact with its key's value as of the fact's timestamp.

    ``keep`` filters the raw facts, ``prepare`` optionally parses them, and ``key`` re-keys them.
    ``joiner`` receives each matched fact as a struct (without its key) and the lookup value, and
    returns a struct whose fields become the output columns. See
    :func:`~tallylog.operators.joins.as_of_join` for ``order`` and ``initial``.
    """

    def prepare_and_rekey(df: DataFrame) -> DataFrame:
        return filter_keyed_records(rekey(prepare(df), key))

    filtered_facts = facts if keep is None else facts.filter(keep)
    join = partial(
        as_of_join, key="msg_key", alias="_value", order=order, initial=initial
    )
    if prepare is unchanged:
        joined = join(prepare_and_rekey(filtered_facts), upserts)
    else:
        joined = join(filtered_facts, upserts, prepare=prepare_and_rekey)
    fact = F.struct(
        *(name for name in joined.columns if name not in ("msg_key", "_value"))
    )
    matched = joined.filter(F.col("_value").isNotNull())
    return matched.select(joiner(fact, F.col("_value")).alias("_joined")).select(
        "_joined.*"
    )
