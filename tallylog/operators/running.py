"""Ordered per-key window functions that stay parallel under data skew.

Each hot key is split into slices (see :mod:`tallylog.operators.slices`). The window function runs
within each slice, and its result is combined with a summary of the preceding or following slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

from tallylog.operators.slices import SLICE, SamplingInput, Slices
from tallylog.sources.scratch import materialize


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into the four steps needed to evaluate it per slice."""

    in_slice: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def running_max(value: Column | str) -> SlicedWindowFunction:
    """Compute the running maximum, including the current row."""
    return SlicedWindowFunction(
        in_slice=lambda window: F.max(value).over(_cumulative_frame(window, 0)),
        summarize=lambda _: F.max(value),
        across_slices=lambda summary, window: F.max(summary).over(
            _cumulative_frame(window, -1)
        ),
        combine=F.greatest,
    )


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Compute the running sum, including the current row. ``value`` must not be null."""
    return SlicedWindowFunction(
        in_slice=lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        summarize=lambda _: F.sum(value),
        across_slices=lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, 0)
        )
        - summary,
        combine=lambda slice_sum, preceding_sum: slice_sum
        + F.zeroifnull(preceding_sum),
    )


def lag_row(*columns: str) -> SlicedWindowFunction:
    """Get the previous row's ``columns`` as a struct, or null for a key's first row."""
    return _adjacent_row(F.struct(*columns), F.lag, F.max_by)


def lead_row(*columns: str) -> SlicedWindowFunction:
    """Get the next row's ``columns`` as a struct, or null for a key's last row."""
    return _adjacent_row(F.struct(*columns), F.lead, F.min_by)


def _adjacent_row(
    row: Column, shift_fn: Callable, boundary_agg: Callable
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        in_slice=lambda window: shift_fn(row).over(window),
        summarize=lambda order: boundary_agg(row, order),
        across_slices=lambda summary, window: shift_fn(summary).over(window),
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class KeyOrder:
    """An ascending sort order within each key, plus slice boundaries for hot keys.

    Keys must not be null, and rows that tie in the sort order must be interchangeable. A plan can
    be reused for any number of passes over the same rows or a subset of them.
    """

    order: Sequence[str]
    slices: Slices

    @classmethod
    def plan(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> KeyOrder:
        """Build a plan by counting and sampling ``rows``, which should be cheap to read."""
        return cls(
            order,
            Slices.plan(
                keys, SamplingInput(rows, get_numeric_sort_prefix(rows, order))
            ),
        )

    def scan(
        self, rows: DataFrame, stored: bool = False, **functions: SlicedWindowFunction
    ) -> DataFrame:
        """Add one column per window function. Hot-key rows are read twice; see :meth:`settle`.

        With ``stored``, the sorted rows are materialized to a scratch table, so the input is read
        only once however often the result is used.
        """
        sliced = self.slices.assign(rows, *get_numeric_sort_prefix(rows, self.order))
        shuffled, window = self.slices.windowed(sliced)
        window = window.orderBy(*self.order)
        scanned = shuffled.withColumns(
            {name: f.in_slice(window) for name, f in functions.items()}
        )
        if stored:
            sliced = scanned = materialize(scanned)
        if not self.slices.any_hot:
            return scanned

        # Safe to broadcast: one row per hot-key slice, and Slices caps that count for any input.
        cross_slice_values = F.broadcast(self._carried(sliced, functions))
        combined_columns = {
            name: function.combine(F.col(name), F.col("_carried")[name])
            for name, function in functions.items()
        }
        joined = scanned.join(
            cross_slice_values, self.slices.group, "left"
        ).withColumns(combined_columns)
        return joined.select(*rows.columns, *functions)

    def settle(self, rows: DataFrame) -> DataFrame:
        """Materialize an expensive input to a scratch table if :meth:`scan` would read it twice."""
        return materialize(rows) if self.slices.any_hot else rows

    def _carried(
        self, sliced: DataFrame, functions: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        order = F.struct(*self.order)
        summaries = (
            sliced.filter(self.slices.is_hot())
            .groupBy(*self.slices.group)
            .agg(*(f.summarize(order).alias(name) for name, f in functions.items()))
        )
        window = Window.partitionBy(*self.slices.keys).orderBy(SLICE)
        cross_slice_columns = (
            f.across_slices(F.col(name), window).alias(name)
            for name, f in functions.items()
        )
        return summaries.select(
            *self.slices.group, F.struct(*cross_slice_columns).alias("_carried")
        )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based BIGINT row number per key. Tied rows get consecutive numbers."""
    key_order = KeyOrder.plan(rows, keys, order)
    if key_order.slices.any_pile:
        # Duplicates need a materialized tiebreaker before they can be split across slices.
        rows = materialize(rows.withColumn("_copy", F.monotonically_increasing_id()))
        key_order = KeyOrder.plan(rows, keys, [*order, "_copy"])
    return key_order.scan(rows, **{name: running_sum(F.lit(1))}).drop("_copy")


def get_numeric_sort_prefix(rows: DataFrame, order: Sequence[str]) -> list[Column]:
    """Return the leading integer or timestamp columns of ``order`` as numeric columns."""
    sort_prefix = []
    for name in order:
        data_type = rows.schema[name].dataType
        if not isinstance(data_type, IntegralType | TimestampType):
            break
        sort_prefix.append(
            F.unix_micros(name) if isinstance(data_type, TimestampType) else F.col(name)
        )
    return sort_prefix
