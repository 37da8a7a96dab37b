"""Split hot keys into ordered slices so that no task has to sort or join an entire skewed key.

Each row maps to a *point*: its key hash, followed by integers that increase with the key's sort
order. A bounded sample identifies the keys that are too large for one task and estimates their
range boundaries. Rows of those keys are assigned the ID of the range containing their point, and
operators group by key and slice ID. Other keys are not split and incur no overhead.

Sampling only affects load balancing. Slices preserve each key's order regardless of the sample, so
results are exact.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SLICE, TASK = "_slice", "_task"
FIRST, LAST = -(2**63), 2**63 - 1

HOT_KEY_SETTING = "spark.tallylog.hotKey.minRows"
_DEFAULT_HOT_KEY_ROWS = 50_000
_SLICES_PER_TASK = 8
# These two limits cap the sample at about half a million short tuples, regardless of input size.
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 16

RowTransform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class SamplingInput:
    """An operator input to sample. ``place`` holds the columns that order rows within a key.

    ``prepare`` is a row-wise transform, such as parsing, that produces the key and ordering
    columns. It is passed separately from ``rows`` so that it runs only on the sample.
    """

    rows: DataFrame
    place: Sequence[Column]
    prepare: RowTransform = unchanged


@dataclass(frozen=True)
class Sample:
    """Sampled ``points``, one per array row, and the parameters for choosing slice boundaries.

    Each slice spans ``step`` points. A key is hot if it has at least ``least_hot`` points.
    """

    points: np.ndarray
    tasks: int = 1
    step: int = 1
    least_hot: float = 2

    @classmethod
    def take(cls, keys: Sequence[str], *inputs: SamplingInput) -> Sample:
        """Count the input rows and sample them, unless there are too few to contain a hot key."""
        spark = inputs[0].rows.sparkSession
        min_hot_rows = int(spark.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
        total_rows = reduce(
            DataFrame.union, (source.rows.select() for source in inputs)
        ).count()
        if total_rows < 2 * min_hot_rows:
            return cls(np.zeros((0, 1 + len(inputs[0].place)), np.int64))

        max_tasks = max(
            spark.sparkContext.defaultParallelism, total_rows // min_hot_rows
        )
        num_tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max_tasks)
        num_slices = min(_MAX_SLICES, _SLICES_PER_TASK * num_tasks)
        fraction = min(1.0, _SAMPLES_PER_SLICE * num_slices / total_rows)
        step = math.ceil(min(_SAMPLES_PER_SLICE, total_rows / num_slices))
        samples = (
            source.prepare(source.rows.sample(fraction, seed=0)).select(
                *_sample_point_columns(keys, source.place)
            )
            for source in inputs
        )
        columns = reduce(DataFrame.union, samples).toArrow().columns
        points = np.column_stack([column.to_numpy() for column in columns])
        return cls(points, num_tasks, step, max(2 * step, fraction * min_hot_rows))

    def cut(self, keys: Sequence[str], points: np.ndarray) -> Slices:
        """Compute slice boundaries from ``points``.

        Pass a subset of the sample's rows and columns to reuse it for several sort orders.
        """
        points = points[np.lexsort(points.T[::-1])]
        _, starts, counts = np.unique(
            points[:, 0], return_index=True, return_counts=True
        )
        is_hot = counts >= self.least_hot
        step = self.step
        boundaries = []
        for start, end in zip(starts[is_hot], (starts + counts)[is_hot]):
            boundaries += map(
                tuple, points[start + step : end - step + 1 : step].tolist()
            )
        return Slices(keys, boundaries, self.tasks)


@dataclass(frozen=True)
class Slices:
    """Sorted slice boundaries for hot keys (about 32,768 at most) and the target task count."""

    keys: Sequence[str]
    points: Sequence[tuple[int, ...]] = ()
    tasks: int = 1

    @classmethod
    def plan(cls, keys: Sequence[str], *inputs: SamplingInput) -> Slices:
        """Sample the inputs and split each key that is large enough to cause a straggler task."""
        sample = Sample.take(keys, *inputs)
        return sample.cut(keys, sample.points)

    @property
    def any_hot(self) -> bool:
        return bool(self.points)

    @property
    def any_pile(self) -> bool:
        """Whether rows sharing a single point, such as duplicate records, exceed the slice size."""
        return len(set(self.points)) < len(self.points)

    @property
    def group(self) -> list[str]:
        """The columns to group rows by after :meth:`assign`."""
        return [*self.keys, SLICE] if self.any_hot else list(self.keys)

    def is_hot(self) -> Column:
        # Build a SQL string so that thousands of hashes are sent to the JVM in one call.
        hashes = ", ".join(
            f"{key_hash}L" for key_hash in sorted({point[0] for point in self.points})
        )
        keys = ", ".join(f"`{key}`" for key in self.keys)
        return F.expr(f"xxhash64({keys}) IN ({hashes})")

    def number(self, *order_cols: Column) -> Column:
        """Return the slice ID: the number of boundaries at or before the row, or 0 if not hot."""
        boundaries = F.from_json(F.lit(json.dumps(self.points)), "ARRAY<ARRAY<BIGINT>>")
        strides = F.lit(
            [1 << bit for bit in reversed(range(len(self.points).bit_length()))]
        )

        def binary_search(point: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                can_advance = F.get(boundaries, index + stride - 1) <= point
                return F.when(can_advance, index + stride).otherwise(index)

            return F.aggregate(strides, F.lit(0), advance)

        slice_id = F.transform(
            F.array(F.array(*_sample_point_columns(self.keys, order_cols))),
            binary_search,
        )[0]
        return F.when(self.is_hot(), slice_id).otherwise(0)

    def last_number(self) -> Column:
        """Return the highest slice ID for the row's key."""
        return self.number(*[F.lit(LAST)] * (len(self.points[0]) - 1))

    def assign(self, rows: DataFrame, *order_cols: Column) -> DataFrame:
        """Add the slice ID column if any key is hot."""
        return (
            rows.withColumn(SLICE, self.number(*order_cols)) if self.any_hot else rows
        )

    def scatter(
        self, rows: DataFrame, lower: Sequence[Column], upper: Sequence[Column]
    ) -> DataFrame:
        """Like :meth:`assign`, but salt rows across the slices from ``lower`` to ``upper``.

        This distributes rows that share a point, even exact duplicates. The salt is the input
        partition ID, which, unlike a random salt, stays the same when a lost task is retried.
        """
        if not self.any_hot:
            return rows
        num_slices = self.number(*upper) - F.col(SLICE) + 1
        salted_slice_id = F.col(SLICE) + F.pmod(F.spark_partition_id(), num_slices)
        return self.assign(rows, *lower).withColumn(SLICE, salted_slice_id)

    def windowed(self, rows: DataFrame) -> tuple[DataFrame, WindowSpec]:
        """Repartition rows by their assigned slice and return them with a matching window spec.

        The first partition column is a hash because Spark sorts on an 8-byte prefix of the first
        column, and real keys tend to share their first 8 bytes.
        """
        partition_cols = [F.xxhash64(*self.group), *self.group]
        if not self.any_hot:
            return rows.repartition(*self.keys), Window.partitionBy(*partition_cols)
        # Assign a key's slices to tasks round-robin; hashing would distribute them unevenly.
        task_id = F.pmod(F.hash(*self.keys), self.tasks) + F.col(SLICE)
        repartitioned = rows.withColumn(TASK, task_id).repartitionById(self.tasks, TASK)
        return repartitioned, Window.partitionBy(*partition_cols, TASK)


def _sample_point_columns(
    keys: Sequence[str], order_cols: Sequence[Column]
) -> list[Column]:
    sort_values = (
        F.coalesce(column.cast("long"), F.lit(FIRST)) for column in order_cols
    )
    return [F.xxhash64(*keys), *sort_values]
