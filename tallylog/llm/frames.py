"""DataFrame utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.llm.arrays import iter_chunk_slices, find_run_offsets
from tallylog.operators.joins import lookup_join
from tallylog.session import preferring
from tallylog.sources.scratch import materialize, scratch_folder

Batches = Iterator[pa.RecordBatch]

# The JVM and Python hold several copies of each text batch. Spark's default limit is 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"
_WRITE_SETTINGS = {
    _BATCH_SETTING: _BATCH_SIZE,
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_GROUP_BATCH_BYTES = 4 << 20


class Workspace:
    """Context manager that keeps an operator's intermediate tables on shared storage until exit.

    Each table truncates the lineage, so losing an executor recomputes at most the current step.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = scratch_folder(spark, "workspace")
        self._tables = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folder.discard()

    def save(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a temporary Parquet table and return a DataFrame that reads it."""
        self._tables += 1
        path = (self._folder / f"table-{self._tables}").path
        with preferring(self.spark, _WRITE_SETTINGS):
            rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`save`, but retain the result until the session ends."""
        with preferring(self.spark, _WRITE_SETTINGS):
            return materialize(rows)

    def lookup(
        self, rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join materialized rows to a lookup table that is unique on ``key``, splitting hot keys."""
        return lookup_join(rows, self.save(lookup_df), key, how)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB for the rest of the session, unless a limit is already set."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def text_of(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def get_unused_column_name(rows: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it does not collide with a column of ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any with the same names."""
    temp_col = get_unused_column_name(rows, "fields")
    rows = rows.withColumn(temp_col, struct)
    field_names = rows.schema[temp_col].dataType.names
    return rows.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like ``withColumns``, but wrap the columns in a generator to block predicate pushdown.

    A pushed-down filter would inline their array expressions and recompute them for each element.
    """
    struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return with_struct_fields(rows, F.explode(F.array(struct)))


def deduplicate_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Deduplicate by id and text. Texts are shuffled only if there are duplicate ids."""
    duplicate_ids = (
        docs.groupBy(F.col(id_col).alias("id")).count().filter(F.col("count") > 1)
    )
    return docs.dropDuplicates([id_col, text_col]) if duplicate_ids.count() else docs


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    *,
    max_bytes: int = 1 << 19,
    max_rows: int = 4096,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to texts in chunks of bounded size."""

    def apply(texts: pa.Array) -> pa.Array:
        chunks = iter_chunk_slices(texts, max_bytes, max_rows)
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks])

    # Marked nondeterministic only to stop the optimizer from duplicating the call in a later filter.
    return F.arrow_udf(apply, result_type).asNondeterministic()


def map_groups(
    rows: DataFrame, key: str, func: Callable[[pa.RecordBatch], Batches], schema: str
) -> DataFrame:
    """Repartition by a BIGINT key and apply ``func`` to batches of complete groups, sorted by key.

    Unlike ``applyInArrow``, one call processes thousands of small groups. The caller is responsible
    for bounding the group size.
    """

    def apply(batches: Batches) -> Batches:
        for batch in _rebatch_by_group(batches, key):
            yield from func(batch)

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)


def _rebatch_by_group(batches: Batches, key: str) -> Batches:
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        continues_group = bool(buffered) and buffered[-1][key][-1].as_py() == keys[0]
        group_starts = find_run_offsets(keys)[int(continues_group) : -1]
        target_rows = max(1, len(batch) * _GROUP_BATCH_BYTES // batch.nbytes)
        offset = 0
        for boundary in group_starts[
            np.unique(group_starts // target_rows, return_index=True)[1]
        ].tolist():
            if buffered or boundary:
                yield pa.concat_batches([*buffered, batch[offset:boundary]])
            buffered, offset = [], boundary
        buffered.append(batch[offset:])
    if buffered:
        yield pa.concat_batches(buffered)
