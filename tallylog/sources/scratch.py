"""Intermediate results that survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallylog.errors import TallylogError
from tallylog.session import is_local, unless_set
from tallylog.sources.files import Folder, TempFolder

_CACHE_SETTINGS = {
    # Compression is not worth the cost for a cache that is read only two or three times.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE coalesce shuffle partitions, so a small batch is not written as many small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_SCOPED_TABLES: ContextVar[list[TempFolder] | None] = ContextVar("tables", default=None)


def scratch_folder(spark: SparkSession, purpose: str) -> TempFolder:
    """A new folder below ``spark.checkpoint.dir``, which only a local session may leave unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise TallylogError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = _create_local_root()
    return TempFolder(Folder(spark, root) / "tallylog", purpose)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch table and read them back, for results that are used several times.

    Unlike a checkpoint, the table is columnar and has a known size, so later steps can prune
    columns, count rows from footers and choose join strategies. It is deleted when the enclosing
    :func:`scratch_scope` exits, or with the session if there is none.
    """
    spark = rows.sparkSession
    table_dir = scratch_folder(spark, "table")
    rows.write.parquet(table_dir.path)
    if (scoped_tables := _SCOPED_TABLES.get()) is None:
        table_dir.discard_at_exit()
    else:
        scoped_tables.append(table_dir)
    return spark.read.schema(rows.schema).parquet(table_dir.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that this thread materialized inside the block."""
    token = _SCOPED_TABLES.set(tables := [])
    try:
        yield
    finally:
        _SCOPED_TABLES.reset(token)
        for table in tables:
            table.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for the actions in a ``with`` block. Lost blocks are recomputed from lineage."""
    with unless_set(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@cache
def _create_local_root() -> str:
    return f"file://{tempfile.mkdtemp(prefix='tallylog-')}"
