"""Write a job's tables to its output directory."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.session import preferring
from tallylog.sources.files import Folder
from tallylog.sources.scratch import materialize, scratch_folder, scratch_scope

# Concurrent file writers let a task skip sorting its rows by the partition columns.
_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


class Output:
    """Named Parquet tables under ``output_dir``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            Folder(spark, output_dir) if output_dir else scratch_folder(spark, "output")
        )

    def path(self, name: str) -> str:
        return (self.folder / name).path

    def save(self, name: str, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Write the table ``name`` and return a DataFrame that reads it back.

        Nothing is deleted. An existing table stays in place until the new one is complete, and
        is then archived as ``_replaced/<name>/version=N``.
        """
        table_dir = self.folder / name
        writer = rows.write.partitionBy(*partition_by)
        if table_dir.exists():
            archive_dir = self.folder / "_replaced" / name
            table_dir.build_again(
                lambda staging_dir: writer.parquet(staging_dir.path), archive_dir
            )
            self.spark.catalog.refreshByPath(table_dir.path)
        else:
            writer.parquet(table_dir.path)
        return self.spark.read.schema(rows.schema).parquet(table_dir.path)

    def save_per_name(
        self, table: str, rows: DataFrame, name: str = "store", *subpartition_cols: str
    ) -> DataFrame:
        """Like :meth:`save`, partitioned by ``<name>_folder``, the URL-encoded column ``name``.

        The original column stays in the files because not every string round-trips through a path.
        Rows are not repartitioned by it first, so a large store is written by many tasks.
        """
        partition_col = f"{name}_folder"
        encoded_df = rows.withColumn(partition_col, F.url_encode(name))
        return self.save(table, encoded_df, partition_col, *subpartition_cols).drop(
            partition_col
        )

    @contextmanager
    def quarantining(
        self,
        reject_table: str,
        rows: DataFrame,
        raw_cols: Sequence[str],
        cols: Sequence[str],
    ) -> Iterator[DataFrame]:
        """Quarantine ``raw_cols`` of rows with a reject ``reason`` and yield ``cols`` of the rest.

        ``rows`` is materialized once, to a scratch table with only the required columns. That
        table, and any other materialized inside the block, is deleted on exit.
        """
        with scratch_scope():
            flagged_df = materialize(_with_reject_columns(rows, raw_cols, cols))
            self.save(
                reject_table,
                flagged_df.filter(F.col("_reject").isNotNull()).select("_reject.*"),
            )
            yield flagged_df.filter("is_valid").select(*cols)

    def save_valid(
        self,
        name: str,
        reject_table: str,
        rows: DataFrame,
        raw_cols: Sequence[str],
        cols: Sequence[str],
    ) -> DataFrame:
        """Like :meth:`quarantining`, but write valid rows directly to ``name/is_valid=true``."""
        with preferring(self.spark, _WRITE_SETTINGS):
            flagged_df = self.save(
                name, _with_reject_columns(rows, raw_cols, cols), "is_valid"
            )
        self.save(reject_table, flagged_df.filter("NOT is_valid").select("_reject.*"))
        return flagged_df.filter("is_valid").select(*cols)


def _with_reject_columns(
    rows: DataFrame, raw_cols: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    is_valid = F.col("reason").isNull()
    reject_struct = F.when(~is_valid, F.struct(*raw_cols, "reason"))
    return rows.select(
        *cols, reject_struct.alias("_reject"), is_valid.alias("is_valid")
    )
