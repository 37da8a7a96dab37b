"""Exactly-once appends from ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallylog.sources.files import Folder, TempFolder
from tallylog.sources.tables import empty_table

# Batch ID reserved for a store's initial state.
SEED_BATCH = -1


class BatchTable:
    """A Parquet table with one ``batch=N`` partition per micro-batch.

    Each batch is written to a hidden staging directory and then renamed, so readers never see a
    partial batch and retries are idempotent. Like Spark's own checkpoints, this relies on a file
    system with atomic renames.
    """

    def __init__(self, folder: Folder, schema: StructType, **write_options: str):
        self.folder = folder
        self.schema = schema
        self._write_options = write_options
        self._sizes: dict[int, int] = {}
        self._schema_with_batch = StructType(list(schema)).add("batch", "long")
        self._written: dict[int, TempFolder] = {}

    def place(self, batch_id: int) -> Folder:
        return self.folder / f"batch={batch_id}"

    def has(self, batch_id: int) -> bool:
        return self.place(batch_id).exists()

    def size(self, batch_id: int) -> int:
        """Return the size in bytes of a written batch."""
        if batch_id not in self._sizes:
            self._sizes[batch_id] = self.place(batch_id).size()
        return self._sizes[batch_id]

    def batches(self) -> list[int]:
        return self.folder.numbered("batch")

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        pre_commit: Callable[[Folder], None] | None = None,
    ) -> bool:
        """Write the batch unless it already exists, and return whether it was written.

        ``pre_commit`` receives the staging directory before the rename, and may add files or raise.
        """
        if self.has(batch_id):
            return False
        staging_dir = TempFolder(self.folder, "_draft")
        try:
            df.select(*self.schema.names).write.options(**self._write_options).parquet(
                staging_dir.path
            )
            if pre_commit:
                pre_commit(staging_dir)
            staging_dir.rename(self.place(batch_id))
        except Exception:
            staging_dir.discard()
            raise
        self._written[batch_id] = staging_dir
        return True

    def discard_own(self, before: int) -> None:
        """Delete earlier batches written by this instance. Batches from other runs are kept."""
        for batch_id in [
            batch_id for batch_id in list(self._written) if batch_id < before
        ]:
            self._written.pop(batch_id).discard()

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given existing batches (all by default), including the ``batch`` column."""
        spark = self.folder.spark
        schema = self._schema_with_batch
        paths = [
            self.place(n).path
            for n in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return empty_table(spark, schema)
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def stream(self, **options: str) -> DataFrame:
        """Read the table as a stream of complete batches, including the ``batch`` column."""
        reader = self.folder.spark.readStream.schema(self._schema_with_batch).options(
            **options
        )
        return reader.parquet(self.folder.create().path)
