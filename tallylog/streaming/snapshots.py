"""Full snapshots of a keyed table, sorted by key so that lookups can skip files."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylog.operators.upserts import get_latest_records
from tallylog.sources.files import Folder
from tallylog.sources.tables import empty_table
from tallylog.streaming.batch_table import BatchTable


class Snapshots(BatchTable):
    """Snapshots stored by batch ID, each with per-file min/max key statistics."""

    def __init__(self, folder: Folder, schema: StructType, rows_per_file: int):
        super().__init__(
            folder / "snapshots", schema, maxRecordsPerFile=str(rows_per_file)
        )
        key_type = schema["msg_key"].dataType
        range_schema = (
            StructType()
            .add("file", "string")
            .add("low", key_type)
            .add("high", key_type)
        )
        self._ranges = BatchTable(folder / "key_ranges", range_schema)

    def take(self, records_df: DataFrame, batch_id: int) -> None:
        """Write the latest record per key. Each key has only a few records, so there is no skew."""
        latest_df = get_latest_records(records_df.repartitionByRange("msg_key"))
        self.append(latest_df.sortWithinPartitions("msg_key"), batch_id)
        by_file = self.read([batch_id]).groupBy(
            F.col("_metadata.file_name").alias("file")
        )
        ranges_df = by_file.agg(
            F.min("msg_key").alias("low"), F.max("msg_key").alias("high")
        )
        self._ranges.append(ranges_df, batch_id)

    def read_keys(self, batch_id: int, sorted_keys: Sequence) -> DataFrame:
        """Read the snapshot files that may contain any of ``sorted_keys``."""
        if not self._ranges.has(batch_id):
            return self.read([batch_id]).drop("batch")
        spark, paths = self.folder.spark, []
        for file_name, min_key, max_key, _ in self._ranges.read([batch_id]).collect():
            index = bisect_left(sorted_keys, min_key)
            if index < len(sorted_keys) and sorted_keys[index] <= max_key:
                paths.append((self.place(batch_id) / file_name).path)
        if not paths:
            return empty_table(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def discard_own(self, before: int) -> None:
        super().discard_own(before)
        self._ranges.discard_own(before)
