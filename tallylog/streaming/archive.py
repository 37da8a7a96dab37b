"""Archive a raw copy of a stream for reprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.functions.times import utc_day
from tallylog.sources.tables import get_origin
from tallylog.streaming.application import Application
from tallylog.streaming.job import Job, Stage


class ArchiveJob(Job):
    """Append every row, unchanged and exactly once, to a Parquet table partitioned by UTC ``day``.

    Each batch writes at most ``files_per_day`` files per partition, regardless of the number of
    input tasks. A high-volume day is still written by that many tasks in parallel.
    """

    def __init__(
        self,
        app: Application,
        log: DataFrame,
        path: str,
        name: str | None = None,
        files_per_day: int = 64,
    ):
        name = app.resolve_names({"archive": name}, path)["archive"]
        dated_df = log.withColumn("day", utc_day("ts"))
        self._reader = app.spark.read.schema(dated_df.schema)
        self._path = path
        # Salt by input partition ID: unlike a hash of the log position, it also spreads duplicates.
        salted_df = dated_df.withColumn("_lane", F.spark_partition_id() % files_per_day)
        writer = (
            salted_df.repartition("day", "_lane")
            .drop("_lane")
            .writeStream.partitionBy("day")
        )
        state = app.claim(name, get_origin(log), kind="archive", path=path)
        super().__init__([Stage(state, writer.format("parquet").option("path", path))])

    def read(self) -> DataFrame:
        """Read the archive, excluding files from uncommitted batches."""
        return self._reader.parquet(self._path)
