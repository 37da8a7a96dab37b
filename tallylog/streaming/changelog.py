"""A durable changelog from which a job's state stores can be rebuilt."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tallylog.functions.binary import encode_count, encode_text
from tallylog.operators.changelogs import by_key_checksum
from tallylog.sources.files import Folder
from tallylog.sources.tables import SCHEMAS
from tallylog.streaming.application import NamedState
from tallylog.streaming.batch_table import SEED_BATCH, BatchTable


class Store(Protocol):
    state: NamedState

    def changes(self, batch_id: int) -> DataFrame:
        """Return ``msg_key`` and the new ``msg_value`` of keys changed by a batch or the seed."""


class Changelog:
    """One binary upsert log per store name, in the schema that the changelog jobs read.

    A key always maps to the same partition, and ``seq`` increases across batches. A store that
    reuses an earlier store's name appends to its log, so it must start from that log's contents.
    """

    def __init__(self, spark: SparkSession, path: str, partitions: int = 24):
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(SCHEMAS["store_changelog"])
        self._partitions = partitions
        self._next_seq: dict[str, int] = {}

    def follow(self, store: Store, last_batch_id: int) -> None:
        """Append the changes of all unlogged batches up to and including ``last_batch_id``."""
        name = store.state.name
        generation = store.state.generation
        log = BatchTable(self._folder / name / f"generation={generation}", self._schema)
        if log.has(last_batch_id - 1):
            first_batch_id = last_batch_id
        elif any(
            other < generation for other in (self._folder / name).numbered("generation")
        ):
            first_batch_id = 0
        else:
            first_batch_id = SEED_BATCH
        for batch_id in range(first_batch_id, last_batch_id + 1):
            if not log.has(batch_id):
                start_offset = self._next_seq.get(name) or _next_offset(
                    self.read(name), 0
                )
                log.append(
                    self._records(name, store.changes(batch_id), start_offset), batch_id
                )
                self._next_seq[name] = _next_offset(log.read([batch_id]), start_offset)

    def read(self, store: str | None = None) -> DataFrame:
        """Read the changelog of one store, or of all stores by default."""
        folder = self._folder / store if store else self._folder
        reader = folder.spark.read.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(folder.create().path)

    def _records(
        self, name: str, changes_df: DataFrame, start_offset: int
    ) -> DataFrame:
        is_count = changes_df.schema["msg_value"].dataType == LongType()
        return changes_df.select(
            F.lit(name).alias("store"),
            by_key_checksum(F.col("msg_key"), self._partitions).alias("part_no"),
            (start_offset + F.monotonically_increasing_id()).alias("seq"),
            F.current_timestamp().alias("ts"),
            F.col("msg_key").cast("string"),
            (encode_count if is_count else encode_text)("msg_value").alias("msg_value"),
        )


def _next_offset(log_df: DataFrame, default: int) -> int:
    return log_df.agg(F.max("seq") + 1).first()[0] or default
