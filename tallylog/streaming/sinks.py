"""Output sinks for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallylog.operators.counts import encode_counts
from tallylog.operators.upserts import get_latest_records
from tallylog.sources.files import Folder
from tallylog.sources.topics import Topic
from tallylog.streaming.application import NamedState
from tallylog.streaming.batch_table import BatchTable

_ORDER = ("generation", "batch")

Publisher = Callable[[DataFrame, int], object]


class Sink(Protocol):
    def publisher(self, updates_df: DataFrame, state: NamedState) -> Publisher:
        """Return a micro-batch writer for updates to ``state`` (key column, then count ``n``)."""


class FolderSink:
    """An exactly-once Parquet log, partitioned as ``generation=G/batch=N``.

    Batch IDs reset when a job switches to new state. The state's generation separates its updates
    from older ones and ensures they sort later.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._schema: StructType | None = None

    def table(self, state: NamedState, schema: StructType) -> BatchTable:
        """Return the generation partition that the query for ``state`` writes to."""
        self._schema = (
            StructType(list(schema)).add("generation", "long").add("batch", "long")
        )
        return BatchTable(
            self.folder.create() / f"generation={state.generation}", schema
        )

    def publisher(self, updates_df: DataFrame, state: NamedState) -> Publisher:
        return self.table(state, updates_df.schema).append

    def read(self) -> DataFrame:
        """Read all rows published so far, including the ``generation`` and ``batch`` columns."""
        reader = self.folder.spark.read
        log_df = (reader.schema(self._schema) if self._schema else reader).parquet(
            self.folder.path
        )
        # Spark treats two reads of the same path as the same relation, even if files were added in
        # between. Filtering on the current high-water mark distinguishes this read from later ones.
        generation = max(self.folder.numbered("generation"), default=0)
        batch_id = max(
            (self.folder / f"generation={generation}").numbered("batch"), default=-1
        )
        return log_df.filter(
            f"generation < {generation} OR (generation = {generation} AND batch <= {batch_id})"
        )

    def latest(self, key: str) -> DataFrame:
        """Return the latest published row for each key."""
        return get_latest_records(self.read(), [key], _ORDER).drop(*_ORDER)


class BinaryFolderSink(FolderSink):
    """A :class:`FolderSink` that stores the same encoded records a :class:`TopicSink` sends."""

    def publisher(self, updates_df: DataFrame, state: NamedState) -> Publisher:
        key = updates_df.columns[0]
        append = super().publisher(encode_counts(updates_df, key), state)
        return lambda batch_df, batch_id: append(encode_counts(batch_df, key), batch_id)


@dataclass(frozen=True)
class TopicSink:
    """An at-least-once Kafka sink for encoded counts. Counts are totals, so duplicates are safe."""

    topic: Topic

    def publisher(self, updates_df: DataFrame, state: NamedState) -> Publisher:
        return lambda batch_df, _: self.topic.append(
            encode_counts(batch_df, updates_df.columns[0])
        )


def sink_at(spark: SparkSession, location: str, **options: str) -> Sink:
    """Create a sink for a Kafka topic (``kafka://...``) or a directory path."""
    topic = Topic.at(location, **options)
    return TopicSink(topic) if topic else FolderSink(spark, location)
