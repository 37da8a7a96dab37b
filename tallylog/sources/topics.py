"""Kafka topics as logs. Requires the ``spark-sql-kafka-0-10`` package on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.functions.binary import decode_text
from tallylog.sources.tables import (
    BINARY_LOG_SCHEMA,
    ENVELOPE,
    TEXT_LOG_SCHEMA,
    stream_files,
    with_origin,
)

_SCHEME = "kafka://"


@dataclass(frozen=True)
class Topic:
    """A Kafka topic. ``options``, e.g. security or rate limits, are passed to the connector."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    @classmethod
    def at(cls, location: str, **options: str) -> Topic | None:
        """Parse a ``kafka://host:port[,host:port]/name`` URI. Return None for other schemes."""
        if not location.startswith(_SCHEME):
            return None
        servers, _, name = location.removeprefix(_SCHEME).partition("/")
        if not servers or not name:
            raise ValueError(f"Expected {_SCHEME}host:port/topic, got {location!r}")
        return cls(servers, name, options)

    def read_options(self, spark: SparkSession) -> dict[str, str]:
        """By default a new job reads from the beginning, and a busy partition in several tasks."""
        num_tasks = str(spark.sparkContext.defaultParallelism)
        return self._options(
            subscribe=self.name, startingOffsets="earliest", minPartitions=num_tasks
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current contents as a binary log."""
        return _to_envelope(
            spark.read.load(format=self.connector, **self.read_options(spark))
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming binary log."""
        kafka_df = spark.readStream.load(
            format=self.connector, **self.read_options(spark)
        )
        return with_origin(_to_envelope(kafka_df), f"topic {self.name}")

    def append(self, df: DataFrame) -> None:
        """Publish binary ``msg_key`` and ``msg_value`` with at-least-once delivery."""
        kafka_df = df.select("msg_key", "msg_value").toDF("key", "value")
        kafka_df.write.save(
            format=self.connector, mode="append", **self._options(topic=self.name)
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def read_log(spark: SparkSession, location: str, **options: str) -> DataFrame:
    """Read a text log from a topic (``kafka://...``) or from Parquet files."""
    if topic := Topic.at(location, **options):
        return decode_log(topic.read(spark))
    return spark.read.schema(TEXT_LOG_SCHEMA).options(**options).parquet(location)


def stream_log(spark: SparkSession, location: str, **options: str) -> DataFrame:
    """Like :func:`read_log`, but return a streaming DataFrame."""
    if topic := Topic.at(location, **options):
        return decode_log(topic.stream(spark))
    return stream_files(spark, location, TEXT_LOG_SCHEMA, **options)


def stream_binary_log(spark: SparkSession, location: str, **options: str) -> DataFrame:
    """Like :func:`stream_log`, for a log with binary keys and values."""
    if topic := Topic.at(location, **options):
        return topic.stream(spark)
    return stream_files(spark, location, BINARY_LOG_SCHEMA, **options)


def decode_log(log_df: DataFrame) -> DataFrame:
    """Decode a binary log's keys and values as UTF-8."""
    return log_df.withColumns(
        {name: decode_text(name) for name in ("msg_key", "msg_value")}
    )


def _to_envelope(kafka_df: DataFrame) -> DataFrame:
    partition = F.col("partition").cast("long")
    return kafka_df.select(partition, "offset", "timestamp", "key", "value").toDF(
        *ENVELOPE
    )
