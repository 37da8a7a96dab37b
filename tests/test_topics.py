"""Tests for Kafka topic sources and sinks, using a file-backed fake Kafka connector."""

import time
import uuid
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tallylog.plans.live_counts import deliveries_per_item_live_topics
from tallylog.sources.topics import Topic, decode_log
from tallylog.streaming.counting import CountJob
from tallylog.streaming.sinks import FolderSink, TopicSink, sink_at
from tests.support import (
    START,
    SAMPLE_BOOKINGS,
    SAMPLE_COUNTS,
    SAMPLE_REFERENCES,
    as_dict,
    collect_tuples,
)


@pytest.fixture(scope="module")
def connector(spark):
    """Register a fake Kafka data source and return its format name.

    It uses the real connector's columns and options. Each topic is stored as
    Parquet files in the directory ``<servers>/<name>``.
    """

    def get_topic_dir(options, topic_option):
        return Path(options["kafka.bootstrap.servers"], options[topic_option])

    def read_records(options):
        assert options["startingOffsets"] == "earliest"
        return [
            tuple(r.values())
            for r in pq.read_table(get_topic_dir(options, "subscribe")).to_pylist()
        ]

    class OptionsMixin:
        def __init__(self, options):
            self.options = options

    class FakeKafkaReader(OptionsMixin, DataSourceReader):
        def read(self, partition):
            return iter(read_records(self.options))

    class FakeKafkaStreamReader(OptionsMixin, SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            rows = read_records(self.options)
            return iter(rows[start["next"] :]), {"next": len(rows)}

        def readBetweenOffsets(self, start, end):
            return iter(read_records(self.options)[start["next"] : end["next"]])

    class FakeKafkaWriter(OptionsMixin, DataSourceWriter):
        def write(self, iterator):
            metadata = {"partition": 0, "offset": time.time_ns(), "timestamp": START}
            if rows := [row.asDict() | metadata for row in iterator]:
                output_path = (
                    get_topic_dir(self.options, "topic") / f"{uuid.uuid4().hex}.parquet"
                )
                pq.write_table(pa.Table.from_pylist(rows), output_path)
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"

        def reader(self, schema):
            return FakeKafkaReader(self.options)

        def simpleStreamReader(self, schema):
            return FakeKafkaStreamReader(self.options)

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    return FakeKafkaDataSource.name()


def test_parses_topic_and_sink_uris(spark):
    topic = Topic.at("kafka://a:9092,b:9092/clicks", startingOffsets="latest")
    assert (topic.servers, topic.name, topic.connector) == (
        "a:9092,b:9092",
        "clicks",
        "kafka",
    )
    assert topic.read_options(spark)["startingOffsets"] == "latest"
    assert sink_at(spark, "kafka://a:9092/out") == TopicSink(Topic("a:9092", "out"))
    assert isinstance(sink_at(spark, "hdfs://cluster/out"), FolderSink)
    with pytest.raises(ValueError):
        Topic.at("kafka://no-topic:9092")


def test_count_job_reads_and_writes_topics(spark, app, connector, tmp_path):
    for name in ("in", "out"):
        (tmp_path / name).mkdir()
    messages = [
        ("é".encode(), b"/"),
        ("é".encode(), b"/"),
        (b"\xff", b"/"),
        (None, b"/"),
        (b"k", None),
    ]
    rows = [
        {
            "key": key,
            "value": value,
            "partition": 3,
            "offset": offset,
            "timestamp": START,
        }
        for offset, (key, value) in enumerate(messages)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "in" / "0.parquet")
    source, target = (
        Topic(str(tmp_path), name, connector=connector) for name in ("in", "out")
    )

    assert collect_tuples(decode_log(source.read(spark)))[1] == (3, 1, START, "é", "/")
    clicks_df = decode_log(source.stream(spark))
    with CountJob(app, clicks_df, TopicSink(target), "COUNTS").running() as job:
        job.catch_up()
    published = pq.read_table(tmp_path / "out", columns=["key", "value"])
    assert as_dict(published) == {
        "é".encode(): (2).to_bytes(8),
        "\N{REPLACEMENT CHARACTER}".encode(): (1).to_bytes(8),
    }


def test_deliveries_per_item_with_topic_sources_and_sink(
    spark, connector, tmp_path, monkeypatch
):
    def parse_fake_topic(location, parse=Topic.at):
        return replace(parse(location), servers=str(tmp_path), connector=connector)

    monkeypatch.setattr(Topic, "at", parse_fake_topic)
    topics = {"bookings": SAMPLE_BOOKINGS, "references": SAMPLE_REFERENCES, "sink": []}
    columns = ["key", "value", "partition", "offset", "timestamp"]
    for name, records in topics.items():
        (tmp_path / name).mkdir()
        for partition, offset, ts, key, value in records:
            key_value_arrays = [pa.array([text], pa.binary()) for text in (key, value)]
            message_table = pa.table(
                [*key_value_arrays, [partition], [offset], [ts]], columns
            )
            pq.write_table(message_table, tmp_path / name / f"{offset}.parquet")
    topic_uris = {name: f"kafka://broker:9092/{name}" for name in topics}
    assert (
        as_dict(deliveries_per_item_live_topics(spark, "unused", **topic_uris))
        == SAMPLE_COUNTS
    )
