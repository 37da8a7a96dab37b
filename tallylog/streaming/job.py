"""A job is a pipeline of streaming queries, each with its own named state."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallylog.errors import StateLossError
from tallylog.functions.json_records import reporting_invalid_records
from tallylog.session import TIMESTAMP_SETTINGS, is_local, preferring, unless_set
from tallylog.sources.files import Folder
from tallylog.streaming.application import NamedState
from tallylog.streaming.handoff import Handoff, DataLossGuard

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_QUERY_SETTINGS = {
    # State never expires, so keep it on disk and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # An idle stage would otherwise list its handoff's files 100 times per second.
    "spark.sql.streaming.pollingDelay": "1s",
}
_IMMEDIATE_TRIGGER = "0 seconds"


@dataclass(frozen=True)
class Stage:
    """A streaming query, checkpointed in the folder of the state it writes."""

    state: NamedState
    writer: DataStreamWriter
    reading: DataLossGuard | None = None

    def start(self, **trigger) -> StreamingQuery:
        checkpoint = self.state.checkpoint
        start_marker = self.state.start_mark
        if start_marker.exists() and not checkpoint.exists():
            # Spark would restart at batch 0, whose output would be skipped as already written.
            raise StateLossError(
                f"{self.state.name} has lost its checkpoint. Give it a new name."
            )
        if self.reading:
            self.reading.begin()
        writer = self.writer.queryName(self.state.identity).trigger(**trigger)
        with unless_set(
            checkpoint.spark, {**_QUERY_SETTINGS, **_local_settings(checkpoint)}
        ):
            query = writer.start(checkpointLocation=checkpoint.path)
        start_marker.create()
        return query

    def drain(self) -> None:
        """Resume from the checkpoint, process all available input, and stop."""
        query = self.start(availableNow=True)
        try:
            with reporting_invalid_records():
                query.awaitTermination()
        finally:
            query.stop()


class Job:
    """Stages in pipeline order and the handoff tables that connect them."""

    def __init__(self, stages: Sequence[Stage], handoffs: Sequence[Handoff] = ()):
        self.stages = list(stages)
        self.handoffs = handoffs

    def drain(self, input_settings: Mapping[str, str] | None = None) -> None:
        """Drain each stage in order, leaving consistent state and no records in flight.

        ``input_settings`` are Spark config defaults for the first stage only, which reads the input.
        """
        first_stage, *downstream_stages = self.stages
        spark = first_stage.state.folder.spark
        with preferring(spark, TIMESTAMP_SETTINGS):
            with preferring(spark, input_settings or {}):
                first_stage.drain()
            for stage in downstream_stages:
                stage.drain()
        _drain_marker(first_stage.state, self.stages[-1].state.name).create()

    @contextmanager
    def running(self, interval: str = _IMMEDIATE_TRIGGER) -> Iterator[RunningJob]:
        """Run all stages concurrently until the context exits.

        The first stage triggers every ``interval``; the others trigger as soon as they have input.
        """
        queries: list[StreamingQuery] = []
        try:
            for stage in self.stages:
                queries.append(
                    stage.start(
                        processingTime=_IMMEDIATE_TRIGGER if queries else interval
                    )
                )
            with reporting_invalid_records():
                yield RunningJob(queries, self.handoffs)
        finally:
            for query in queries:
                query.stop()


@dataclass(frozen=True)
class RunningJob:
    """A handle to a job's active streaming queries."""

    queries: Sequence[StreamingQuery]
    handoffs: Sequence[Handoff]

    def catch_up(self) -> None:
        """Block until every stage has processed all available input."""
        for query in self.queries:
            query.processAllAvailable()

    def purge_handoffs(self) -> None:
        """Delete this run's handoff batches that the next stage has committed and advanced past."""
        for query in self.queries:
            for handoff in self.handoffs:
                handoff.purge(query)

    def wait(
        self,
        stop_event: threading.Event | None = None,
        callbacks: Sequence[Callable[[], None]] = (),
    ) -> None:
        """Block until ``stop_event`` is set or a stage stops, raising that stage's error, if any.

        Runs ``callbacks`` every few seconds while waiting.
        """
        while not any(query.awaitTermination(1) for query in self.queries):
            if stop_event is not None and stop_event.is_set():
                return
            for callback in callbacks:
                callback()


def require_drained(source_state: NamedState, target_name: str) -> None:
    """Raise unless all input read by a job's first stage has been drained into ``target_name``."""
    if (
        source_state.last_begun() is not None
        and not _drain_marker(source_state, target_name).exists()
    ):
        raise StateLossError(
            f"Records may be under way to {target_name}. Drain the job first."
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently to make use of idle cores."""
    # The threads inherit the caller's job group, so stopping its query cancels them too.
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        for future in [pool.submit(wrap_target(action)) for action in actions]:
            future.result()


def _drain_marker(source_state: NamedState, target_name: str) -> Folder:
    return (
        source_state.folder
        / "drained_into"
        / target_name
        / f"batch={source_state.last_begun()}"
    )


def _local_settings(checkpoint: Folder) -> dict[str, str]:
    """Return Spark config defaults that apply only in local mode."""
    if not is_local(checkpoint.spark):
        return {}
    # State partitions are never coalesced, and Spark defaults to 200.
    num_cores = checkpoint.spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.shuffle.partitions": str(num_cores),
        "spark.sql.streaming.pollingDelay": "50ms",
    }
    if checkpoint.is_on_local_disk():
        # On a local disk, the default manager spawns several processes for each file it renames.
        settings["spark.sql.streaming.checkpointFileManagerClass"] = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
    return settings
