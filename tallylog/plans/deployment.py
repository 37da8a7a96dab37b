"""Directory layout for the state and output of a streaming job over stored logs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallylog.errors import TallylogError
from tallylog.sources.output import Output
from tallylog.streaming.application import Application
from tallylog.streaming.sinks import FolderSink

log = logging.getLogger(__name__)


class Deployment:
    """The ``state``, ``replay``, ``updates`` and ``quarantine`` directories under ``output``.

    All progress is persisted there, so a job restarted with the same directory resumes where it
    stopped without double counting. Explicit state names are required by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        app_id: str,
        require_names: bool = True,
        state: str = "state",
    ):
        self.out = Output(spark, output)
        self.app = Application(spark, app_id, self.out.path(state), require_names)
        self.replay = self.out.folder / "replay"
        self.updates = self.sink("updates")
        self.quarantine = self.sink("quarantine")

    def sink(self, name: str) -> FolderSink:
        return FolderSink(self.out.spark, self.out.path(name))

    def once(self, name: str, build: Callable[[Output], object]) -> str:
        """Populate directory ``name`` with ``build`` unless already built, and return its path."""
        folder = self.out.folder / name
        return folder.build_once(
            lambda staging: build(Output(staging.spark, staging.path))
        ).path

    def counts_so_far(self, name: str, key: str) -> DataFrame:
        """Return a snapshot of the published counts, taken on the first call with ``name``."""
        snapshot_path = self.once(
            name, lambda out: out.save("counts", self.updates.latest(key))
        )
        return self.out.spark.read.parquet(f"{snapshot_path}/counts")


@contextmanager
def expect_refusal(kind: type[TallylogError]) -> Iterator[None]:
    """Expect the block to raise ``kind``. Log the exception, or fail if none is raised."""
    try:
        yield
    except kind as exc:
        log.info("Refused, as it must be: %s", exc)
    else:
        raise TallylogError(
            f"A step that should have raised {kind.__name__} was accepted"
        )
