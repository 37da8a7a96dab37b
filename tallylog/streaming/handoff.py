"""Named, durable intermediate tables between the stages of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallylog.errors import StateLossError
from tallylog.sources.files import Folder
from tallylog.streaming.application import Application, NamedState
from tallylog.streaming.batch_table import BatchTable

_FIRST, _MANIFEST = "_first.json", "_files.json"


class Handoff(BatchTable):
    """A table one stage appends to and the next streams from, so each can stop independently.

    Batch IDs come from the writing query. A query with new state would restart at 0 and collide
    with existing batches, so a handoff is bound to the state of its writer. Its schema is also
    fixed, since a new column would read as null in older batches. Each batch has a file manifest
    so that readers can detect missing files.
    """

    KIND = "hand-off"

    def __init__(self, state: NamedState, writer: NamedState):
        super().__init__(
            state.folder / "records", StructType.fromDDL(state.definition["columns"])
        )
        self.state = state
        self._writer = writer

    @classmethod
    def declare(
        cls,
        app: Application,
        name: str,
        schema: StructType,
        source: NamedState | str | None,
        key: str | None = None,
    ) -> Handoff:
        """Register ``name``. Its writer is ``source`` if that is a named state, else itself."""
        writer = source if isinstance(source, NamedState) else None
        state = app.claim(
            name,
            kind=cls.KIND,
            key=key,
            columns=schema.toNullable().toDDL(),
            source=source,
            writer=writer and writer.name,
        )
        return cls(state, writer or state)

    @classmethod
    def open(cls, app: Application, name: str) -> Handoff:
        """Open the existing handoff ``name`` for reading."""
        state = app.find(name, cls.KIND)
        return cls(state, app.find(state.definition["writer"] or name))

    def hand_on(self, df: DataFrame, batch: int) -> bool:
        """Like :meth:`append`, but also write the metadata used by :meth:`require_intact`."""
        if not (self.state.folder / _FIRST).exists():
            self.state.folder.write_note(_FIRST, {"batch": batch})
        return self.append(df, batch, _write_manifest)

    def read_all(self) -> DataFrame:
        """Read every batch ever written. Raises ``StateLossError`` if any data is missing."""
        self.require_intact()
        return self.read()

    def require_intact(self, start_batch_id: int | None = None) -> int | None:
        """Check that batches from ``start_batch_id`` on are complete; return the next batch ID."""
        last_committed = self._writer.last_committed()
        batch_id = start_batch_id
        if batch_id is None:
            if not (first_batch_metadata := self.state.folder.read_note(_FIRST)):
                return None
            batch_id = first_batch_metadata["batch"]
        while self.has(batch_id) or (
            last_committed is not None and batch_id <= last_committed
        ):
            manifest = self.place(batch_id).read_note(_MANIFEST)
            if not manifest or not set(manifest["files"]) <= set(
                self.place(batch_id).children()
            ):
                raise StateLossError(
                    f"Batch {batch_id} of {self.state.name} is needed, but was purged or has lost a"
                    " file. Restore it, or read the input again under new names."
                )
            batch_id += 1
        return batch_id

    def stream(self, **options: str) -> DataFrame:
        """Stream the records, reporting each micro-batch's oldest input batch ID as a metric."""
        # An old batch may be purged during file listing. DataLossGuard detects any other loss.
        records = super().stream(ignoreMissingFiles="true", **options)
        return records.observe(self.state.identity, F.min("batch").alias("oldest"))

    def purge(self, query: StreamingQuery) -> None:
        """If ``query`` reads this handoff, delete this run's batches older than its last input."""
        progress = query.lastProgress
        metrics = progress and progress.observedMetrics.get(self.state.identity)
        if metrics and metrics["oldest"] is not None:
            self.discard_own(before=metrics["oldest"])


class DataLossGuard:
    """Fails the query of ``reader_state`` if unread records are missing from a handoff.

    A file stream cannot detect the loss of a file it never listed. Each micro-batch therefore
    records how far the handoff is known to have been read, and all later batches must be intact.
    """

    def __init__(self, handoff: Handoff, reader_state: NamedState):
        self._handoff = handoff
        self._reader = reader_state
        self._notes = reader_state.folder / "read"
        self._offered: int | None = None

    def begin(self) -> None:
        """Check that unread batches are intact. Call before the query starts."""
        last_committed = self._reader.last_committed()
        next_batch_id = self._handoff.require_intact(
            self._position_after(last_committed)
        )
        # A retried micro-batch reads its original input, not everything that is available now.
        self._offered = (
            next_batch_id if self._reader.last_begun() == last_committed else None
        )

    def confirm(self, batch: int) -> None:
        """Check for data loss and record the read position.

        Call after a micro-batch has read its input and before any of its output is visible.
        """
        start_batch_id = self._position_after(batch - 1)
        read_position, self._offered = (
            self._offered or start_batch_id,
            self._handoff.require_intact(start_batch_id),
        )
        if not (self._notes / f"{batch}.json").exists():
            self._notes.write_note(f"{batch}.json", {"next": read_position})

    def _position_after(self, batch: int | None) -> int | None:
        metadata = self._notes.read_note(f"{batch}.json")
        return metadata and metadata["next"]


def _write_manifest(batch: Folder) -> None:
    files = [name for name in batch.children() if name.endswith(".parquet")]
    batch.write_note(_MANIFEST, {"files": files})
