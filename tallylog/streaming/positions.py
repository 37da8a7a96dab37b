"""Export and restore a query's source offsets so that another query can resume from them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from tallylog.errors import StateMismatchError
from tallylog.sources.files import Folder
from tallylog.streaming.application import NamedState

_OFFSETS, _NOTE = "offsets", "_reader.json"


@dataclass(frozen=True)
class ReadPositions:
    """A query's ``checkpoint`` and the ``definition`` of the state it belongs to."""

    checkpoint: Folder
    definition: Mapping[str, str | int | None]

    @classmethod
    def of(cls, reader_state: NamedState) -> ReadPositions:
        """Return a stopped query's offsets without copying its checkpoint."""
        return cls(reader_state.checkpoint, reader_state.definition)

    @classmethod
    def load(cls, folder: Folder) -> ReadPositions | None:
        """Load the offsets from an export, or return None if it has none."""
        checkpoint = folder / _OFFSETS
        definition = folder.read_note(_NOTE) or {}
        return cls(checkpoint, definition) if checkpoint.exists() else None

    def save(self, folder: Folder) -> ReadPositions:
        """Start an export by writing the offsets to ``folder``.

        Offsets are written first so that a partial export is never mistaken for one without them.
        """
        if (folder / _NOTE).exists() or (folder / _OFFSETS).exists():
            raise StateMismatchError(f"{folder.path} already holds an export")
        folder.write_note(_NOTE, dict(self.definition))
        self.checkpoint.copy(folder / _OFFSETS, without="state")
        return ReadPositions(folder / _OFFSETS, self.definition)

    def require_fit(self, **definition: str | None) -> None:
        """Raise if any given field differs from the saved definition.

        A different ``source`` would otherwise be read from the beginning.
        """
        for field, requested in definition.items():
            if (saved := self.definition.get(field, requested)) != requested:
                raise StateMismatchError(
                    f"Cannot start from this state: its {field} was {saved!r} and is now {requested!r}."
                )

    def hand_to(self, reader_state: NamedState) -> None:
        """Copy these offsets to a stateless query's checkpoint, unless it has already started."""
        if not (reader_state.start_mark.exists() or reader_state.checkpoint.exists()):
            self.checkpoint.copy(reader_state.checkpoint, without="state")
