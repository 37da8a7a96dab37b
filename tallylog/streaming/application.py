"""Stable names for streaming state.

Spark locates a query's state by checkpoint directory and operator position. By default it starts
with empty state when the directory changes, and mixes old and new counts when the grouping changes.
To prevent this, each store and hand-off has its own directory, ``<state_dir>/<app_id>/<name>``,
with a metadata file defining it. A job that reuses a name with a different definition is rejected.
"""

from __future__ import annotations

import re
import time
import warnings
import zlib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from tallylog.errors import StateMismatchError, UnnamedStateError, UnnamedStateWarning
from tallylog.operators.renames import AUTOMATIC_PREFIX
from tallylog.sources.files import Folder

_METADATA_FILE = "_state.json"
_LEGAL_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


@dataclass(frozen=True)
class NamedState:
    """A store or hand-off. The increasing ``generation`` distinguishes it from earlier ones."""

    name: str
    folder: Folder
    generation: int
    definition: Mapping[str, str | int | None]

    @property
    def identity(self) -> str:
        return f"{self.name}@{self.generation}"

    @property
    def checkpoint(self) -> Folder:
        """The checkpoint directory of the query that writes this state."""
        return self.folder / "checkpoint"

    @property
    def start_mark(self) -> Folder:
        """A marker path that exists once the query has been started."""
        return self.folder / "started"

    def last_begun(self) -> int | None:
        """Return the latest batch ID in the query's offset log."""
        return self._last_in("offsets")

    def last_committed(self) -> int | None:
        """Return the latest batch ID in the query's commit log."""
        return self._last_in("commits")

    def _last_in(self, log_name: str) -> int | None:
        names = (self.checkpoint / log_name).children()
        return max((int(name) for name in names if name.isdigit()), default=None)


@dataclass(frozen=True)
class Application:
    """Defines where jobs store their state and whether all state must be explicitly named."""

    spark: SparkSession
    app_id: str
    state_dir: str
    require_names: bool = False

    def resolve_names(
        self, names: Mapping[str, str | None], topology: str
    ) -> dict[str, str]:
        """Validate each role's name before any I/O, and generate the missing names.

        Generated names are derived from ``topology``, a description of the job's steps. They
        survive a restart but not a job change, so one error or warning lists all unnamed roles.
        """
        explicit = [name for name in names.values() if name is not None]
        for name in explicit:
            _validate_name(name)
        if len(set(explicit)) < len(explicit):
            raise ValueError(
                f"Each store and hand-off needs a name of its own, got {explicit}"
            )

        fingerprint = f"{zlib.crc32(topology.encode()):010d}"
        generated = {
            role: f"{AUTOMATIC_PREFIX}{role}-{fingerprint}"
            for role, name in names.items()
            if name is None
        }
        if generated:
            message = (
                f"Application {self.app_id} has no name for: {', '.join(generated)}. Automatic"
                " names change when the job is edited, and their state is then left behind."
            )
            if self.require_names:
                raise UnnamedStateError(message)
            assignments = ", ".join(
                f"{role} is {name}" for role, name in generated.items()
            )
            warnings.warn(
                f"{message} For now, {assignments}.", UnnamedStateWarning, stacklevel=3
            )
        return {**names, **generated}

    def claim(
        self, name: str, source: NamedState | str | None, **definition: str | int | None
    ) -> NamedState:
        """Create the state ``name``, or resume it if the saved ``definition`` matches.

        The definition includes ``source``: upstream state or an input's origin. Spark would treat
        everything in a different source as new data, even if the records were the same.
        """
        definition["source"] = (
            source.identity if isinstance(source, NamedState) else source
        )
        folder = self._folder(name)
        metadata = folder.read_note(_METADATA_FILE)
        if metadata is None:
            metadata = {"generation": time.time_ns(), "definition": definition}
            folder.write_note(_METADATA_FILE, metadata)
        saved_definition = metadata["definition"]
        if saved_definition != definition:
            changes = "; ".join(
                f"{key} was {saved_definition.get(key)!r} and is now {definition.get(key)!r}"
                for key in sorted({*saved_definition, *definition})
                if saved_definition.get(key) != definition.get(key)
            )
            raise StateMismatchError(
                f"Cannot resume {name}: {changes}. Give it a new name."
            )
        return NamedState(name, folder, **metadata)

    def find(self, name: str, kind: str | None = None) -> NamedState:
        """Look up the saved state ``name``, independently of the job that wrote it."""
        folder = self._folder(name)
        metadata = folder.read_note(_METADATA_FILE)
        if metadata is None:
            raise StateMismatchError(
                f"No state {name} in {self.app_id}, only {self.names()}"
            )
        if kind not in (None, metadata["definition"]["kind"]):
            raise StateMismatchError(
                f"{name} is a {metadata['definition']['kind']}, not a {kind}"
            )
        return NamedState(name, folder, **metadata)

    def names(self) -> list[str]:
        """List the names of all saved state."""
        return self._root.children()

    @property
    def _root(self) -> Folder:
        return Folder(self.spark, self.state_dir) / _validate_name(self.app_id)

    def _folder(self, name: str) -> Folder:
        return self._root / _validate_name(name)


def require_columns(name: str, df: DataFrame, fields: Iterable[StructField]) -> None:
    """Raise unless ``df`` has the column names and types required by the state ``name``."""
    required = [(field.name, field.dataType.simpleString()) for field in fields]
    if not set(required) <= set(df.dtypes):
        expected, actual = (
            ", ".join(map(" ".join, dtypes)) for dtypes in (required, df.dtypes)
        )
        raise StateMismatchError(
            f"Cannot start {name} from ({actual}): it needs ({expected})."
        )


def _validate_name(name: str) -> str:
    if not _LEGAL_NAME.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a name: use letters, digits, '.', '_' and '-'"
        )
    return name
