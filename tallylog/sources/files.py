"""Directory operations on the cluster's file system, using Hadoop's ``FileSystem`` API."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A path on shared storage. Handles paths and small metadata files, never row data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_on_local_disk(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def uri(self) -> str:
        """Return the normalized, fully qualified URI."""
        return self._fs.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def create(self) -> Folder:
        self._fs.mkdirs(self._path)
        return self

    def children(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def numbered(self, partition_col: str) -> list[int]:
        """Return the values of the ``<partition_col>=N`` subdirectories in ascending order."""
        parts = (name.partition("=") for name in self.children())
        return sorted(int(value) for name, _, value in parts if name == partition_col)

    def rename(self, target: Folder) -> None:
        """Rename this path. ``target`` must not exist, but its parent directory must."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def build_once(self, populate: Callable[[Folder], object]) -> Folder:
        """If this directory is missing, populate a staging directory and rename it into place."""
        if not self.exists():
            self._build(populate)
        return self

    def build_again(
        self, populate: Callable[[Folder], object], archive_dir: Folder
    ) -> None:
        """Stage a replacement for this directory and move the old to ``archive_dir/version=N``."""

        def populate_and_archive(staging_dir: Folder) -> None:
            populate(staging_dir)
            version = max(archive_dir.create().numbered("version"), default=0) + 1
            self.rename(archive_dir / f"version={version}")

        self._build(populate_and_archive)

    def _build(self, populate: Callable[[Folder], object]) -> None:
        staging_dir = TempFolder(
            Folder(self.spark, self._path.getParent().toString()), "_draft"
        )
        try:
            populate(staging_dir)
            staging_dir.rename(self)
        except Exception:
            staging_dir.discard()
            raise

    def copy(self, target: Folder, without: str) -> None:
        """Copy a directory of small files to ``target``, excluding the child named ``without``.

        An existing ``target`` is left unchanged.
        """
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")

        def copy_children(staging_dir: Folder) -> None:
            staging_dir.create()
            for name in set(self.children()) - {without}:
                src, dst = self / name, staging_dir / name
                file_util.copy(
                    src._fs, src._path, dst._fs, dst._path, False, src._fs.getConf()
                )

        if not self.exists():
            raise FileNotFoundError(self.path)
        target.build_once(copy_children)

    def read_note(self, name: str) -> dict | None:
        """Read the JSON file ``name`` in this directory, or return None if it does not exist."""
        json_file = self / name
        if not json_file.exists():
            return None
        stream = self._fs.open(json_file._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_note(self, name: str, content: dict) -> None:
        """Atomically create the JSON file ``name``."""
        staging_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(staging_file._path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        staging_file.rename(self / name)


class TempFolder(Folder):
    """A uniquely named temporary directory. The library never deletes any other kind."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def rename(self, target: Folder) -> None:
        super().rename(target)
        self.path, self._path = target.path, target._path

    def discard(self) -> None:
        self._fs.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._fs.deleteOnExit(self._path)
