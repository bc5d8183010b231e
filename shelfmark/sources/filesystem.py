"""Hadoop FileSystem helpers for operations that DataFrame readers and writers don't provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

VERSIONS_DIR = "_versions"


class Location:
    """A file or directory on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def publish_text(self, text: str) -> None:
        self.publish(text.encode("utf-8"))

    def publish(self, content: bytes) -> None:
        """Create this file atomically by renaming a temporary file. It must not already exist."""
        temp_path = self._new_path(self._path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def move_to(self, path: str) -> None:
        """Move this file or directory within its file system. ``path`` must not already exist."""
        target = self._new_path(path)
        if self._fs.exists(target):
            raise FileExistsError(path)
        if not self._fs.rename(self._path, target):
            raise OSError(f"Could not move {self._path.toString()} to {path}")

    def make_temporary_folder(self) -> None:
        """Create this directory and mark it for deletion on exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove_temporary_folder(self) -> None:
        """Delete this directory now, only if ``make_temporary_folder`` created it in this run."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)


@contextmanager
def superseding(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an unused output path whose contents become the dataset at ``path`` on success.

    An existing dataset stays in place until the ``with`` block succeeds, then is archived in a
    sibling ``_versions`` directory, which Spark's readers ignore. Nothing is ever deleted.
    """
    current = Location(spark, path)
    if not current.exists():
        yield path
        return
    parent_dir, _, name = path.rpartition("/")
    version_id = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    temp_path, backup_path = (
        f"{parent_dir}/{VERSIONS_DIR}/{name}-{version_id}.{suffix}"
        for suffix in ("draft", "earlier")
    )
    yield temp_path
    current.move_to(backup_path)
    Location(spark, temp_path).move_to(path)
