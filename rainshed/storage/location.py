"""Path abstraction for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rainshed.errors import WriteConflictError


@dataclass(frozen=True)
class Location:
    """A file or directory path for metadata operations. Table data is only written by Spark."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute_uri(self) -> str:
        """Return the fully qualified URI, resolved against the working directory."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def _entries(self, pattern: str):
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return self._system.listStatus(self._path, glob_filter) if self.exists() else []

    def count_entries(self, pattern: str) -> int:
        """Count the entries matching a glob pattern, or return 0 if the directory is missing."""
        return len(self._entries(pattern))

    def entry_names(self, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries matching a glob pattern."""
        return sorted(entry.getPath().getName() for entry in self._entries(pattern))

    def size_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def create_text(self, text: str, via: Location) -> None:
        """Create this file atomically, using ``via`` as the staging directory."""
        temp_path = via / f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        self._create_from(temp_path)

    def create_table(self, df: DataFrame, via: Location) -> None:
        """Create this Parquet directory atomically, using ``via`` as the staging directory."""
        with self.drafted(via) as temp_path:
            df.write.parquet(temp_path.uri)

    @contextmanager
    def drafted(self, via: Location) -> Iterator[Location]:
        """Yield a unique path under ``via`` and rename it to this path if the block succeeds."""
        temp_path = via / f"draft-{uuid.uuid4().hex}"
        yield temp_path
        self._create_from(temp_path)

    def _create_from(self, temp_path: Location) -> None:
        self._system.mkdirs(self._path.getParent())
        if self.exists() or not self._system.rename(temp_path._path, self._path):
            raise WriteConflictError(f"{self.uri} was created by another writer")

    def folder_until_exit(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted on application exit."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        self._system.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Location]:
        """Create a uniquely named subdirectory and delete it when the block exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        try:
            yield temp_dir
        finally:
            self._system.delete(temp_dir._path, True)
