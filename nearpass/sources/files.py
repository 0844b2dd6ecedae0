"""Directory and marker file operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory identified by a Hadoop URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")
        self.name = self.uri.rpartition("/")[2]
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def count_files(self) -> int:
        """Count the files in this directory recursively."""
        return self._files.getContentSummary(self._path).getFileCount()

    def size(self) -> int:
        """Return the total size in bytes of this directory tree, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def make_marker(self) -> bool:
        """Create an empty marker file. Return False if it already exists."""
        return self._files.createNewFile(self._path)

    def read_bytes(self) -> bytes:
        """Read the whole file into memory. Intended for small files."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Move this file or directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def temporary_folder(self, prefix: str) -> Location:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self.new_folder(prefix)
        temp_dir._files.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def staging_folder(self, prefix: str) -> Iterator[Location]:
        """Yield a new staging subdirectory, which is deleted on success and kept if the block raises."""
        staging_dir = self.new_folder(prefix)
        yield staging_dir
        staging_dir._files.delete(staging_dir._path, True)

    def new_folder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory."""
        subdir = self / f"{prefix}-{uuid.uuid4().hex}"
        subdir.make_folder()
        return subdir
