"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or ()
        ]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if self._system.exists(destination) or not self._system.rename(
            self._path(source), destination
        ):
            raise FileExistsError(f"cannot move {source} to {target}")

    def move_over(self, source: str, target: str, depth: int, backup_path: str) -> None:
        """Merge ``source`` into ``target`` up to ``depth`` levels, moving replaced paths to ``backup_path``.

        If interrupted, call it again to resume the merge.
        """
        if self.exists(target):
            if depth and self._system.getFileStatus(self._path(source)).isDirectory():
                for name in (
                    status.getPath().getName()
                    for status in self._system.listStatus(self._path(source))
                ):
                    self.move_over(
                        f"{source}/{name}",
                        f"{target}/{name}",
                        depth - 1,
                        f"{backup_path}/{name}",
                    )
                return
            self.move(target, backup_path)
        self.move(source, target)

    def create_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory under ``parent`` that is deleted on application exit."""
        temp_dir = self._system.makeQualified(
            self._path(f"{parent}/{prefix}-{uuid4().hex}")
        )
        self._system.mkdirs(temp_dir)
        self._system.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named directory under ``parent`` and delete it when the context exits."""
        temp_dir = self.create_temporary_folder(parent, prefix)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)
            self._system.cancelDeleteOnExit(self._path(temp_dir))
