"""File operations that Spark's reader and writer do not provide, for any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Collection

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `root`, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match `pattern`, in sorted order."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def last(self, pattern: str) -> str | None:
        """Return the last path that matches `pattern`, without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._path(pattern))
        return statuses[-1].getPath().toString() if statuses else None

    def usage(self, path: str) -> tuple[int, int]:
        """Return a directory's file count and total size in bytes."""
        summary = self._fs.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        temp_path = self._path(
            posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise FileExistsError(path)


class UniqueFolder(FileSystem):
    """A directory with a unique random name under `parent`. The library never deletes anything outside these."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, parent)
        self._own = f"{parent}/{label}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._own

    @property
    def name(self) -> str:
        return posixpath.basename(self._own)

    def remove(self) -> None:
        """Delete the directory immediately."""
        hadoop_path = self._path(self._own)
        self._fs.delete(hadoop_path, True)
        self._fs.cancelDeleteOnExit(hadoop_path)

    def remove_subfolders_but(self, names_to_keep: Collection[str]) -> None:
        """Delete all subdirectories except those in `names_to_keep`."""
        for status in self._fs.listStatus(self._path(self._own)):
            if status.isDirectory() and status.getPath().getName() not in names_to_keep:
                self._fs.delete(status.getPath(), True)

    def size(self) -> int:
        """Return the directory's size in bytes, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._path(self._own)).getLength()
            if self.exists(self._own)
            else 0
        )


class TemporaryFolder(UniqueFolder):
    """A new directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, parent, label)
        self.make_folder(self.path)
        self._fs.deleteOnExit(self._path(self.path))
