"""File utilities for any file system accessible through the session's Hadoop configuration."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory whose entries are addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._hadoop_path(self.locate(name))

    def locate(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def subfolders(self, name: str) -> list[str]:
        """Return the sorted names of the immediate subdirectories of ``name``."""
        entries = self._fs.listStatus(self._entry(name)) if self.exists(name) else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def files(self, name: str) -> dict[str, int]:
        """Return the size of each file directly under ``name``, keyed by file name."""
        entries = self._fs.listStatus(self._entry(name)) if self.exists(name) else []
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in entries
            if entry.isFile()
        }

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._entry(name))

    def stamp(self, name: str) -> str:
        """Return a fingerprint that changes when a file in ``name`` is added, removed or grows."""
        summary = self._fs.getContentSummary(self._entry(name))
        modified_at = self._fs.getFileStatus(self._entry(name)).getModificationTime()
        return f"{summary.getFileCount()} {summary.getLength()} {modified_at}"

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Callers must only delete what they created in this run."""
        self._fs.delete(self._entry(name), True)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. The file must not already exist."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(self.locate(new_name))
        if not self._fs.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not rename {self.locate(name)} to {new_name}")
