"""Basic file operations for tables, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._new_path(self.path).getFileSystem(hadoop_conf)

    def has(self, name: str) -> bool:
        """Return whether the file or subdirectory ``name`` exists."""
        return self._files.exists(self._entry(name))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob ``pattern`` relative to this directory."""
        return len(self._files.globStatus(self._entry(pattern)) or ())

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob ``pattern``."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._entry(pattern)) or ()
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file using ``create_file``."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file, raising ``FileExistsError`` if it already exists."""
        target_path = self._entry(name)
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def remove(self) -> None:
        """Recursively delete the directory. Use only on scratch paths the caller just created."""
        self._files.delete(self._new_path(self.path), True)

    def _entry(self, name: str):
        return self._new_path(f"{self.path}/{name}")
