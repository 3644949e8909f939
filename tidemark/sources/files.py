"""Helpers for small files and folders on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def absolute_path(self) -> str:
        """Return the absolute path without the scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def hidden(self) -> list[str]:
        """Recursively list the folders and non-empty files that Spark readers skip as hidden."""
        hidden_paths, level_glob = [], self._path
        while self._files.globStatus(level_glob.suffix("/*")):
            entries = self._files.globStatus(level_glob.suffix("/[._]*"))
            hidden_paths += [
                e.getPath().toUri().getPath()
                for e in entries
                if e.isDir() or e.getLen()
            ]
            level_glob = level_glob.suffix("/*")
        root = self.absolute_path()
        return [path.removeprefix(root).lstrip("/") for path in hidden_paths]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. Fails if the path already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(self._path) or not self._files.rename(
            temp_path, self._path
        ):
            raise FileExistsError(self.uri())


class TemporaryFolder(SharedPath):
    """A uniquely named folder created by this process and deleted when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent}/scratch-{uuid4().hex}"
        super().__init__(spark, self.location)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
