"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    name: str
    size: int
    modified_ms: int


class SharedPath:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def files(self) -> list[FileInfo]:
        """List the file or directory contents by name, skipping hidden files as Spark does."""
        entries = (
            FileInfo(
                status.getPath().getName(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in self._fs.listStatus(self._path)
        )
        return sorted(file for file in entries if not file.name.startswith(("_", ".")))

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically by writing and renaming a temporary file."""
        temp_path = self._hadoop.Path(self._path.getParent(), f"_draft-{uuid4().hex}")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"{self._path} was created by another writer")

    def remove(self) -> None:
        self._fs.delete(self._path, True)
