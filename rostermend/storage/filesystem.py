"""Read and write small metadata files on any file system Spark is configured for."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper for the Hadoop file system of ``location``: HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Yield names matching a glob in descending order, lazily so callers can stop early."""
        statuses = self._hadoop.globStatus(self._path(pattern)) or []
        return (
            statuses[index].getPath().getName()
            for index in reversed(range(len(statuses)))
        )

    def folders_with(self, pattern: str, filename: str) -> list[str]:
        """Return the names of the folders that match a glob and contain ``filename``."""
        statuses = self._hadoop.globStatus(self._path(f"{pattern}/{filename}")) or []
        return [status.getPath().getParent().getName() for status in statuses]

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        self.write_text(temp_path := f"{path}.draft", text, overwrite=False)
        if not self._hadoop.rename(self._path(temp_path), self._path(path)):
            raise OSError(f"could not create {path}")

    def write_text(self, path: str, text: str, overwrite: bool) -> None:
        stream = self._hadoop.create(self._path(path), overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove_folder(self, path: str) -> None:
        self._hadoop.delete(self._path(path), True)
