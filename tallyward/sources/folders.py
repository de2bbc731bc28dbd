"""Directory operations on shared storage, using the Hadoop FileSystem API to support any URI scheme."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(hadoop_path).toString()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self.path_of(name)))

    def children(self) -> list[str]:
        """List the names of the files and subdirectories in this directory, non-recursively."""
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._new_path(self.path))
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._files.getContentSummary(self._new_path(self.path)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self.path_of(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self.path_of(f"{name}.{uuid.uuid4().hex}.draft"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._new_path(self.path_of(name))
        ):
            raise FileExistsError(self.path_of(name))
