"""Helpers for small metadata files on any file system that Spark supports."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory, including the scheme."""
        return self._files.makeQualified(self._root).toUri().toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or subdirectory, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(
                self._hadoop_path(self._root, name)
            ).getLength()
            if self.has(name)
            else 0
        )

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._hadoop_path(self._root, name))

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it. Never overwrites an existing file."""
        temp_path = self._hadoop_path(self._root, f"_{uuid.uuid4().hex}")
        target_path = self._hadoop_path(self._root, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, target_path):
            raise FileExistsError(
                f"another writer has already created {target_path.toString()}"
            )


class CommitLog:
    """An append-only log of versioned JSON records. The highest version is the current one."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def latest_no(self) -> int:
        """Return the latest version, or 0 if empty. Uses binary search because streams write too many records to list."""
        upper_bound = 1
        while self._folder.has(_record_file_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._folder.has(_record_file_name(version)),
        )

    def read(self, version: int) -> dict[str, Any]:
        """Return the record at ``version``, or an empty dict for version 0."""
        return (
            json.loads(self._folder.read_text(_record_file_name(version)))
            if version
            else {}
        )

    def latest(self) -> dict[str, Any]:
        """Return the latest record."""
        return self.read(self.latest_no())

    def add(self, record: dict[str, Any], after: int) -> None:
        """Commit ``record`` as version ``after + 1``. Fails if another writer has already committed that version."""
        self._folder.publish_text(_record_file_name(after + 1), json.dumps(record))


def _record_file_name(version: int) -> str:
    return f"{version:09d}.json"
