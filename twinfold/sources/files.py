"""Small-file I/O on any file system configured for the Spark session.

Concurrent writes to the same name are only guaranteed to be detected where renames are atomic and
never overwrite, as on HDFS. On other file systems, including object stores, run one job at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed via the Hadoop FileSystem API. Never overwrites or deletes files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path.rstrip("/")

    def highest_number(self, pattern: str) -> int:
        """Return the largest number that ``pattern`` captures from an entry name, or 0 if none."""
        if not self._files.exists(self._root):
            return 0
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        matches = (re.fullmatch(pattern, name) for name in names)
        return max((int(match[1]) for match in matches if match), default=0)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._root).getLength()

    def holds(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._root, name))

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths of the entries that match the glob ``pattern``."""
        statuses = self._files.globStatus(self._hadoop_path(self._root, pattern))
        return [status.getPath().toString() for status in statuses or []]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, content: str) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        tmp_path = self._hadoop_path(self._root, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(tmp_path, False)
        try:
            stream.write(bytearray(content.encode()))
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(
            tmp_path, self._hadoop_path(self._root, name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job.")


class VersionedDocument:
    """A JSON document versioned as ``000001.json``, ``000002.json``, ...; the latest is current."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._version = self._folder.highest_number(r"(\d+)\.json")

    def read(self) -> tuple[int, dict[str, Any] | None]:
        """Return the latest version and its content, or ``(0, None)`` before the first write."""
        while self._folder.holds(self._name(self._version + 1)):
            self._version += 1
        version = self._version
        return version, (
            json.loads(self._folder.read_text(self._name(version))) if version else None
        )

    def write(self, content: dict[str, Any], after: int) -> None:
        """Write ``content`` as version ``after + 1``. Fail if that version already exists."""
        self._folder.publish_text(self._name(after + 1), json.dumps(content, indent=2))

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:06d}.json"


def get_file_fingerprints(
    spark: SparkSession, uris: Iterable[str]
) -> list[tuple[str, int, int]]:
    """Return each file's URI, size and modification time, for change detection."""
    fingerprints = []
    for uri in sorted(uris):
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
            spark._jvm.java.net.URI(uri)
        )
        status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(
            path
        )
        fingerprints.append((uri, status.getLen(), status.getModificationTime()))
    return fingerprints


def next_run_dir(spark: SparkSession, path: str) -> str:
    """Return the next ``path/run-NNNNN`` directory, so that earlier output is not overwritten."""
    folder = Folder(spark, path)
    run_number = folder.highest_number(r"run-(\d+)") + 1
    return f"{folder.path}/run-{run_number:05d}"
