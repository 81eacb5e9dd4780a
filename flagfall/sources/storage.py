"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

import json
import uuid
from collections.abc import Iterator
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

# Unlike Spark's default codec, zstd compresses hexadecimal IDs to nearly their binary size.
COMPRESSION = "zstd"
# Parquet v2 delta-encodes sorted timestamps and stores IDs without a per-value length prefix.
DELTA_ENCODING_OPTIONS = {"parquet.writer.version": "v2"}


class Folder:
    """A directory on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def location(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._locate()).toString()

    @property
    def uri(self) -> str:
        """The percent-encoded :attr:`location`, for non-Spark readers."""
        return self._files.makeQualified(self._locate()).toUri().toASCIIString()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._locate())

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._locate())

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at the given relative path."""
        return self._files.exists(self._locate(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return list(self._matches(pattern))

    def data_in(self, partition: str = "") -> Iterator[str]:
        """Yield the relative paths of the data files and partitions directly under this folder or ``partition``."""
        return self._matches(f"{partition}/{{*=*,part-*}}".lstrip("/"))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Write a new small UTF-8 file."""
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Write a new small file atomically."""
        temp_path = self._locate(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._locate(name)):
            raise FileExistsError(self / name)

    def take_in(self, source: "Folder") -> None:
        """Move the data files in ``source`` into this folder's matching partitions, without overwriting any file."""
        self.create()
        for name in source.data_in():
            if "=" in name and self.has(name):
                Folder(self.spark, self / name).take_in(
                    Folder(self.spark, source / name)
                )
            elif not self._files.rename(
                self._hadoop_path(source / name), self._locate(name)
            ):
                raise OSError(f"could not move {source / name} to {self.path}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _files(self):
        return self._locate().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _locate(self, name: str = ""):
        return self._hadoop_path(self / name)

    def _matches(self, pattern: str) -> Iterator[str]:
        depth = len(pattern.split("/"))
        for status in self._files.globStatus(self._locate(pattern)) or []:
            yield "/".join(status.getPath().toString().split("/")[-depth:])


class WorkFolder(Folder):
    """A uniquely named temporary folder created by this run. This is the only folder type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self.create()

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._locate(), True)

    def discard_at_exit(self) -> None:
        """Delete the folder when the Spark application ends."""
        self._files.deleteOnExit(self._locate())


class Journal:
    """A commit log of numbered JSON files that tracks the progress of the jobs writing a table.

    Each entry is a full snapshot, so the latest holds the current state. Only one job may write at a time.
    Versions are contiguous, so an exponential search finds the latest without listing the directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._newest = 0, "{}"

    def latest(self) -> dict[str, Any]:
        """Return the current state, or an empty dict if nothing has been recorded."""
        (cached_version, text), step = self._newest, 1
        version = cached_version
        while step:
            if self._folder.has(_entry_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > cached_version:
            text = self._folder.read_text(_entry_file_name(version))
            self._newest = version, text
        return json.loads(text)

    def record(self, **changes: Any) -> None:
        """Apply changes to the state atomically. A value of None removes its key."""
        current_state = self.latest()
        version = current_state.get("entry", 0) + 1
        new_state = {**current_state, **changes, "entry": version}
        text = json.dumps(
            {name: value for name, value in new_state.items() if value is not None}
        )
        self._folder.add_text(_entry_file_name(version), text)
        self._newest = version, text


def _entry_file_name(version: int) -> str:
    return f"{version:012d}.json"
