"""Manage folders and small JSON records on any Hadoop-compatible file system, using Spark's Hadoop client."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Files:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_temporary_folder(self, parent: str) -> str:
        """Create a temporary folder that is deleted when the application exits."""
        folder = self.qualified(f"{parent}/tillhouse-{uuid4().hex}")
        self.make_folder(folder)
        self._system.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary folder that is deleted when the context exits."""
        folder = self.make_temporary_folder(parent)
        try:
            yield folder
        finally:
            self._system.delete(self._path(folder), True)
            self._system.cancelDeleteOnExit(self._path(folder))

    def publish(self, staging_path: str, target_path: str) -> None:
        """Rename a staged file or folder to ``target_path``, which must not already exist."""
        if self.exists(target_path) or not self._system.rename(
            self._path(staging_path), self._path(target_path)
        ):
            raise FileExistsError(
                f"could not publish {target_path}; is another writer at work?"
            )

    def paths(self, folder: str, pattern: str) -> list[str]:
        """List paths matching a glob pattern, relative to ``folder``. The pattern may span several directory levels."""
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._matches(folder, pattern)
        ]

    def read_record(self, path: str) -> dict[str, Any]:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_record(self, path: str, record: dict[str, Any]) -> None:
        """Atomically write a record to a new single-line JSON file."""
        folder, name = path.rsplit("/", 1)
        staging_path = f"{folder}/_{name}.{uuid4().hex}"
        stream = self._system.create(self._path(staging_path))
        try:
            stream.write(json.dumps(record, default=str).encode())
        finally:
            stream.close()
        self.publish(staging_path, path)

    def _matches(self, folder: str, pattern: str):
        return (
            self._system.globStatus(self._path(f"{escape_glob_path(folder)}/{pattern}"))
            or []
        )


class Journal:
    """Append-only log of numbered records that persists small state across runs. The latest record is the current state.

    Sequence numbers are contiguous, so the latest is found by exponential search from the last one seen,
    avoiding a directory listing.
    """

    def __init__(self, files: Files, folder: str):
        self._files = files
        self._folder = folder
        self._seen = 0

    def latest(self) -> dict[str, Any] | None:
        sequence_number = self._last_number()
        return (
            self._files.read_record(self._path(sequence_number))
            if sequence_number
            else None
        )

    def append(self, record: dict[str, Any]) -> None:
        self._files.write_record(self._path(self._last_number() + 1), record)

    def _last_number(self) -> int:
        sequence_number, step = self._seen, 1
        while step:
            if self._files.exists(self._path(sequence_number + step)):
                sequence_number = sequence_number + step
                step = step * 2
            else:
                step //= 2
        self._seen = sequence_number
        return sequence_number

    def _path(self, sequence_number: int) -> str:
        return f"{self._folder}/{sequence_number:010d}.json"
