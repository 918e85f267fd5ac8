"""File operations missing from the DataFrame API, for any file system that Spark can write to."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from contextlib import suppress
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already created the same file."""


class FileSystem:
    """Wraps Hadoop's FileSystem API with the session's config. Only deletes paths it created."""

    def __init__(self, spark: SparkSession) -> None:
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._own_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def names_in(self, folder: str) -> list[str]:
        fs, hadoop_path = self._locate(folder)
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def size_of(self, path: str) -> int:
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def new_folder(self, parent: str) -> str:
        """Return a unique folder path that ``remove_if_own`` is allowed to delete."""
        folder = f"{parent}/{uuid.uuid4().hex}"
        self._own_folders.add(folder)
        return folder

    def remove_if_own(self, folder: str) -> None:
        """Delete a folder only if it or its parent came from this instance's ``new_folder``."""
        if not self._own_folders.isdisjoint([folder, folder.rpartition("/")[0]]):
            fs, hadoop_path = self._locate(folder)
            fs.delete(hadoop_path, True)
            self._own_folders.discard(folder)

    def rename(self, path: str, new_path: str) -> None:
        """Move a fully written folder to its final path."""
        fs, hadoop_path = self._locate(path)
        new_hadoop_path = self._path_class(new_path)
        fs.mkdirs(new_hadoop_path.getParent())
        if not fs.rename(hadoop_path, new_hadoop_path):
            raise OSError(f"cannot rename {path} to {new_path}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        self.publish_bytes(path, text.encode())

    def publish_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically. Raises ``ConcurrentWriteError`` if it already exists."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path_class(f"{path}.{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            fs.delete(temp_path, False)
            raise ConcurrentWriteError(f"{path} was written by someone else")

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path


class Journal:
    """An append-only log of JSON documents, versioned from 1. The latest is the current state."""

    def __init__(self, fs: FileSystem, folder: str) -> None:
        self._files = fs
        self._folder = folder
        self._last: tuple[int, dict] = (0, {})

    def last(self) -> tuple[int, dict]:
        """Return the latest version and its document, or ``(0, {})`` if the journal is empty.

        Uses exponential search to avoid listing the folder.
        """
        version, stride = self._last[0], 1
        while stride:
            if self._files.exists(self._entry(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._last[0]:
            self._last = (
                version,
                json.loads(self._files.read_text(self._entry(version))),
            )
        return self._last

    def write(self, version: int, document: dict) -> None:
        """Write a document. Raises ``ConcurrentWriteError`` if the version already exists."""
        text = json.dumps(document)
        self._files.publish_text(self._entry(version), text)
        self._last = (version, json.loads(text))

    def update(self, update_fn: Callable[[dict], dict]) -> dict:
        """Apply ``update_fn`` to the latest document and append the result if it differs.

        Retries on a write conflict.
        """
        while True:
            version, document = self.last()
            updated = json.loads(json.dumps(update_fn(document)))
            with suppress(ConcurrentWriteError):
                if updated != document:
                    self.write(version + 1, updated)
                return updated

    def _entry(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"
