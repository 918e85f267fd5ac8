"""A Parquet table with atomic commits.

Spark cannot overwrite a folder that it is reading, and a failed overwrite loses the existing data.
Each write therefore goes to a new folder, a *segment*, and a small JSON commit lists the segments
that make up the table. A commit also stores metadata (``marks``), such as the last applied batch
or log position, so that data and progress are always consistent.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.execution import create_small_dataframe
from rowtide.storage.files import FileSystem, Journal

MAX_SEGMENTS = 16
RETENTION_SECONDS = 24 * 3600

CommitMetadata = Mapping[str, Any]
CombineFunction = Callable[[DataFrame], DataFrame]


class Segment(NamedTuple):
    """A folder of data files. ``span`` holds the min and max of its clustering key."""

    path: str
    size: int
    span: tuple[int, int] | None = None


class Batch(NamedTuple):
    """Identifies a batch of a ``feed``. Numbers increase monotonically and are reused on retry."""

    feed: str
    number: int


@dataclass(frozen=True)
class Version:
    """A table snapshot at one commit, with segments oldest first. Version 0 means no commits."""

    table: ParquetTable
    number: int
    schema: StructType | None
    segments: tuple[Segment, ...]
    marks: CommitMetadata

    def holds(self, batch: Batch | None) -> bool:
        """Return whether this batch, or a later one from the same feed, is committed."""
        return bool(
            batch
            and batch.feed in self.marks
            and batch.number <= self.marks[batch.feed]
        )

    def read(self, segments: Sequence[Segment] | None = None) -> DataFrame:
        """Read the given segments, or all. Columns added after a segment was written are null."""
        if not self.number:
            raise FileNotFoundError(f"no table at {self.table.path}")
        paths = [
            segment.path
            for segment in (self.segments if segments is None else segments)
        ]
        if not paths:
            return create_small_dataframe(self.table.spark, [], self.schema)
        # Each segment is a separate base path for partition discovery.
        reader = self.table.spark.read.option("ignoreInvalidPartitionPaths", True)
        return reader.schema(self.schema).parquet(*paths)

    def outgrown(self, skip: int = 0) -> int | None:
        """Return the index of the first segment to compact, or None if no compaction is needed.

        Compaction is needed when more than ``MAX_SEGMENTS`` segments follow the first ``skip``.
        It starts at the first segment followed by at least as much data, or else covers the last
        two, so a small batch never triggers a rewrite of a large table.
        """
        sizes = [segment.size for segment in self.segments]
        if len(sizes) - skip <= MAX_SEGMENTS:
            return None
        candidates = (
            i for i in range(skip, len(sizes) - 1) if sizes[i] <= sum(sizes[i + 1 :])
        )
        return next(candidates, len(sizes) - 2)


class ParquetTable:
    """A versioned Parquet table with optimistic concurrency control.

    If two writers start from the same version, the second to commit fails.

    Segments that this instance wrote and later replaced are deleted after ``retention_seconds``,
    which gives active readers time to finish. Files from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        retention_seconds: float = RETENTION_SECONDS,
    ) -> None:
        self.spark = spark
        self._files = FileSystem(spark)
        self.path = self._files.qualified(path)
        self._commits = Journal(self._files, f"{self.path}/commits")
        self._retention_seconds = retention_seconds
        self._replaced: deque[tuple[float, str]] = deque()

    def current(self) -> Version:
        version_number, commit = self._commits.last()
        if not version_number:
            return Version(self, 0, None, (), {})
        schema = StructType.fromJson(commit["schema"])
        segments = tuple(
            Segment(self._absolute(path), size, tuple(span) or None)
            for path, size, *span in commit["segments"]
        )
        return Version(self, version_number, schema, segments, commit["marks"])

    def exists(self) -> bool:
        return self.current().number > 0

    def read(self) -> DataFrame:
        return self.current().read()

    def create(
        self, schema: StructType, initial_path: str | None = None
    ) -> ParquetTable:
        """Create the table if it does not exist, optionally seeded from read-only Parquet data."""
        base = self.current()
        if not base.number:
            initial_segments = [self._segment_at(initial_path)] if initial_path else []
            self.commit(base, initial_segments, schema=schema)
        return self

    def replace(
        self,
        rows: DataFrame,
        marks: CommitMetadata | None = None,
        partition_by: Sequence[str] = (),
    ) -> ParquetTable:
        """Create or replace the table. A failed write leaves it unchanged."""
        base = self.current()
        self.commit(
            base, [self.stage(rows, partition_by)], marks=marks, schema=rows.schema
        )
        return self

    def append(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Append rows, matching columns by name, unless ``batch`` is already committed."""
        base = self.current()
        if base.holds(batch):
            return
        schema = base.schema or rows.schema
        if sorted(rows.columns) != sorted(schema.names):
            raise ValueError(f"cannot append columns {rows.columns} to {schema.names}")
        segment = self.stage(rows.to(schema))
        self.commit(base, [*base.segments, segment], batch, marks, schema)

    def compact_recent(
        self, combine: CombineFunction | None = None, skip: int = 0
    ) -> None:
        """Compact the most recent segments into one if too many follow the first ``skip``."""
        base = self.current()
        if (start := base.outgrown(skip)) is not None:
            recent_df = base.read(base.segments[start:])
            compacted = self.stage(combine(recent_df) if combine else recent_df)
            self.commit(base, [*base.segments[:start], compacted])

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> Segment:
        """Write a segment that is not visible to readers until it is committed."""
        folder = self._files.new_folder(f"{self.path}/data")
        rows.write.partitionBy(*partition_by).parquet(folder, compression="zstd")
        return self._segment_at(folder)

    def stage_each(self, rows: DataFrame, by: str) -> dict[int, Segment]:
        """Stage one segment per value of the integer column ``by``, in a single pass."""
        folder = self.stage(rows, [by]).path
        return {
            int(name.removeprefix(f"{by}=")): self._segment_at(f"{folder}/{name}")
            for name in self._files.names_in(folder)
            if name.startswith(f"{by}=")
        }

    def discard(self, segment: Segment) -> None:
        """Delete a segment that this instance staged and will not commit."""
        self._files.remove_if_own(segment.path)

    def adopt(self, source_path: str) -> Segment:
        """Stage a folder just written by this run, by moving it within the same file system."""
        folder = self._files.new_folder(f"{self.path}/data")
        self._files.rename(source_path, folder)
        return self._segment_at(folder)

    def commit(
        self,
        base: Version,
        segments: Sequence[Segment],
        batch: Batch | None = None,
        marks: CommitMetadata | None = None,
        schema: StructType | None = None,
    ) -> Version:
        """Commit ``segments`` as the version after ``base``, merging ``marks`` with its marks."""
        batch_metadata = {batch.feed: batch.number} if batch else {}
        commit = {
            "schema": (schema or base.schema).toNullable().jsonValue(),
            # Store paths relative to the table root, so that the table can be copied or moved.
            "segments": [
                (path.removeprefix(f"{self.path}/"), size, *(span or ()))
                for path, size, span in segments
            ],
            "marks": {**base.marks, **(marks or {}), **batch_metadata},
        }
        self._commits.write(base.number + 1, commit)
        self._retire(set(base.segments) - set(segments))
        schema = StructType.fromJson(commit["schema"])
        return Version(self, base.number + 1, schema, tuple(segments), commit["marks"])

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the current version, for retention cleanup."""
        active_paths = {segment.path for segment in self.current().segments}
        parents = {path.rpartition("/")[0] for path in active_paths} | {
            f"{self.path}/data"
        }
        managed_parents = (
            parent
            for parent in sorted(parents)
            if parent.startswith(f"{self.path}/data")
        )
        referenced_paths = active_paths | parents
        return [
            f"{parent}/{name}"
            for parent in filter(self._files.exists, managed_parents)
            for name in self._files.names_in(parent)
            if f"{parent}/{name}" not in referenced_paths and name != "_SUCCESS"
        ]

    def purge(self) -> list[str]:
        """Delete this instance's unused folders immediately. Return those left by earlier runs."""
        for folder in self.unused_folders():
            self._files.remove_if_own(folder)
        return self.unused_folders()

    def _absolute(self, path: str) -> str:
        return f"{self.path}/{path}" if path.startswith("data/") else path

    def _segment_at(self, path: str) -> Segment:
        return Segment(self._files.qualified(path), self._files.size_of(path))

    def _retire(self, segments: Iterable[Segment]) -> None:
        now = time.monotonic()
        self._replaced.extend((now, segment.path) for segment in segments)
        while self._replaced and now - self._replaced[0][0] >= self._retention_seconds:
            self._files.remove_if_own(self._replaced.popleft()[1])
