"""An append-only table of raw records, used as a landing table or as a topic published by capture.

Records are first *buffered*, which makes them durable, and become visible on the next *flush*.
Flushes are numbered, and each writes a small notification file. Consumers follow these files
instead of listing data files or other tables. Every row stores its flush number, so the table can
be compacted or have records deleted without invalidating a consumer's position.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.execution import create_small_dataframe, union_all
from rowtide.functions.times import utc_time
from rowtide.operators.counting import build_offset_bitmaps, exclude_offsets
from rowtide.operators.pruning import prune_by_key_ranges
from rowtide.plans.records import PARTITION_COLUMNS, RECORD_COLUMNS, RECORD_SCHEMA
from rowtide.storage.files import FileSystem, Journal
from rowtide.storage.incremental import IncrementalTable
from rowtide.storage.table import Batch, CommitMetadata, ParquetTable, Segment, Version

#: Partition column that separates snapshot events, so that a bootstrap can skip change events.
FOLDER_COLUMN = "maybe_snapshot"

_SCHEMA = (
    StructType([*RECORD_SCHEMA])
    .add("flush_no", "long")
    .add("arrival_day", "date")
    .add(FOLDER_COLUMN, "boolean")
)
_TARGET_FILE_BYTES = 32 << 20
# Leading segments of at least this size are excluded from compaction.
_SETTLED_BYTES = 16 << 30
# Number of offsets that one task can assign in one flush.
_OFFSETS_PER_FLUSH = 1 << 33


def with_pruning_columns(records: DataFrame, flush_no: Column) -> DataFrame:
    """Add the columns used for partition pruning and data skipping, without parsing any JSON."""
    content = F.col("record_content")
    has_snapshot_op = content.contains('"r"') | content.contains(r'"\u0072"')
    return records.select(
        *RECORD_COLUMNS,
        flush_no.cast("long").alias("flush_no"),
        F.col("append_time").cast("date").alias("arrival_day"),
        F.coalesce(has_snapshot_op, F.lit(False)).alias(FOLDER_COLUMN),
    )


class RecordLog:
    """A single-writer log of records for one ``topic``, or for any topic if none is given."""

    def __init__(
        self, spark: SparkSession, path: str, topic: str | None = None
    ) -> None:
        self.spark = spark
        self.table = ParquetTable(spark, path)
        self.notices_path = f"{self.table.path}/flushes"
        self._topic = topic
        self._notices = Journal(FileSystem(spark), self.notices_path)

    @property
    def flushed(self) -> int:
        """The latest flush number, or 0 if nothing has been flushed."""
        return self._notices.last()[0]

    def start_from(self, path: str) -> RecordLog:
        """Initialize a new log with existing, read-only Parquet records as its first flush."""
        self.table.create(_SCHEMA, path)
        self.flush()
        return self

    def read(self, after: int = 0, through: int | None = None) -> DataFrame:
        """Read the records in the flush range ``(after, through]``, by default all flushes."""
        return self.rows(after, through).select(*RECORD_COLUMNS)

    def snapshots(self) -> DataFrame:
        """Return all snapshot events, possibly with a few false positives."""
        return self.rows().filter(FOLDER_COLUMN).select(*RECORD_COLUMNS)

    def rows(self, after: int = 0, through: int | None = None) -> DataFrame:
        """Read records including the columns added by ``with_pruning_columns``.

        Filtering on ``arrival_day`` skips the files of other days.
        """
        through = self.flushed if through is None else through
        version = self.table.current()
        spans = ((segment, *_span(segment)) for segment in version.segments)
        overlapping = [
            segment
            for segment, first, last in spans
            if last > after and first <= through
        ]
        return self._read(version, overlapping).filter(
            F.col("flush_no").between(after + 1, through)
        )

    def stage(self, records: DataFrame) -> Segment:
        """Stage records for the next flush."""
        return self.table.stage(
            with_pruning_columns(records, F.lit(self.flushed + 1)), [FOLDER_COLUMN]
        )

    def stage_messages(self, messages: DataFrame, is_snapshot: bool) -> Segment:
        """Assign offsets and stage messages for the next flush. Each task writes one partition."""
        base_offset = (self.flushed + 1) * _OFFSETS_PER_FLUSH
        position_columns = {
            "partition_no": F.spark_partition_id().cast("long"),
            "offset_no": base_offset
            + F.monotonically_increasing_id() % _OFFSETS_PER_FLUSH,
            "append_time": utc_time(F.now()),
        }
        df = with_pruning_columns(
            messages.withColumns(position_columns), F.lit(self.flushed + 1)
        )
        return self.table.stage(
            df.withColumn(FOLDER_COLUMN, F.lit(is_snapshot)), [FOLDER_COLUMN]
        )

    def buffer(
        self,
        segment: Segment,
        batch: Batch | None = None,
        marks: CommitMetadata | None = None,
        replacing: bool = False,
    ) -> None:
        """Commit a staged segment, either appending to or replacing the existing segments."""
        base = self.table.current()
        flush_no = self.flushed + 1
        segments = [
            *(() if replacing else base.segments),
            segment._replace(span=(flush_no, flush_no)),
        ]
        self.table.commit(base, segments, batch, marks, _SCHEMA)

    def flush(self) -> None:
        """Make buffered records visible as a single segment."""
        base, flush_no = self.table.current(), self.flushed + 1
        buffered_count = sum(_span(segment)[0] == flush_no for segment in base.segments)
        if not buffered_count:
            return
        if buffered_count > 1:
            base = self._combine(base, len(base.segments) - buffered_count)
        self._notices.write(flush_no, {"flush_no": flush_no})
        large_segments = list(
            takewhile(lambda seg: seg.size >= _SETTLED_BYTES, base.segments)
        )
        if (start := base.outgrown(skip=len(large_segments))) is not None:
            self._combine(base, start)

    def rewrite(self, retained_df: DataFrame) -> None:
        """Replace the flushed records with a subset of ``rows()``. A failure leaves them intact."""
        base = self.table.current()
        last_flush = self.flushed
        if last_flush:
            segment = self.table.stage(retained_df, [FOLDER_COLUMN])._replace(
                span=(1, last_flush)
            )
            buffered_segments = (
                seg for seg in base.segments if _span(seg)[0] > last_flush
            )
            self.table.commit(base, [segment, *buffered_segments])

    def unseen(self, records: DataFrame) -> DataFrame:
        """Return the records whose offsets have never been written to the log.

        Flushed offsets are tracked in a bitmap index, with 64 offsets per word. The index is
        built lazily from the log itself, so a crash cannot leave the two inconsistent.
        """
        last_flush = self.flushed
        buffered_bitmaps = build_offset_bitmaps(self.read(last_flush, last_flush + 1))
        index = IncrementalTable(
            self.spark,
            f"{self.table.path}/positions",
            buffered_bitmaps.schema,
            _merge_offset_bitmaps,
            "word",
        )
        if (last_indexed := index.table.current().marks.get("flush", 0)) < last_flush:
            index.add(
                build_offset_bitmaps(self.read(last_indexed, last_flush)),
                Batch("flush", last_flush),
            )
        if not self.table.current().segments:
            return records
        pruned_bitmaps = prune_by_key_ranges(
            index.table.read(), build_offset_bitmaps(records), "word"
        )
        return exclude_offsets(
            records, _merge_offset_bitmaps(pruned_bitmaps.unionByName(buffered_bitmaps))
        )

    def _read(self, version: Version, segments: Sequence[Segment]) -> DataFrame:
        if not segments:
            return create_small_dataframe(self.spark, [], _SCHEMA)
        dfs = (
            [version.read(managed)]
            if (managed := [seg for seg in segments if seg.span])
            else []
        )
        if not segments[0].span:
            seed_df = version.read(segments[:1])
            seed_df = (
                seed_df.filter(F.col("topic") == self._topic)
                if self._topic
                else seed_df
            )
            dfs.append(with_pruning_columns(seed_df, F.lit(1)))
        return union_all(dfs)

    def _combine(self, base: Version, start: int) -> Version:
        segments = base.segments[start:]
        num_files = math.ceil(
            sum(segment.size for segment in segments) / _TARGET_FILE_BYTES
        )
        df = self._read(base, segments).coalesce(max(1, num_files))
        span = (_span(segments[0])[0], _span(segments[-1])[1])
        compacted = self.table.stage(df, [FOLDER_COLUMN])._replace(span=span)
        return self.table.commit(base, [*base.segments[:start], compacted])


def _span(segment: Segment) -> tuple[int, int]:
    """Return a segment's first and last flush numbers. Seed data has no span and is flush 1."""
    return segment.span or (1, 1)


def _merge_offset_bitmaps(words: DataFrame) -> DataFrame:
    return words.groupBy(*PARTITION_COLUMNS, "word").agg(F.bit_or("bits").alias("bits"))
