"""Publish source table snapshots and change tables to topics as CDC envelopes."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.execution import cached, map_concurrently, run_concurrently
from rowtide.operators import change_table
from rowtide.operators.change_table import LogPosition
from rowtide.operators.encode import build_snapshot_records, events_to_records
from rowtide.plans.tables import TableId, TableSpec
from rowtide.sources.database import SourceDatabase
from rowtide.storage.incremental import create_distinct_table
from rowtide.storage.log import RecordLog
from rowtide.storage.table import ParquetTable, Segment

SNAPSHOT_MARKER = "snapshot"
POSITION_MARKER = "position"


def publish_snapshot(
    database: SourceDatabase,
    specs: Sequence[TableSpec],
    folder: str,
    require_still: bool = False,
) -> dict[TableId, RecordLog]:
    """Write each table as snapshot events to ``folder/<topic>``, replacing any previous snapshot.

    The log position is captured before any rows are read, so replaying changes from that position
    reconciles concurrent writes. With ``require_still``, nothing is published if the log advanced.
    All topics are staged before any is committed.
    """
    snapshot_point = database.now()
    topics = {
        spec.id: RecordLog(database.spark, f"{folder}/{spec.topic}") for spec in specs
    }

    def stage_snapshot(spec: TableSpec) -> Segment:
        records = build_snapshot_records(
            database.read(spec), spec, snapshot_point.ts_ms, snapshot_point.commit_lsn
        )
        return topics[spec.id].stage_messages(records, is_snapshot=True)

    segments = map_concurrently(database.spark, specs, stage_snapshot)
    if require_still and database.now().commit_lsn != snapshot_point.commit_lsn:
        raise RuntimeError("the source changed while its snapshot was read")
    markers = {SNAPSHOT_MARKER: snapshot_point._asdict()}
    for topic, segment in zip(topics.values(), segments, strict=True):
        topic.buffer(segment, marks=markers, replacing=True)
        topic.flush()
    return topics


class ChangeCapture:
    """Appends one table's changes to ``folder/<topic>``.

    The last published position is committed atomically with the envelopes, so a crash at any point
    neither loses nor duplicates a change.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec) -> None:
        self._spark = spark
        self._spec = spec
        self._quarantine_path = f"{folder}/quarantine/{spec.topic}"
        self.topic = RecordLog(spark, f"{folder}/{spec.topic}")

    @property
    def position(self) -> LogPosition | None:
        """The log position of the last published change."""
        stored_position = self.topic.table.current().marks.get(POSITION_MARKER)
        return stored_position and LogPosition(*stored_position)

    def quarantined(self) -> DataFrame:
        """Return distinct unpaired update images and rows with unknown op codes, with reasons."""
        return ParquetTable(self._spark, self._quarantine_path).read().distinct()

    def send(
        self,
        change_rows: DataFrame,
        commit_times: DataFrame | None = None,
        start_after: LogPosition | None = None,
    ) -> DataFrame:
        """Publish the changes after the stored position, and return the records written.

        ``start_after`` applies only when no position is stored. The change table's metadata columns
        may use the source database's native names.
        """
        self.topic.flush()
        previous_flush = self.topic.flushed
        start_position = self.position or start_after
        change_rows = change_table.rename_native_columns(change_rows)
        pending = change_table.filter_after_position(
            change_rows, start_position or LogPosition()
        )
        if start_position and commit_times is not None:
            commit_times = change_table.filter_lsn_range(
                commit_times, from_lsn=start_position.commit_lsn
            )
        with cached(change_table.pair_change_images(pending, self._spec)) as changes:
            events = changes.filter("op IS NOT NULL")
            end_position = change_table.get_max_position(events)
            messages = self._records(events, commit_times)
            segment, _ = run_concurrently(
                self._spark,
                lambda: self.topic.stage_messages(messages, is_snapshot=False),
                lambda: self._set_aside(changes.filter("op IS NULL").drop("op")),
            )
        self.topic.buffer(
            segment, marks={POSITION_MARKER: end_position or start_position}
        )
        self.topic.flush()
        return self.topic.read(after=previous_flush)

    def _records(self, events: DataFrame, commit_times: DataFrame | None) -> DataFrame:
        if commit_times is not None:
            events = change_table.with_commit_times(events, commit_times)
        header = {
            "processed_ts_ms": F.lit(time.time_ns() // 1_000_000),
            # An event takes the serial number of its last change table row; updates have two rows.
            "event_serial_no": F.when(F.col("op") == "u", 2).otherwise(1),
            "total_order": F.col("command_id"),
        }
        return events_to_records(events.withColumns(header), self._spec)

    def _set_aside(self, invalid_rows: DataFrame) -> None:
        create_distinct_table(
            self._spark, self._quarantine_path, invalid_rows.schema
        ).add(invalid_rows)
