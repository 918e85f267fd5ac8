"""Target tables that replicate source tables.

``Target`` assumes batches arrive in order, so a later batch always overwrites an earlier one.
``GuardedTarget`` stores the latest event per key, so it tolerates out-of-order and duplicate events.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rowtide.execution import create_small_dataframe
from rowtide.functions.columns import ColumnOrName
from rowtide.functions.ordering import SortOrder, sort_key
from rowtide.operators.decode import HEADER_FIELDS, ORDER_FIELDS
from rowtide.operators.joins import lookup_join, salted_lookup_join
from rowtide.operators.latest import last_events
from rowtide.operators.merge import apply_changes, collapse_batches, with_cleared_flag
from rowtide.plans.records import RECORD_SCHEMA
from rowtide.plans.tables import TableSpec
from rowtide.storage.incremental import UpsertTable
from rowtide.storage.ranges import KeyRangeWriter, range_key, find_owning_segments
from rowtide.storage.table import (
    Batch,
    CombineFunction,
    CommitMetadata,
    ParquetTable,
    Segment,
    Version,
)

# Metadata key: index of the first change segment, or null if there are no pending changes.
_FIRST_CHANGES = "first_segment_of_changes"
# Metadata key: the feed whose last batch is the last segment and can still be replaced.
_OPEN_FEED = "open_feed"
# Metadata key: a commit number and the checksum of the changes that commit applied.
_APPLIED = "applied"
# Metadata key: set once a guarded target is rebuilt, after which its initial snapshot is ignored.
_REBUILT = "rebuilt"
# Metadata key: the sort order used to select a guarded target's stored events.
_ORDER = "order"


class Target:
    """A typed merge-on-read table with no constraints, so null and duplicate keys are allowed.

    A merge appends a change segment after the base rows, and reads apply those changes. ``compact``
    materializes the result. Large tables are split into segments by key range, and only the ranges
    that contain a changed key are read and rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spec = spec
        self.table = ParquetTable(spark, path)
        self._ranges = KeyRangeWriter(self.table, spec)
        self._schema = (
            spec.schema.add("_op", "string")
            .add("_cleared", "boolean")
            .add("_batch", StructType().add("version", "long").add("number", "long"))
        )

    def create(self, initial_path: str | None = None) -> Target:
        """Create the table if missing, either empty or from Parquet data that is never modified."""
        self.table.create(self._schema, initial_path)
        return self

    def read(self) -> DataFrame:
        version = self.table.current()
        changes_start = version.marks.get(_FIRST_CHANGES)
        base_df = version.read(version.segments[:changes_start]).select(*self.spec.refs)
        if changes_start is None:
            return base_df
        changes = self._net_of(version, version.segments[changes_start:])
        return apply_changes(base_df, changes, self.spec)

    def replace(self, df: DataFrame) -> Target:
        """Create or overwrite the table. A failed write leaves the existing data intact."""
        base = self.table.current()
        metadata = {_FIRST_CHANGES: None, _OPEN_FEED: None}
        segments = self._ranges.stage(self._typed(df))
        self.table.commit(base, segments, marks=metadata, schema=self._schema)
        return self

    def append(self, df: DataFrame, batch: Batch | None = None) -> Target:
        """Append rows, matching columns by name, unless ``batch`` is already committed."""
        base = self.create().compact().table.current()
        if not base.holds(batch):
            self.table.commit(
                base, [*base.segments, *self._ranges.stage(self._typed(df))], batch
            )
        return self

    def merge(self, changes: DataFrame, batch: Batch | None = None) -> Target:
        """Commit ``changes`` (at most one per key), unless ``batch`` is already committed."""
        base = self.create().table.current()
        if not base.holds(batch):
            segment = self.table.stage(self._numbered(changes, base, F.lit(0)))
            merged = self._commit_changes(
                base, base.segments, segment, batch, {_OPEN_FEED: None}
            )
            self.table.compact_recent(self._net, skip=merged.marks[_FIRST_CHANGES])
        return self

    def apply(
        self, changes: DataFrame, metadata: CommitMetadata | None = None
    ) -> Target:
        """Merge and compact in one commit. Immediately reapplying the same changes is a no-op."""
        base = self.create().compact().table.current()
        metadata = dict(metadata or {})
        staged = self.table.stage(self._numbered(changes, base, F.lit(0)))
        try:
            # xxhash64 skips nulls, so hash each column's null flag as well.
            hash_columns = (
                *self.spec.refs,
                *map(F.isnull, self.spec.refs),
                "_op",
                "_cleared",
            )
            checksum = (
                base.read([staged]).agg(F.bit_xor(F.xxhash64(*hash_columns))).first()[0]
            )
            if {
                **base.marks,
                **metadata,
                _APPLIED: [base.number, checksum],
            } != base.marks:
                metadata = {
                    **base.marks,
                    **metadata,
                    _APPLIED: [base.number + 1, checksum],
                }
                merged = replace(
                    base, segments=(*base.segments, staged), marks=metadata
                )
                self._fold(merged, slice(len(base.segments), len(merged.segments)))
        finally:
            self.table.discard(staged)
        return self

    def merge_batches(self, changes: DataFrame, feed: str, batch_column: str) -> Target:
        """Merge multiple batches in ascending order of the integer column ``batch_column``.

        All batches are staged in one pass, then committed individually with their batch numbers.
        Batches older than the feed's last committed batch are skipped. That batch may have gained
        rows since, so it is replaced, provided ``compact`` was told to keep it open.
        """
        version = self.create().table.current()
        if feed in version.marks:
            changes = changes.filter(F.col(batch_column) >= version.marks[feed])
        numbered_df = self._numbered(changes, version, F.col(batch_column))
        staged = self.table.stage_each(
            numbered_df.withColumn("_no", F.col("_batch.number")), "_no"
        )
        for batch_number, segment in sorted(staged.items()):
            batch = Batch(feed, batch_number)
            is_open = version.holds(batch) and version.marks.get(_OPEN_FEED) == feed
            retained = version.segments[:-1] if is_open else version.segments
            version = self._commit_changes(
                version, retained, segment, batch, {_OPEN_FEED: feed}
            )
        return self

    def compact(self, keep_open: bool = False) -> Target:
        """Compact pending changes into the base rows. ``keep_open`` excludes an open last batch."""
        base = self.table.current()
        start = base.marks.get(_FIRST_CHANGES)
        end = len(base.segments) - bool(keep_open and base.marks.get(_OPEN_FEED))
        if start is not None and start < end:
            self._fold(base, slice(start, end))
        return self

    def rewrite(self, intervals: DataFrame, transform: CombineFunction) -> Target:
        """Rewrite the key ranges that overlap ``intervals``, applying ``transform`` to their rows.

        ``intervals`` has inclusive ``low`` and ``high`` bounds, expressed as ``range_key`` values.
        """
        base = self.compact().table.current()
        self._rewrite(
            base, intervals, transform, slice(len(base.segments), len(base.segments))
        )
        return self

    def erase(self, keys: DataFrame) -> list[ParquetTable]:
        """Delete all rows matching the given distinct keys and return the rewritten tables."""
        range_column = range_key(self.spec)
        join_keys = self.spec.key_names
        intervals = keys.select(range_column.alias("low"), range_column.alias("high"))
        self.rewrite(
            intervals, lambda df: salted_lookup_join(df, keys, join_keys, "left_anti")
        )
        return [self.table]

    def _fold(self, base: Version, compacted: slice) -> None:
        segments = base.segments[compacted]
        range_column = range_key(self.spec)
        intervals = base.read(segments).select(
            range_column.alias("low"), range_column.alias("high")
        )
        merge = partial(
            apply_changes, changes=self._net_of(base, segments), spec=self.spec
        )
        self._rewrite(base, intervals, merge, compacted)

    def _rewrite(
        self,
        base: Version,
        intervals: DataFrame,
        transform: CombineFunction,
        compacted: slice,
    ) -> None:
        """Rewrite the affected key ranges and drop the change segments in ``compacted``."""
        data_segments = base.segments[: compacted.start]
        open_segments = base.segments[compacted.stop :]
        affected = find_owning_segments(data_segments, intervals)
        unaffected = sorted(set(data_segments) - set(affected))
        transformed_df = transform(base.read(affected).select(*self.spec.refs))
        rewritten = self._ranges.stage(self._typed(transformed_df), like=data_segments)
        metadata = {_FIRST_CHANGES: None, _OPEN_FEED: None}
        if open_segments:
            metadata = {_FIRST_CHANGES: len(unaffected) + len(rewritten)}
        self.table.commit(
            base, [*unaffected, *rewritten, *open_segments], marks=metadata
        )

    def _typed(self, df: DataFrame, *extra: ColumnOrName) -> DataFrame:
        casts = (
            F.col(column.ref).cast(column.data_type) for column in self.spec.columns
        )
        return df.select(*casts, *extra)

    def _numbered(
        self, changes: DataFrame, base: Version, batch_number: Column
    ) -> DataFrame:
        batch = F.struct(F.lit(base.number), batch_number).cast(
            self._schema["_batch"].dataType
        )
        return self._typed(
            with_cleared_flag(changes), "_op", "_cleared", batch.alias("_batch")
        )

    def _net(self, changes: DataFrame) -> DataFrame:
        return collapse_batches(changes, self.spec, "_batch")

    def _net_of(self, version: Version, segments: Sequence[Segment]) -> DataFrame:
        changes = version.read(segments)
        return self._net(changes) if len(segments) > 1 else changes

    def _commit_changes(
        self,
        base: Version,
        retained: Sequence[Segment],
        segment: Segment,
        batch: Batch | None,
        metadata: CommitMetadata,
    ) -> Version:
        if base.marks.get(_FIRST_CHANGES) is None:
            metadata = {**metadata, _FIRST_CHANGES: len(retained)}
        return self.table.commit(base, [*retained, segment], batch, metadata)


class GuardedTarget:
    """A typed table that reflects the latest event for each key, as defined by ``order``.

    ``deciding`` stores that event per key: the row plus the hidden columns ``_op``,
    ``_source_ts_ms``, ``_order`` and ``_after_key`` (the key columns from the after image). Deleted
    keys are kept as soft deletes, so an older update cannot reinsert them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        order: SortOrder,
        cut_text: bool = False,
    ) -> None:
        self.spec = spec
        #: Called after each commit, and again when a batch is retried.
        self.on_commit: Callable[[], None] = lambda: None
        self._order = order
        self._cut_text = cut_text
        self._initial = ParquetTable(spark, f"{path}/initial")
        self.deciding = UpsertTable(spark, path, self._stored_schema(), spec.key_names)

    def start_from(self, snapshot_df: DataFrame) -> GuardedTarget:
        """Load the initial snapshot once. Each row is kept as is until its key has an event."""
        if not self._initial.exists():
            self._initial.replace(snapshot_df.select(*self.spec.refs))
        return self

    def winners(self, events: DataFrame) -> DataFrame:
        """Return the latest event for each key, in the stored schema."""
        hidden_cols = self._hidden_columns()
        return last_events(
            events, self.spec, *hidden_cols, order=self._order, cut_text=self._cut_text
        )

    def merge(self, events: DataFrame, batch: Batch | None = None) -> None:
        """Upsert a batch of events, first adding any new columns from the table spec."""
        if (
            tuple(self.deciding.table.current().marks.get(_ORDER, self._order))
            != self._order
        ):
            raise ValueError(
                f"{self.spec.id} was merged in another order and needs a rebuild"
            )
        self._widen()
        self.deciding.add(self.winners(events), batch, {_ORDER: self._order})
        self.on_commit()

    def rebuild(self, events: DataFrame) -> GuardedTarget:
        """Rebuild the table from a full event log. A failure leaves the existing data intact."""
        self.deciding.replace(
            self.winners(events), {_REBUILT: True, _ORDER: self._order}
        )
        self.on_commit()
        return self

    def erase(self, keys: DataFrame) -> list[ParquetTable]:
        """Purge the given distinct keys, including soft deletes. Return the rewritten tables."""
        self.deciding.replace(
            lookup_join(self.deciding.read(), keys, self.spec.key_names, "left_anti")
        )
        if self._initial.exists():
            snapshot_df = self._initial.read()
            self._initial.replace(
                salted_lookup_join(snapshot_df, keys, self.spec.key_names, "left_anti")
            )
        self.on_commit()
        return [self.deciding.table, self._initial]

    def read(self, *hidden_cols: ColumnOrName) -> DataFrame:
        """Return the non-deleted rows, plus any requested hidden columns of their latest events."""
        active_df = self.deciding.read().filter("_op <> 'd'")
        version = self.deciding.table.current()
        if self._initial.exists() and not version.marks.get(_REBUILT):
            snapshot_df = self._initial.read()
            event_keys = version.read().select(*self.spec.key_refs)
            unchanged_df = salted_lookup_join(
                snapshot_df, event_keys, self.spec.key_names, "left_anti"
            )
            active_df = active_df.unionByName(unchanged_df, allowMissingColumns=True)
        missing_fields = (
            field
            for field in self.spec.schema
            if field.name not in version.schema.names
        )
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in missing_fields
        }
        return active_df.withColumns(null_columns).select(*self.spec.refs, *hidden_cols)

    def _widen(self) -> None:
        """Add new columns in a metadata-only commit. They read as null for existing rows."""
        base = self.deciding.table.current()
        if not set(self.spec.names) <= set(base.schema.names):
            self.deciding.table.commit(
                base, base.segments, schema=self._stored_schema()
            )

    def _hidden_columns(self) -> list[Column]:
        return [
            F.col("source_ts_ms").alias("_source_ts_ms"),
            sort_key(self._order).alias("_order"),
            F.struct(*self.spec.keys_in("after")).alias("_after_key"),
        ]

    def _stored_schema(self) -> StructType:
        header = (
            StructField(name, dtype)
            for name, (_, dtype) in (HEADER_FIELDS | ORDER_FIELDS).items()
        )
        event_schema = StructType([*RECORD_SCHEMA, *header]).add(
            "after", self.spec.schema
        )
        empty_df = create_small_dataframe(self._initial.spark, [], event_schema)
        hidden_schema = empty_df.select(
            F.col("op").alias("_op"), *self._hidden_columns()
        ).schema
        return StructType([*self.spec.schema, *hidden_schema])
