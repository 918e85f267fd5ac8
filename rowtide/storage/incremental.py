"""Merge-on-read tables whose write cost scales with the batch size, not the table size.

Some aggregations are associative and commutative: latest row per key, sums per group, unions of
intervals. Each batch is pre-aggregated and appended as a segment, and segments are merged on read
and by periodic compaction. Results are therefore independent of batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions.columns import quoted
from rowtide.operators.joins import broadcast_if_small, filter_by_keys
from rowtide.operators.latest import latest_per_key
from rowtide.operators.pruning import prune_by_key_ranges
from rowtide.storage.table import Batch, CombineFunction, CommitMetadata, ParquetTable

# Avoid shuffling the first segment when it is at least this many times the size of all the rest.
_BULK_FACTOR = 10


class IncrementalTable:
    """Stores all added rows aggregated by ``combine``, in files sorted by ``sort_by`` if given."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: CombineFunction,
        sort_by: str | None = None,
    ) -> None:
        self.table = ParquetTable(spark, path).create(schema)
        self.combine = combine
        self._sort_by = sort_by

    def add(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Append pre-aggregated rows, unless ``batch`` is already committed."""
        self.table.append(self._sorted(df), batch, marks)
        self.table.compact_recent(self._combined_in_ranges)

    def replace(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Overwrite the table with pre-aggregated rows. A failed write leaves it unchanged."""
        self.table.replace(self._sorted(df), marks)

    def stored_around(self, keys_df: DataFrame) -> DataFrame:
        """Read unmerged rows, pruned to the sort key ranges that cover ``keys_df``."""
        return prune_by_key_ranges(self.table.read(), keys_df, self._sort_by)

    def is_empty(self) -> bool:
        return not self.table.current().segments

    def read(self) -> DataFrame:
        version = self.table.current()
        return (
            self.combine(version.read())
            if len(version.segments) > 1
            else version.read()
        )

    def compact(self) -> None:
        """Compact all segments into one, so that readers can scan it without merging."""
        base = self.table.current()
        if len(base.segments) > 1:
            self.table.commit(
                base, [self.table.stage(self._combined_in_ranges(base.read()))]
            )

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self._sort_by) if self._sort_by else df

    def _combined_in_ranges(self, df: DataFrame) -> DataFrame:
        combined_df = self.combine(df)
        if not self._sort_by:
            return combined_df
        # Salt with a row hash so that a skewed key can span several range partitions.
        row_hash = F.xxhash64(*map(quoted, combined_df.columns))
        return self._sorted(combined_df.repartitionByRange(self._sort_by, row_hash))


def create_distinct_table(
    spark: SparkSession, path: str, schema: StructType, sort_by: str | None = None
) -> IncrementalTable:
    """Create a table that deduplicates rows across batches."""
    return IncrementalTable(spark, path, schema, lambda df: df.distinct(), sort_by)


class UpsertTable(IncrementalTable):
    """Keeps the row with the highest ``_order`` for each key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        sort_by: str | None = None,
    ) -> None:
        self._key_refs = [quoted(key) for key in keys]
        super().__init__(
            spark, path, schema, self._newest, sort_by or self._key_refs[0]
        )

    def overwrite(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Upsert rows, one per key, superseding the stored ones. ``_order`` must be a bigint."""
        self.add(df.withColumn("_order", F.lit(self.table.current().number)), batch)

    def read(self) -> DataFrame:
        """Return the latest row per key.

        If the first segment is much larger than the rest, only the updated keys are shuffled.
        """
        version = self.table.current()
        base_segments = version.segments[:1]
        deltas = version.segments[1:]
        if not deltas or base_segments[0].size < _BULK_FACTOR * sum(
            segment.size for segment in deltas
        ):
            return super().read()
        base_df = version.read(base_segments)
        delta_df = version.read(deltas)
        key = F.struct(*self._key_refs)
        delta_keys_df = broadcast_if_small(delta_df.select(key.alias("_touched")))
        join_condition = key == F.col("_touched")
        to_merge_df = base_df.join(
            delta_keys_df, join_condition, "left_semi"
        ).unionByName(delta_df)
        return base_df.join(delta_keys_df, join_condition, "left_anti").unionByName(
            self.combine(to_merge_df)
        )

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching ``keys_df``, a cached DataFrame of the first or all key columns."""
        if self.is_empty():
            return self.table.read()
        return self.combine(filter_by_keys(self.stored_around(keys_df), keys_df))

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._key_refs, ("_order",), ["*"])
