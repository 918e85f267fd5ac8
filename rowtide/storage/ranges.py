"""Range-partitions a table into segments by key, so that a change affects only a few of them."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rowtide.functions.columns import bucket_index
from rowtide.plans.tables import TableSpec
from rowtide.storage.table import ParquetTable, Segment

#: Target on-disk size of a key range.
RANGE_BYTES = 256 << 20
#: Bounds of the range key space. Null keys map to ``LOWEST``.
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def range_key(spec: TableSpec) -> Column:
    """Return the range partitioning key: the first key column if integral, else a key hash."""
    if isinstance(spec.keys[0].data_type, IntegralType):
        return F.coalesce(F.col(spec.key_refs[0]).cast("long"), F.lit(LOWEST))
    return F.xxhash64(*spec.key_refs)


def build_key_intervals(rows: DataFrame, start: str, width: int) -> DataFrame:
    """Build an interval of ``width`` keys from each ``start``. A null start covers null keys."""
    low = F.coalesce(start, F.lit(LOWEST))
    high = F.coalesce(F.try_add(low, F.lit(width - 1)), F.lit(HIGHEST))
    return rows.select(low.alias("low"), high.alias("high"))


def range_count(size: int) -> int:
    """Return the number of ranges for ``size`` bytes. A range splits at twice the target size."""
    return max(1, size // RANGE_BYTES)


@dataclass(frozen=True)
class KeyRangeWriter:
    """Writes a table's typed rows as segments, recording the min and max range key of each."""

    table: ParquetTable
    spec: TableSpec

    def stage(self, rows: DataFrame, like: Sequence[Segment] = ()) -> list[Segment]:
        """Stage rows partitioned on the lower bounds of ``like``, splitting oversized segments.

        Reusing the existing boundaries keeps new ranges from overlapping ones not being rewritten.
        """
        if bounds := _lower_bounds(like):
            bucketed_df = rows.withColumn(
                "_range", bucket_index(range_key(self.spec), bounds[1:])
            )
            staged = self._stage_numbered(
                _repartition_by_range(bucketed_df, F.col("_range"))
            )
        else:
            staged = [self.table.stage(rows)]
        return [split for segment in staged for split in self._split(segment)]

    def _split(self, segment: Segment) -> list[Segment]:
        if (num_ranges := range_count(segment.size)) == 1 or not self.spec.keys:
            return [segment]
        df = self.table.spark.read.schema(self.spec.schema).parquet(segment.path)
        partitioned_df = _repartition_by_range(df, range_key(self.spec), num_ranges)
        splits = self._stage_numbered(
            partitioned_df.withColumn("_range", F.spark_partition_id())
        )
        self.table.discard(segment)
        return splits

    def _stage_numbered(self, bucketed_df: DataFrame) -> list[Segment]:
        key = range_key(self.spec)
        staged = self.table.stage_each(
            bucketed_df.sortWithinPartitions("_range", key), "_range"
        )
        if not staged:
            return []
        folder = next(iter(staged.values())).path.rpartition("/")[0]
        staged_df = self.table.spark.read.schema(bucketed_df.schema).parquet(folder)
        spans = staged_df.groupBy("_range").agg(F.min(key), F.max(key)).collect()
        return [
            staged[bucket]._replace(span=(low, high))
            for bucket, low, high in sorted(spans)
        ]


def find_owning_segments(
    segments: Sequence[Segment], intervals: DataFrame
) -> list[Segment]:
    """Return the segments that contain, or would receive, a key in any of the intervals."""
    bounds = _lower_bounds(segments)
    upper_by_lower = dict(
        zip(bounds, [*(low - 1 for low in bounds[1:]), HIGHEST], strict=False)
    )

    def extend_span(segment: Segment) -> Segment:
        if not segment.span:
            return segment
        low, high = segment.span
        return segment._replace(
            span=(LOWEST if low == bounds[0] else low, max(high, upper_by_lower[low]))
        )

    paths = {
        seg.path
        for seg in find_overlapping_segments(
            list(map(extend_span, segments)), intervals
        )
    }
    return [segment for segment in segments if segment.path in paths]


def find_overlapping_segments(
    segments: Sequence[Segment], intervals: DataFrame
) -> list[Segment]:
    """Return the segments that may contain a key in any ``[low, high]`` interval.

    Segment boundaries divide the key space into buckets. Executors aggregate the intervals by
    bucket, so the driver collects about two rows per segment at most, for any number of intervals.
    """
    spans = [segment.span for segment in segments if segment.span]
    if not spans:
        return list(segments)
    bounds = sorted(
        {bound for low, high in spans for bound in (low, high + 1) if bound <= HIGHEST}
    )
    start_bucket, end_bucket = (
        bucket_index(F.col(name), bounds) for name in ("low", "high")
    )
    end_by_start = dict(
        intervals.groupBy(start_bucket.alias("slot")).agg(F.max(end_bucket)).collect()
    )
    running_max_end = list(
        accumulate(
            (end_by_start.get(bucket, -1) for bucket in range(len(bounds) + 1)), max
        )
    )

    def has_overlap(low: int, high: int) -> bool:
        return running_max_end[bisect_right(bounds, high)] >= bisect_right(bounds, low)

    return [
        segment
        for segment in segments
        if not segment.span or has_overlap(*segment.span)
    ]


def _lower_bounds(segments: Sequence[Segment]) -> list[int]:
    return sorted({segment.span[0] for segment in segments if segment.span})


def _repartition_by_range(
    rows: DataFrame, by: Column, *num_partitions: int
) -> DataFrame:
    """Repartition by range, salting with the input partition ID to spread out skewed keys."""
    salted_df = rows.withColumn("_split", F.spark_partition_id())
    return salted_df.repartitionByRange(*num_partitions, by, "_split").drop("_split")
