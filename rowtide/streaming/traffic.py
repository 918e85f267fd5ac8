"""Summary tables of a stream's traffic. Neither uses a watermark, so late records are included."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions import times
from rowtide.functions.columns import floor_to_multiple, alias_columns
from rowtide.operators.decode import ALL_OPS, parse_envelopes
from rowtide.plans.records import PARTITION_COLUMNS
from rowtide.storage.incremental import IncrementalTable
from rowtide.storage.table import Batch, CombineFunction
from rowtide.streaming.job import BatchJob

_COUNTED_OPS = {"snapshot_rows": "r", "creates": "c", "updates": "u", "deletes": "d"}


class StreamSummary:
    """A table that incrementally aggregates all rows of a stream using ``combine``."""

    def __init__(
        self, name: str, stream: DataFrame, combine: CombineFunction, folder: str
    ) -> None:
        spark = stream.sparkSession
        self.table = IncrementalTable(
            spark, f"{folder}/summary", stream.schema, combine
        )
        self.job = BatchJob(name, stream, folder, self._add)

    def _add(self, batch_df: DataFrame, batch: Batch) -> None:
        self.table.add(self.table.combine(batch_df), batch)


def summarize_hourly_counts(records: DataFrame, folder: str) -> StreamSummary:
    """Track record counts by operation and the last arrival time per topic and UTC commit hour."""
    op = F.col("op")
    hour = times.time_of_millis(floor_to_multiple("source_ts_ms", times.HOUR_MS))
    op_flags = {
        name: (op == op_code).cast("long") for name, op_code in _COUNTED_OPS.items()
    }
    events = (
        parse_envelopes(records)
        .filter(op.isin(*ALL_OPS) & F.isnotnull("source_ts_ms"))
        .select(
            "topic",
            *alias_columns(
                {"hour_start": hour, **op_flags, "last_arrival": "append_time"}
            ),
        )
    )
    return StreamSummary("hourly counts", events, _sum_hourly_counts, folder)


def sessionize_arrivals(
    records: DataFrame, folder: str, max_pause: timedelta
) -> StreamSummary:
    """Group each partition's arrivals into sessions, split at gaps longer than ``max_pause``."""
    arrivals = records.selectExpr(
        *PARTITION_COLUMNS,
        "append_time AS started_at",
        "append_time AS ended_at",
        "1L AS row_count",
    )
    merge_sessions = partial(unite_stretches, max_pause=max_pause)
    return StreamSummary("partition activity", arrivals, merge_sessions, folder)


def unite_stretches(stretches: DataFrame, max_pause: timedelta) -> DataFrame:
    """Merge each partition's sessions that overlap or are at most ``max_pause`` apart.

    Sessions that start in the same time bucket of width ``max_pause`` always merge, so they are
    pre-aggregated. The window functions then see one row per bucket, regardless of partition size.
    """
    max_gap_micros = max_pause // timedelta(microseconds=1)
    session_aggs = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("row_count").alias("row_count"),
    )
    bucket = floor_to_multiple(times.epoch_micros("started_at"), max(max_gap_micros, 1))
    window = Window.partitionBy(*PARTITION_COLUMNS).orderBy("slot")
    prev_end = F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        stretches.groupBy(*PARTITION_COLUMNS, bucket.alias("slot"))
        .agg(*session_aggs)
        .withColumn(
            "follows_pause",
            times.micros_between(prev_end, "started_at") > max_gap_micros,
        )
        .withColumn("stretch_no", F.count_if("follows_pause").over(window))
        .groupBy(*PARTITION_COLUMNS, "stretch_no")
        .agg(*session_aggs)
        .drop("stretch_no")
    )


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _COUNTED_OPS)
    last_arrival = F.max("last_arrival").alias("last_arrival")
    return counts.groupBy("topic", "hour_start").agg(*sums, last_arrival)
