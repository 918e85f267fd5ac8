"""Exact topic health metrics: offset gaps, backlog, lag, skew and capture positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowtide.functions import times
from rowtide.functions.columns import floor_div, all_not_null
from rowtide.operators.counting import count_records
from rowtide.operators.decode import CHANGE_OPS, EnvelopeField, parse_envelopes
from rowtide.operators.joins import broadcast_if_small, lookup_join
from rowtide.operators.latest import latest_per_key
from rowtide.operators.pruning import prune_older_files
from rowtide.operators.sliced_window import (
    SlicedWindow,
    previous,
    running_sum,
    aggregate_over_key,
)
from rowtide.plans.records import PARTITION_COLUMNS, POSITION_COLUMNS

# Distinct integers are sliced by their high-order bits, which limits a slice to 2^18 rows.
_SLICE_BITS = 18

_SOURCE_FIELDS = {
    "server_name": EnvelopeField("payload.source.name", StringType()),
    "db_name": EnvelopeField("payload.source.db", StringType()),
}


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return each range of missing offsets between two records, and when the partition resumed."""
    observed_offsets = records.select(*POSITION_COLUMNS, "append_time").distinct()
    return (
        SlicedWindow(
            PARTITION_COLUMNS,
            ["offset_no"],
            slice_by=F.shiftright("offset_no", _SLICE_BITS),
        )
        .annotate(observed_offsets, offset_before=previous("offset_no"))
        .filter("offset_no - 1 > offset_before")
        .selectExpr(
            *PARTITION_COLUMNS,
            "offset_before + 1 AS first_missing",
            "offset_no - 1 AS last_missing",
            "offset_no - offset_before - 1 AS missing",
            "append_time AS resumed_at",
        )
    )


def with_start_offsets(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Add the partition's last committed ``start_offset``, and set ``is_pending`` at or after it.

    The latest commit is used even if it is a rewind. With no commit, the whole partition is pending.
    """
    offset_columns = [*PARTITION_COLUMNS, F.col("next_offset").alias("start_offset")]
    start_offsets = latest_per_key(
        commits, PARTITION_COLUMNS, ("committed_at", "next_offset"), offset_columns
    )
    is_pending = F.expr("start_offset IS NULL OR offset_no >= start_offset")
    # The commit log is large but aggregates to a small table, which the planner cannot predict.
    joined = lookup_join(records, broadcast_if_small(start_offsets), PARTITION_COLUMNS)
    return joined.withColumn("is_pending", is_pending)


def backlog(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the count, size and age of the records not yet ingested, per topic."""
    pending_stats = (
        prune_older_files(with_start_offsets(records, commits).filter("is_pending"))
        .select(
            *POSITION_COLUMNS,
            "append_time",
            F.octet_length("record_content").alias("size"),
        )
        .distinct()
        .groupBy("topic")
        .agg(
            F.count_distinct("partition_no").alias("partitions_behind"),
            F.count("*").alias("pending_records"),
            F.sum("size").alias("pending_bytes"),
            F.min("append_time").alias("oldest_pending"),
        )
    )
    return (
        records.select("topic")
        .distinct()
        .join(pending_stats, "topic", "left")
        .withColumn("newest", records.select(F.max("append_time")).scalar())
        .withColumn("behind_ms", times.millis_between("oldest_pending", "newest"))
        .drop("newest")
        .fillna(0)
    )


def compute_daily_capture_lag(
    records: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact commit-to-capture lag statistics per topic and UTC commit day.

    Percentiles come from a cumulative histogram, which avoids collecting a group's lag values.
    """
    group_keys = ["topic", "commit_day"]
    lag = F.col("lag_ms")
    histogram = (
        parse_envelopes(records)
        .filter(F.col("op").isin(*CHANGE_OPS))
        .select(
            *POSITION_COLUMNS,
            times.date_of_days(floor_div("source_ts_ms", times.DAY_MS)).alias(
                "commit_day"
            ),
            F.try_subtract("processed_ts_ms", "source_ts_ms").alias("lag_ms"),
        )
        .filter(lag.isNotNull())
        .distinct()
        .groupBy(*group_keys, lag)
        .agg(F.count("*").alias("records"))
    )
    cumulative = SlicedWindow(
        group_keys, ["lag_ms"], slice_by=F.shiftright(lag, _SLICE_BITS)
    ).annotate(
        histogram,
        up_to_here=running_sum("records"),
        in_all=aggregate_over_key(F.sum, "records"),
    )

    def compute_percentile(percent: int) -> Column:
        reaches_percentile = F.col("up_to_here") * 100 >= F.col("in_all") * percent
        return F.min(F.when(reaches_percentile, lag)).alias(f"p{percent}_lag_ms")

    total_lag = F.sum(lag.cast("decimal(19,0)") * F.col("records")).cast("double")
    return cumulative.groupBy(*group_keys).agg(
        F.sum("records").alias("records"),
        F.min(lag).alias("min_lag_ms"),
        F.max(lag).alias("max_lag_ms"),
        (total_lag / F.sum("records")).alias("mean_lag_ms"),
        *map(compute_percentile, percentiles),
    )


def get_top_keys(records: DataFrame, top_n: int) -> DataFrame:
    """Return each topic's ``top_n`` keys by record count, with their share of its keyed records."""
    keyed_records = records.filter("record_key IS NOT NULL")
    rank_window = Window.partitionBy("topic").orderBy(F.desc("records"), "record_key")
    # Spark applies the limit in each task before the shuffle, so no task gets all of a topic's keys.
    top_keys = (
        count_records(keyed_records, [*PARTITION_COLUMNS, "record_key"])
        .groupBy("topic", "record_key")
        .agg(F.sum("records").alias("records"), F.count("*").alias("partitions_used"))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
    )
    totals = count_records(keyed_records, ["topic"]).withColumnRenamed(
        "records", "topic_records"
    )
    share = (F.col("records") / F.col("topic_records")).alias("share")
    return top_keys.join(totals, "topic").select(
        "topic", "rank_no", "record_key", "records", share, "partitions_used"
    )


def get_stored_positions(offsets: DataFrame, server: str) -> DataFrame:
    """Return the connector's last stored ``commit_lsn`` and ``change_lsn`` for each ``db_name``."""
    return latest_per_key(
        offsets.filter(F.col("server_name") == server),
        ["db_name"],
        ("stored_at", "commit_lsn", "change_lsn"),
        ["db_name", "commit_lsn", "change_lsn"],
    )


def count_records_after_stored_positions(
    records: DataFrame, offsets: DataFrame, server: str
) -> DataFrame:
    """Return each database's highest published LSN, its stored LSN and the record count between."""
    changes = parse_envelopes(records, _SOURCE_FIELDS).filter(
        F.col("op").isin(*CHANGE_OPS)
        & (F.col("server_name") == server)
        & all_not_null(["db_name", "commit_lsn"])
    )
    position = F.struct("commit_lsn", "change_lsn")
    stored_positions = get_stored_positions(offsets, server).select(
        "db_name", position.alias("stored")
    )
    is_after_stored = F.isnull("stored") | (position > F.col("stored"))
    joined = lookup_join(changes, stored_positions, ["db_name"]).withColumn(
        "is_beyond", is_after_stored
    )
    return (
        count_records(joined, ["db_name", "stored", "is_beyond"], top=(F.max, position))
        .groupBy("db_name", "stored")
        .agg(
            F.max("top").alias("top"),
            F.expr("sum(IF(is_beyond, records, 0)) AS records_beyond"),
        )
        .selectExpr(
            "db_name",
            "top.commit_lsn AS top_commit_lsn",
            "top.change_lsn AS top_change_lsn",
            "stored.commit_lsn AS stored_commit_lsn",
            "stored.change_lsn AS stored_change_lsn",
            "records_beyond",
        )
    )
