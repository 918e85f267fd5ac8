"""Replication monitoring jobs: offset gaps, backlog, lag, skew and traffic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs.inputs import Inputs, output_folder
from rowtide.jobs.tables import SERVER
from rowtide.operators import monitor
from rowtide.streaming import traffic


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic partition."""
    return monitor.find_offset_gaps(Inputs(spark, data_dir).records)


def replication_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the landing sink's consumer lag per topic, in records, bytes and time."""
    inputs = Inputs(spark, data_dir)
    return monitor.backlog(inputs.records, inputs.read("sink_commits"))


def connector_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per database that the CDC connector would resend after a restart."""
    inputs = Inputs(spark, data_dir)
    return monitor.count_records_after_stored_positions(
        inputs.records, inputs.read("connector_offsets"), SERVER
    )


def capture_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily statistics of commit-to-capture lag per topic."""
    return monitor.compute_daily_capture_lag(Inputs(spark, data_dir).records)


def busiest_keys(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """List the top keys by record count in each topic, to find hot keys that skew a merge."""
    return monitor.get_top_keys(Inputs(spark, data_dir).records, top)


def stream_hourly_change_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain counts of snapshot rows, creates, updates and deletes per topic and commit hour."""
    records_df = Inputs(spark, data_dir).topics.stream()
    counts = traffic.summarize_hourly_counts(records_df, output_folder(spark, out_dir))
    counts.job.catch_up()
    return counts.table.read()


def stream_partition_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_pause_minutes: int = 60,
) -> DataFrame:
    """Sessionize record arrivals per partition; gaps between sessions indicate outages."""
    records_df = Inputs(spark, data_dir).topics.stream()
    folder = output_folder(spark, out_dir)
    sessions = traffic.sessionize_arrivals(
        records_df, folder, timedelta(minutes=max_pause_minutes)
    )
    sessions.job.catch_up()
    return sessions.table.read()
