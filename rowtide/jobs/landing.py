"""Jobs that ingest broker records into raw landing tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.batch.landing import CommittedLanding
from rowtide.jobs.inputs import Inputs, output_folder
from rowtide.jobs.tables import CUSTOMERS
from rowtide.operators.counting import count_records
from rowtide.plans.records import PARTITION_COLUMNS, POSITION_COLUMNS
from rowtide.sources.topics import KafkaTopics, StartOffsets
from rowtide.streaming.landing import FlushLimits, Landing, LandingJob, TextSink


def land_topics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    flush_records: int = FlushLimits.records,
    flush_seconds: float = FlushLimits.seconds,
    flush_bytes: int = FlushLimits.bytes,
) -> DataFrame:
    """Stream all topics into one landing table per captured table.

    Unmatched records are stored separately. Returns the deduplicated landed records with their
    landing table name, or null if unmatched.
    """
    inputs = Inputs(spark, data_dir)
    landing = Landing(spark, output_folder(spark, out_dir))
    tables = inputs.captured()
    limits = FlushLimits(flush_records, flush_seconds, flush_bytes)
    LandingJob(landing, inputs.topics.stream(), tables, limits).catch_up()
    landed_df = landing.read(tables).select(
        *POSITION_COLUMNS,
        "landing_table",
        "record_key",
        F.octet_length("record_content").cast("long").alias("content_bytes"),
    )
    return landed_df.distinct()


def land_from_live_broker(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bootstrap_servers: str | None = None,
    start_offsets: StartOffsets | None = None,
) -> DataFrame:
    """Ingest the captured tables' topics, starting from the earliest or the given offsets.

    If ``bootstrap_servers`` is omitted, the recorded topics in ``data_dir`` replace the broker.
    Returns the record count and offset range per landing table and topic partition.
    """
    inputs = Inputs(spark, data_dir)
    landing = Landing(spark, output_folder(spark, out_dir))
    source = (
        KafkaTopics(spark, bootstrap_servers) if bootstrap_servers else inputs.topics
    )
    subscription = replace(source, start_offsets=start_offsets or {})
    tables = inputs.captured()
    LandingJob(
        landing, subscription.stream([table.topic for table in tables]), tables
    ).catch_up()
    return count_records(
        landing.read(tables),
        ["landing_table", *PARTITION_COLUMNS],
        first_offset=(F.min, "offset_no"),
        last_offset=(F.max, "offset_no"),
    )


def land_resume_from_commits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume ingestion from each partition's committed offset and report the ingested backlog."""
    inputs = Inputs(spark, data_dir)
    landing = CommittedLanding(
        spark, output_folder(spark, out_dir), inputs.read("sink_commits")
    )
    return landing.catch_up(inputs.records)


def tee_topic_to_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each record of the customers topic once to its landing table and once to text files.

    The text sink streams from the landing table, which keeps the two consistent. Returns the
    SHA-256 hash and occurrence count of each distinct line in the files.
    """
    output_path = output_folder(spark, out_dir)
    records_df = Inputs(spark, data_dir).topics.stream([CUSTOMERS.topic])
    landing = Landing(spark, f"{output_path}/landing")
    LandingJob(landing, records_df, [CUSTOMERS.id], once=True).catch_up()
    text_sink = TextSink(spark, landing.stream(CUSTOMERS.id), f"{output_path}/text")
    text_sink.job.catch_up()
    lines_by_hash = text_sink.read().groupBy(F.sha2("line", 256).alias("line_sha256"))
    return lines_by_hash.agg(F.count("*").alias("occurrences"))
