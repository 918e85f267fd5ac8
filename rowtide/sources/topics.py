"""Streaming sources of broker records: a Kafka cluster, a Parquet recording, or a record log."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import utc_time
from rowtide.plans.records import RECORD_COLUMNS, RECORD_SCHEMA
from rowtide.storage.files import FileSystem
from rowtide.storage.log import RecordLog

# Per-core micro-batch limits, so that a large backlog is committed incrementally.
BATCH_BYTES_PER_CORE = 256 * 2**20
BATCH_MESSAGES_PER_CORE = 1_000_000
_FLUSHES_PER_BATCH = 256
# By default Spark ignores new files that are over a week older than the latest one it has seen.
_ANY_FILE_AGE = {"maxFileAge": "36500d"}

#: Starting offsets as ``{topic: {partition: offset}}``.
StartOffsets = Mapping[str, Mapping[int, int]]


@dataclass(frozen=True)
class RecordLogFeed:
    """A stream of record log flushes, used in place of a streaming DataFrame."""

    log: RecordLog
    steps: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> RecordLogFeed:
        return replace(self, steps=(*self.steps, step))

    def notices(self) -> DataFrame:
        """Return a streaming DataFrame with the ``flush_no`` of each flush."""
        FileSystem(self.log.spark).make_folder(self.log.notices_path)
        reader = self.log.spark.readStream.schema("flush_no long").options(
            **_ANY_FILE_AGE
        )
        reader = reader.options(
            pathGlobFilter="*.json", maxFilesPerTrigger=_FLUSHES_PER_BATCH
        )
        return reader.json(self.log.notices_path)

    def rows(self, flush_numbers: Sequence[int]) -> DataFrame:
        flush_range_df = self.log.rows(min(flush_numbers) - 1, max(flush_numbers))
        records = flush_range_df.filter(F.col("flush_no").isin(*flush_numbers)).select(
            *RECORD_COLUMNS
        )
        return reduce(lambda df, step: step(df), self.steps, records)


Stream = DataFrame | RecordLogFeed


class TopicSource(Protocol):
    def stream(self, topics: Sequence[str] | None = None) -> Stream:
        """Stream records from the given topics, or from all topics by default."""


@dataclass(frozen=True)
class PublishedTopic:
    """A topic written by this library's change data capture."""

    log: RecordLog

    def stream(self, topics: Sequence[str] | None = None) -> RecordLogFeed:
        return RecordLogFeed(self.log).transform(partial(_filter_by_topics, topics))


@dataclass(frozen=True)
class RecordedTopics:
    """Streams records from a Parquet file or a growing folder. Records may be duplicated.

    Partitions missing from ``start_offsets`` are read from the earliest offset. Each micro-batch
    reads about ``batch_bytes`` of files, which by default scales with the cluster size. Set it
    explicitly if the job's result depends on batch boundaries.
    """

    spark: SparkSession
    path: str
    start_offsets: StartOffsets = field(default_factory=dict)
    batch_bytes: int | None = None

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        # The file source requires a directory, but accepts a single file given as a glob pattern.
        escaped_path = re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", self.path.rstrip("/"))
        glob_pattern = re.sub(r"[^/]+$", r"{\g<0>}", escaped_path)
        cores = self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(RECORD_SCHEMA).options(
            maxBytesPerTrigger=self.batch_bytes or cores * BATCH_BYTES_PER_CORE,
            **_ANY_FILE_AGE,
        )
        records = _filter_by_topics(topics, reader.parquet(glob_pattern))
        if not self.start_offsets:
            return records
        offsets_json = F.lit(json.dumps(self.start_offsets))
        offsets_map = F.from_json(offsets_json, "map<string, map<string, bigint>>")
        start_offset = offsets_map[F.col("topic")][F.col("partition_no").cast("string")]
        return records.filter(
            start_offset.isNull() | (F.col("offset_no") >= start_offset)
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Streams records from a live Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package.

    Without ``start_offsets``, a new job starts from the earliest offsets. If given, they must
    list every partition; use -2 for a partition's earliest offset.
    """

    spark: SparkSession
    bootstrap_servers: str
    start_offsets: StartOffsets = field(default_factory=dict)
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self, topics: Sequence[str] | None) -> dict[str, str]:
        cores = self.spark.sparkContext.defaultParallelism
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "startingOffsets": (
                json.dumps(self.start_offsets) if self.start_offsets else "earliest"
            ),
            # Lets Spark split the offset range of a skewed partition across several tasks.
            "minPartitions": str(cores),
            "maxOffsetsPerTrigger": str(cores * BATCH_MESSAGES_PER_CORE),
        }
        if topics is None:
            options["subscribePattern"] = (
                "[^_].*"  # Exclude internal topics, which start with _
            )
        else:
            options["subscribe"] = ",".join(topics)
        return {**options, **self.extra_options}

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.options(topics))
        return kafka_messages_to_records(reader.load())


def kafka_messages_to_records(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the record schema."""
    return messages.select(
        "topic",
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        utc_time("timestamp").alias("append_time"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_content"),
    )


def _filter_by_topics(topics: Sequence[str] | None, records: DataFrame) -> DataFrame:
    return records if topics is None else records.filter(F.col("topic").isin(*topics))
