"""Landing layer: stores unmodified raw records in one append-only table per captured table."""

from __future__ import annotations

import threading
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.execution import map_concurrently, union_all
from rowtide.functions.names import landing_table_of
from rowtide.operators.counting import deduplicate_records
from rowtide.plans.records import RECORD_SCHEMA
from rowtide.plans.tables import TableId
from rowtide.sources.topics import RecordLogFeed, Stream
from rowtide.storage.files import FileSystem
from rowtide.storage.log import FOLDER_COLUMN, RecordLog, with_pruning_columns
from rowtide.storage.table import Batch, Segment
from rowtide.streaming.job import BatchJob, State

#: Folder for uncaptured topics. Landing table names contain an underscore, so they cannot collide.
UNROUTED = "unrouted"

_MAX_POLL_SECONDS = 5


@dataclass(frozen=True)
class FlushLimits:
    """Flush thresholds. A table's buffered records become visible once any one is reached.

    ``bytes`` measures record content, and ``seconds`` counts from the first buffered record. The
    thresholds trigger a flush but do not cap its size, so a backlog is written as large files. A
    job that is catching up or stopping expects no more input and flushes immediately.
    """

    records: int = 10_000
    seconds: float = 60
    bytes: int = 5_000_000

    @property
    def poll_seconds(self) -> float:
        return min(self.seconds, _MAX_POLL_SECONDS)


class Landing:
    """The landing tables, each stored as a record log in its own folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.unrouted = RecordLog(spark, f"{folder}/{UNROUTED}")
        self._logs: dict[TableId, RecordLog] = {}

    def log(self, table: TableId) -> RecordLog:
        if table not in self._logs:
            # Include the topic: same-named tables in two databases share a landing table name.
            path = f"{self.folder}/{table.landing_table}/{table.topic}"
            self._logs[table] = RecordLog(self.spark, path, table.topic)
        return self._logs[table]

    def stream(self, table: TableId) -> RecordLogFeed:
        """Stream a table's records as they are flushed."""
        return RecordLogFeed(self.log(table))

    def read(self, tables: Iterable[TableId]) -> DataFrame:
        """Read the tables' records and unrouted ones. ``landing_table`` is null for the latter."""
        table_name = landing_table_of("topic")
        table_dfs = (
            self.log(table).read().withColumn("landing_table", table_name)
            for table in tables
        )
        null_name = F.lit(None).cast("string")
        return union_all(
            [self.unrouted.read().withColumn("landing_table", null_name), *table_dfs]
        )


class LandingJob(BatchJob):
    """Ingests a stream in one pass without a shuffle, writing each table to its own folder.

    With ``once``, records are deduplicated, no matter how late a duplicate arrives.
    """

    def __init__(
        self,
        landing: Landing,
        records: Stream,
        tables: Iterable[TableId],
        limits: FlushLimits = FlushLimits(),
        *,
        name: str = "landing",
        once: bool = False,
    ) -> None:
        super().__init__(name, records, f"{landing.folder}/jobs/{name}", self._land)
        self.interval_seconds = limits.poll_seconds
        self._logs = {
            None: landing.unrouted,
            **{table.topic: landing.log(table) for table in tables},
        }
        self._limits = limits
        self._once = once
        self._is_catching_up = False
        self._buffered: Mapping[RecordLog, Counter] = defaultdict(Counter)
        self._timers: dict[RecordLog, threading.Timer] = {}

    def settle(self) -> None:
        super().settle()
        self._flush_now(*self._logs.values())

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        self._is_catching_up = "availableNow" in trigger
        self._flush_now(*self._logs.values())
        return super()._start(**trigger)

    def _halt(self, state: State) -> None:
        super()._halt(state)
        self._flush_now(*self._timers)

    def _land(self, records: DataFrame, batch: Batch) -> None:
        logs = list(self._logs.values())
        if self._once:
            records = deduplicate_records(records)
            for log in filter(lambda log: log.table.exists(), logs):
                records = log.unseen(records)
        topic_indexes = (
            (topic, index) for index, topic in enumerate(self._logs) if topic
        )
        index_by_topic = F.create_map(*map(F.lit, chain(*topic_indexes))).cast(
            "map<string, int>"
        )
        log_index = F.zeroifnull(F.try_element_at(index_by_topic, F.col("topic")))
        df = with_pruning_columns(
            records, F.lit([log.flushed + 1 for log in logs])[log_index]
        )

        def buffer_partition(partition: str) -> None:
            log = logs[int(partition.removeprefix("log_no="))]
            if not log.table.current().holds(batch):
                self._buffer(log, log.table.adopt(f"{staging_path}/{partition}"), batch)

        staging_path = self._files.new_folder(f"{self._folder}/incoming")
        try:
            writer = df.withColumn("log_no", log_index).write.partitionBy(
                "log_no", FOLDER_COLUMN
            )
            writer.parquet(staging_path, compression="zstd")
            partitions = [
                name
                for name in self._files.names_in(staging_path)
                if name.startswith("log_no=")
            ]
            map_concurrently(records.sparkSession, partitions, buffer_partition)
        finally:
            self._files.remove_if_own(staging_path)

    def _buffer(self, log: RecordLog, segment: Segment, batch: Batch) -> None:
        log.buffer(segment, batch)
        if self._is_catching_up or self._is_full(log, segment):
            self._flush(log)
        elif log not in self._timers:
            timer = threading.Timer(self._limits.seconds, self._flush_now, [log])
            timer.daemon, self._timers[log] = True, timer
            timer.start()

    def _is_full(self, log: RecordLog, segment: Segment) -> bool:
        """Add a segment to the buffer totals and return whether a flush threshold is reached.

        Counting is skipped for a large segment whose compressed size already reaches the limit.
        """
        totals, limits = self._buffered[log], self._limits
        if segment.size >= max(limits.bytes, FlushLimits.bytes):
            return True
        records = log.spark.read.schema(RECORD_SCHEMA).parquet(segment.path)
        count, size = records.agg(
            F.count("*"), F.sum(F.octet_length("record_content"))
        ).first()
        totals.update(records=count, bytes=size or 0)
        return totals["records"] >= limits.records or totals["bytes"] >= limits.bytes

    def _flush_now(self, *logs: RecordLog) -> None:
        with self._handling:
            for log in logs:
                self._flush(log)

    def _flush(self, log: RecordLog) -> None:
        if timer := self._timers.pop(log, None):
            timer.cancel()
        log.flush()
        self._buffered[log].clear()


class TextSink:
    """Writes records as UTF-8 lines. Line breaks become spaces and tombstones become ``null``.

    Each batch is written to a staging folder, then renamed into ``path`` once it is complete.
    """

    def __init__(self, spark: SparkSession, records: Stream, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._files = FileSystem(spark)
        self.path = f"{folder}/lines"
        self._files.make_folder(self.path)
        self.job = BatchJob("text copy", records, folder, self._write)

    def read(self) -> DataFrame:
        return self._spark.read.text(
            self.path, lineSep="\n", recursiveFileLookup=True
        ).toDF("line")

    def _write(self, records: DataFrame, batch: Batch) -> None:
        line = F.col("record_content")
        for line_break in ("\r", "\n"):
            line = F.replace(line, F.lit(line_break), F.lit(" "))
        if not self._files.exists(output_path := f"{self.path}/{batch.number:012d}"):
            staging_path = self._files.new_folder(f"{self._folder}/incoming")
            records.select(F.coalesce(line, F.lit("null"))).write.text(
                staging_path, lineSep="\n"
            )
            self._files.rename(staging_path, output_path)
