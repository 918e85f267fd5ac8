"""Lifecycle management for streaming jobs."""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable
from contextlib import suppress
from enum import StrEnum
from functools import partial
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowtide.execution import cached
from rowtide.sources.topics import RecordLogFeed, Stream
from rowtide.storage.files import FileSystem, Journal
from rowtide.storage.table import Batch

DEFAULT_INTERVAL_SECONDS = 60
_POLL_SECONDS = 0.02

BatchHandler = Callable[[DataFrame, Batch], None]


class State(StrEnum):
    SUSPENDED = "suspended"  # created but never started
    RUNNING = "running"
    PAUSED = "paused"  # stopped at a batch boundary
    STOPPED = "stopped"
    FAILED = "failed"
    UNDEFINED = "undefined"  # the table is registered without a spec, so it has no job


class Status(NamedTuple):
    """A job's state and progress. For a record log source, ``recent_rows`` counts flushes."""

    job: str
    state: State
    last_batch: int | None
    recent_rows: int
    failure: str | None


class StreamJob:
    """A streaming query that is created suspended and stores its checkpoints in ``folder``.

    ``replay_safe`` indicates that replaying the entire stream is safe for the job's output tables.
    """

    def __init__(
        self, name: str, stream: DataFrame, folder: str, *, replay_safe: bool = False
    ) -> None:
        self.name = name
        self.interval_seconds: float = DEFAULT_INTERVAL_SECONDS
        self._stream = stream
        self._replay_safe = replay_safe
        self._files = FileSystem(stream.sparkSession)
        self._folder = self._files.qualified(folder)
        self._positions = Journal(self._files, f"{self._folder}/positions")
        self._query: StreamingQuery | None = None
        self._halted: State | None = State.SUSPENDED

    @property
    def state(self) -> State:
        if self._halted is not None:
            return self._halted
        if self._query.isActive:
            return State.RUNNING
        return State.PAUSED if self._query.exception() is None else State.FAILED

    def resume(self) -> None:
        """Run in the background, one batch per trigger interval, until paused or stopped."""
        if self.state is not State.RUNNING:
            self._start(processingTime=f"{self.interval_seconds} seconds")

    def catch_up(self) -> None:
        """Process all currently available data, raising on failure.

        A job that was running resumes afterwards; otherwise it is left paused.
        """
        was_running = self.state is State.RUNNING
        self.pause()
        self._start(availableNow=True).awaitTermination()
        if was_running:
            self.resume()

    def settle(self) -> None:
        """Block until a running job has processed all currently available data or has failed."""
        # Wait twice: the first call can return on a source poll that started before the call.
        for _ in range(2):
            if self.state is State.RUNNING:
                with suppress(StreamingQueryException):
                    self._query.processAllAvailable()

    def pause(self) -> None:
        """Pause after the current batch finishes."""
        previous_batch = self.status().last_batch
        while self.state is State.RUNNING:
            is_idle = not self._query.status["isTriggerActive"]
            if is_idle or self.status().last_batch != previous_batch:
                self._halt(State.PAUSED)
            else:
                time.sleep(_POLL_SECONDS)

    def stop(self) -> None:
        """Stop immediately. An interrupted batch is reprocessed on the next start."""
        self._halt(State.STOPPED)

    def restart(self) -> None:
        self.stop()
        self.resume()

    def reset_positions(self) -> None:
        """Reset the checkpoint so the job reads from the beginning. Output tables are kept.

        Checkpoint files are deleted if this run created them, and otherwise left unreferenced.
        """
        if self.state is State.RUNNING:
            raise RuntimeError(f"stop {self.name} before resetting its positions")
        if not self._replay_safe:
            raise RuntimeError(
                f"a replay would count twice in the tables of {self.name}"
            )
        version, checkpoint_info = self._positions.last()
        if checkpoint_info:
            self._positions.write(version + 1, {})
            self._files.remove_if_own(checkpoint_info["checkpoint"])

    def status(self) -> Status:
        """Return the job's state and the progress or failure of its latest run."""
        progress = self._query.recentProgress if self._query else []
        state = self.state
        batches = [report for report in progress if report.numInputRows]
        return Status(
            self.name,
            state,
            last_batch=batches[-1].batchId if batches else None,
            recent_rows=sum(report.numInputRows for report in batches),
            failure=str(self._query.exception()) if state is State.FAILED else None,
        )

    def _writer(self, feed: str) -> DataStreamWriter:
        """Build the sink's writer. Batch IDs restart per checkpoint, which ``feed`` identifies."""
        raise NotImplementedError

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        version, checkpoint_info = self._positions.last()
        if not checkpoint_info:
            checkpoint_path = self._files.new_folder(f"{self._folder}/checkpoints")
            checkpoint_info = {
                "checkpoint": checkpoint_path,
                "feed": f"batch-{uuid.uuid4().hex}",
            }
            self._positions.write(version + 1, checkpoint_info)
        writer = self._writer(checkpoint_info["feed"]).queryName(
            f"{self.name} ({checkpoint_info['feed']})"
        )
        self._query = writer.trigger(**trigger).start(
            checkpointLocation=checkpoint_info["checkpoint"]
        )
        self._halted = None
        return self._query

    def _halt(self, state: State) -> None:
        if self._query is not None:
            self._query.stop()
        self._halted = state


class FileJob(StreamJob):
    """Appends a stream to Parquet in ``path``. Spark's file sink commits batches exactly once."""

    def __init__(
        self, name: str, stream: DataFrame, folder: str, **options: str | int
    ) -> None:
        super().__init__(name, stream, folder)
        self.path = f"{folder}/rows"
        self._options = options

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._stream.sparkSession.read.schema(self._stream.schema).parquet(
            self.path
        )

    def _writer(self, feed: str) -> DataStreamWriter:
        return self._stream.writeStream.format("parquet").options(
            path=self.path, **self._options
        )


class BatchJob(StreamJob):
    """Passes each micro-batch to ``handler``, which must be idempotent across batch retries."""

    def __init__(
        self,
        name: str,
        stream: Stream,
        folder: str,
        handler: BatchHandler,
        *,
        replay_safe: bool = False,
    ) -> None:
        self._feed = stream if isinstance(stream, RecordLogFeed) else None
        source_df = self._feed.notices() if self._feed else stream
        super().__init__(name, source_df, folder, replay_safe=replay_safe)
        self._handler = handler
        self._handling = threading.Lock()
        self._progress = Journal(self._files, f"{self._folder}/progress")

    @property
    def last_flush(self) -> int:
        """The number of the last flush processed from the source record log."""
        return self._progress.last()[1].get("flush_no", 0)

    def _writer(self, feed: str) -> DataStreamWriter:
        writer = self._stream.writeStream.outputMode("update")
        return writer.foreachBatch(partial(self._handle, feed))

    def _handle(self, feed: str, batch_df: DataFrame, batch_id: int) -> None:
        with self._handling:
            if self._feed is None:
                self._handler(batch_df, Batch(feed, batch_id))
            elif flush_numbers := [row.flush_no for row in batch_df.collect()]:
                self._handler(self._feed.rows(flush_numbers), Batch(feed, batch_id))
                self._progress.update(lambda _: {"flush_no": max(flush_numbers)})

    def _halt(self, state: State) -> None:
        super()._halt(state)
        # Stopping a query does not stop its Python batch handler thread, so wait for it to finish.
        with self._handling:
            pass


def with_cached_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap a handler so each batch is cached for repeated reads. Empty batches are skipped."""

    def handle_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            if batch_df.count():
                handler(batch_df, batch)

    return handle_batch
