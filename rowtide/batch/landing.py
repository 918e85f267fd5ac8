"""Batch operations on landing tables: incremental loads from committed offsets, and compaction."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.execution import run_concurrently
from rowtide.functions.ordering import LOG_ORDER, SortOrder
from rowtide.functions.times import utc_time
from rowtide.operators.counting import count_records, deduplicate_records
from rowtide.operators.monitor import with_start_offsets
from rowtide.operators.pruning import prune_older_files
from rowtide.operators.retention import compact_records
from rowtide.plans.records import PARTITION_COLUMNS, RECORD_COLUMNS
from rowtide.plans.tables import TableSpec
from rowtide.storage.log import RecordLog
from rowtide.storage.table import ParquetTable


class CommittedLanding:
    """Lands records in batches, tracking progress in an offset commit log, not a checkpoint."""

    def __init__(
        self, spark: SparkSession, folder: str, earlier_commits: DataFrame
    ) -> None:
        self.records = RecordLog(spark, f"{folder}/records")
        self._runs = ParquetTable(spark, f"{folder}/offsets")
        self._earlier_commits = earlier_commits

    def commits(self) -> DataFrame:
        """Return the union of the initial commit log and the commits from this landing's runs."""
        if not self._runs.exists():
            return self._earlier_commits
        run_commits = self._runs.read().filter("records_landed > 0")
        return self._earlier_commits.unionByName(
            run_commits.select(self._earlier_commits.columns)
        )

    def catch_up(self, records: DataFrame) -> DataFrame:
        """Land the records past the committed offsets, commit, and return per-partition progress.

        Offsets are committed after the records. Records replayed after a crash between the two
        commits, or after an offset rewind, are deduplicated by position.
        """
        runs = self._runs.current()
        commits = self.commits()
        records_with_offsets = with_start_offsets(records, commits)
        pending = prune_older_files(records_with_offsets.filter("is_pending"))
        pending = deduplicate_records(
            self.records.unseen(pending.select(*RECORD_COLUMNS))
        )

        # Guard against clock skew: this run's commits must not sort before older ones.
        commit_time = commits.select(
            F.greatest(F.max("committed_at"), utc_time(F.now()))
        ).scalar()
        report = _progress(records_with_offsets).withColumn("committed_at", commit_time)
        _, report_segment = run_concurrently(
            records.sparkSession,
            lambda: self.records.buffer(self.records.stage(pending)),
            lambda: self._runs.stage(report),
        )
        self.records.flush()
        runs = self._runs.commit(
            runs, [*runs.segments, report_segment], schema=report.schema
        )
        self._runs.compact_recent()
        return runs.read([report_segment]).drop("committed_at")


def compact_log(
    landing: RecordLog,
    spec: TableSpec,
    retention: timedelta,
    order: SortOrder = LOG_ORDER,
) -> datetime | None:
    """Compact records older than the retention cutoff to the latest event per key.

    Return the cutoff (latest append time minus ``retention``), or ``None`` if the log is empty.
    """
    if (
        max_append_time := landing.read().select(F.max("append_time")).first()[0]
    ) is None:
        return None
    landing.rewrite(
        compact_records(landing.rows(), spec, max_append_time - retention, order)
    )
    return max_append_time - retention


def _progress(records_with_offsets: DataFrame) -> DataFrame:
    group_columns = [*PARTITION_COLUMNS, "start_offset"]
    counts_by_status = count_records(
        records_with_offsets,
        [*group_columns, "is_pending"],
        first=(F.min, "offset_no"),
        last=(F.max, "offset_no"),
    )
    return (
        counts_by_status.groupBy(*group_columns)
        .agg(
            F.coalesce(F.sum(_col_if_pending("records")), F.lit(0)).alias(
                "records_landed"
            ),
            F.min(_col_if_pending("first")).alias("first_offset"),
            F.max(_col_if_pending("last")).alias("last_offset"),
        )
        .withColumn("next_offset", F.coalesce(F.col("last_offset") + 1, "start_offset"))
    )


def _col_if_pending(name: str) -> Column:
    return F.when(F.col("is_pending"), F.col(name))
