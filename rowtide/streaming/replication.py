"""Multi-table replication from source topics to typed target tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.batch.erasure import Erasure, erase_deleted
from rowtide.batch.landing import compact_log
from rowtide.execution import map_concurrently, create_small_dataframe, union_all
from rowtide.functions.ordering import SNAPSHOT_THEN_CHANGES, SortOrder
from rowtide.operators.counting import count_records
from rowtide.operators.decode import ORDER_FIELDS, SNAPSHOT_OPS, decode_events
from rowtide.plans.tables import TableId, TableSpec
from rowtide.sources.topics import TopicSource
from rowtide.storage.files import FileSystem, Journal
from rowtide.storage.names import NamedTarget, find_invalid_view_names
from rowtide.storage.table import ParquetTable
from rowtide.storage.targets import GuardedTarget
from rowtide.streaming.control import Control, Listing, TableStatus
from rowtide.streaming.job import State, Status, StreamJob
from rowtide.streaming.landing import FlushLimits, Landing, LandingJob
from rowtide.streaming.merge import MergeJob, guarded_merge

log = logging.getLogger(__name__)


class Replication:
    """Orchestrates the landing jobs that ingest raw records, and one merge job per table.

    The broker is read once, each merge reads only its own landing table, and a failing table does
    not block the others. Snapshot rows bootstrap a target, and in the default order every change
    takes precedence over them, so the cutover from snapshot to CDC needs no coordination. Tables
    added later get a separate landing job, which reads their topics from the beginning.

    ``tables`` are added to the persisted table list, which any process can modify through
    ``control``. If ``target_schema`` is set, each target is also registered as a view in that
    schema. All jobs are created suspended. Data and state are stored under ``folder``, so a later
    run can resume from there.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: TopicSource,
        tables: Sequence[TableSpec | TableId],
        folder: str,
        *,
        order: SortOrder = SNAPSHOT_THEN_CHANGES,
        cut_text: bool = False,
        limits: FlushLimits = FlushLimits(),
        target_schema: str | None = None,
    ) -> None:
        self._spark = spark
        self._source = source
        self._folder = folder
        self._order = order
        self._cut_text = cut_text
        self._limits = limits
        self._target_schema = target_schema
        self._subscriptions = Journal(
            FileSystem(spark), f"{folder}/control/subscriptions"
        )
        self._listed: dict[TableId, Listing] = {}
        self.control = Control(spark, folder)
        self.landing = Landing(spark, f"{folder}/landing")
        self.landing_jobs: dict[TableId, LandingJob] = {}
        self.targets: dict[TableId, GuardedTarget] = {}
        self.merges: dict[TableId, MergeJob] = {}
        self.control.add(*tables)
        self._take_up_tables()

    @property
    def jobs(self) -> list[StreamJob]:
        return [*self._landings(), *self.merges.values()]

    def catch_up(self) -> None:
        """Ingest all currently available records, then merge every table that is not paused."""
        self._take_up_tables()
        try:
            for jobs in (self._landings(), self._unpaused_merges()):
                map_concurrently(self._spark, jobs, StreamJob.catch_up)
        finally:
            self._report()

    def resume(self) -> None:
        """Resume or pause background jobs to match the table list. Call again after it changes."""
        self._take_up_tables()
        enabled_jobs = [*self._landings(), *self._unpaused_merges()]
        for job in self.jobs:
            if job not in enabled_jobs:
                job.pause()
            elif job.state is not State.FAILED:
                job.resume()
        self._report()

    def settle(self) -> None:
        """Block until the running jobs have processed all currently available records."""
        for jobs in (self._landings(), self.merges.values()):
            map_concurrently(self._spark, jobs, lambda job: job.settle())
        self._report()

    def stop(self) -> None:
        self._report()
        for job in self.jobs:
            job.stop()
        self._report()

    def restart_failed(self) -> list[Status]:
        """Restart the failed jobs and return their statuses from before the restart."""
        self._report()
        failures = []
        for job in (*self._landings(), *self._unpaused_merges()):
            if job.state is State.FAILED:
                failures.append(job.status())
                job.restart()
        return failures

    def bootstrap(self, table: TableId) -> None:
        """Load only the landed snapshot rows, to populate a target before its backlog is merged."""
        target = self._halted_target(table)
        snapshots = self.landing.log(table).snapshots()
        target.merge(
            decode_events(snapshots, target.spec, SNAPSHOT_OPS, extra=ORDER_FIELDS)
        )

    def resync(self, table: TableId) -> None:
        """Rebuild a target from its entire landing table."""
        target = self._halted_target(table)
        target.rebuild(
            decode_events(
                self.landing.log(table).read(), target.spec, extra=ORDER_FIELDS
            )
        )

    def compact_landing(self, table: TableId, retention: timedelta) -> None:
        """Compact a landing table's records older than ``retention`` to the latest event per key."""
        spec = self._halted_target(table, self.landing_jobs[table]).spec
        compact_log(self.landing.log(table), spec, retention, self._order)

    def erase_deleted(self, table: TableId) -> Erasure:
        """Purge keys deleted at the source from the landing, target and quarantine tables."""
        target = self._halted_target(table, self.landing_jobs[table])
        report = ParquetTable(self._spark, f"{self._folder}/erasures/{table}")
        return erase_deleted(
            self.landing.log(table), target, report, self.merges[table].quarantine
        )

    def status(self) -> list[Status]:
        return [job.status() for job in self.jobs]

    def quarantined(self, table: TableId) -> DataFrame:
        return self.merges[table].quarantine.read()

    def progress(self) -> DataFrame:
        """Return the landed, quarantined and live row counts per ``table_id``."""
        return self._tally(
            landed_rows=lambda table: self.landing.log(table).read().groupBy().count(),
            quarantined_rows=lambda table: self.quarantined(table).groupBy().count(),
            live_rows=lambda table: self.targets[table].read().groupBy().count(),
        )

    def backlog(self) -> DataFrame:
        """Count distinct ``landed_records``, ``pending_events`` and ``target_rows`` per table."""

        def count_pending_events(table: TableId) -> DataFrame:
            unmerged = self.landing.log(table).read(after=self.merges[table].last_flush)
            return count_records(
                decode_events(unmerged, self.targets[table].spec.only()), []
            )

        return self._tally(
            landed_records=lambda table: count_records(
                self.landing.log(table).read(), []
            ),
            pending_events=count_pending_events,
            target_rows=lambda table: self.targets[table].read().groupBy().count(),
        )

    def _tally(self, **counters: Callable[[TableId], DataFrame]) -> DataFrame:
        schema = ", ".join(["table_id string", *(f"{name} long" for name in counters)])
        counts = (
            count_fn(table).toDF(name).withColumn("table_id", F.lit(str(table)))
            for table in self.targets
            for name, count_fn in counters.items()
        )
        totals = (F.zeroifnull(F.sum(name)).alias(name) for name in counters)
        counts_df = union_all(
            [create_small_dataframe(self._spark, [], schema), *counts]
        )
        return counts_df.groupBy("table_id").agg(*totals)

    def _take_up_tables(self) -> None:
        """Stop outdated merge jobs and create jobs for newly added or redefined tables."""
        self._listed = self.control.listed()
        specs = {
            table: entry.spec for table, entry in self._listed.items() if entry.spec
        }
        for table in [t for t in self.targets if self.targets[t].spec != specs.get(t)]:
            self.merges.pop(table).stop()
            del self.targets[table]
        new_specs = [spec for table, spec in specs.items() if table not in self.targets]
        if not new_specs:
            return
        self._subscribe(list(specs))
        view_errors = find_invalid_view_names(specs)
        prepared = map_concurrently(
            self._spark, new_specs, lambda spec: self._prepare(spec, view_errors)
        )
        for spec, (target, job) in zip(new_specs, prepared, strict=True):
            self.targets[spec.id], self.merges[spec.id] = target, job

    def _subscribe(self, tables: list[TableId]) -> None:
        """Put unsubscribed tables in a new subscription group and create any missing landing jobs.

        A landing job's topics are fixed, because its checkpoint covers only those topics.
        """

        def with_new_group(groups: dict) -> dict:
            subscribed = {
                TableId(*table) for group in groups.values() for table in group
            }
            new_tables = [astuple(table) for table in tables if table not in subscribed]
            return (
                {**groups, f"landing-{len(groups) + 1}": new_tables}
                if new_tables
                else groups
            )

        for name, members in self._subscriptions.update(with_new_group).items():
            group = [TableId(*table) for table in members]
            if group[0] not in self.landing_jobs:
                records = self._source.stream([table.topic for table in group])
                job = LandingJob(self.landing, records, group, self._limits, name=name)
                self.landing_jobs |= dict.fromkeys(group, job)

    def _prepare(
        self, spec: TableSpec, view_errors: Mapping[TableId, str]
    ) -> tuple[GuardedTarget, MergeJob]:
        path = f"{self._folder}/targets/{spec.id}"
        target = GuardedTarget(self._spark, path, spec, self._order, self._cut_text)
        if self._target_schema and spec.id in view_errors:
            log.warning("%s gets no view: %s", spec.id, view_errors[spec.id])
        elif self._target_schema:
            NamedTarget(target, self._target_schema)
        records = self.landing.stream(spec.id)
        job = guarded_merge(records, target, f"{self._folder}/merges/{spec.id}")
        job.interval_seconds = self._limits.poll_seconds
        return target, job

    def _landings(self) -> list[LandingJob]:
        return list(dict.fromkeys(self.landing_jobs[table] for table in self.targets))

    def _unpaused_merges(self) -> list[MergeJob]:
        return [
            job
            for table, job in self.merges.items()
            if not self._listed[table].is_paused
        ]

    def _halted_target(self, table: TableId, *other_jobs: StreamJob) -> GuardedTarget:
        for job in (self.merges[table], *other_jobs):
            if job.state is State.RUNNING:
                raise RuntimeError(f"stop {job.name} first")
        return self.targets[table]

    def _report(self) -> None:
        self.control.report({table: self._status_of(table) for table in self._listed})

    def _status_of(self, table: TableId) -> TableStatus:
        if table not in self.merges:
            return TableStatus(State.UNDEFINED)
        merge_status = self.merges[table].status()
        failure = merge_status.failure or self.landing_jobs[table].status().failure
        state = State.FAILED if failure else merge_status.state
        if self._listed[table].is_paused and state in (State.SUSPENDED, State.STOPPED):
            state = State.PAUSED
        last_landed_flush = self.landing.log(table).flushed
        return TableStatus(
            state, last_landed_flush, self.merges[table].last_flush, failure
        )
