"""Streaming jobs that merge one table's records into its target."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.execution import cached, run_concurrently
from rowtide.functions.ordering import MERGE_ORDER
from rowtide.operators.decode import ALL_OPS, CHANGE_OPS, ORDER_FIELDS, decode, is_event
from rowtide.operators.latest import last_events
from rowtide.operators.validate import get_rejected_records, with_reason
from rowtide.plans.records import RECORD_SCHEMA
from rowtide.plans.tables import TableSpec
from rowtide.sources.topics import Stream
from rowtide.storage.incremental import create_distinct_table
from rowtide.storage.table import Batch
from rowtide.storage.targets import GuardedTarget, Target
from rowtide.streaming.job import BatchHandler, BatchJob

_QUARANTINE_SCHEMA = StructType([*RECORD_SCHEMA]).add("reason", "string")


class MergeJob(BatchJob):
    """Passes a table's events to ``merge`` and writes rejected records to ``quarantine``."""

    def __init__(
        self,
        spark: SparkSession,
        records: Stream,
        spec: TableSpec,
        folder: str,
        ops: Sequence[str],
        merge: BatchHandler,
        replay_safe: bool,
    ) -> None:
        decoder = partial(decode, spec=spec, extra=ORDER_FIELDS, keep_malformed=True)
        stream = records.transform(decoder).transform(with_reason)
        super().__init__(
            f"merge {spec.id}", stream, folder, self._split, replay_safe=replay_safe
        )
        self.quarantine = create_distinct_table(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA
        )
        self._ops = ops
        self._merge = merge

    def _split(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            should_merge = is_event(self._ops)
            event_count, rejected_count = batch_df.agg(
                F.count_if(should_merge), F.count("reason")
            ).first()
            tasks = []
            if event_count:
                tasks.append(lambda: self._merge(batch_df.filter(should_merge), batch))
            if rejected_count:
                tasks.append(
                    lambda: self.quarantine.add(get_rejected_records(batch_df), batch)
                )
            run_concurrently(batch_df.sparkSession, *tasks)


def guarded_merge(
    records: Stream, target: GuardedTarget, folder: str, ops: Sequence[str] = ALL_OPS
) -> MergeJob:
    """Create a merge job that handles out-of-order events and is safe to replay at any time."""
    spark = target.deciding.table.spark
    return MergeJob(
        spark, records, target.spec, folder, ops, target.merge, replay_safe=True
    )


def batch_wise_merge(records: Stream, target: Target, folder: str) -> MergeJob:
    """Merge each batch's latest change per key, without comparing it with earlier batches."""

    def merge(changes: DataFrame, batch: Batch) -> None:
        target.merge(last_events(changes, target.spec, order=MERGE_ORDER), batch)

    spark = target.table.spark
    return MergeJob(
        spark, records, target.spec, folder, CHANGE_OPS, merge, replay_safe=False
    )
