"""SCD Type 2 version history, maintained from a stream and corrected for late-arriving events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.execution import cached
from rowtide.functions.ordering import CHANGE_IDENTITY, LOG_ORDER
from rowtide.operators.decode import decode_events
from rowtide.operators.joins import broadcast_if_small, lookup_join
from rowtide.operators.latest import deduplicate_events
from rowtide.operators.sliced_window import (
    SlicedWindow,
    following,
    running_sum,
    aggregate_over_key,
)
from rowtide.plans.tables import TableSpec
from rowtide.storage.incremental import UpsertTable
from rowtide.storage.scratch import ScratchSpace
from rowtide.storage.table import Batch
from rowtide.streaming.job import BatchJob, with_cached_batch

_EVENT_COLUMNS = ("key", "after", "op", *LOG_ORDER)


class VersionHistory:
    """Tracks one version per distinct non-delete event, valid until the key's next event.

    The table stores one row per event, including deletes. For each key, a batch rewrites only the
    tail of the history: the version in effect at its earliest event and all later versions. For
    in-order events that is one row, regardless of the length of the key's history.
    """

    def __init__(self, records: DataFrame, spec: TableSpec, folder: str) -> None:
        self._spec = spec
        events = decode_events(records, spec).select(*_EVENT_COLUMNS)
        schema = (
            StructType([*events.schema])
            .add("version_no", "long")
            .add("valid_to_ms", "long")
            .add("ended_by", "string")
            .add("_order", "long")
        )
        upsert_keys = ["key", *CHANGE_IDENTITY]
        first_key = spec.keys_in("key")[0]
        self._events = UpsertTable(
            records.sparkSession,
            f"{folder}/history",
            schema,
            upsert_keys,
            sort_by=first_key,
        )
        handler = with_cached_batch(self._apply)
        self.job = BatchJob(
            f"history of {spec.id}", events, folder, handler, replay_safe=True
        )

    def read(self) -> DataFrame:
        versions = self._events.read().filter("op <> 'd'")
        return versions.select(
            "key.*",
            "version_no",
            *self._spec.values_in("after"),
            F.col("source_ts_ms").alias("valid_from_ms"),
            "valid_to_ms",
            "ended_by",
        )

    def _apply(self, events: DataFrame, batch: Batch) -> None:
        new_events = events.withColumn("versions_before", F.lit(None).cast("long"))
        if self._events.is_empty():
            self._renumber(new_events, batch)
            return
        stored_events = self._events.stored_around(events)
        with cached(_find_tail_starts(stored_events, events)) as tail_starts:
            # Filter before combining to avoid shuffling a hot key's full history.
            tails = self._events.combine(
                lookup_join(
                    stored_events, broadcast_if_small(tail_starts), ["key"], "inner"
                ).filter(F.isnull("tail_ms") | (_commit_time() >= F.col("tail_ms")))
            )
            versions_before = (F.col("version_no") - _new_version_flag()).alias(
                "versions_before"
            )
            self._renumber(
                new_events.unionByName(tails.select(*_EVENT_COLUMNS, versions_before)),
                batch,
            )

    def _renumber(self, tails: DataFrame, batch: Batch) -> None:
        with ScratchSpace(tails.sparkSession) as scratch:
            self._events.overwrite(_renumber_versions(tails, scratch), batch)


def _find_tail_starts(stored_events: DataFrame, new_events: DataFrame) -> DataFrame:
    """For each stored key with new events, return the last commit time before them, or null."""
    earliest_by_key = new_events.groupBy("key").agg(
        F.min(_commit_time()).alias("since_ms")
    )
    prior_commit_time = F.when(_commit_time() < F.col("since_ms"), _commit_time())
    return (
        lookup_join(
            stored_events, broadcast_if_small(earliest_by_key), ["key"], "inner"
        )
        .groupBy("key")
        .agg(F.max(prior_commit_time).alias("tail_ms"))
    )


def _renumber_versions(tails: DataFrame, scratch: ScratchSpace) -> DataFrame:
    changes = deduplicate_events(
        tails, ["key"], "key", "after", versions_before=F.min("versions_before")
    )
    numbered_df = SlicedWindow(["key"], LOG_ORDER, scratch=scratch).annotate(
        changes,
        before_tail=aggregate_over_key(F.min, "versions_before"),
        within_tail=running_sum(_new_version_flag()),
        ending=following(F.struct("source_ts_ms", "op")),
    )
    return numbered_df.select(
        *_EVENT_COLUMNS,
        (F.zeroifnull("before_tail") + F.col("within_tail")).alias("version_no"),
        F.col("ending.source_ts_ms").alias("valid_to_ms"),
        F.col("ending.op").alias("ended_by"),
    )


def _new_version_flag() -> Column:
    return (F.col("op") != "d").cast("int")


def _commit_time() -> Column:
    """Return the source commit time, mapping null to the minimum long so it sorts first."""
    return F.coalesce("source_ts_ms", F.lit(-(2**63)))
