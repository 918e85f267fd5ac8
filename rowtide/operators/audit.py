"""Audit a change log for missing, corrupt and out-of-order events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.execution import union_all
from rowtide.functions.columns import differing_fields
from rowtide.functions.ordering import (
    BROKER_POSITION,
    CHANGE_IDENTITY,
    LOG_ORDER,
    MERGE_ORDER,
    sort_key,
)
from rowtide.operators import change_table
from rowtide.operators.decode import row_image_columns
from rowtide.operators.latest import deduplicate_events, latest_per_key
from rowtide.operators.sliced_window import SlicedWindow, previous, running_max
from rowtide.plans.records import POSITION_COLUMNS
from rowtide.plans.tables import TableSpec
from rowtide.storage.scratch import stored


def find_continuity_breaks(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Find updates and deletes whose before image differs from the previous event's after image."""
    keys = spec.keys_in("key")
    changes = deduplicate_events(events, keys, "key", "before", "after")
    differing_columns = differing_fields(
        F.col("before"), F.col("earlier.after"), spec.value_names
    )
    return (
        SlicedWindow(keys, LOG_ORDER)
        .annotate(changes, earlier=previous(F.struct("op", "source_ts_ms", "after")))
        .filter("op IN ('u', 'd') AND earlier.op <> 'd'")
        .select(
            *BROKER_POSITION,
            *keys,
            "source_ts_ms",
            F.col("earlier.source_ts_ms").alias("previous_ts_ms"),
            differing_columns.alias("differing_columns"),
        )
        .filter("differing_columns <> ''")
    )


def find_invalid_transitions(keyed_events: DataFrame) -> DataFrame:
    """Find creates of existing rows and updates or deletes of missing rows, across tables."""
    keys = ["topic", "key_text"]
    op = F.col("op")
    was_absent = F.isnull("previous_op") | (F.col("previous_op") == "d")
    anomaly = (
        F.when((op == "c") & ~was_absent, "create_on_live")
        .when((op == "u") & was_absent, "update_on_absent")
        .when((op == "d") & was_absent, "delete_on_absent")
    )
    return (
        SlicedWindow(keys, LOG_ORDER)
        .annotate(
            deduplicate_events(keyed_events, keys, *keys), previous_op=previous("op")
        )
        .select(*POSITION_COLUMNS, "key_text", anomaly.alias("anomaly"), "previous_op")
        .filter("anomaly IS NOT NULL")
    )


def find_order_conflicts(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Find keys whose latest change by processing time is not the latest in source log order."""
    candidate = F.struct(
        F.struct(*CHANGE_IDENTITY).alias("change"),
        F.struct(*row_image_columns(spec)).alias("row"),
    )
    latest_changes = changes.groupBy(*spec.keys_in("key")).agg(
        F.max_by(candidate, sort_key(MERGE_ORDER)).alias("_merged"),
        F.max_by(candidate, sort_key(LOG_ORDER)).alias("_logged"),
    )
    return latest_changes.filter("NOT _merged.change <=> _logged.change").selectExpr(
        *spec.key_refs,
        "_merged.change.op AS merge_op",
        "_merged.change.source_ts_ms AS merge_ts_ms",
        "_logged.change.op AS log_op",
        "_logged.change.source_ts_ms AS log_ts_ms",
        "NOT _merged.row <=> _logged.row AS values_differ",
    )


def find_out_of_order_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Find changes that arrived strictly after a later-committed change to the same key."""
    keys = spec.keys_in("key")
    # Break arrival-time ties by commit time so simultaneous arrivals are not flagged.
    arrival_order = ("append_time", "source_ts_ms", *BROKER_POSITION)
    arrivals = changes.filter("source_ts_ms IS NOT NULL").select(
        "key", "op", *arrival_order
    )
    lag_ms = F.try_subtract("newest_ms", "source_ts_ms")
    return (
        SlicedWindow(keys, arrival_order)
        .annotate(arrivals.distinct(), newest_ms=running_max("source_ts_ms"))
        .filter("newest_ms > source_ts_ms")
        .select(
            *BROKER_POSITION, *keys, "op", "source_ts_ms", lag_ms.alias("behind_ms")
        )
    )


def find_keys_missing_from_snapshot(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Find keys that are live in the change log but missing from the latest snapshot."""
    keys = spec.keys_in("key")
    commit_ts = F.col("source_ts_ms")
    latest_events = stored(
        latest_per_key(
            events.filter(commit_ts.isNotNull()),
            keys,
            LOG_ORDER,
            [*keys, F.col("op").alias("last_op"), commit_ts.alias("last_ts_ms")],
            snapshot_ts_ms=F.max(F.when(F.col("op") == "r", commit_ts)),
        )
    )
    latest_snapshot_ts = latest_events.select(F.max("snapshot_ts_ms")).scalar()
    return latest_events.withColumn("snapshot_ts_ms", latest_snapshot_ts).filter(
        "last_op <> 'd' AND last_ts_ms < snapshot_ts_ms"
    )


def find_undelivered_changes(
    change_rows: DataFrame, changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Find changes that are in the change table but missing from the topic.

    The status is ``lost`` at or below the highest delivered commit LSN, and ``pending`` otherwise.
    """
    identity_columns = ["commit_lsn", "change_lsn", "op", "key"]
    delivered = stored(changes.select(*identity_columns))
    expected = change_table.filter_outcome_rows(change_rows).select(
        *change_table.position_columns(),
        F.col("_op").alias("op"),
        F.struct(*spec.key_refs).alias("key"),
    )
    is_lost = F.col("commit_lsn") <= delivered.select(F.max("commit_lsn")).scalar()
    return (
        union_all([expected, delivered.withColumn("delivered", F.lit(True))])
        .groupBy(*identity_columns)
        .agg(F.count("delivered").alias("deliveries"))
        .filter("deliveries = 0")
        .select("commit_lsn", "change_lsn", "op", "key.*")
        .withColumn("status", F.when(is_lost, "lost").otherwise("pending"))
    )
