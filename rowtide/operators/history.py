"""Reconstruct a table's history from its change events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.execution import union_all
from rowtide.functions import times
from rowtide.functions.columns import floor_div, alias_columns, quoted
from rowtide.functions.names import format_value
from rowtide.functions.ordering import BROKER_POSITION, LOG_ORDER
from rowtide.operators.decode import row_image_columns
from rowtide.operators.latest import deduplicate_events, latest_per_key
from rowtide.operators.load import live_rows
from rowtide.operators.sliced_window import (
    SlicedWindow,
    following,
    previous,
    running_max,
    running_sum,
)
from rowtide.plans.tables import TableSpec


def build_scd2_history(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Return every version of every row with its validity interval (SCD Type 2).

    An event starts a new version unless it repeats the values of a live row. A version ends at the
    next event that starts another version or deletes the row.
    """
    log_window = SlicedWindow(spec.keys_in("key"), LOG_ORDER)
    row = F.when(F.col("op") != "d", F.struct(*row_image_columns(spec)))
    states = events.select("key", *LOG_ORDER, row.alias("row")).distinct()
    transitions = log_window.annotate(states, row_before=previous("row")).filter(
        "NOT row <=> row_before"
    )
    versioned = log_window.annotate(
        transitions,
        version_no=running_sum(F.isnotnull("row").cast("int")),
        ending=following(F.struct("source_ts_ms")),
    )
    return versioned.filter("row IS NOT NULL").select(
        *spec.keys_in("row"),
        "version_no",
        *spec.values_in("row"),
        F.col("source_ts_ms").alias("valid_from_ms"),
        F.col("ending.source_ts_ms").alias("valid_to_ms"),
        F.isnull("ending").alias("is_current"),
    )


def get_table_as_of(events: DataFrame, spec: TableSpec, as_of_ms: int) -> DataFrame:
    """Return the source table's state at ``as_of_ms``, with each row's ``version_ts_ms``."""
    commit_ts = F.col("source_ts_ms")
    return live_rows(
        events.filter(commit_ts <= as_of_ms), spec, commit_ts.alias("version_ts_ms")
    )


def join_as_of(
    rows: DataFrame,
    events: DataFrame,
    spec: TableSpec,
    foreign_key: str,
    as_of_ms_column: str,
) -> DataFrame:
    """Add ``version``, the row that ``foreign_key`` referenced at the time in ``as_of_ms_column``.

    ``version`` has the table's columns and ``_source_ts_ms``, and is null if no such row was live.
    Rows and versions are sorted into one timeline per key and the latest version is forward-filled,
    so a row never matches more than one version.
    """
    (key,) = spec.keys_in("key")
    version = F.struct(
        *alias_columns({"_source_ts_ms": "source_ts_ms", "_op": "op"}),
        *row_image_columns(spec),
    )
    latest_per_timestamp = latest_per_key(
        events.filter("source_ts_ms IS NOT NULL"),
        [key, "source_ts_ms"],
        LOG_ORDER,
        alias_columns({"_key": key, "_at": "source_ts_ms", "_version": version}),
    )
    probe_columns = {
        "_key": quoted(foreign_key),
        "_at": quoted(as_of_ms_column),
        "_row": F.struct("*"),
    }
    # A version has a null _row, so it sorts before rows with the same timestamp.
    timeline = SlicedWindow(["_key"], ["_at", "_row"]).annotate(
        union_all([latest_per_timestamp, rows.select(*alias_columns(probe_columns))]),
        _newest=running_max("_version"),
    )
    live_version = F.when(F.col("_newest._op") != "d", F.col("_newest"))
    return timeline.filter("_row IS NOT NULL").select(
        "_row.*", live_version.alias("version")
    )


def build_daily_snapshots(
    events: DataFrame, spec: TableSpec, first_day: date, last_day: date
) -> DataFrame:
    """Return a snapshot at the end of each UTC day, with ``closing_day`` and ``days_unchanged``.

    Events are first reduced to one per key and day, so each window partition has at most as many
    rows as there are days in the range.
    """
    first_epoch_day = times.to_epoch_day(first_day)
    last_epoch_day = times.to_epoch_day(last_day)
    dated_events = (
        events.withColumn("_committed", floor_div("source_ts_ms", times.DAY_MS))
        .withColumn("_from", F.greatest("_committed", F.lit(first_epoch_day)))
        .filter(F.isnotnull("_committed") & (F.col("_from") <= last_epoch_day))
    )
    latest_per_day = latest_per_key(
        dated_events,
        [*spec.keys_in("key"), "_from"],
        LOG_ORDER,
        [*row_image_columns(spec), F.col("op").alias("_op"), "_committed", "_from"],
    )
    day_window = Window.partitionBy(*spec.key_refs).orderBy("_from")
    return (
        latest_per_day.withColumn(
            "_until", F.lead("_from", default=last_epoch_day + 1).over(day_window) - 1
        )
        .filter("_op <> 'd'")
        .withColumn("_day", F.explode(F.sequence("_from", "_until")))
        .select(
            *spec.key_refs,
            times.date_of_days("_day").alias("closing_day"),
            *spec.value_refs,
            (F.col("_day") - F.col("_committed"))
            .try_cast("int")
            .alias("days_unchanged"),
        )
    )


def build_soft_delete_table(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per key ever seen. Deleted rows are flagged and keep their last before image."""
    is_deleted = F.col("op") == "d"
    last_known_image = F.when(is_deleted, F.col("before")).otherwise(F.col("after"))
    return latest_per_key(
        events.withColumn("last_known", last_known_image),
        spec.keys_in("key"),
        LOG_ORDER,
        [*row_image_columns(spec, "last_known"), is_deleted.alias("is_deleted")],
        first_seen_ms=F.min("source_ts_ms"),
        last_seen_ms=F.max("source_ts_ms"),
    )


def get_deleted_rows(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the before image and ``deleted_at`` of each row whose latest event is a delete."""
    deleted = build_soft_delete_table(events, spec).filter("is_deleted")
    return deleted.select(
        *spec.refs, times.time_of_millis("last_seen_ms").alias("deleted_at")
    )


def get_column_changes(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per update and changed column, with the old and new values as strings."""
    updates = events.filter("op = 'u' AND before IS NOT NULL AND after IS NOT NULL")
    column_diffs = (
        F.struct(
            F.lit(column.name).alias("column_name"),
            format_value(f"before.{column.ref}", column).alias("old_value"),
            format_value(f"after.{column.ref}", column).alias("new_value"),
        )
        for column in spec.values
    )
    changed = (
        deduplicate_events(updates, spec.keys_in("key"), "key", "before", "after")
        .select("*", F.inline(F.array(*column_diffs)))
        .filter("NOT old_value <=> new_value")
    )
    return changed.select(
        *BROKER_POSITION,
        "column_name",
        "key.*",
        "source_ts_ms",
        "old_value",
        "new_value",
    )
