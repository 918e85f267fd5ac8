"""Operators on a source database's CDC change table.

A change table has the captured table's columns plus ``start_lsn`` (the commit LSN), ``seqval``
(the change LSN), ``command_id``, ``update_mask`` and ``op_code``. An update is stored as two rows
with the same ``start_lsn``, ``seqval`` and ``command_id``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import (
    differing_fields,
    join_matching_names,
    all_not_null,
)
from rowtide.functions.lsn import lsn_bytes, lsn_text, is_mask_bit_set
from rowtide.functions.ordering import sort_key
from rowtide.functions.times import epoch_millis
from rowtide.operators.joins import lookup_join
from rowtide.operators.latest import latest_per_key
from rowtide.plans.tables import TableSpec

# The values of op_code.
DELETE = 1
INSERT = 2
BEFORE_UPDATE = 3
AFTER_UPDATE = 4

# Maps the source database's CDC metadata column names to the names this library uses.
NATIVE_COLUMNS = {
    "__$start_lsn": "start_lsn",
    "__$end_lsn": "end_lsn",
    "__$seqval": "seqval",
    "__$operation": "op_code",
    "__$update_mask": "update_mask",
    "__$command_id": "command_id",
}

_CHANGE_ID_COLUMNS = ("start_lsn", "seqval", "command_id")
_ROW_ORDER = (*_CHANGE_ID_COLUMNS, "op_code")


class LogPosition(NamedTuple):
    """A transaction log position in the envelope's LSN format. A missing LSN sorts first."""

    commit_lsn: str | None = None
    change_lsn: str | None = None


def rename_native_columns(df: DataFrame) -> DataFrame:
    """Rename the source database's CDC metadata columns to the names this library uses."""
    return df.withColumnsRenamed(NATIVE_COLUMNS)


def position_columns() -> list[Column]:
    """Return the ``commit_lsn`` and ``change_lsn`` column expressions."""
    return [
        lsn_text("start_lsn").alias("commit_lsn"),
        lsn_text("seqval").alias("change_lsn"),
    ]


def outcome() -> Column:
    """Map ``op_code`` to the operation to apply, or null for update before images and unknown codes."""
    op_code = F.col("op_code")
    return (
        F.when(op_code == DELETE, "d")
        .when(op_code == INSERT, "c")
        .when(op_code == AFTER_UPDATE, "u")
    )


def filter_outcome_rows(df: DataFrame) -> DataFrame:
    """Keep deletes, inserts and update after images, and add the operation as ``_op``."""
    is_applicable = F.col("op_code").isin(DELETE, INSERT, AFTER_UPDATE)
    return df.filter(is_applicable).withColumn("_op", outcome())


def filter_lsn_range(
    df: DataFrame, from_lsn: str | None = None, to_lsn: str | None = None
) -> DataFrame:
    """Filter to an inclusive commit LSN range. The predicates are pushed down to the file scan."""
    if from_lsn and to_lsn and lsn_bytes(from_lsn) > lsn_bytes(to_lsn):
        raise ValueError(f"from_lsn {from_lsn} is above to_lsn {to_lsn}")
    if from_lsn:
        df = df.filter(F.col("start_lsn") >= lsn_bytes(from_lsn))
    if to_lsn:
        df = df.filter(F.col("start_lsn") <= lsn_bytes(to_lsn))
    return df


def filter_after_position(df: DataFrame, position: LogPosition) -> DataFrame:
    """Return the rows strictly after the given log position."""
    filtered = filter_lsn_range(df, from_lsn=position.commit_lsn)
    if not all(position):
        return filtered
    commit_lsn, change_lsn = map(lsn_bytes, position)
    return filtered.filter(
        (F.col("start_lsn") > commit_lsn) | (F.col("seqval") > change_lsn)
    )


def get_max_position(df: DataFrame) -> LogPosition | None:
    """Return the highest log position, or None if the input is empty."""
    latest = (
        df.select("start_lsn", "seqval")
        .orderBy(F.desc("start_lsn"), F.desc("seqval"))
        .limit(1)
    )
    row = latest.select(*position_columns()).first()
    return LogPosition(*row) if row else None


def pair_change_images(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per change with ``op``, ``before`` and ``after``, ignoring duplicate rows.

    Unpaired update images and rows with an unknown ``op_code`` get a ``reason`` and a null ``op``.
    """
    op_code = F.col("op_code")
    image = F.struct(*spec.refs)
    is_before = op_code.isin(DELETE, BEFORE_UPDATE)
    is_update = op_code.isin(BEFORE_UPDATE, AFTER_UPDATE)
    changes = df.groupBy(
        *_CHANGE_ID_COLUMNS, F.when(~is_update, op_code).alias("_kind")
    ).agg(
        F.any_value(F.when(is_before, image), ignoreNulls=True).alias("before"),
        F.any_value(F.when(~is_before, image), ignoreNulls=True).alias("after"),
        F.max(op_code).alias("op_code"),
        F.max_by("update_mask", op_code).alias("update_mask"),
    )
    is_unpaired = is_update & ~all_not_null(["before", "after"])
    reason = F.when(is_unpaired, "unpaired").when(outcome().isNull(), "unknown_op_code")
    op = F.when(~is_unpaired, outcome())
    return changes.drop("_kind").select(
        "*", *position_columns(), op.alias("op"), reason.alias("reason")
    )


def with_commit_times(changes: DataFrame, commit_times: DataFrame) -> DataFrame:
    """Add ``source_ts_ms``, which is null when the transaction's commit time is unknown."""
    timestamps = commit_times.select(
        "start_lsn", epoch_millis("commit_time").alias("source_ts_ms")
    )
    return lookup_join(changes, timestamps, ["start_lsn"])


def get_latest_changes(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest delete, insert or update after image per key, ready to merge."""
    return latest_per_key(
        filter_outcome_rows(df), spec.key_refs, _ROW_ORDER, [*spec.refs, "_op"]
    )


def compute_net_changes(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute the net change per key, omitting keys that start with an insert and end with a delete."""
    valid_rows = df.filter(F.col("op_code").between(DELETE, AFTER_UPDATE))
    latest = latest_per_key(
        valid_rows.select(*_ROW_ORDER, *spec.refs).distinct(),
        spec.key_refs,
        _ROW_ORDER,
        [*spec.refs, "start_lsn", "op_code"],
        _first_code=F.min_by("op_code", sort_key(_ROW_ORDER)),
        rows_folded=F.count("*"),
    )
    existed_before = F.col("_first_code") != INSERT
    exists_after = F.col("op_code") != DELETE
    return latest.filter(existed_before | exists_after).select(
        *spec.key_refs,
        F.when(~existed_before, "c")
        .when(~exists_after, "d")
        .otherwise("u")
        .alias("net_op"),
        *spec.value_refs,
        lsn_text("start_lsn").alias("last_commit_lsn"),
        "rows_folded",
    )


def audit_update_masks(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compare the columns flagged in each update mask with the columns that actually changed."""
    update_rows = df.filter(F.col("op_code").isin(BEFORE_UPDATE, AFTER_UPDATE))
    mask_flags = {
        name: is_mask_bit_set("update_mask", index)
        for index, name in enumerate(spec.names)
    }
    return (
        pair_change_images(update_rows, spec)
        .filter("op = 'u'")
        .select(
            "commit_lsn",
            "change_lsn",
            "command_id",
            *spec.keys_in("after"),
            join_matching_names(mask_flags).alias("flagged"),
            differing_fields(F.col("before"), F.col("after"), spec.names).alias(
                "changed"
            ),
        )
        .withColumn("agrees", F.col("flagged") == F.col("changed"))
    )
