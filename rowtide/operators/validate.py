"""Data quality checks for landed records and their column values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import any_of, join_matching_names, quoted
from rowtide.operators.counting import count_records
from rowtide.operators.decode import ALL_OPS, decode_tables
from rowtide.operators.parsing import parse
from rowtide.plans.records import RECORD_COLUMNS
from rowtide.plans.tables import TableSpec


def with_reason(decoded: DataFrame, *, suspect_events: bool = False) -> DataFrame:
    """Add the first matching rejection ``reason`` to records decoded with ``keep_malformed``.

    Every record that is neither an event nor a tombstone is rejected. With ``suspect_events``, so
    are events that a merge would turn into empty rows or apply out of order. Only rejected records
    keep their raw content, so the result is small enough to cache.
    """
    op = F.col("op")
    reason = (
        F.when(F.isnull("record_content"), None)
        .when(~F.col("well_formed"), "malformed")
        .when(op.isNull() | ~op.isin(*ALL_OPS), "bad_op")
        .when(~F.col("has_key"), "no_key")
    )
    if suspect_events:
        reason = reason.when((op != "d") & ~F.col("has_after"), "no_after")
        reason = reason.when(
            F.isnull("source_ts_ms") | F.isnull("processed_ts_ms"), "no_time"
        )
    rejected_content = F.when(F.isnotnull("reason"), F.col("record_content"))
    return decoded.withColumn("reason", reason).withColumn(
        "record_content", rejected_content
    )


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the deduplicated raw records that have a rejection reason."""
    return (
        validated_df.filter("reason IS NOT NULL")
        .select(*RECORD_COLUMNS, "reason")
        .distinct()
    )


def with_bad_columns(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``bad_columns``: after-image columns or before-image keys whose value failed to decode.

    Such values decode to null, so only records with a null in an image are re-parsed. Only records
    with a bad column keep their raw content, so the result is small enough to cache.
    """
    images_by_column = {
        column.name: ["after", "before"][: 1 + column.key] for column in spec.columns
    }

    def is_null(image: str, name: str) -> Column:
        return F.isnotnull(image) & F.col(image)[name].isNull()

    has_null = any_of(
        [
            is_null(image, name)
            for name in images_by_column
            for image in images_by_column[name]
        ]
    )
    raw_schema = (
        "payload struct<before: map<string, string>, after: map<string, string>>"
    )
    raw_payload = F.when(has_null, parse("record_content", raw_schema)["payload"])
    is_invalid = {
        name: any_of(
            [
                is_null(image, name) & F.col("_sent")[image][name].isNotNull()
                for image in images
            ]
        )
        for name, images in images_by_column.items()
    }
    return (
        decoded.withColumn("_sent", raw_payload)
        .withColumn("bad_columns", join_matching_names(is_invalid))
        .withColumn(
            "record_content",
            F.when(F.col("bad_columns") != "", F.col("record_content")),
        )
        .drop("_sent")
    )


def count_value_problems(records: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Count the values in event after images that would not load correctly into a target.

    A ``problem`` is ``bad`` (present but decoded as null), ``missing`` (null in a non-nullable
    column) or ``overlong``. Distinguishing the first two requires a second, untyped parse.
    """
    raw_envelope = parse("record_content", "payload struct<after: map<string, string>>")
    problems = (
        decode_tables(records, specs, "record_content")
        .filter("op IN ('r', 'c', 'u')")
        .withColumn("sent", raw_envelope["payload"]["after"])
        .select("*", F.inline(F.coalesce(*map(_problem_per_column, specs))))
        .filter("problem IS NOT NULL")
    )
    return count_records(
        problems,
        ["topic", "column_name", "problem"],
        first_ts_ms=(F.min, "source_ts_ms"),
        last_ts_ms=(F.max, "source_ts_ms"),
    )


def _problem_per_column(spec: TableSpec) -> Column:
    decoded, checks = F.col(quoted(spec.topic)), []
    for column in spec.columns:
        raw_value = F.col("sent")[column.name]
        typed_value = decoded["after"][column.name]
        problem = F.when(typed_value.isNull() & raw_value.isNotNull(), "bad")
        if not column.nullable:
            problem = problem.when(typed_value.isNull(), "missing")
        if column.max_length:
            problem = problem.when(
                F.length(typed_value) > column.max_length, "overlong"
            )
        checks.append(
            F.struct(F.lit(column.name).alias("column_name"), problem.alias("problem"))
        )
    return F.when(decoded["has_key"] & decoded["has_after"], F.array(*checks))
