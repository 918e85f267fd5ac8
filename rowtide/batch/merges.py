"""Scheduled merges into a target. Each resumes from the marker committed by its previous run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.batch.capture import POSITION_MARKER
from rowtide.execution import cached
from rowtide.functions import times
from rowtide.functions.ordering import BROKER_POSITION, MERGE_ORDER
from rowtide.operators import change_table
from rowtide.operators.decode import (
    CHANGE_OPS,
    decode,
    decode_events,
    row_image_columns,
)
from rowtide.operators.latest import last_events, latest_per_key
from rowtide.operators.pruning import prune_older_files
from rowtide.operators.validate import with_bad_columns
from rowtide.plans.records import RECORD_COLUMNS
from rowtide.storage.incremental import IncrementalTable, create_distinct_table
from rowtide.storage.targets import Target

ARRIVAL_DAY_FEED = "arrival_day"


class CastError(ValueError):
    """Raised when a change contains a value that cannot be cast to its column's type."""


def merge_arrival_days(records: DataFrame, target: Target) -> Target:
    """Merge changes in daily batches by UTC arrival date; later days overwrite earlier ones.

    Each batch is committed with its epoch day, and the next run resumes from the last one. That day
    may be incomplete, so its changes are left uncompacted and replaced by the next run.
    """
    spec = target.spec
    if (last_day := target.table.current().marks.get(ARRIVAL_DAY_FEED)) is not None:
        day_start = times.time_of_millis(F.lit(last_day * times.DAY_MS))
        records = prune_older_files(records.filter(F.col("append_time") >= day_start))
    records_with_day = records.withColumn(
        "_day", F.unix_date(F.col("append_time").cast("date"))
    )
    daily_changes = latest_per_key(
        decode_events(records_with_day, spec, CHANGE_OPS),
        [*spec.keys_in("key"), "_day"],
        MERGE_ORDER,
        [*row_image_columns(spec), F.col("op").alias("_op"), "_day"],
    )
    return target.merge_batches(daily_changes, ARRIVAL_DAY_FEED, "_day").compact(
        keep_open=True
    )


def merge_change_table(change_rows: DataFrame, target: Target) -> Target:
    """Merge a source change table, committing the last applied position together with the rows."""
    last_applied = change_table.LogPosition(
        *target.table.current().marks.get(POSITION_MARKER, ())
    )
    pending = change_table.filter_after_position(change_rows, last_applied)
    if end_position := change_table.get_max_position(
        change_table.filter_outcome_rows(pending)
    ):
        target.apply(
            change_table.get_latest_changes(pending, target.spec),
            {POSITION_MARKER: end_position},
        )
    return target


def merge_strictly(
    records: DataFrame, target: Target, rejects_path: str, stop_on_error: bool = False
) -> IncrementalTable:
    """Merge the latest valid change per key, rejecting failed casts instead of writing nulls.

    Invalid records are written to the returned rejects table with their raw content and
    ``bad_columns``. With ``stop_on_error``, the first invalid record raises ``CastError``
    instead, and nothing is written.
    """
    spec = target.spec
    changes = decode(records, spec).filter(F.col("op").isin(*CHANGE_OPS))
    with cached(with_bad_columns(changes, spec)) as validated:
        invalid_records = validated.filter("bad_columns <> ''").select(
            *RECORD_COLUMNS, "bad_columns"
        )
        if stop_on_error and (
            first_invalid := invalid_records.sort(*BROKER_POSITION).first()
        ):
            location = f"partition {first_invalid.partition_no}, offset {first_invalid.offset_no} of {first_invalid.topic}"
            raise CastError(f"cannot cast {first_invalid.bad_columns} at {location}")
        rejects = create_distinct_table(
            records.sparkSession, rejects_path, invalid_records.schema
        )
        rejects.add(invalid_records.distinct())
        valid_changes = validated.filter("bad_columns = '' AND has_key")
        target.apply(last_events(valid_changes, spec, order=MERGE_ORDER))
    return rejects
