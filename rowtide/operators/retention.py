"""Landing table retention: log compaction and erasure of selected keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import all_not_null
from rowtide.functions.ordering import LOG_ORDER, SortOrder
from rowtide.functions.times import time_literal
from rowtide.operators.counting import (
    filter_by_offsets,
    build_offset_bitmaps,
    deduplicate_records,
)
from rowtide.operators.decode import (
    ORDER_FIELDS,
    decode,
    decode_events,
    is_event,
    with_record_key,
)
from rowtide.operators.latest import latest_per_key
from rowtide.plans.records import POSITION_COLUMNS
from rowtide.plans.tables import TableSpec
from rowtide.storage.scratch import stored


def compact_records(
    records: DataFrame, spec: TableSpec, cutoff: datetime, order: SortOrder
) -> DataFrame:
    """Keep all landing records from ``cutoff`` onward, plus each key's latest event before it.

    Each key's latest event by ``order`` is retained, so a rebuild produces the same table.
    Only event positions are ranked, which avoids sorting the payloads by key.
    """
    is_recent = F.col("append_time") >= time_literal(cutoff)
    arrival_day = F.col("arrival_day")
    older_records = records.filter(~is_recent & (arrival_day <= cutoff.date()))
    older_events = decode_events(older_records, spec.only(), extra=ORDER_FIELDS)
    position_columns = [*POSITION_COLUMNS, "flush_no"]
    # If an event landed in several flushes, keep the copy from the earliest one.
    compacted_positions = latest_per_key(
        older_events, spec.keys_in("key"), (*order, "-flush_no"), position_columns
    )
    recent_positions = records.filter(
        is_recent & (arrival_day >= cutoff.date())
    ).select(position_columns)
    retained_offsets = stored(
        build_offset_bitmaps(
            recent_positions.unionByName(compacted_positions), "flush_no"
        )
    )
    return deduplicate_records(filter_by_offsets(records, retained_offsets, "flush_no"))


def assign_record_keys(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the ``key``, log order columns and ``_op`` for each distinct record of a table.

    The key comes from the payload, falling back to ``record_key`` so that tombstones and malformed
    records also get one. ``_op`` is null unless the record is an event.
    """
    decoded = decode(records, spec.only(), keep_malformed=True)
    key = F.when(F.col("has_key"), F.col("key")).otherwise(F.col("sent_key"))
    return (
        with_record_key(decoded, spec, "sent_key")
        .select(
            key.alias("key"), *LOG_ORDER, F.when(is_event(), F.col("op")).alias("_op")
        )
        .filter(all_not_null(spec.keys_in("key")))
        .distinct()
    )


def find_deleted_keys(keyed_records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the keys whose latest event is a delete, with the deletion time and record count."""
    keys = spec.keys_in("key")
    latest_records = latest_per_key(
        keyed_records,
        keys,
        ("_op IS NOT NULL", *LOG_ORDER),
        [*keys, "_op", F.col("source_ts_ms").alias("deleted_at_ms")],
        records_owned=F.count("*"),
    )
    return latest_records.filter("_op = 'd'").drop("_op")
