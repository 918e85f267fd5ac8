"""Sort orders that determine which event takes precedence for a key.

A sort order lists SQL expressions over event columns, most significant first. The event that sorts
highest takes precedence, and nulls sort lowest. Every order ends with the broker partition and
offset as tiebreakers, so only duplicates of a record can tie and results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SortOrder = tuple[str, ...]

SOURCE_POSITION: SortOrder = ("commit_lsn", "change_lsn", "event_serial_no")
BROKER_POSITION: SortOrder = ("partition_no", "offset_no")

#: Columns that identify a source change within a key. Redelivered events share these values.
CHANGE_IDENTITY = ("op", "source_ts_ms", *SOURCE_POSITION)

#: The order in which changes occurred in the source database.
LOG_ORDER: SortOrder = ("source_ts_ms", *SOURCE_POSITION, *BROKER_POSITION)

# Processing time is scaled by 10^14 in a composite value, which exceeds 64 bits and needs a decimal.
_PROCESSING_TIME = "CAST(processed_ts_ms AS DECIMAL(19, 0)) * 100000000000000BD"

#: Last write wins, by capture processing time.
MERGE_ORDER: SortOrder = (
    f"{_PROCESSING_TIME} + source_ts_ms",
    *SOURCE_POSITION,
    *BROKER_POSITION,
)

#: Like ``MERGE_ORDER``, for sources with a numeric log position. Requires the ``source_pos`` column.
POSITION_ORDER: SortOrder = (
    f"{_PROCESSING_TIME} + source_pos",
    *SOURCE_POSITION,
    *BROKER_POSITION,
)

#: Change table row order. Operations at the same position sort as delete, insert, update.
#: Requires the ``total_order`` column.
CHANGE_TABLE_ORDER: SortOrder = (
    "commit_lsn",
    "change_lsn",
    "total_order",
    "instr('dcu', op)",
    *BROKER_POSITION,
)

#: Sort order prefix that gives every change event precedence over snapshot rows.
CHANGES_FIRST: SortOrder = ("op <> 'r'",)

#: Bootstrap from the snapshot, then apply changes in merge order.
SNAPSHOT_THEN_CHANGES: SortOrder = CHANGES_FIRST + MERGE_ORDER


def sort_key(order: SortOrder) -> Column:
    """Build a struct column that compares according to the given sort order."""
    return F.struct(*map(F.expr, order))
