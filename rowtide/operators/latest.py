"""Select the latest or earliest row per key.

These operators use aggregates rather than windows. Partial aggregation keeps one row per key in
each task before the shuffle, so a key with a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import ColumnOrName, alias_columns
from rowtide.functions.ordering import (
    BROKER_POSITION,
    CHANGE_IDENTITY,
    LOG_ORDER,
    SortOrder,
    sort_key,
)
from rowtide.operators.decode import row_image_columns
from rowtide.plans.tables import TableSpec

Columns = Sequence[ColumnOrName]


def latest_per_key(
    rows: DataFrame,
    keys: Columns,
    order: SortOrder,
    columns: Columns,
    **aggregates: Column,
) -> DataFrame:
    """Return ``columns`` of each key's last row by ``order``, followed by any per-key aggregates."""
    return _select_row_per_key(
        rows, keys, F.max_by(F.struct(*columns), sort_key(order)), aggregates
    )


def earliest_per_key(
    rows: DataFrame,
    keys: Columns,
    order: SortOrder,
    columns: Columns,
    **aggregates: Column,
) -> DataFrame:
    """Return ``columns`` of each key's first row by ``order``, followed by any per-key aggregates."""
    return _select_row_per_key(
        rows, keys, F.min_by(F.struct(*columns), sort_key(order)), aggregates
    )


def last_events(
    events: DataFrame,
    spec: TableSpec,
    *extra: ColumnOrName,
    order: SortOrder = LOG_ORDER,
    cut_text: bool = False,
) -> DataFrame:
    """Return each key's latest event as a flat row, with its ``_op`` and any ``extra`` columns.

    The row is the event's after image; for a delete, only the key columns are populated.
    """
    normalized = events.withColumn("after", F.when(F.col("op") != "d", F.col("after")))
    columns = [
        *row_image_columns(spec, cut_text=cut_text),
        F.col("op").alias("_op"),
        *extra,
    ]
    return latest_per_key(normalized, spec.keys_in("key"), order, columns)


def deduplicate_events(
    events: DataFrame, keys: Columns, *columns: str, **aggregates: Column
) -> DataFrame:
    """Keep the first broker record of each source change, with its op, log order and ``columns``."""
    output_columns = ["op", *LOG_ORDER, *columns]
    return earliest_per_key(
        events, [*keys, *CHANGE_IDENTITY], BROKER_POSITION, output_columns, **aggregates
    )


def _select_row_per_key(
    rows: DataFrame,
    keys: Columns,
    row_aggregate: Column,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    grouped = rows.groupBy(*keys).agg(
        row_aggregate.alias("_winner"), *alias_columns(aggregates)
    )
    return grouped.select("_winner.*", *aggregates)
