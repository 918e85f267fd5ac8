"""Count, filter and deduplicate records by offset without shuffling every record."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import ColumnOrName, all_of, alias_columns
from rowtide.operators.joins import broadcast_if_small
from rowtide.plans.records import PARTITION_COLUMNS, POSITION_COLUMNS

_WORD_INDEX_EXPR = "shiftright(offset_no, 6)"
_BIT_MASK_EXPR = "shiftleft(1L, int(offset_no & 63))"

#: An aggregate function (``F.min`` or ``F.max``) and the column to apply it to.
MinMaxAggregate = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


def count_records(
    df: DataFrame, group_by: Sequence[str], **aggregates: MinMaxAggregate
) -> DataFrame:
    """Count distinct broker positions per group as ``records``, with optional min/max aggregates.

    Offsets are dense, so each task packs them into 64-bit bitmaps. Duplicate records set the same
    bit, and the bitmaps are shuffled instead of the records.
    """
    bitmaps = df.groupBy(
        *dict.fromkeys([*group_by, *PARTITION_COLUMNS]), F.expr(_WORD_INDEX_EXPR)
    ).agg(
        F.bit_or(F.expr(_BIT_MASK_EXPR)).alias("_bits"),
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        ),
    )
    return bitmaps.groupBy(*group_by).agg(
        F.sum(F.bit_count("_bits")).alias("records"),
        *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()),
    )


def build_offset_bitmaps(
    records: DataFrame, *group_by: str, **aggregates: Column
) -> DataFrame:
    """Build an offset bitmap (``bits``) per group, partition and 64-offset range (``word``).

    Additional aggregates are computed over the records in each bitmap.
    """
    grouped = records.groupBy(
        *group_by, *PARTITION_COLUMNS, F.expr(_WORD_INDEX_EXPR).alias("word")
    )
    return grouped.agg(
        F.bit_or(F.expr(_BIT_MASK_EXPR)).alias("bits"), *alias_columns(aggregates)
    )


def last_offset_in_word(order_column: str) -> Column:
    """Return a ``build_offset_bitmaps`` aggregate for the last offset by an integer column.

    Ties are broken by offset. Both values are packed into one number because ordering by a struct
    would force a sort-based aggregation.
    """
    rank = F.col(order_column).cast("decimal(19, 0)") * 64 + F.expr("offset_no & 63")
    return F.max_by("offset_no", rank)


def filter_by_offsets(
    records: DataFrame, bitmaps: DataFrame, *group_by: str
) -> DataFrame:
    """Keep the records whose offset is set in their group's bitmaps.

    ``bitmaps`` must be distinct rows from ``build_offset_bitmaps``. Records stay on the streamed
    side of the join, even when the bitmaps are too large to broadcast. The join is null-safe.
    """
    aliases = {name: f"_{name}" for name in (*group_by, *PARTITION_COLUMNS, "word")}
    bitmaps = broadcast_if_small(
        bitmaps.withColumnsRenamed(aliases), otherwise="shuffle_hash"
    )
    join_condition = all_of(F.equal_null(*pair) for pair in aliases.items())
    joined = records.withColumn("word", F.expr(_WORD_INDEX_EXPR)).join(
        bitmaps, join_condition
    )
    return joined.filter(f"offset_no IS NULL OR bits & {_BIT_MASK_EXPR} <> 0").select(
        records.columns
    )


def exclude_offsets(records: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Drop the records whose offset is set in ``bitmaps`` (distinct ``build_offset_bitmaps`` rows)."""
    indexed = records.withColumn("word", F.expr(_WORD_INDEX_EXPR))
    joined = indexed.join(
        broadcast_if_small(bitmaps), [*PARTITION_COLUMNS, "word"], "left"
    )
    return joined.filter(f"bits IS NULL OR bits & {_BIT_MASK_EXPR} = 0").select(
        records.columns
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records. Positions are counted first, so only duplicate payloads are shuffled."""
    duplicate_positions = (
        records.groupBy(*POSITION_COLUMNS).count().filter("count > 1").drop("count")
    )
    duplicate_positions = broadcast_if_small(duplicate_positions)
    join_keys = list(POSITION_COLUMNS)
    deduplicated = records.join(duplicate_positions, join_keys, "left_semi").distinct()
    return records.join(duplicate_positions, join_keys, "left_anti").unionByName(
        deduplicated
    )
