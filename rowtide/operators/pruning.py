"""File and row group pruning for selective reads of large tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from rowtide.functions.columns import any_of

_INTERVAL_BITS = 6


def prune_older_files(rows: DataFrame) -> DataFrame:
    """Make a filtered scan skip files older than its oldest matching file, with the same result.

    Parquet statistics cannot prune files by an offset that comes from a join, and Spark does not use
    them for timestamps without a time zone. Instead, a first pass over only the filter columns finds
    the oldest matching file. DataFrames not read directly from files are returned unchanged.
    """
    try:
        modified_at = rows.metadataColumn("_metadata")["file_modification_time"]
    except AnalysisException:
        return rows
    oldest_micros = rows.select(F.unix_micros(F.min(modified_at))).first()[0]
    return rows.filter(modified_at >= F.timestamp_micros(F.lit(oldest_micros)))


def prune_by_key_ranges(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Filter ``rows`` to a few ranges of ``column`` that cover its values in ``keys``.

    Unlike a join, this predicate is pushed down to the scan. If files are sorted by the column,
    Parquet statistics let the reader skip the row groups and pages between the ranges.
    """
    key = F.col(column)
    data_type = keys.select(column).schema[0].dataType
    if not isinstance(data_type, IntegralType | StringType):
        return rows
    bounds = (F.min(key), F.max(key))
    intervals = [keys.agg(*bounds).first()]
    low, high = intervals[0]
    if isinstance(data_type, IntegralType) and low != high:
        shift = max(0, (high - low).bit_length() - _INTERVAL_BITS)
        intervals = (
            keys.groupBy(F.shiftright(key.cast("long"), shift)).agg(*bounds).collect()
        )
    return rows.filter(any_of([key.between(low, high) for *_, low, high in intervals]))
