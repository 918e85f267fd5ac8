"""Cast exported text or typed values to a column's type. Failed casts return null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.plans.source_types import Encoding
from rowtide.plans.tables import ColumnSpec

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Expected text export format for each encoding. Spark's built-in casts are far more permissive.
_PATTERNS_BY_ENCODING = {
    Encoding.BOOLEAN: r"(?i)[01]|true|false",
    Encoding.INTEGER: r"-?\d+",
    Encoding.FLOAT: r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?",
    Encoding.DECIMAL: r"-?\d+(\.\d+)?",
    Encoding.EPOCH_DAYS: _DATE_PATTERN,
    Encoding.EPOCH_MILLIS: rf"{_DATE_PATTERN} {_TIME_PATTERN}\.\d{{3}}",
    Encoding.EPOCH_MICROS: rf"{_DATE_PATTERN} {_TIME_PATTERN}(\.\d{{1,7}})?",
    Encoding.ISO_INSTANT: rf"{_DATE_PATTERN} {_TIME_PATTERN} [+-]\d\d:\d\d",
    Encoding.DAY_MILLIS: rf"{_TIME_PATTERN}\.\d{{3}}",
    Encoding.BYTES: r"0x(?:\p{XDigit}{2})*+",
}


def full_match_or_null(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches the regular expression, otherwise null."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def truncate_to_declared_length(value: Column, column: ColumnSpec) -> Column:
    """Truncate text to the column's declared length in code points; other values are unchanged."""
    return F.substring(value, 1, column.max_length) if column.max_length else value


def from_typed(value: Column, column: ColumnSpec) -> Column:
    """Cast a value of any type to the column's type. Decimals are rounded half away from zero."""
    cast_value = value.try_cast(column.data_type)
    if bounds := column.source_type.bounds:
        return F.when(cast_value.between(*bounds), cast_value)
    if column.encoding is Encoding.FLOAT:
        return F.when(F.abs(cast_value) < math.inf, cast_value)
    return truncate_to_declared_length(cast_value, column)


def from_text(text: Column, column: ColumnSpec) -> Column:
    """Cast text to the column's type, returning null unless it matches the export format."""
    if column.encoding is Encoding.TEXT:
        return truncate_to_declared_length(text, column)
    valid_text = full_match_or_null(text, _PATTERNS_BY_ENCODING[column.encoding])
    if column.encoding is Encoding.BYTES:
        return F.unhex(F.substr(valid_text, F.lit(3)))
    return from_typed(valid_text, column)
