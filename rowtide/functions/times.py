"""Conversions between epoch values and UTC TIMESTAMP_NTZ, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.functions.columns import ColumnOrName, as_column, floor_div

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def to_epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01."""
    return (day - date(1970, 1, 1)).days


def time_literal(moment: datetime | None) -> Column:
    """Build a TIMESTAMP_NTZ literal. ``F.lit`` would interpret it in the system time zone."""
    return F.lit(moment and moment.isoformat()).cast("timestamp_ntz")


def date_of_days(days: ColumnOrName) -> Column:
    """Convert epoch days to a date. As with timestamps here, years outside 1-9999 yield null."""
    return F.date_from_unix_date(_null_if_out_of_range(days, 1).cast("int"))


def time_of_millis(millis: ColumnOrName) -> Column:
    return F.timestamp_add(
        "MILLISECOND", _null_if_out_of_range(millis, DAY_MS), F.expr(_EPOCH)
    )


def time_of_micros(micros: ColumnOrName) -> Column:
    return F.timestamp_add(
        "MICROSECOND", _null_if_out_of_range(micros, DAY_MS * 1000), F.expr(_EPOCH)
    )


def utc_time(instant: ColumnOrName) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC."""
    return time_of_micros(F.unix_micros(instant))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    # timestamp_diff would interpret TIMESTAMP_NTZ values in the session time zone.
    microsecond = F.expr("INTERVAL '0.000001' SECOND")
    return F.call_function("div", as_column(end) - as_column(start), microsecond)


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return floor_div(micros_between(start, end), 1000)


def epoch_micros(moment: ColumnOrName) -> Column:
    return micros_between(F.expr(_EPOCH), moment)


def epoch_millis(moment: ColumnOrName) -> Column:
    return millis_between(F.expr(_EPOCH), moment)


def _null_if_out_of_range(epoch_value: ColumnOrName, units_per_day: int) -> Column:
    epoch_value = as_column(epoch_value)
    lower = to_epoch_day(date.min) * units_per_day
    upper = (to_epoch_day(date.max) + 1) * units_per_day - 1
    return F.when(epoch_value.between(lower, upper), epoch_value)
