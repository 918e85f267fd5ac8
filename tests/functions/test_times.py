from datetime import UTC, date, datetime

from rowtide.functions import times
from rowtide.functions.columns import floor_div, floor_to_multiple
from tests.support.results import evaluate

DATETIMES_BY_EPOCH_MS = {
    1_733_731_510_357: datetime(2024, 12, 9, 8, 5, 10, 357_000),
    # This time falls in the DST gap of the test session's time zone.
    1_741_487_400_000: datetime(2025, 3, 9, 2, 30),
    -1: datetime(1969, 12, 31, 23, 59, 59, 999_000),
    253_402_300_799_999: datetime(9999, 12, 31, 23, 59, 59, 999_000),
    None: None,
}


def test_epoch_millis_round_trip_through_utc_timestamps(spark):
    assert evaluate(spark, times.time_of_millis, DATETIMES_BY_EPOCH_MS, "long") == list(
        DATETIMES_BY_EPOCH_MS.values()
    )
    assert evaluate(
        spark, times.epoch_millis, DATETIMES_BY_EPOCH_MS.values(), "timestamp_ntz"
    ) == list(DATETIMES_BY_EPOCH_MS)


def test_epoch_millis_floors_fractional_milliseconds(spark):
    timestamps = [
        datetime(1970, 1, 1, 0, 0, 0, 1999),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    assert evaluate(spark, times.epoch_millis, timestamps, "timestamp_ntz") == [1, -1]


def test_out_of_range_epoch_values_return_null(spark):
    for convert in (times.date_of_days, times.time_of_millis, times.time_of_micros):
        assert evaluate(spark, convert, [2**63 - 1, -(2**63)], "long") == [None, None]
    boundaries = [-719_163, -719_162, 2_932_896, 2_932_897]
    assert evaluate(spark, times.date_of_days, boundaries, "long") == [
        None,
        date.min,
        date.max,
        None,
    ]


def test_converts_timestamp_to_naive_utc(spark):
    ts = datetime(2025, 3, 9, 2, 30)
    assert evaluate(spark, times.utc_time, [ts.replace(tzinfo=UTC)], "timestamp") == [
        ts
    ]


def test_flooring_is_exact_for_negative_and_large_numbers(spark):
    numbers = [-51, -50, -1, 0, 49, 2**63 - 1]
    floors = evaluate(
        spark, lambda number: floor_to_multiple(number, 50), numbers, "long"
    )
    quotients = evaluate(spark, lambda number: floor_div(number, 50), numbers, "long")
    assert floors == [number // 50 * 50 for number in numbers]
    assert quotients == [number // 50 for number in numbers]
