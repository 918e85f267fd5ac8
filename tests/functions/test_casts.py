from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from rowtide.functions.casts import from_text, from_typed
from rowtide.plans.tables import ColumnSpec
from tests.support.results import evaluate

# Per source type: valid strings with their expected values, and invalid strings that cast to null.
CAST_CASES = {
    "bit": ({"1": True, "FALSE": False}, ["yes", "t", "2"]),
    "tinyint": ({"0": 0, "255": 255, "007": 7}, ["256", "-1", "+1", "1.0", "1\n", "١"]),
    "bigint": ({"-9223372036854775808": -(2**63)}, ["9223372036854775808", "1e3"]),
    "real": (
        {"1.5": 1.5, "-2E3": -2000.0},
        ["NaN", "Infinity", "1e999", "1d", "0x1p3"],
    ),
    "money": (
        {
            "0.00005": Decimal("0.0001"),
            "-0.00005": Decimal("-0.0001"),
            "0.00004": Decimal(0),
        },
        ["1e2", "1,5", "999999999999999.99995"],
    ),
    "date": (
        {"2024-02-29": date(2024, 2, 29)},
        ["2025-02-29", "2025-1-1", "0000-01-01", "2025"],
    ),
    "datetime": (
        {"2025-03-09 02:30:00.250": datetime(2025, 3, 9, 2, 30, 0, 250_000)},
        ["2025-03-09 02:30:00", "2025-03-09T02:30:00.250", "2025-03-09 24:00:00.000"],
    ),
    "datetimeoffset": (
        {"2025-01-31 08:15:00 +01:00": datetime(2025, 1, 31, 7, 15, tzinfo=UTC)},
        ["2025-01-31 08:15:00", "2025-01-31 08:15:00 +25:00"],
    ),
    "varbinary": (
        {"0x": b"", "0x0aFF": b"\n\xff", "0x" + "00" * 50_000: bytes(50_000)},
        ["0xA"],
    ),
}


@pytest.mark.parametrize("type_name", CAST_CASES)
def test_from_text_accepts_only_exact_formats(spark, type_name):
    valid, invalid = CAST_CASES[type_name]
    column = ColumnSpec("value", type_name)
    actual = evaluate(
        spark, lambda text: from_text(text, column), [*valid, *invalid], "string"
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_truncates_text_by_code_points(spark):
    column = ColumnSpec("value", "nvarchar", 2)
    texts = ["", " ab", "\U0001f600" * 3, None]
    truncated = evaluate(spark, lambda text: from_text(text, column), texts, "string")
    assert truncated == ["", " a", "\U0001f600" * 2, None]


def test_casts_double_to_decimal_using_shortest_representation(spark):
    column = ColumnSpec("value", "smallmoney")
    doubles = [1.00005, -1.00005, 999999.99995, float("nan"), float("-inf")]
    actual = evaluate(spark, lambda value: from_typed(value, column), doubles, "double")
    assert actual == [Decimal("1.0001"), Decimal("-1.0001"), None, None, None]
