import json
from base64 import b64encode
from datetime import UTC, date, datetime
from decimal import Decimal
from random import Random

import pytest

from rowtide.execution import create_small_dataframe
from rowtide.operators.decode import decode, row_image_columns
from rowtide.operators.encode import build_snapshot_records
from rowtide.plans.tables import ColumnSpec
from tests.support.records import KEY_COLUMN, make_envelope, records, table

INSTANT = datetime(2025, 3, 9, 10, 30, tzinfo=UTC)

# Per source type: valid JSON values with their decoded values, and invalid JSON values.
WIRE_CASES = {
    "bit": ([(True, True), (False, False)], [1, "true"]),
    "bigint": (
        [(2**63 - 1, 2**63 - 1), (-(2**63), -(2**63))],
        [2**63, 1.0, "1", "", [1], {}],
    ),
    "int": ([(-(2**31), -(2**31))], [2**31]),
    "smallint": ([(32767, 32767)], [32768]),
    "tinyint": ([(0, 0), (255, 255)], [256, -1]),
    "float": ([(0.1, 0.1), (3, 3.0), (1e308, 1e308)], ["0.1", "NaN", "Infinity", True]),
    "money": (
        [("/w==", Decimal("-0.0001")), ("AIA=", Decimal("0.0128"))],
        ["", "F7Q", 1234, True],
    ),
    "date": (
        [(0, date(1970, 1, 1)), (-719_162, date.min)],
        ["1970-01-01", 1.5, 2**31 - 1],
    ),
    "time": ([(0, "00:00:00.000"), (86_399_750, "23:59:59.750")], [86_400_000, -1]),
    "datetime": (
        [(1_741_487_400_123, datetime(2025, 3, 9, 2, 30, 0, 123_000))],
        [2**62],
    ),
    "datetime2": ([(-1, datetime(1969, 12, 31, 23, 59, 59, 999_999))], [2**63 - 1]),
    "datetimeoffset": (
        [
            ("2025-03-09T10:30:00Z", INSTANT),
            ("2025-03-09T16:00+05:30", INSTANT),
            ("2025-03-09T02:30:00.1234567-08:00", INSTANT.replace(microsecond=123_456)),
        ],
        ["2025-03-09T10:30:00", "2025-03-09", "2025-02-30T00:00:00Z", 2025],
    ),
    "varbinary": (
        [("", b""), (b64encode(bytes(60_001)).decode(), bytes(60_001))],
        ["A", "A===", "a b=", 1234, True],
    ),
    "xml": (
        [('"\\\né', '"\\\né'), ("", ""), (12, "12"), ({"a": [1]}, '{"a":[1]}')],
        [],
    ),
}


def collect_decoded_values(df, spec):
    rows = decode(df, spec).select(*row_image_columns(spec)).toArrow().sort_by("id")
    return rows["value"].to_pylist()


@pytest.mark.parametrize("type_name", WIRE_CASES)
def test_decodes_valid_values_and_returns_null_for_invalid(spark, type_name):
    spec = table(ColumnSpec("value", type_name), KEY_COLUMN)
    valid, invalid = WIRE_CASES[type_name]
    inputs = [*(raw for raw, _ in valid), *invalid, None]
    envelopes = (
        make_envelope("c", after={"value": raw, "id": key})
        for key, raw in enumerate(inputs)
    )
    expected = [*(value for _, value in valid), *[None] * len(invalid), None]
    assert (
        collect_decoded_values(records(spark, *envelopes, spec=spec), spec) == expected
    )


@pytest.mark.parametrize("type_name", WIRE_CASES)
def test_encode_decode_round_trip(spark, type_name):
    spec = table(KEY_COLUMN, ColumnSpec("value", type_name))
    values = [*(value for _, value in WIRE_CASES[type_name][0]), None]
    encoded_df = build_snapshot_records(
        create_small_dataframe(spark, enumerate(values), spec.schema), spec, 0
    )
    assert collect_decoded_values(encoded_df, spec) == values
    assert not any("\n" in row.record_content for row in encoded_df.collect())


@pytest.mark.parametrize("scale", [0, 4, 38])
def test_decimals_use_minimal_twos_complement_encoding(spark, scale):
    spec = table(KEY_COLUMN, ColumnSpec("value", "decimal", 38, scale))
    rng = Random(scale)
    boundaries = [0, 1, 127, 128, 129, 2**63, 2**64 - 1, 2**64, 2**64 + 1, 10**38 - 1]
    magnitudes = [*boundaries, *(rng.getrandbits(bits) for bits in range(1, 126))]
    unscaled_values = [sign * magnitude for magnitude in magnitudes for sign in (1, -1)]
    values = [Decimal(f"{unscaled}E-{scale}") for unscaled in unscaled_values]
    encoded_df = build_snapshot_records(
        create_small_dataframe(spark, enumerate(values), spec.schema), spec, 0
    )

    for row in encoded_df.collect():
        after = json.loads(row.record_content)["payload"]["after"]
        unscaled = unscaled_values[after["id"]]
        num_bytes = (unscaled if unscaled >= 0 else ~unscaled).bit_length() // 8 + 1
        assert (
            after["value"]
            == b64encode(unscaled.to_bytes(num_bytes, signed=True)).decode()
        )
    assert collect_decoded_values(encoded_df, spec) == values
