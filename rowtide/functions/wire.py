"""Encode and decode column values in the JSON envelope wire format.

Decoding never raises: malformed or out-of-range values become null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    VariantType,
)

from rowtide.functions import times
from rowtide.functions.casts import from_typed, full_match_or_null
from rowtide.functions.columns import chain_transforms
from rowtide.plans.source_types import Encoding
from rowtide.plans.tables import ColumnSpec

_ISO_INSTANT_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)"
)
_BASE64_PATTERN = r"(?:[A-Za-z0-9+/]{4})*+([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"
_REDUNDANT_SIGN_BYTES = "^(00)+(?=[0-7])|^(FF)+(?=[89A-F])"
_UINT64_MODULUS = Decimal(2**64)


def json_type(column_spec: ColumnSpec) -> DataType:
    """Return the Spark type used to parse the column's raw JSON value."""
    match column_spec.encoding:
        case Encoding.BOOLEAN:
            return BooleanType()
        case Encoding.FLOAT:
            return DoubleType()
        case Encoding.TEXT | Encoding.ISO_INSTANT:
            return StringType()
        case Encoding.BYTES | Encoding.DECIMAL:
            # If parsed as strings, the JSON values 1234 and true would be accepted as base64.
            return VariantType()
    return LongType()


def from_wire(value: Column, column_spec: ColumnSpec) -> Column:
    """Decode a raw value parsed as ``json_type(column_spec)`` into the column's data type."""
    match column_spec.encoding:
        case Encoding.INTEGER | Encoding.FLOAT:
            return from_typed(value, column_spec)
        case Encoding.DECIMAL:
            unscaled = chain_transforms(
                value,
                _variant_to_string,
                _decode_base64,
                _to_int128_hex,
                _int128_hex_to_decimal,
            )
            return F.concat(
                unscaled, F.lit(f"E-{column_spec.data_type.scale}")
            ).try_cast(column_spec.data_type)
        case Encoding.EPOCH_DAYS:
            return times.date_of_days(value)
        case Encoding.EPOCH_MILLIS:
            return times.time_of_millis(value)
        case Encoding.EPOCH_MICROS:
            return times.time_of_micros(value)
        case Encoding.ISO_INSTANT:
            text = full_match_or_null(value, _ISO_INSTANT_PATTERN)
            return F.regexp_replace(text, r"(?<=T..:..)(?!:)", ":00").try_cast(
                column_spec.data_type
            )
        case Encoding.DAY_MILLIS:
            return F.when(
                value.between(0, times.DAY_MS - 1), _format_time_of_day(value)
            )
        case Encoding.BYTES:
            return chain_transforms(value, _variant_to_string, _decode_base64)
    return value


def to_wire(value: Column, column_spec: ColumnSpec) -> Column:
    """Encode a typed value for serialization with ``to_json``. Inverse of ``from_wire``."""
    match column_spec.encoding:
        case Encoding.DECIMAL:
            return _encode_base64(_decimal_to_bytes(value, column_spec.data_type))
        case Encoding.EPOCH_DAYS:
            return F.unix_date(value)
        case Encoding.EPOCH_MILLIS:
            return times.epoch_millis(value)
        case Encoding.EPOCH_MICROS:
            return times.epoch_micros(value)
        case Encoding.ISO_INSTANT:
            return F.concat(
                F.translate(times.utc_time(value).cast("string"), " ", "T"), F.lit("Z")
            )
        case Encoding.DAY_MILLIS:
            epoch_date_ts = F.concat(F.lit("1970-01-01 "), value).try_cast(
                "timestamp_ntz"
            )
            return times.epoch_millis(epoch_date_ts)
        case Encoding.BYTES:
            return _encode_base64(value)
    return value


def _format_time_of_day(millis: Column) -> Column:
    hours, minutes, seconds = (
        F.floor(millis / unit) % 60 for unit in (3_600_000, 60_000, 1000)
    )
    return F.format_string(
        "%02d:%02d:%02d.%03d", hours, minutes, seconds, millis % 1000
    )


def _variant_to_string(variant: Column) -> Column:
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def _decode_base64(text: Column) -> Column:
    return F.unbase64(full_match_or_null(text, _BASE64_PATTERN))


def _encode_base64(binary: Column) -> Column:
    """Encode as base64, removing the line breaks that Spark inserts every 76 characters."""
    return F.replace(F.base64(binary), F.lit("\r\n"))


def _to_int128_hex(binary: Column) -> Column:
    """Sign-extend a big-endian two's-complement integer to 32 hex digits."""
    sign_digit = F.when(binary >= b"\x80", "F").otherwise("0")
    return F.when(
        F.length(binary).between(1, 16), F.lpad(F.hex(binary), 32, sign_digit)
    )


def _int128_hex_to_decimal(digits: Column) -> Column:
    """Convert a signed 128-bit hex value to a decimal string, parsing it as two 64-bit words."""
    high = F.conv(F.substring(digits, 1, 16), 16, -10).cast("decimal(19,0)")
    low = F.conv(F.substring(digits, 17, 16), 16, 10).cast("decimal(20,0)")
    # For negative values, carry 2^64 into the high word to keep the product within 38 digits.
    carry = (digits >= "8").cast("int")
    return F.try_add(
        F.try_multiply(high + carry, F.lit(_UINT64_MODULUS)),
        low - carry * _UINT64_MODULUS,
    ).cast("string")


def _decimal_to_bytes(value: Column, decimal_type: DecimalType) -> Column:
    unscaled = F.translate(F.format_number(value, decimal_type.scale), ",.", "").cast(
        "decimal(38,0)"
    )
    modulus = F.lit(_UINT64_MODULUS)
    high = F.hex(
        F.call_function("div", unscaled, modulus) - (unscaled % modulus < 0).cast("int")
    )
    low = F.conv(F.pmod(unscaled, modulus).cast("string"), 10, 16)
    hex_digits = F.concat(F.lpad(high, 16, "0"), F.lpad(low, 16, "0"))
    return F.unhex(F.regexp_replace(hex_digits, _REDUNDANT_SIGN_BYTES, ""))
