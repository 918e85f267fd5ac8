"""Map source column types to Spark types and envelope encodings."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)


class Encoding(Enum):
    """How a value is serialized in JSON."""

    BOOLEAN = auto()
    INTEGER = auto()
    FLOAT = auto()
    DECIMAL = (
        auto()
    )  # base64 of the unscaled value as a big-endian two's-complement integer
    EPOCH_DAYS = auto()
    EPOCH_MILLIS = auto()
    EPOCH_MICROS = auto()
    ISO_INSTANT = auto()  # ISO 8601 text with Z or an offset
    DAY_MILLIS = auto()  # milliseconds since midnight
    BYTES = auto()  # base64
    TEXT = auto()


@dataclass(frozen=True)
class SourceType:
    """A source type, identified by ``wire_type`` and ``logical_type`` in an envelope's schema block.

    ``data_type`` is None for decimals whose precision and scale are defined per column.
    """

    data_type: DataType | None
    encoding: Encoding
    wire_type: str
    logical_type: str | None = None
    bounds: tuple[int, int] | None = (
        None  # valid range, if narrower than the Spark type's
    )


_INT = SourceType(IntegerType(), Encoding.INTEGER, "int32")
_DECIMAL = SourceType(None, Encoding.DECIMAL, "bytes", "cdc.data.Decimal")
_DATETIME = SourceType(
    TimestampNTZType(), Encoding.EPOCH_MILLIS, "int64", "cdc.time.Timestamp"
)
_BYTES = SourceType(BinaryType(), Encoding.BYTES, "bytes")
_TEXT = SourceType(StringType(), Encoding.TEXT, "string")

# Non-text source database types. Every other type is read as text: char, nchar,
# varchar, nvarchar, text, ntext, uniqueidentifier, hierarchyid, sql_variant, xml, geometry,
# geography, and any unrecognized type.
SOURCE_TYPES = {
    "bit": SourceType(BooleanType(), Encoding.BOOLEAN, "boolean"),
    "bigint": SourceType(LongType(), Encoding.INTEGER, "int64"),
    "int": _INT,
    "integer": _INT,
    "smallint": SourceType(ShortType(), Encoding.INTEGER, "int16"),
    "tinyint": SourceType(ShortType(), Encoding.INTEGER, "int16", bounds=(0, 255)),
    "float": SourceType(DoubleType(), Encoding.FLOAT, "double"),
    "real": SourceType(DoubleType(), Encoding.FLOAT, "float"),
    "decimal": _DECIMAL,
    "numeric": _DECIMAL,
    "money": SourceType(
        DecimalType(19, 4), Encoding.DECIMAL, "bytes", "cdc.data.Decimal"
    ),
    "smallmoney": SourceType(
        DecimalType(10, 4), Encoding.DECIMAL, "bytes", "cdc.data.Decimal"
    ),
    "date": SourceType(DateType(), Encoding.EPOCH_DAYS, "int32", "cdc.time.Date"),
    "time": SourceType(StringType(), Encoding.DAY_MILLIS, "int32", "cdc.time.Time"),
    "datetime": _DATETIME,
    "smalldatetime": _DATETIME,
    "datetime2": SourceType(
        TimestampNTZType(), Encoding.EPOCH_MICROS, "int64", "cdc.time.MicroTimestamp"
    ),
    "datetimeoffset": SourceType(
        TimestampType(), Encoding.ISO_INSTANT, "string", "cdc.time.ZonedTimestamp"
    ),
    "binary": _BYTES,
    "varbinary": _BYTES,
    "image": _BYTES,
}


def source_type(type_name: str) -> SourceType:
    """Look up a catalog type name such as ``BIGINT identity`` by its first word, ignoring case."""
    base_type = next(iter(type_name.lower().replace("(", " ").split()), "")
    return SOURCE_TYPES.get(base_type, _TEXT)


def resolve_source_type_name(wire_type: str | None, logical_type: str | None) -> str:
    """Return the source type name for a schema block's types, defaulting to ``varchar``.

    CDC tools use their own namespaces for logical types, so only unqualified names are compared.
    """

    def strip_namespace(name: str | None) -> str:
        return (name or "").rpartition(".")[2]

    for name, candidate in SOURCE_TYPES.items():
        if (candidate.wire_type, strip_namespace(candidate.logical_type)) == (
            wire_type,
            strip_namespace(logical_type),
        ):
            return name
    return "varchar"
