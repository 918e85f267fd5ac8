"""Column expressions that derive landing table names from topics and serialize keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowtide.functions.columns import ColumnOrName, as_column, all_not_null
from rowtide.plans.source_types import Encoding
from rowtide.plans.tables import ColumnSpec, TableSpec


def extract_name_part(qualified_name: ColumnOrName, index_from_end: int) -> Column:
    """Extract a part of ``server.db.schema.table`` (1 = table), or an empty string if missing."""
    return F.split_part(qualified_name, F.lit("."), F.lit(-index_from_end))


def landing_table_of(topic: ColumnOrName) -> Column:
    """Return a topic's landing table name: ``<SCHEMA>_<table>``, with the schema upper-cased."""
    return F.concat_ws(
        "_", F.upper(extract_name_part(topic, 2)), extract_name_part(topic, 1)
    )


def format_value(value: ColumnOrName, column_spec: ColumnSpec) -> Column:
    """Format a value as a string such that distinct values produce distinct strings."""
    match column_spec.encoding:
        case Encoding.BYTES:
            return F.hex(value)
        case Encoding.ISO_INSTANT:
            # Local timestamp strings can be ambiguous in time zones with daylight saving time.
            return F.unix_micros(value).cast("string")
    return as_column(value).cast("string")


def key_text(spec: TableSpec, values: Sequence[ColumnOrName]) -> Column:
    """Serialize key values as a colon-separated string, or null if any value is null.

    Colons in the string parts of a composite key are escaped to prevent key collisions.
    """
    parts = [
        format_value(value, column)
        for value, column in zip(values, spec.keys, strict=True)
    ]
    if len(parts) == 1:
        return parts[0]
    escaped_parts = (
        (
            F.regexp_replace(part, r"[\\:]", r"\\$0")
            if column.data_type == StringType()
            else part
        )
        for part, column in zip(parts, spec.keys, strict=True)
    )
    return F.when(all_not_null(values), F.concat_ws(":", *escaped_parts))
