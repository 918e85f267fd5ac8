"""Strict JSON parsing: a string is valid only if it consists of exactly one JSON object."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from rowtide.functions.columns import ColumnOrName

# Internal field names are randomized so that input data cannot spoof them.
_ITEMS, _MARKER, _FLAW = (
    f"_{name}_{secrets.token_hex(8)}" for name in ("items", "marker", "flaw")
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _FLAW,
}


def parse(json_column: ColumnOrName, schema: DataType | str) -> Column:
    """Call ``from_json`` without Spark's JSON extensions. A type mismatch affects only its field."""
    return F.from_json(json_column, schema, _STRICT_JSON_OPTIONS)


def parse_json_array(json_column: Column, item_schema: str) -> Column:
    """Parse each item of a JSON array separately, so an invalid item does not affect the others."""
    items = F.when(json_column.startswith("["), parse(json_column, "array<string>"))
    return F.transform(items, lambda item: parse(item, item_schema))


def with_json_object(
    rows: DataFrame,
    json_column: str,
    schema: StructType,
    output_column: str,
    keep_malformed: bool,
) -> DataFrame:
    """Parse ``json_column`` into the struct column ``output_column``.

    Rows that do not hold a JSON object are dropped, or get a null if ``keep_malformed`` is set.

    Spark's parser ignores trailing content after the first value. To detect it, the input is wrapped
    in an array and followed by a sentinel, which is the second item only if nothing comes between.
    The parser marks both syntax errors and type mismatches as corrupt, so the few corrupt records
    are parsed again with no data fields, where only syntax errors can fail.
    """
    wrapped = F.concat(
        F.lit('{"' + _ITEMS + '":['), json_column, F.lit(',{"' + _MARKER + '":true}]}')
    )
    item_schema = StructType([*schema]).add(_MARKER, "boolean")
    wrapper_schema = (
        StructType().add(_ITEMS, ArrayType(item_schema)).add(_FLAW, "string")
    )

    is_single_value = F.expr(f"size({_ITEMS}) = 2 AND get({_ITEMS}, 1).{_MARKER}")
    has_valid_syntax = F.isnull(_FLAW) | parse(_FLAW, f"{_FLAW} string")[_FLAW].isNull()
    value = F.get(_ITEMS, 0)
    valid_object_array = F.when(
        is_single_value & value.isNotNull() & has_valid_syntax, F.array(value)
    )

    # Catalyst would inline a projected parse into every later filter; a generator evaluates it once.
    explode = F.explode_outer if keep_malformed else F.explode
    return (
        rows.select("*", F.inline(F.array(parse(wrapped, wrapper_schema))))
        .select("*", explode(valid_object_array).alias(output_column))
        .drop(_ITEMS, _FLAW)
    )
