"""Decode broker records into typed events.

Decoding preserves the input columns and adds the header columns defined below, the ``before`` and
``after`` row images, and ``key``, whose fields are coalesced from ``before``, then ``after``. An
*event* is a well-formed record with a known operation and no null key columns.

JSON parsing dominates the cost of nearly every job, so each record is parsed once, with a schema
pruned to the fields the caller requested.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from rowtide.execution import union_all
from rowtide.functions.casts import truncate_to_declared_length
from rowtide.functions.columns import alias_columns, all_not_null, quoted
from rowtide.functions.names import key_text
from rowtide.functions.wire import from_wire, json_type
from rowtide.operators.parsing import with_json_object
from rowtide.plans.records import POSITION_COLUMNS
from rowtide.plans.tables import ColumnSpec, TableSpec

SNAPSHOT_OPS = ("r",)
CHANGE_OPS = ("c", "u", "d")
ALL_OPS = SNAPSHOT_OPS + CHANGE_OPS


class EnvelopeField(NamedTuple):
    """The dotted path and data type of an envelope field."""

    path: str
    data_type: DataType


HEADER_FIELDS = {
    "op": EnvelopeField("payload.op", StringType()),
    "processed_ts_ms": EnvelopeField("payload.ts_ms", LongType()),
    "source_ts_ms": EnvelopeField("payload.source.ts_ms", LongType()),
    "commit_lsn": EnvelopeField("payload.source.commit_lsn", StringType()),
    "change_lsn": EnvelopeField("payload.source.change_lsn", StringType()),
    "event_serial_no": EnvelopeField("payload.source.event_serial_no", LongType()),
}
SOURCE_POS = {"source_pos": EnvelopeField("payload.source.pos", LongType())}
TOTAL_ORDER = {
    "total_order": EnvelopeField("payload.transaction.total_order", LongType())
}
#: Non-header fields required by some event orderings.
ORDER_FIELDS = SOURCE_POS | TOTAL_ORDER


def filter_by_tables(records: DataFrame, specs: Iterable[TableSpec]) -> DataFrame:
    return records.filter(F.col("topic").isin([spec.topic for spec in specs]))


def parse_envelopes(
    records: DataFrame,
    fields: Mapping[str, EnvelopeField] | None = None,
    keep_malformed: bool = False,
) -> DataFrame:
    """Parse records from any topic, adding the header columns and one column per extra field.

    A missing or mistyped field becomes null without affecting the others. Tombstones and malformed
    records are dropped, or kept with ``well_formed`` set to false if ``keep_malformed`` is set.
    """
    fields = {**HEADER_FIELDS, **(fields or {})}
    schema = _build_nested_schema(
        {tuple(path.split(".")): data_type for path, data_type in fields.values()}
    )
    columns = alias_columns(
        {name: f"_envelope.{field.path}" for name, field in fields.items()}
    )
    return (
        with_json_object(records, "record_content", schema, "_envelope", keep_malformed)
        .select("*", F.isnotnull("_envelope").alias("well_formed"), *columns)
        .drop("_envelope")
    )


def decode(
    records: DataFrame,
    spec: TableSpec,
    *,
    before: bool = False,
    extra: Mapping[str, EnvelopeField] | None = None,
    keep_malformed: bool = False,
) -> DataFrame:
    """Decode the records in one table's topic, regardless of operation.

    The before image contains only the key columns unless ``before`` is set.
    """
    fields = {**_raw_image_fields([spec], before), **(extra or {})}
    envelopes = parse_envelopes(
        filter_by_tables(records, [spec]), fields, keep_malformed
    )
    return envelopes.withColumns(_typed_columns(spec, before)).drop("_before", "_after")


def is_event(ops: Iterable[str] = ALL_OPS) -> Column:
    """Return a predicate matching decoded records with a complete key and an operation in ``ops``."""
    return F.col("has_key") & F.col("op").isin(*ops)


def decode_events(
    records: DataFrame,
    spec: TableSpec,
    ops: Iterable[str] = ALL_OPS,
    *,
    before: bool = False,
    extra: Mapping[str, EnvelopeField] | None = None,
) -> DataFrame:
    """Decode one table's events, filtered to the given operations."""
    return decode(records, spec, before=before, extra=extra).filter(is_event(ops))


def decode_tables(
    records: DataFrame, specs: Sequence[TableSpec], *passthrough: str
) -> DataFrame:
    """Decode the records of several tables in one pass.

    The result has the position, header and ``passthrough`` columns, plus one struct per table that
    is named after its topic and null for other tables' rows. Use ``select_table_events`` to extract
    a single table.
    """
    dfs = []
    for group in _group_by_compatible_schema(specs):
        table_structs = {
            spec.topic: F.when(
                F.col("topic") == spec.topic,
                F.struct(*alias_columns(_typed_columns(spec))),
            )
            for spec in group
        }
        envelopes = parse_envelopes(
            filter_by_tables(records, group), _raw_image_fields(group)
        )
        dfs.append(
            envelopes.select(
                *POSITION_COLUMNS,
                *HEADER_FIELDS,
                *passthrough,
                *alias_columns(table_structs),
            )
        )
    return union_all(dfs)


def select_table_events(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    """Select one table's events from the output of ``decode_tables``."""
    table_records = filter_by_tables(decoded, [spec]).select(
        *POSITION_COLUMNS, *HEADER_FIELDS, f"{quoted(spec.topic)}.*"
    )
    return table_records.filter(is_event())


def decode_keys(
    records: DataFrame,
    specs: Sequence[TableSpec],
    *,
    extra: Mapping[str, EnvelopeField] | None = None,
    keep_malformed: bool = False,
) -> DataFrame:
    """Decode the records of several tables in one pass, skipping non-key columns.

    Adds ``key_text`` (the colon-separated key values, or null if any is missing), ``has_key`` and
    ``has_after``.
    """
    dfs = []
    for group in _group_by_compatible_schema([spec.only() for spec in specs]):
        fields = {**_raw_image_fields(group), **(extra or {})}
        key_exprs = (
            F.when(
                F.col("topic") == spec.topic,
                key_text(spec, list(_key_values(spec).values())),
            )
            for spec in group
        )
        dfs.append(
            parse_envelopes(filter_by_tables(records, group), fields, keep_malformed)
            .withColumn("key_text", F.coalesce(*key_exprs))
            .withColumns(
                {"has_key": F.isnotnull("key_text"), "has_after": F.isnotnull("_after")}
            )
            .drop("_before", "_after")
        )
    return union_all(dfs)


def with_record_key(
    records: DataFrame, spec: TableSpec, output_column: str
) -> DataFrame:
    """Add the typed key parsed from ``record_key``, including for tombstones and malformed records."""
    parsed = with_json_object(
        records, "record_key", _raw_image_schema(spec.keys), output_column, True
    )
    return parsed.withColumn(output_column, _typed_image(output_column, spec.keys))


def row_image_columns(
    spec: TableSpec, image: str = "after", cut_text: bool = False
) -> list[Column]:
    """Build a select list with key columns from ``key`` and all other columns from ``image``."""
    values = []
    for column in spec.columns:
        value = F.col(f"{'key' if column.key else image}.{column.ref}")
        values.append(
            (truncate_to_declared_length(value, column) if cut_text else value).alias(
                column.name
            )
        )
    return values


def before_after_columns(spec: TableSpec) -> list[Column]:
    """Return the non-key columns of both images, prefixed with ``before_`` and ``after_``."""
    return [
        F.col(f"{image}.{column.ref}").alias(f"{image}_{column.name}")
        for image in ("before", "after")
        for column in spec.values
    ]


def _build_nested_schema(leaf_types: Mapping[tuple[str, ...], DataType]) -> StructType:
    """Build a nested schema from a mapping of leaf field paths to data types."""
    schema = StructType()
    for name in dict.fromkeys(path[0] for path in leaf_types):
        children = {
            path[1:]: data_type
            for path, data_type in leaf_types.items()
            if path[0] == name
        }
        schema.add(
            name, children[()] if () in children else _build_nested_schema(children)
        )
    return schema


def _raw_image_schema(columns: Iterable[ColumnSpec]) -> StructType:
    fields = {
        column.name: StructField(column.name, json_type(column)) for column in columns
    }
    return StructType(list(fields.values()))


def _before_columns(spec: TableSpec, full_before: bool) -> Sequence[ColumnSpec]:
    return spec.columns if full_before or not spec.keys else spec.keys


def _raw_image_fields(
    specs: Sequence[TableSpec], full_before: bool = False
) -> dict[str, EnvelopeField]:
    before = (column for spec in specs for column in _before_columns(spec, full_before))
    after = (column for spec in specs for column in spec.columns)
    return {
        "_before": EnvelopeField("payload.before", _raw_image_schema(before)),
        "_after": EnvelopeField("payload.after", _raw_image_schema(after)),
    }


def _typed_value(raw_image: str, column: ColumnSpec) -> Column:
    return from_wire(F.col(f"{raw_image}.{column.ref}"), column)


def _typed_image(raw_image: str, columns: Iterable[ColumnSpec]) -> Column:
    values = (_typed_value(raw_image, column).alias(column.name) for column in columns)
    return F.when(F.isnotnull(raw_image), F.struct(*values))


def _key_values(spec: TableSpec) -> dict[str, Column]:
    return {
        column.name: F.coalesce(
            _typed_value("_before", column), _typed_value("_after", column)
        )
        for column in spec.keys
    }


def _typed_columns(spec: TableSpec, full_before: bool = False) -> dict[str, Column]:
    key = _key_values(spec)
    columns = {
        "before": _typed_image("_before", _before_columns(spec, full_before)),
        "after": _typed_image("_after", spec.columns),
        "has_after": F.isnotnull("_after"),
        "has_key": all_not_null(key.values()),
    }
    return {**columns, "key": F.struct(*alias_columns(key))} if key else columns


def _group_by_compatible_schema(specs: Sequence[TableSpec]) -> list[list[TableSpec]]:
    """Group tables whose row images can share a JSON schema. There is usually a single group."""
    groups: list[tuple[dict, list[TableSpec]]] = []
    for spec in specs:
        fields = {
            field.name.lower(): field for field in _raw_image_schema(spec.columns)
        }
        for group_fields, group_specs in groups:
            if all(
                group_fields.get(name, field) == field for name, field in fields.items()
            ):
                group_fields.update(fields)
                group_specs.append(spec)
                break
        else:
            groups.append((fields, [spec]))
    return [group_specs for _, group_specs in groups]
