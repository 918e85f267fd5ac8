"""Encode typed rows and events as broker records that round-trip exactly through ``decode``."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import alias_columns
from rowtide.functions.wire import to_wire
from rowtide.operators.decode import HEADER_FIELDS
from rowtide.plans.records import RECORD_COLUMNS
from rowtide.plans.source_types import Encoding
from rowtide.plans.tables import ColumnSpec, TableSpec


def events_to_records(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Serialize each event to a ``topic``, ``record_key`` and single-line ``record_content``.

    Events must have ``op`` and the ``before`` and ``after`` images. Missing header columns are
    serialized as null, as is the transaction unless a ``total_order`` column is present.
    """
    null = F.lit(None).cast("string")
    events = events.withColumns(
        {name: null for name in HEADER_FIELDS if name not in events.columns}
    )
    source = {
        "name": F.lit(spec.id.server),
        "ts_ms": "source_ts_ms",
        "snapshot": (F.col("op") == "r").cast("string"),
        "db": F.lit(spec.id.db),
        "schema": F.lit(spec.id.schema),
        "table": F.lit(spec.id.name),
        "change_lsn": "change_lsn",
        "commit_lsn": "commit_lsn",
        "event_serial_no": "event_serial_no",
    }
    transaction = F.struct(F.col("commit_lsn").alias("id"), "total_order")
    payload = {
        "before": _encode_image(F.col("before"), spec.columns),
        "after": _encode_image(F.col("after"), spec.columns),
        "source": F.struct(*alias_columns(source)),
        "op": "op",
        "ts_ms": "processed_ts_ms",
        "transaction": transaction if "total_order" in events.columns else null,
    }
    # The schema block is identical in every record, so serialize it once as a literal.
    envelope_prefix = F.lit(f'{{"schema":{build_schema_block(spec)},"payload":')
    content = F.concat(
        envelope_prefix, _to_json(F.struct(*alias_columns(payload))), F.lit("}")
    )
    key = (
        _to_json(_encode_image(F.coalesce("before", "after"), spec.keys))
        if spec.keys
        else null
    )
    return events.select(
        F.lit(spec.topic).alias("topic"),
        key.alias("record_key"),
        content.alias("record_content"),
    )


def rows_to_records(
    df: DataFrame,
    spec: TableSpec,
    op: Column,
    ts_ms: Column,
    commit_lsn: str | None = None,
) -> DataFrame:
    """Encode flat rows as event records. For deletes, the row becomes the before image."""
    image = F.struct(*spec.refs).cast(spec.schema)
    event = {
        "op": op,
        "before": F.when(op == "d", image),
        "after": F.when(op != "d", image),
        "source_ts_ms": ts_ms,
        "processed_ts_ms": ts_ms,
        "commit_lsn": F.lit(commit_lsn).cast("string"),
    }
    return events_to_records(df.select(*alias_columns(event)), spec)


def build_snapshot_records(
    df: DataFrame, spec: TableSpec, ts_ms: int, commit_lsn: str | None = None
) -> DataFrame:
    """Encode every source row as a snapshot event with the same timestamp and commit LSN."""
    return rows_to_records(df, spec, F.lit("r"), F.lit(ts_ms), commit_lsn)


def with_synthetic_positions(records: DataFrame) -> DataFrame:
    """Add synthetic positions so that records that bypassed the broker can be merged directly.

    The position is a 128-bit content hash. It is stable across retries and is only a tiebreaker.
    """
    position = {
        "partition_no": F.xxhash64("topic", "record_content"),
        "offset_no": F.xxhash64("record_content"),
        "append_time": F.lit(None).cast("timestamp_ntz"),
    }
    return records.withColumns(position).select(*RECORD_COLUMNS)


def build_schema_block(spec: TableSpec) -> str:
    """Build the JSON schema block embedded in each of the table's envelopes."""
    columns = [_describe_column(column) for column in spec.columns]
    image_schema = {
        "type": "struct",
        "fields": columns,
        "optional": True,
        "name": f"{spec.topic}.Value",
    }
    envelope_schema = {
        "type": "struct",
        "fields": [
            {**image_schema, "field": "before"},
            {**image_schema, "field": "after"},
            {"type": "string", "optional": False, "field": "op"},
            {"type": "int64", "optional": True, "field": "ts_ms"},
        ],
        "optional": False,
        "name": f"{spec.topic}.Envelope",
    }
    return json.dumps(envelope_schema, separators=(",", ":"))


def _describe_column(column: ColumnSpec) -> dict:
    description = {"type": column.source_type.wire_type, "optional": column.nullable}
    if column.source_type.logical_type:
        description["name"] = column.source_type.logical_type
    if column.encoding is Encoding.DECIMAL:
        description["parameters"] = {"scale": str(column.data_type.scale)}
    return {**description, "field": column.name}


def _encode_image(image: Column, columns: Iterable[ColumnSpec]) -> Column:
    values = (
        to_wire(image[column.name], column).alias(column.name) for column in columns
    )
    return F.when(image.isNotNull(), F.struct(*values))


def _to_json(struct: Column) -> Column:
    return F.to_json(struct, {"ignoreNullFields": "false"})
