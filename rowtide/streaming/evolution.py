"""Replication with schema evolution for columns added to the source table."""

from __future__ import annotations

import logging
import zlib
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rowtide.functions.columns import alias_columns
from rowtide.functions.ordering import LOG_ORDER, SortOrder
from rowtide.functions.wire import from_wire, json_type
from rowtide.operators.decode import ORDER_FIELDS, decode_events
from rowtide.operators.discovery import parse_column_descriptions
from rowtide.operators.parsing import parse
from rowtide.plans.source_types import source_type, resolve_source_type_name
from rowtide.plans.tables import ColumnSpec, TableSpec
from rowtide.storage.table import Batch
from rowtide.storage.targets import GuardedTarget
from rowtide.streaming.job import BatchJob, with_cached_batch

# Metadata key: every (type, scale) pair observed for each discovered field.
_DISCOVERED_FIELDS_KEY = "discovered_fields"
_WIDER_IMAGE_COLUMN = ColumnSpec("_wider_image", "varchar")
_TEXT_TYPE = ("varchar", 0)
_SCALES = {str(scale): scale for scale in range(39)}

log = logging.getLogger(__name__)


class SchemaEvolutionMerge:
    """Merges a stream into a target, adding a column for each new field in the after images.

    Images with new fields are stored as raw JSON and parsed on read, so adding a column or changing
    its type never rewrites rows or loses data. A column uses the type declared in its records'
    schema blocks, falling back to text if the declarations conflict or are missing. The resulting
    schema depends only on the set of records, not on their order or on batch boundaries.
    """

    def __init__(
        self,
        records: DataFrame,
        spec: TableSpec,
        folder: str,
        order: SortOrder = LOG_ORDER,
    ) -> None:
        spark, self._spec = records.sparkSession, spec
        self.target = GuardedTarget(
            spark, f"{folder}/target", spec.widened([_WIDER_IMAGE_COLUMN]), order
        )
        handler = with_cached_batch(self._apply)
        events = self._events(records)
        self.job = BatchJob(
            f"widen {spec.id}", events, folder, handler, replay_safe=True
        )

    @property
    def added_columns(self) -> dict[str, ColumnSpec]:
        """The column spec for each discovered field, keyed by source field name."""
        field_types = self.target.deciding.table.current().marks.get(
            _DISCOVERED_FIELDS_KEY, {}
        )
        columns = {}
        for field, name in _resolve_column_names(field_types, self._spec.names).items():
            type_name, scale = (
                field_types[field][0] if len(field_types[field]) == 1 else _TEXT_TYPE
            )
            columns[field] = ColumnSpec(name, type_name, scale=scale)
        return columns

    def read(self) -> DataFrame:
        """Return non-deleted rows with the spec's columns, then added columns sorted by name."""
        df, added = self.target.read(), self.added_columns
        if not added:
            return df.select(*self._spec.refs)
        json_schema = StructType(
            [StructField(field, json_type(col)) for field, col in added.items()]
        )
        # Spark resolves field names case-insensitively, so rename them by position before use.
        positional_schema = StructType(
            [StructField(f"_{i}", f.dataType) for i, f in enumerate(json_schema)]
        )
        raw_columns = F.inline(
            F.array(
                parse(_WIDER_IMAGE_COLUMN.name, json_schema).cast(positional_schema)
            )
        )
        typed_columns = {
            column.name: from_wire(F.col(name), column)
            for name, column in zip(
                positional_schema.names, added.values(), strict=True
            )
        }
        known_struct = F.struct(*self._spec.refs).alias("known")
        return df.select(known_struct, raw_columns).select(
            "known.*", *alias_columns(typed_columns)
        )

    def _events(self, records: DataFrame) -> DataFrame:
        """Decode events and list the fields missing from the spec in ``unknown``.

        Events with such fields also keep their raw after image and schema block.
        """
        envelope_schema = "schema struct<fields: string>, payload struct<after: string>"
        field_names = F.when(F.col("has_after"), F.json_object_keys("payload.after"))
        has_unknown_fields = F.size("unknown") > 0
        after_json = F.when(has_unknown_fields, F.col("payload.after"))
        return (
            decode_events(records, self._spec, extra=ORDER_FIELDS)
            .select("*", F.inline(F.array(parse("record_content", envelope_schema))))
            .withColumn("unknown", F.array_except(field_names, F.lit(self._spec.names)))
            .withColumn(
                "after", F.col("after").withField(_WIDER_IMAGE_COLUMN.name, after_json)
            )
            .withColumn("block", F.when(has_unknown_fields, F.col("schema.fields")))
            .drop("record_content", "schema", "payload")
        )

    def _apply(self, events: DataFrame, batch: Batch) -> None:
        table = self.target.deciding.table
        previous_columns = self.added_columns
        base = table.current()
        known_types = base.marks.get(_DISCOVERED_FIELDS_KEY, {})
        merged_types = known_types | {
            field: sorted(
                map(list, types | set(map(tuple, known_types.get(field, []))))
            )
            for field, types in _collect_new_field_types(events).items()
        }
        if merged_types != known_types:
            table.commit(
                base, base.segments, marks={_DISCOVERED_FIELDS_KEY: merged_types}
            )
        for field, column in self.added_columns.items():
            if column != previous_columns.get(field):
                action = (
                    "changes column" if field in previous_columns else "gains column"
                )
                log.warning(
                    "%s %s %s %s", self._spec.id, action, column.name, column.type_name
                )
        self.target.merge(events, batch)


def _collect_new_field_types(events: DataFrame) -> dict[str, set[tuple[str, int]]]:
    """Collect the observed types of each unknown field, parsing only distinct schema blocks."""
    schemas_df = (
        events.filter(F.size("unknown") > 0).select("unknown", "block").distinct()
    )
    fields_df = schemas_df.select(
        "unknown", parse_column_descriptions(F.col("block")).alias("described")
    ).select("described", F.explode("unknown").alias("name"))
    matching_entry = F.get(
        F.filter("described", lambda entry: entry["field"] == F.col("name")), 0
    )
    field_types = defaultdict(set)
    for name, description in (
        fields_df.select("name", matching_entry).distinct().collect()
    ):
        field_types[name].add(_resolve_field_type(description))
    return field_types


def _resolve_field_type(description: Row | None) -> tuple[str, int]:
    if description is None:
        return _TEXT_TYPE
    type_name = resolve_source_type_name(description.type, description.name)
    if source_type(type_name).data_type is not None:
        return type_name, 0
    scale = _SCALES.get(description.parameters and description.parameters.scale)
    return _TEXT_TYPE if scale is None else (type_name, scale)


def _resolve_column_names(
    fields: Iterable[str], existing_names: Iterable[str]
) -> dict[str, str]:
    """Map each field to a unique column name, appending a hash to empty or colliding names.

    Collisions are case-insensitive. Among fields differing only in case, lowercase has priority.
    """
    used_names = {"", *map(str.lower, existing_names)}
    column_names = {}
    for field in sorted(
        fields, key=lambda field: (field.lower(), field != field.lower(), field)
    ):
        name = field
        while name.lower() in used_names:
            name = f"{name}_{zlib.crc32(field.encode()):08x}"
        used_names.add(name.lower())
        column_names[field] = name
    return column_names
