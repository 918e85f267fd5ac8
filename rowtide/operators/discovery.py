"""Discover schemas and profile fields from records, without a table definition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from rowtide.execution import union_all
from rowtide.functions.columns import alias_columns
from rowtide.functions.ordering import BROKER_POSITION
from rowtide.operators.counting import (
    count_records,
    last_offset_in_word,
    build_offset_bitmaps,
)
from rowtide.operators.decode import EnvelopeField, parse_envelopes
from rowtide.operators.parsing import parse_json_array
from rowtide.plans.records import POSITION_COLUMNS
from rowtide.plans.tables import TableId

_JSON_VALUE_KINDS = ("nulls", "strings", "numbers", "booleans", "nested")
_ANY_AFTER_IMAGE = {
    "after": EnvelopeField("payload.after", MapType(StringType(), VariantType()))
}
_SCHEMA_BLOCK = {"block": EnvelopeField("schema.fields", StringType())}
_COLUMN_DESCRIPTION_SCHEMA = "field string, type string, name string, optional boolean, parameters struct<scale: string>"


def profile_fields(records: DataFrame) -> DataFrame:
    """Count records by JSON value type for each topic and after image field."""
    # Append a null sentinel entry to each record; its count is the topic's total record count.
    entries = F.inline(F.array_append(F.map_entries("after"), None)).alias(
        "field_name", "value"
    )
    type_name = F.schema_of_variant("value")
    value_kind = (
        F.when(F.isnull("value") | F.is_variant_null("value"), "nulls")
        .when(F.col("type") == "STRING", "strings")
        .when(F.col("type") == "BOOLEAN", "booleans")
        .when(F.col("type").endswith(">"), "nested")
        .otherwise("numbers")
    )
    values = (
        parse_envelopes(records, _ANY_AFTER_IMAGE)
        .select(*POSITION_COLUMNS, entries)
        .withColumn("type", type_name)
        .withColumn("kind", value_kind)
    )
    string_length = F.when(
        F.col("kind") == "strings", F.length(F.col("value").cast("string"))
    )
    counts = {
        kind: F.sum(F.when(F.col("kind") == kind, F.col("records")).otherwise(0))
        for kind in _JSON_VALUE_KINDS
    }
    field_stats = (
        count_records(
            values, ["topic", "field_name", "kind"], longest=(F.max, string_length)
        )
        .groupBy("topic", "field_name")
        .agg(
            *alias_columns(counts),
            F.sum("records").alias("seen"),
            F.max("longest").alias("max_length"),
        )
    )
    absent_count = F.max("seen").over(Window.partitionBy("topic")) - F.col("seen")
    profile = field_stats.select(
        "topic",
        "field_name",
        *_JSON_VALUE_KINDS,
        absent_count.alias("absent"),
        "max_length",
    )
    return profile.filter("field_name IS NOT NULL")


def extract_schema_versions(records: DataFrame) -> DataFrame:
    """Return one row per topic and distinct schema block that describes an after image.

    The output has ``columns`` (the column descriptions), ``records``, ``first_ts_ms`` and ``newest``
    (the latest record's commit time and broker position). Every record embeds its schema block, so
    records are grouped by its hash and only the few distinct blocks are retained and parsed.
    """
    # Split position and schema JSON into separate rows so each task holds a schema only once.
    position_or_schema = F.expr(
        "stack(2, partition_no, offset_no, NULL, NULL, NULL, block)"
    )
    stacked = (
        parse_envelopes(records, _SCHEMA_BLOCK)
        .filter("source_ts_ms IS NOT NULL AND block IS NOT NULL")
        .withColumn("digest", F.sha2("block", 256))
        .select(
            "topic",
            "digest",
            "source_ts_ms",
            position_or_schema.alias(*BROKER_POSITION, "block"),
        )
    )
    bitmaps = build_offset_bitmaps(
        stacked,
        "digest",
        "block",
        first_ts_ms=F.min("source_ts_ms"),
        source_ts_ms=F.max("source_ts_ms"),
        offset_no=last_offset_in_word("source_ts_ms"),
    )
    versions = bitmaps.groupBy("topic", "digest").agg(
        F.max("block").alias("block"),
        F.sum(F.bit_count("bits")).alias("records"),
        F.min("first_ts_ms").alias("first_ts_ms"),
        F.max(F.struct("source_ts_ms", *BROKER_POSITION)).alias("newest"),
    )
    return (
        versions.withColumn("image", F.explode(_after_image_entries(F.col("block"))))
        .withColumn(
            "columns",
            parse_json_array(F.col("image.fields"), _COLUMN_DESCRIPTION_SCHEMA),
        )
        .drop("digest", "block", "image")
    )


def extract_column_descriptions(records: DataFrame) -> DataFrame:
    """Return distinct column descriptions per topic, with record counts and first/last timestamps."""
    description = {
        "ordinal_no": F.col("place") + 1,
        "column_name": "entry.field",
        "wire_type": "entry.type",
        "logical_type": "entry.name",
        "is_optional": "entry.optional",
    }
    return (
        extract_schema_versions(records)
        .select("*", F.posexplode("columns").alias("place", "entry"))
        .groupBy("topic", *alias_columns(description))
        .agg(
            F.sum("records").alias("records"),
            F.min("first_ts_ms").alias("first_ts_ms"),
            F.max("newest.source_ts_ms").alias("last_ts_ms"),
        )
    )


def detect_schema_drift(
    records: DataFrame, catalog: DataFrame, server: str
) -> DataFrame:
    """Find columns ``added`` or ``dropped`` in each table's latest schema, relative to the catalog."""
    topic_window = Window.partitionBy("topic")
    topic = F.concat_ws(".", F.lit(server), "db_name", "schema_name", "table_name")
    declared = catalog.select(
        topic.alias("topic"), "column_name", F.lit(True).alias("is_declared")
    )
    observed = (
        extract_schema_versions(records)
        .withColumn("is_current", F.col("newest") == F.max("newest").over(topic_window))
        .withColumn("column_name", F.explode_outer("columns.field"))
    )
    columns = (
        union_all([declared, observed])
        .groupBy("topic", "column_name")
        .agg(
            (F.count_if("is_declared") > 0).alias("is_declared"),
            (F.count_if("is_current") > 0).alias("is_current"),
            F.min("first_ts_ms").alias("first_ts_ms"),
            F.max("newest.source_ts_ms").alias("last_ts_ms"),
        )
    )
    is_in_catalog = F.bool_or("is_declared").over(topic_window)
    has_current_schema = F.bool_or("is_current").over(topic_window)
    drift = F.when(F.col("is_current"), "added").otherwise("dropped")
    return (
        columns.withColumn("is_comparable", is_in_catalog & has_current_schema)
        .filter(
            "is_comparable AND is_declared <> is_current AND column_name IS NOT NULL"
        )
        .select(
            "topic", "column_name", drift.alias("drift"), "first_ts_ms", "last_ts_ms"
        )
    )


def declared_scales(records: DataFrame, table: TableId) -> dict[str, set[int]]:
    """Return the scales declared for each decimal column across a table's schema blocks."""
    versions = extract_schema_versions(records.filter(F.col("topic") == table.topic))
    scale = F.col("parameters.scale").try_cast("int")
    column_scales = (
        versions.select(F.inline("columns")).groupBy("field").agg(F.collect_set(scale))
    )
    return {name: set(scales) for name, scales in column_scales.collect()}


def parse_column_descriptions(fields_json: Column) -> Column:
    """Parse the after image's column descriptions from a schema block's ``fields`` JSON."""
    return parse_json_array(
        F.get(_after_image_entries(fields_json), 0)["fields"],
        _COLUMN_DESCRIPTION_SCHEMA,
    )


def _after_image_entries(fields_json: Column) -> Column:
    """Return the schema block's first ``after`` entry as an array of at most one element."""
    entries = parse_json_array(fields_json, "field string, fields string")
    return F.slice(F.filter(entries, lambda entry: entry["field"] == "after"), 1, 1)
