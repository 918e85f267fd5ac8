"""Extract table definitions from schema change events and validate row images against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from rowtide.functions.columns import alias_columns
from rowtide.functions.ordering import BROKER_POSITION
from rowtide.operators.counting import count_records
from rowtide.operators.decode import EnvelopeField, parse_envelopes
from rowtide.operators.joins import broadcast_if_small, lookup_join
from rowtide.operators.latest import latest_per_key
from rowtide.operators.parsing import parse_json_array
from rowtide.plans.records import POSITION_COLUMNS

_TABLE_CHANGES = {"entries": EnvelopeField("payload.tableChanges", StringType())}
_ANY_AFTER_IMAGE = {
    "after": EnvelopeField("payload.after", MapType(StringType(), StringType()))
}


def extract_table_definitions(records: DataFrame, server: str) -> DataFrame:
    """Extract each definition in the server's root topic, with its validity period and column diff.

    If a table has several entries with the same commit time, the latest by broker position is kept.
    """
    schema_changes = parse_envelopes(
        records.filter(F.col("topic") == server), _TABLE_CHANGES
    )
    entries = parse_json_array(
        F.col("entries"), "id string, type string, columns string"
    )
    definition = {
        "table_id": "entry.id",
        "valid_from_ms": "source_ts_ms",
        "change_type": "entry.type",
        "columns": _sorted_distinct_names(
            parse_json_array(F.col("entry.columns"), "name string")["name"]
        ),
    }
    latest = latest_per_key(
        schema_changes.select(
            "*", F.posexplode(entries).alias("place", "entry")
        ).filter("source_ts_ms IS NOT NULL AND entry.id IS NOT NULL"),
        ["entry.id", "source_ts_ms"],
        (*BROKER_POSITION, "place"),
        alias_columns(definition),
    )
    version_window = Window.partitionBy("table_id").orderBy("valid_from_ms")
    previous_columns = F.coalesce(F.lag("columns").over(version_window), F.array())
    return latest.withColumns(
        {
            "topic": F.concat(F.lit(f"{server}."), "table_id"),
            "valid_to_ms": F.lead("valid_from_ms").over(version_window),
            "added_columns": F.array_join(
                F.array_except("columns", previous_columns), ","
            ),
            "dropped_columns": F.array_join(
                F.array_except(previous_columns, "columns"), ","
            ),
        }
    )


def with_image_counts(definitions: DataFrame, records: DataFrame) -> DataFrame:
    """Add per-period counts of after images (``records``) and column mismatches (``misfits``).

    ``definitions`` should be materialized. Records are joined to it map-side, so only offset
    bitmaps are shuffled.
    """
    period_keys = ["topic", "valid_from_ms"]
    images = parse_envelopes(records, _ANY_AFTER_IMAGE).filter("after IS NOT NULL")
    images = images.select(
        *POSITION_COLUMNS,
        "source_ts_ms",
        _sorted_distinct_names(F.map_keys("after")).alias("sent"),
    )
    periods = broadcast_if_small(
        definitions.select(*period_keys, "valid_to_ms", "columns")
    )
    images_in_period = (
        lookup_join(images, periods, ["topic"], "inner")
        .filter(
            "source_ts_ms >= valid_from_ms AND (source_ts_ms < valid_to_ms) IS NOT FALSE"
        )
        .withColumn("is_misfit", F.col("sent") != F.col("columns"))
    )
    counts = (
        count_records(images_in_period, [*period_keys, "is_misfit"])
        .groupBy(period_keys)
        .agg(
            F.sum("records").alias("records"),
            F.sum(F.when(F.col("is_misfit"), F.col("records"))).alias("misfits"),
        )
    )
    return definitions.join(counts, period_keys, "left").fillna(
        0, ["records", "misfits"]
    )


def _sorted_distinct_names(names: Column) -> Column:
    return F.coalesce(F.sort_array(F.array_distinct(F.array_compact(names))), F.array())
