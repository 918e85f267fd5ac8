import pytest
from pyspark.sql import functions as F

from rowtide.execution import create_small_dataframe
from rowtide.operators.discovery import (
    extract_column_descriptions,
    detect_schema_drift,
    extract_schema_versions,
)
from rowtide.plans.records import RECORD_SCHEMA
from tests.support.records import ITEMS, item
from tests.support.results import to_multiset, measure_peak_memory, collect_rows

RECORDS, WIDE = 4000, 40_000


def make_record_with_schema(*columns, ts=1, width=0):
    fields = [{"field": name, "type": "string"} for name in columns]
    # Synthetic padding controls the size of the schema block.
    image_schema = {"field": "after", "fields": fields, "doc": "x" * width}
    return item("c", 1, ts=ts, schema={"fields": [image_schema]})


def create_records_df(spark, *records):
    rows = [
        (ITEMS.topic, *position, None, None, content) for *position, content in records
    ]
    return create_small_dataframe(spark, rows, RECORD_SCHEMA)


def create_single_partition_records(spark, content, step=1):
    return spark.range(0, RECORDS * step, step, 1).select(
        F.lit(ITEMS.topic).alias("topic"),
        F.lit(0).cast("long").alias("partition_no"),
        F.col("id").alias("offset_no"),
        F.lit(content).alias("record_content"),
    )


def detect_drift(spark, log_df):
    catalog_schema = (
        "db_name string, schema_name string, table_name string, column_name string"
    )
    catalog_df = create_small_dataframe(
        spark, [("store", "dbo", "items", "id")], catalog_schema
    )
    return detect_schema_drift(log_df, catalog_df, "lab").drop("topic")


@pytest.mark.parametrize("step", [1, 1000], ids=["dense offsets", "sparse offsets"])
def test_column_extraction_does_not_buffer_a_schema_block_per_record(spark, step):
    narrow_df, wide_df = (
        extract_column_descriptions(
            create_single_partition_records(
                spark, make_record_with_schema("id", width=width), step
            )
        )
        for width in (0, WIDE)
    )
    assert (
        measure_peak_memory(wide_df) - measure_peak_memory(narrow_df)
        < RECORDS * WIDE / 10
    )
    assert collect_rows(wide_df) == to_multiset(
        (ITEMS.topic, 1, "id", "string", None, None, RECORDS, 1, 1)
    )


def test_schema_versions_deduplicate_records_and_preserve_extreme_timestamps(spark):
    min_long, max_long = -(2**63), 2**63 - 1
    log_df = create_records_df(
        spark,
        (0, max_long - 2, make_record_with_schema("late", ts=max_long)),
        (0, max_long - 1, make_record_with_schema("late", ts=max_long)),
        (0, max_long - 1, make_record_with_schema("late", ts=max_long)),
        (0, max_long, make_record_with_schema("late", ts=max_long - 1)),
        (0, 0, make_record_with_schema("early", ts=min_long + 1)),
        (0, 63, make_record_with_schema("early", ts=min_long)),
    )
    versions_df = extract_schema_versions(log_df).selectExpr(
        "columns[0].field", "records", "first_ts_ms", "newest.*"
    )
    assert collect_rows(versions_df) == to_multiset(
        ("late", 3, max_long - 1, max_long, 0, max_long - 1),
        ("early", 2, min_long, min_long + 1, 0, 0),
    )


def test_drift_detection_does_not_buffer_a_schema_block_per_record(spark):
    narrow_df, wide_df = (
        detect_drift(
            spark,
            create_single_partition_records(
                spark, make_record_with_schema("label", width=width)
            ),
        )
        for width in (0, WIDE)
    )
    assert (
        measure_peak_memory(wide_df) - measure_peak_memory(narrow_df)
        < RECORDS * WIDE / 10
    )
    assert collect_rows(wide_df) == to_multiset(
        ("label", "added", 1, 1), ("id", "dropped", None, None)
    )


def test_current_schema_is_selected_by_timestamp_then_partition_then_offset(spark):
    log_df = create_records_df(
        spark,
        (2, 900, make_record_with_schema("id", "earlier", ts=4)),
        (0, 900, make_record_with_schema("id", "lower_partition", ts=5)),
        (1, 1, make_record_with_schema("id", "lower_offset", ts=5)),
        (1, 3, make_record_with_schema("id", "lower_offset", ts=4)),
        (1, 0, make_record_with_schema("id", "current", ts=5)),
        (1, 2, make_record_with_schema("id", "current", ts=5)),
        (3, 7, make_record_with_schema("id", "current", ts=2)),
    )
    assert collect_rows(detect_drift(spark, log_df)) == to_multiset(
        ("current", "added", 2, 5)
    )
