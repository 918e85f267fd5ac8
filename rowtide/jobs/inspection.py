"""Jobs that inspect landed records: event decoding, validation and schema discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.ordering import BROKER_POSITION, SOURCE_POSITION
from rowtide.functions.times import time_of_millis
from rowtide.jobs.inputs import Inputs, output_folder
from rowtide.jobs.tables import CUSTOMERS, REPLICATED_TABLES, SERVER
from rowtide.operators import discovery
from rowtide.operators.decode import before_after_columns, decode, decode_keys
from rowtide.operators.definitions import extract_table_definitions, with_image_counts
from rowtide.operators.validate import (
    get_rejected_records,
    count_value_problems,
    with_reason,
)
from rowtide.plans.records import POSITION_COLUMNS
from rowtide.storage.scratch import stored
from rowtide.storage.table import ParquetTable


def decode_customer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each well-formed customer record into before and after images and log metadata."""
    decoded_df = decode(Inputs(spark, data_dir).records, CUSTOMERS, before=True)
    return decoded_df.select(
        *BROKER_POSITION,
        "op",
        "key.id",
        *before_after_columns(CUSTOMERS),
        time_of_millis("source_ts_ms").alias("source_time"),
        "processed_ts_ms",
        *SOURCE_POSITION,
    ).distinct()


def max_timestamp_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest commit time per key in each replicated table, across all operation types."""
    return (
        decode_keys(Inputs(spark, data_dir).records, REPLICATED_TABLES)
        .filter("has_key")
        .groupBy("topic", "key_text")
        .agg(F.max("source_ts_ms").alias("max_ts_ms"))
        .withColumn("max_time", time_of_millis("max_ts_ms"))
    )


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine records that are unsafe to merge, with their raw content and rejection reason."""
    decoded_df = decode_keys(
        Inputs(spark, data_dir).records, REPLICATED_TABLES, keep_malformed=True
    )
    quarantine_table = ParquetTable(spark, output_folder(spark, out_dir))
    quarantine_table.replace(
        get_rejected_records(with_reason(decoded_df, suspect_events=True))
    )
    return quarantine_table.read().select(*POSITION_COLUMNS, "reason")


def audit_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that are invalid, missing or over the declared length, per captured column.

    Merges silently convert invalid values to null; this audit reports that data loss.
    """
    inputs = Inputs(spark, data_dir)
    if not (specs := inputs.plan().described):
        raise ValueError("the catalog describes none of the captured tables")
    return count_value_problems(inputs.records, specs)


def profile_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types in each topic's after images."""
    return discovery.profile_fields(Inputs(spark, data_dir).records)


def infer_table_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each table's columns and their versions from the schemas embedded in its records."""
    return discovery.extract_column_descriptions(Inputs(spark, data_dir).records)


def schema_drift_vs_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns that were added or dropped since the catalog was read."""
    inputs = Inputs(spark, data_dir)
    return discovery.detect_schema_drift(
        inputs.records, inputs.read("source_columns"), SERVER
    )


def table_definition_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build schema history from schema change events and count mismatched row images per version."""
    records_df = Inputs(spark, data_dir).records
    return with_image_counts(
        stored(extract_table_definitions(records_df, SERVER)), records_df
    ).select(
        "table_id",
        "valid_from_ms",
        "valid_to_ms",
        "change_type",
        "added_columns",
        "dropped_columns",
        "records",
        "misfits",
    )
