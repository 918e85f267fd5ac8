"""Change log integrity checks for missing, invalid and out-of-order events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs.inputs import Inputs
from rowtide.jobs.tables import CUSTOMERS, REPLICATED_TABLES
from rowtide.operators import audit
from rowtide.operators.decode import CHANGE_OPS, decode_keys, decode_events, is_event


def capture_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source customer changes that are missing from the topic, whether lost or pending."""
    inputs = Inputs(spark, data_dir)
    delivered_df = decode_events(inputs.records, CUSTOMERS.only(), CHANGE_OPS)
    return audit.find_undelivered_changes(
        inputs.read("customers_ct"), delivered_df, CUSTOMERS
    )


def image_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer events whose before image indicates a lost or corrupted update."""
    events_df = decode_events(Inputs(spark, data_dir).records, CUSTOMERS, before=True)
    return audit.find_continuity_breaks(events_df, CUSTOMERS)


def operation_sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid operation sequences per key, such as an update to a nonexistent row."""
    keyed_df = decode_keys(Inputs(spark, data_dir).records, REPLICATED_TABLES)
    return audit.find_invalid_transitions(keyed_df.filter(is_event()))


def merge_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers for which a merge ordered by processing time selects the wrong change."""
    changes_df = decode_events(Inputs(spark, data_dir).records, CUSTOMERS, CHANGE_OPS)
    return audit.find_order_conflicts(changes_df, CUSTOMERS)


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order customer changes, which a merge with no ordering check would misapply."""
    changes_df = decode_events(
        Inputs(spark, data_dir).records, CUSTOMERS.only(), CHANGE_OPS
    )
    return audit.find_out_of_order_changes(changes_df, CUSTOMERS)
