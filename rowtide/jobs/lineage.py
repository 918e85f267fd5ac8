"""Lineage jobs that link related changes by transaction, key change or shared account email."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs.inputs import Inputs
from rowtide.jobs.tables import CUSTOMERS, SHOP_TABLES
from rowtide.operators import lineage
from rowtide.operators.decode import (
    CHANGE_OPS,
    TOTAL_ORDER,
    decode_keys,
    decode_events,
    is_event,
)


def reassemble_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the shop database's row changes by transaction and flag incomplete transactions."""
    keyed_df = decode_keys(
        Inputs(spark, data_dir).records, SHOP_TABLES, extra=TOTAL_ORDER
    )
    return lineage.summarize_transactions(keyed_df.filter(is_event(CHANGE_OPS)))


def transaction_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the shop database's transactions into groups with disjoint rows for parallel replay."""
    keyed_df = decode_keys(Inputs(spark, data_dir).records, SHOP_TABLES)
    return lineage.group_conflicting_transactions(keyed_df.filter(is_event(CHANGE_OPS)))


def resolve_key_change_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each former customer id to its final id by following primary key changes."""
    changes_df = decode_events(
        Inputs(spark, data_dir).records, CUSTOMERS.only(), ["c", "d"]
    )
    return lineage.key_change_chains(changes_df, CUSTOMERS)


def link_customers_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that have ever shared an email address, to link re-created accounts."""
    spec = CUSTOMERS.only("email")
    events_df = decode_events(Inputs(spark, data_dir).records, spec, before=True)
    return lineage.group_keys_by_shared_value(events_df, spec, "email")
