"""Reconciliation jobs that validate a replica against its source, change log and constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.batch.loads import split_events_by_table
from rowtide.jobs.inputs import Inputs
from rowtide.jobs.tables import CUSTOMERS, ORDERS, PRODUCTS
from rowtide.operators import constraints, reconcile
from rowtide.operators.decode import decode_events
from rowtide.operators.latest import last_events


def reconcile_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every customer ID with a mismatch between the source and the replica."""
    inputs = Inputs(spark, data_dir)
    source_df = inputs.read("src_customers")
    target_df = inputs.read("brz_customers")
    return reconcile.find_mismatched_keys(source_df, target_df, CUSTOMERS)


def reconcile_order_ranges(
    spark: SparkSession, data_dir: str, width: int = 50
) -> DataFrame:
    """Compare source and replica by order ID range, so only mismatched ranges need reloading."""
    inputs = Inputs(spark, data_dir)
    source_df = inputs.read("src_orders")
    target_df = inputs.read("brz_orders")
    return reconcile.compare_ranges(source_df, target_df, ORDERS, width, "quantity")


def detect_target_desync(
    spark: SparkSession, data_dir: str, loaded_at_ms: int = 1_742_601_600_000
) -> DataFrame:
    """Check the orders replica against the events before its last load (default: 2025-03-22)."""
    inputs = Inputs(spark, data_dir)
    events_df = decode_events(inputs.records, ORDERS).filter(
        F.col("source_ts_ms") < loaded_at_ms
    )
    expected_df = last_events(
        events_df, ORDERS, F.col("source_ts_ms").alias("_source_ts_ms")
    )
    return reconcile.find_desynced_keys(expected_df, inputs.read("brz_orders"), ORDERS)


def target_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the customers replica's unenforced not-null, unique and length constraints."""
    replica_df = Inputs(spark, data_dir).read("brz_customers")
    return constraints.find_constraint_violations(
        replica_df, CUSTOMERS, unique=["id", "email"]
    )


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live orders that reference a deleted or unknown customer or product."""
    specs = (ORDERS.only("purchaser", "product_id"), CUSTOMERS.only(), PRODUCTS.only())
    event_dfs = split_events_by_table(Inputs(spark, data_dir).records, *specs)
    orders_df, customers_df, products_df = map(last_events, event_dfs, specs)
    live_orders_df = (
        orders_df.filter("_op <> 'd'").drop("_op").withColumnRenamed("id", "order_id")
    )
    parents_by_foreign_key = {"purchaser": customers_df, "product_id": products_df}
    return constraints.find_foreign_key_violations(
        live_orders_df, parents_by_foreign_key
    )
