"""Table history jobs: row versions, point-in-time snapshots and deleted rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rowtide.batch.loads import split_events_by_table
from rowtide.functions.ordering import LOG_ORDER
from rowtide.jobs.inputs import Inputs, output_folder
from rowtide.jobs.tables import CUSTOMERS, CUSTOMERS_WITH_PHONE, ORDERS, STOCK
from rowtide.operators import history
from rowtide.operators.decode import decode_events
from rowtide.operators.latest import earliest_per_key
from rowtide.storage.table import ParquetTable


def history_customers_scd2(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of customers, with a validity interval for each version."""
    versions_df = history.build_scd2_history(
        decode_events(Inputs(spark, data_dir).records, CUSTOMERS), CUSTOMERS
    )
    return (
        ParquetTable(spark, output_folder(spark, out_dir)).replace(versions_df).read()
    )


def orders_as_of_instant(
    spark: SparkSession, data_dir: str, instant_ms: int = 1_742_040_000_000
) -> DataFrame:
    """Reconstruct the orders table as of a point in time, by default 2025-03-15 12:00 UTC."""
    return history.get_table_as_of(
        decode_events(Inputs(spark, data_dir).records, ORDERS), ORDERS, instant_ms
    )


def daily_stock_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: str = "2025-03-01",
    last_day: str = "2025-03-30",
) -> DataFrame:
    """Write end-of-day stock snapshots partitioned by day, forward-filling unchanged rows."""
    events_df = decode_events(Inputs(spark, data_dir).records, STOCK)
    snapshots_df = history.build_daily_snapshots(
        events_df, STOCK, *map(date.fromisoformat, (first_day, last_day))
    )
    table = ParquetTable(spark, output_folder(spark, out_dir))
    return (
        table.replace(snapshots_df, partition_by=["closing_day"])
        .read()
        .select(snapshots_df.columns)
    )


def soft_delete_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a customers replica with soft deletes, retaining the last values of deleted rows."""
    events_df = decode_events(Inputs(spark, data_dir).records, CUSTOMERS, before=True)
    replica_df = history.build_soft_delete_table(events_df, CUSTOMERS)
    return ParquetTable(spark, output_folder(spark, out_dir)).replace(replica_df).read()


def recover_deleted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover deleted orders from the before images of their delete events."""
    events_df = decode_events(Inputs(spark, data_dir).records, ORDERS, before=True)
    return history.get_deleted_rows(events_df, ORDERS)


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a customer audit trail: one row per changed column, with its old and new values."""
    updates_df = decode_events(
        Inputs(spark, data_dir).records, CUSTOMERS_WITH_PHONE, ["u"], before=True
    )
    return history.get_column_changes(updates_df, CUSTOMERS_WITH_PHONE)


def orders_with_customer_at_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new order to its customer's version as of the order's commit time."""
    records_df = Inputs(spark, data_dir).records
    customer_spec = CUSTOMERS.only("last_name", "email")
    orders_df, customers_df = split_events_by_table(
        records_df, ORDERS.only("purchaser"), customer_spec
    )
    created_orders_df = earliest_per_key(
        orders_df.filter("op = 'c' AND source_ts_ms IS NOT NULL"),
        ["key.id"],
        LOG_ORDER,
        ["key.id", "source_ts_ms", "after.purchaser"],
    ).toDF("order_id", "created_ms", "purchaser")
    joined_df = history.join_as_of(
        created_orders_df, customers_df, customer_spec, "purchaser", "created_ms"
    )
    return joined_df.selectExpr(
        *created_orders_df.columns,
        "version._source_ts_ms AS customer_version_ms",
        "version.last_name",
        "version.email",
    )
