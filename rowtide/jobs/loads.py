"""Jobs that bootstrap target tables from snapshots and rebuild out-of-sync targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.batch.loads import bootstrap_tables, profile_target_columns, resync_tables
from rowtide.execution import run_concurrently, create_small_dataframe, union_all
from rowtide.functions.names import key_text
from rowtide.jobs.inputs import Inputs, output_folder
from rowtide.jobs.tables import CUSTOMERS, ORDERS, PRODUCTS
from rowtide.operators.decode import decode, decode_events
from rowtide.operators.load import bootstrap, live_rows, get_rows_at_latest_commit
from rowtide.storage.table import Batch, ParquetTable
from rowtide.storage.targets import GuardedTarget, Target

#: Fixed batch ID that makes the initial snapshot load idempotent.
FIRST_LOAD = Batch("bootstrap", 0)

_WINNING_RECORDS_SCHEMA = "table_id string, key_text string, source_ts_ms bigint, partition_no bigint, offset_no bigint"


def bootstrap_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the customers target and idempotently append the distinct rows of all snapshots."""
    snapshot_df = bootstrap(
        decode(Inputs(spark, data_dir).records, CUSTOMERS), CUSTOMERS
    )
    target = Target(spark, output_folder(spark, out_dir), CUSTOMERS).create()
    return target.append(snapshot_df, FIRST_LOAD).read()


def bootstrap_create_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create or replace the products target from snapshots, truncating strings to column length."""
    snapshot_df = bootstrap(
        decode(Inputs(spark, data_dir).records, PRODUCTS), PRODUCTS, cut_text=True
    )
    return (
        Target(spark, output_folder(spark, out_dir), PRODUCTS)
        .replace(snapshot_df)
        .read()
    )


def bootstrap_all_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create and load a typed target for every captured table, using only catalog schemas.

    Listed tables missing from the catalog are recorded in the ``undescribed`` table. Returns the
    row, null and distinct counts for each column of the written targets.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, out_dir)
    plan = inputs.plan()
    missing_tables_df = create_small_dataframe(
        spark, [[str(table)] for table in plan.undescribed], "table_id string"
    )
    targets, _ = run_concurrently(
        spark,
        lambda: bootstrap_tables(inputs.records, plan.described, folder),
        lambda: ParquetTable(spark, f"{folder}/undescribed").replace(missing_tables_df),
    )
    return profile_target_columns(spark, targets)


def resync_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the customers target from the latest records per ID, including ties and deletes."""
    latest_df = get_rows_at_latest_commit(
        decode(Inputs(spark, data_dir).records, CUSTOMERS), CUSTOMERS
    )
    return (
        Target(spark, output_folder(spark, out_dir), CUSTOMERS)
        .replace(latest_df)
        .read()
    )


def resync_orders_live(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the orders target with exactly one row per live (non-deleted) order."""
    live_orders_df = live_rows(
        decode_events(Inputs(spark, data_dir).records, ORDERS), ORDERS
    )
    return (
        Target(spark, output_folder(spark, out_dir), ORDERS)
        .replace(live_orders_df)
        .read()
    )


def resync_all_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild every captured table that has a key, and return the winning record per live key."""
    inputs = Inputs(spark, data_dir)
    targets = resync_tables(
        inputs.records, inputs.plan().keyed, output_folder(spark, out_dir)
    )
    return union_all(
        [
            create_small_dataframe(spark, [], _WINNING_RECORDS_SCHEMA),
            *map(_read_winning_records, targets),
        ]
    )


def _read_winning_records(target: GuardedTarget) -> DataFrame:
    return target.read("_order").select(
        F.lit(str(target.spec.id)).alias("table_id"),
        key_text(target.spec, target.spec.key_refs).alias("key_text"),
        "_order.source_ts_ms",
        "_order.partition_no",
        "_order.offset_no",
    )
