"""Materialized views derived from the change streams and updated after every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.columns import all_not_null
from rowtide.functions.ordering import CHANGE_IDENTITY
from rowtide.functions.times import HOUR_MS
from rowtide.jobs.inputs import Inputs, output_folder
from rowtide.jobs.tables import (
    CUSTOMERS,
    ORDERS,
    PARCELS,
    PRODUCTS,
    REPLICATED_TABLES,
    STOCK,
)
from rowtide.operators.decode import decode_events
from rowtide.plans.tables import TableSpec
from rowtide.streaming.history import VersionHistory
from rowtide.streaming.job import FileJob
from rowtide.streaming.stateful import (
    CurrentRows,
    deduplicate_event_stream,
    interval_join,
)
from rowtide.streaming.views import ForeignKeyLink, LiveTotals, DenormalizedView


def stream_current_stock(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track stock in streaming state and return the latest published state for each product."""
    records_df = Inputs(spark, data_dir).topics.stream()
    stock = CurrentRows(records_df, STOCK, output_folder(spark, out_dir))
    stock.job.catch_up()
    return stock.published.read().selectExpr(
        "product_id",
        "_op = 'd' AS is_deleted",
        "quantity",
        "_source_ts_ms AS source_ts_ms",
    )


def stream_dedupe_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once topics into a table with exactly one row per source change."""
    records_df = Inputs(spark, data_dir).topics.stream()
    events_df = deduplicate_event_stream(records_df, REPLICATED_TABLES)
    job = FileJob(
        "distinct events", events_df, output_folder(spark, out_dir), compression="zstd"
    )
    job.catch_up()
    return job.read().select("topic", "key_text", *CHANGE_IDENTITY)


def stream_history_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain SCD Type 2 product history, correcting validity intervals for late events."""
    records_df = Inputs(spark, data_dir).topics.stream()
    history = VersionHistory(records_df, PRODUCTS, output_folder(spark, out_dir))
    history.job.catch_up()
    return history.read()


def stream_units_per_product(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain live order and unit totals per product across updates, reassignments and deletes."""
    records_df = Inputs(spark, data_dir).topics.stream()
    units = LiveTotals(
        records_df, ORDERS, "product_id", "quantity", output_folder(spark, out_dir)
    )
    units.job.catch_up()
    return units.totals.read().toDF("product_id", "live_orders", "units")


def stream_orders_view(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a denormalized view of live orders joined to their current customer and product."""
    foreign_keys = [
        ForeignKeyLink(
            "purchaser", CUSTOMERS, {"last_name": "last_name", "email": "email"}
        ),
        ForeignKeyLink("product_id", PRODUCTS, {"name": "product_name"}),
    ]
    records_df = Inputs(spark, data_dir).topics.stream()
    view = DenormalizedView(
        records_df, ORDERS, foreign_keys, output_folder(spark, out_dir)
    )
    view.job.catch_up()
    return view.read().selectExpr(
        "id AS order_id",
        "order_date",
        "quantity",
        "purchaser",
        "product_id",
        "last_name",
        "email",
        "product_name",
    )


def stream_match_orders_to_parcels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    within_hours: int = 72,
    salts: int = 4,
) -> DataFrame:
    """Join new orders to the parcels that the depot created for them within ``within_hours``.

    The join key is salted to spread an order's parcels over ``salts`` tasks. The salt count is part
    of the streaming state, so size it for the cluster before the first run and do not change it.
    """
    records_df = Inputs(spark, data_dir).topics.stream()
    orders_df = _get_create_events(records_df, ORDERS).toDF("order_id", "earlier_ms")
    parcels_df = _get_create_events(records_df, PARCELS).toDF(
        "order_id", "parcel_no", "later_ms"
    )
    joined_df = interval_join(
        orders_df, parcels_df, "order_id", within_hours * HOUR_MS, salts
    ).selectExpr(
        "order_id",
        "earlier_ms AS order_ts_ms",
        "parcel_no",
        "later_ms - earlier_ms AS wait_ms",
    )
    job = FileJob("orders and parcels", joined_df, output_folder(spark, out_dir))
    job.catch_up()
    return job.read()


def _get_create_events(records_df: DataFrame, spec: TableSpec) -> DataFrame:
    columns = [*spec.keys_in("after"), "source_ts_ms"]
    return (
        decode_events(records_df, spec.only(), ["c"])
        .filter(all_not_null(columns))
        .select(*columns)
    )
