"""Low-cost estimation jobs for sizing and capacity planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs.inputs import Inputs
from rowtide.jobs.tables import ORDERS
from rowtide.operators import sketches
from rowtide.operators.forecast import forecast_hourly_volume
from rowtide.operators.reconcile import estimate_drift


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's distinct key count per day and per trailing week."""
    return sketches.estimate_distinct_keys_per_day(Inputs(spark, data_dir).records)


def approx_delivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lag from source commit to broker arrival, per topic."""
    return sketches.estimate_delivery_lag_quantiles(
        Inputs(spark, data_dir).records, (500, 900, 990, 999)
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys that account for at least ``share`` of traffic, without counting every key."""
    return sketches.find_frequent_keys(Inputs(spark, data_dir).records, share)


def approx_snapshot_split_points(
    spark: SparkSession, data_dir: str, ranges: int = 32
) -> DataFrame:
    """Split the sparse order ids into ranges with similar row counts for a parallel snapshot."""
    orders_df = Inputs(spark, data_dir).read("src_orders")
    return sketches.rows_up_to(
        orders_df, "id", sketches.estimate_split_points(orders_df, "id", ranges)
    )


def estimate_drift_by_sample(
    spark: SparkSession, data_dir: str, sample_rows: int = 50_000
) -> DataFrame:
    """Estimate the fraction of orders missing or mismatched in the replica by sampling ids."""
    inputs = Inputs(spark, data_dir)
    return estimate_drift(
        inputs.read("src_orders"), inputs.read("brz_orders"), ORDERS, sample_rows
    )


def forecast_hourly_changes(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2025-03-01",
    training_days: int = 23,
    forecast_days: int = 7,
) -> DataFrame:
    """Forecast each topic's hourly change volume from its daily and weekly seasonality."""
    records_df = Inputs(spark, data_dir).records
    return forecast_hourly_volume(
        records_df, date.fromisoformat(first_day), training_days, forecast_days
    )
