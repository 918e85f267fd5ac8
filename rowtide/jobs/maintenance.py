"""Repair and cleanup jobs for target and landing tables. Each works on a copy of its input."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.batch.erasure import erase_deleted
from rowtide.batch.landing import compact_log
from rowtide.functions.ordering import BROKER_POSITION
from rowtide.functions.times import time_literal
from rowtide.jobs.inputs import EXTRACTED_AT_MS, Inputs, output_folder
from rowtide.jobs.tables import CUSTOMERS, ORDERS
from rowtide.operators.audit import find_keys_missing_from_snapshot
from rowtide.operators.decode import CHANGE_OPS, decode_events
from rowtide.operators.encode import with_synthetic_positions, rows_to_records
from rowtide.operators.merge import build_rollback_changes
from rowtide.operators.reconcile import (
    compare_ranges,
    build_repair_changes,
    with_ranges_reloaded,
)
from rowtide.storage.log import RecordLog
from rowtide.storage.ranges import build_key_intervals
from rowtide.storage.scratch import ScratchSpace
from rowtide.storage.table import ParquetTable
from rowtide.storage.targets import Target
from rowtide.streaming.landing import Landing


def rollback_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    from_ms: int = 1_742_428_800_000,
    until_ms: int = 1_742_601_600_000,
) -> DataFrame:
    """Roll back order changes in a time range, by default 2025-03-20 through 2025-03-21 (UTC)."""
    inputs = Inputs(spark, data_dir)
    changes_df = decode_events(inputs.records, ORDERS, CHANGE_OPS, before=True)
    in_range_df = changes_df.filter(
        F.col("source_ts_ms").between(from_ms, until_ms - 1)
    )
    target = Target(spark, output_folder(spark, out_dir), ORDERS).create(
        inputs.path("brz_orders")
    )
    return target.apply(build_rollback_changes(in_range_df, ORDERS)).read()


def repair_events_from_diff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ts_ms: int = EXTRACTED_AT_MS,
) -> DataFrame:
    """Write the minimal set of change events to sync the orders replica with a fresh extract.

    The events use the extract's timestamp and are returned decoded, as a merge would read them.
    """
    inputs = Inputs(spark, data_dir)
    repairs_df = build_repair_changes(
        inputs.read("src_orders"), inputs.read("brz_orders"), ORDERS
    )
    output_table = ParquetTable(spark, output_folder(spark, out_dir))
    output_table.replace(
        with_synthetic_positions(
            rows_to_records(repairs_df, ORDERS, F.col("_op"), F.lit(ts_ms))
        )
    )
    return decode_events(output_table.read(), ORDERS).select(
        "key.id", "op", *ORDERS.values_in("after")
    )


def reload_order_ranges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, width: int = 50
) -> DataFrame:
    """Reload out-of-sync order ID ranges and return the repaired replica.

    Unlike merging repair events, this also removes duplicate rows.
    """
    inputs = Inputs(spark, data_dir)
    target = Target(spark, output_folder(spark, out_dir), ORDERS).create(
        inputs.path("brz_orders")
    )
    source_df = inputs.read("src_orders")
    with ScratchSpace(spark) as scratch:
        comparison_df = compare_ranges(source_df, target.read(), ORDERS, width)
        stale_ranges_df = scratch.save(comparison_df.filter("NOT in_sync"))
        reload_ranges = partial(
            with_ranges_reloaded,
            source_df,
            spec=ORDERS,
            width=width,
            ranges=stale_ranges_df,
        )
        target.rewrite(
            build_key_intervals(stale_ranges_df, "range_start", width), reload_ranges
        )
    return target.read()


def resnapshot_sweep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find customers missing from the latest snapshot and write a delete event for each."""
    key_spec = CUSTOMERS.only()
    missing_keys_df = find_keys_missing_from_snapshot(
        decode_events(Inputs(spark, data_dir).records, key_spec), key_spec
    )
    deletes_df = rows_to_records(
        missing_keys_df, key_spec, F.lit("d"), F.col("snapshot_ts_ms")
    )
    ParquetTable(spark, output_folder(spark, out_dir)).replace(
        with_synthetic_positions(deletes_df)
    )
    return missing_keys_df


def compact_landing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, keep_hours: int = 48
) -> DataFrame:
    """Compact the customers landing table to recent records plus the latest older event per ID."""
    landing = _get_customers_landing(
        Inputs(spark, data_dir), output_folder(spark, out_dir)
    )
    cutoff = compact_log(landing, CUSTOMERS, timedelta(hours=keep_hours))
    is_recent = (F.col("append_time") >= time_literal(cutoff)).alias("is_recent")
    return landing.read().select(
        *BROKER_POSITION, "append_time", "record_key", is_recent
    )


def erase_deleted_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Purge all landing records and replica rows of deleted customers and report the erasures."""
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, out_dir)
    landing = _get_customers_landing(inputs, folder)
    target = Target(spark, f"{folder}/target", CUSTOMERS).create(
        inputs.path("brz_customers")
    )
    return erase_deleted(
        landing, target, ParquetTable(spark, f"{folder}/erasures")
    ).erased


def _get_customers_landing(inputs: Inputs, folder: str) -> RecordLog:
    """Return the landing table in the replication folder layout, seeded from input if absent."""
    landing = Landing(inputs.spark, f"{folder}/landing")
    return landing.log(CUSTOMERS.id).start_from(inputs.path("topic_records"))
