"""Batch merges of inserts, updates and deletes into targets. Input tables are never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.batch.merges import merge_arrival_days, merge_change_table, merge_strictly
from rowtide.execution import cached, union_all
from rowtide.functions.ordering import (
    BROKER_POSITION,
    MERGE_ORDER,
    POSITION_ORDER,
    SortOrder,
)
from rowtide.jobs.inputs import Inputs, output_folder
from rowtide.jobs.loads import FIRST_LOAD
from rowtide.jobs.tables import CUSTOMERS, ORDERS, PARCELS
from rowtide.operators.decode import CHANGE_OPS, SOURCE_POS, decode_events, is_event
from rowtide.operators.latest import last_events
from rowtide.operators.load import bootstrap
from rowtide.operators.merge import plan_merge
from rowtide.plans.tables import TableSpec
from rowtide.storage.targets import Target


def latest_change_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change per customer ID, which is the one a merge applies."""
    changes_df = decode_events(Inputs(spark, data_dir).records, CUSTOMERS, CHANGE_OPS)
    return _get_latest_changes_with_origin(
        changes_df, CUSTOMERS, MERGE_ORDER, "source_ts_ms", "processed_ts_ms"
    )


def latest_parcel_change_by_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change per parcel by processing time and numeric source log position."""
    spec = PARCELS.only("carrier")
    changes_df = decode_events(
        Inputs(spark, data_dir).records, spec, CHANGE_OPS, extra=SOURCE_POS
    )
    return _get_latest_changes_with_origin(
        changes_df, spec, POSITION_ORDER, "source_pos"
    )


def merge_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all customer changes into a copy of the existing replica in a single batch."""
    inputs = Inputs(spark, data_dir)
    changes_df = decode_events(inputs.records, CUSTOMERS, CHANGE_OPS)
    target = Target(spark, output_folder(spark, out_dir), CUSTOMERS)
    target.create(inputs.path("brz_customers"))
    return target.apply(last_events(changes_df, CUSTOMERS, order=MERGE_ORDER)).read()


def merge_orders_daily_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge order changes in daily batches by arrival date; later batches always overwrite.

    Each batch is committed with its day number. A restart resumes from the last committed day,
    which may have received more records since.
    """
    inputs = Inputs(spark, data_dir)
    target = Target(spark, output_folder(spark, out_dir), ORDERS).create(
        inputs.path("brz_orders")
    )
    return merge_arrival_days(inputs.records, target).read()


def bootstrap_then_merge_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bootstrap an empty target from the latest snapshot row per order, then merge all changes."""
    target = Target(spark, output_folder(spark, out_dir), ORDERS)
    events_df = decode_events(Inputs(spark, data_dir).records, ORDERS).drop(
        "record_content"
    )
    with cached(events_df):
        target.append(bootstrap(events_df, ORDERS, one_per_key=True), FIRST_LOAD)
        target.apply(
            last_events(
                events_df.filter(is_event(CHANGE_OPS)), ORDERS, order=MERGE_ORDER
            )
        )
    return target.read()


def merge_change_table_direct(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the source CDC change table into the customers replica, bypassing the broker.

    The last applied position is committed with the rows, so a rerun reads only later changes.
    """
    inputs = Inputs(spark, data_dir)
    target = Target(spark, output_folder(spark, out_dir), CUSTOMERS)
    target.create(inputs.path("brz_customers"))
    return merge_change_table(inputs.read("customers_ct"), target).read()


def merge_with_strict_casts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_on_error: bool = False,
) -> DataFrame:
    """Merge order changes, quarantining those that fail a cast instead of merging nulls.

    With ``stop_on_error``, a cast failure fails the batch and leaves the target unchanged. Returns
    the target rows and the rejected records, distinguished by the ``kind`` column.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, out_dir)
    target = Target(spark, f"{folder}/target", ORDERS).create(inputs.path("brz_orders"))
    rejects = merge_strictly(inputs.records, target, f"{folder}/rejects", stop_on_error)
    return union_all(
        [
            target.read().selectExpr("'target' AS kind", "*"),
            rejects.read().selectExpr(
                "'rejected' AS kind", *BROKER_POSITION, "bad_columns"
            ),
        ]
    )


def merge_action_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a merge and return the planned action for each changed order."""
    inputs = Inputs(spark, data_dir)
    changes_df = last_events(
        decode_events(inputs.records, ORDERS, CHANGE_OPS), ORDERS, order=MERGE_ORDER
    )
    return plan_merge(inputs.read("brz_orders"), changes_df, ORDERS)


def _get_latest_changes_with_origin(
    changes: DataFrame, spec: TableSpec, order: SortOrder, *extra_columns: str
) -> DataFrame:
    origin_columns = [*extra_columns, *BROKER_POSITION]
    latest_df = last_events(changes, spec, "op", *origin_columns, order=order)
    return latest_df.select(*spec.key_refs, "op", *spec.value_refs, *origin_columns)
