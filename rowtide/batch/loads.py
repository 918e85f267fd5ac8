"""Load or rebuild multiple tables from a shared scan of multi-topic records."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import batched
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.execution import map_concurrently, create_small_dataframe, union_all
from rowtide.functions.columns import alias_columns
from rowtide.functions.names import format_value
from rowtide.functions.ordering import LOG_ORDER
from rowtide.operators.decode import (
    ALL_OPS,
    SNAPSHOT_OPS,
    decode_tables,
    select_table_events,
)
from rowtide.operators.load import bootstrap
from rowtide.plans.tables import TableSpec
from rowtide.storage.scratch import ScratchSpace
from rowtide.storage.targets import GuardedTarget, Target

Loaded = TypeVar("Loaded")

# More tables per pass would save scans, but make every decoded row wider.
_TABLES_PER_PASS = 25


def bootstrap_tables(
    records: DataFrame, specs: Sequence[TableSpec], folder: str
) -> list[Target]:
    """Create or replace each target from its snapshot rows, truncating text to declared lengths."""

    def bootstrap_target(events: DataFrame, spec: TableSpec) -> Target:
        target = Target(records.sparkSession, f"{folder}/{spec.id}", spec)
        return target.replace(bootstrap(events, spec, cut_text=True))

    return _load_each_table(records, specs, SNAPSHOT_OPS, bootstrap_target)


def resync_tables(
    records: DataFrame, specs: Sequence[TableSpec], folder: str
) -> list[GuardedTarget]:
    """Rebuild one target per table from the latest event per key in log order.

    A table that fails keeps its existing data and does not block the other rebuilds.
    """

    def rebuild_target(events: DataFrame, spec: TableSpec) -> GuardedTarget:
        target = GuardedTarget(
            records.sparkSession, f"{folder}/{spec.id}", spec, LOG_ORDER
        )
        return target.rebuild(events)

    return _load_each_table(records, specs, ALL_OPS, rebuild_target)


def split_events_by_table(records: DataFrame, *specs: TableSpec) -> list[DataFrame]:
    """Return each table's events from a single scan of the records. Intended for a few tables."""
    decoded = ScratchSpace(records.sparkSession).save(
        decode_tables(records, specs), "topic"
    )
    return [select_table_events(decoded, spec) for spec in specs]


def profile_target_columns(spark: SparkSession, targets: Sequence[Target]) -> DataFrame:
    """Compute exact row, null and distinct counts for each column of each target."""
    return profile_table_columns(
        spark, {target.spec: target.read() for target in targets}
    )


def profile_table_columns(
    spark: SparkSession, tables: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Compute exact row, null and distinct counts for each column of each table's DataFrame."""
    # Add a zero-weight placeholder row per column so that empty tables report zero counts.
    placeholders = [
        (str(spec.id), name, None, 0) for spec in tables for name in spec.names
    ]
    schema = "table_id string, column_name string, value string, weight bigint"
    return (
        union_all(
            [
                create_small_dataframe(spark, placeholders, schema),
                *map(_unpivot_columns, tables, tables.values()),
            ]
        )
        .groupBy("table_id", "column_name")
        .agg(
            F.sum("weight").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("weight"))).alias("null_count"),
            F.count_distinct("value").alias("distinct_count"),
        )
    )


def _unpivot_columns(spec: TableSpec, rows: DataFrame) -> DataFrame:
    string_columns = {
        column.name: format_value(column.ref, column) for column in spec.columns
    }
    unpivoted = rows.select(*alias_columns(string_columns)).unpivot(
        [], None, "column_name", "value"
    )
    return unpivoted.withColumns({"table_id": F.lit(str(spec.id)), "weight": F.lit(1)})


def _load_each_table(
    records: DataFrame,
    specs: Sequence[TableSpec],
    ops: Sequence[str],
    load_table: Callable[[DataFrame, TableSpec], Loaded],
) -> list[Loaded]:
    """Decode the records and partition them by topic, then load each table from its partition."""
    spark = records.sparkSession
    spec_batches = list(batched(specs, _TABLES_PER_PASS))
    with ScratchSpace(spark) as scratch:
        decoded = {}
        for batch in spec_batches:
            rows = decode_tables(records, batch).filter(F.col("op").isin(*ops))
            decoded |= dict.fromkeys(batch, scratch.save(rows, "topic"))
        return map_concurrently(
            spark,
            specs,
            lambda spec: load_table(select_table_events(decoded[spec], spec), spec),
        )
