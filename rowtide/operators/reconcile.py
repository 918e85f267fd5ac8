"""Reconcile a target table against its source or its own change log.

A target enforces no constraints, so it can contain null keys and duplicate keys. The two sides are
therefore unioned and grouped rather than joined, which lets map-side aggregation reduce hot keys
and null keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.execution import union_all
from rowtide.functions.columns import (
    differing_fields,
    floor_to_multiple,
    alias_columns,
    all_not_null,
)
from rowtide.operators.joins import lookup_join, salted_lookup_join
from rowtide.plans.tables import TableSpec

MAX_SAMPLE_ROWS = 1_000_000


def compare_by_key(
    expected: DataFrame, target: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return one row per key on either side. Keys in ``expected`` must be unique and non-null.

    Columns: ``key``; ``expected``, the expected row as a struct, or null; ``target_rows``;
    ``differing_rows``, the number of mismatched target rows; and ``actual``, any one target row.
    """
    sides = [expected.withColumn("_expected", F.struct("*")), target.select(*spec.refs)]
    expected_row = F.any_value("_expected", ignoreNulls=True)
    distinct_rows = (
        union_all(sides)
        .groupBy(*spec.refs)
        .agg(
            F.count_if(F.isnull("_expected")).alias("_held"),
            expected_row.alias("_expected"),
        )
    )
    target_count = F.col("_held")
    aggregations = {
        "key": F.struct(*spec.key_refs),
        "expected": expected_row,
        "target_rows": F.sum(target_count),
        "differing_rows": F.sum(
            F.when(F.isnull("_expected"), target_count).otherwise(0)
        ),
        "actual": F.any_value(
            F.when(target_count > 0, F.struct(*spec.refs)), ignoreNulls=True
        ),
    }
    per_key = distinct_rows.groupBy(*spec.key_refs).agg(
        F.struct(*alias_columns(aggregations)).alias("_results")
    )
    return per_key.select("_results.*")


def find_mismatched_keys(
    source: DataFrame, target: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the keys that are missing, extra, duplicated or different in the target."""
    status = (
        F.when(F.col("target_rows") == 0, "missing")
        .when(F.isnull("expected"), "extra")
        .when(F.col("target_rows") > 1, "repeated")
        .when(F.col("differing_rows") > 0, "different")
    )
    differing_columns = differing_fields(
        F.col("expected"), F.col("actual"), spec.value_names
    )
    return (
        compare_by_key(source, target, spec)
        .filter(status.isNotNull())
        .select(
            "key.*",
            status.alias("status"),
            "target_rows",
            F.when(status == "different", differing_columns).alias("differing_columns"),
        )
    )


def build_repair_changes(
    source: DataFrame, target: DataFrame, spec: TableSpec
) -> DataFrame:
    """Build the minimal change set to merge so that each target key matches the source."""
    op = (
        F.when(F.col("target_rows") == 0, "c")
        .when(F.isnull("expected"), "d")
        .when(F.col("differing_rows") > 0, "u")
    )
    return (
        compare_by_key(source, target.filter(all_not_null(spec.key_refs)), spec)
        .filter(op.isNotNull())
        .select("key.*", op.alias("_op"), *spec.values_in("expected"))
    )


def find_desynced_keys(
    latest_events: DataFrame, target: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the keys out of sync with their latest event. Events must have ``_source_ts_ms``."""
    is_deleted = F.col("expected._op") == "d"
    is_in_target = F.col("target_rows") > 0
    problem = (
        F.when(F.isnull("expected"), "unknown")
        .when(is_deleted & is_in_target, "ghost")
        .when(~is_deleted & ~is_in_target, "missing")
        .when(F.col("differing_rows") > 0, "stale")
    )
    last_ts_ms = F.col("expected._source_ts_ms").alias("last_ts_ms")
    return (
        compare_by_key(latest_events, target.filter(all_not_null(spec.key_refs)), spec)
        .filter(problem.isNotNull())
        .select("key.*", problem.alias("problem"), "target_rows", last_ts_ms)
    )


def compare_ranges(
    source: DataFrame, target: DataFrame, spec: TableSpec, width: int, *measures: str
) -> DataFrame:
    """Return both sides' row counts and sums, and ``in_sync``, per range of the first key column.

    The comparison is exact, not a checksum: each distinct row needs the same count on both sides.
    """
    sides = {"source": source, "target": target.filter(F.isnotnull(spec.key_refs[0]))}
    distinct_rows = (
        union_all(df.withColumn("_side", F.lit(side)) for side, df in sides.items())
        .groupBy(*spec.refs)
        .agg(*(F.count_if(F.col("_side") == side).alias(f"_{side}") for side in sides))
    )
    aggregations = {f"{side}_rows": F.sum(f"_{side}") for side in sides}
    for measure in map(spec.column, measures):
        for side in sides:
            total = F.sum(F.col(measure.ref) * F.col(f"_{side}"))
            aggregations[f"{side}_{measure.name}"] = F.coalesce(total, F.lit(0))
    aggregations["in_sync"] = F.bool_and(F.col("_source") == F.col("_target"))
    range_start = floor_to_multiple(spec.key_refs[0], width).alias("range_start")
    return distinct_rows.groupBy(range_start).agg(*alias_columns(aggregations))


def with_ranges_reloaded(
    source: DataFrame, target: DataFrame, spec: TableSpec, width: int, ranges: DataFrame
) -> DataFrame:
    """Return the target with its rows replaced by source rows for each given ``range_start``."""
    range_start = floor_to_multiple(spec.key_refs[0], width)
    reload_ranges = ranges.select(F.col("range_start").alias("_range"))
    retained_df = salted_lookup_join(
        target.withColumn("_range", range_start), reload_ranges, ["_range"], "left_anti"
    )
    reloaded_df = lookup_join(
        source.withColumn("_range", range_start), reload_ranges, ["_range"], "left_semi"
    )
    return retained_df.unionByName(reloaded_df).select(*spec.refs)


def estimate_drift(
    source: DataFrame, target: DataFrame, spec: TableSpec, sample_rows: int
) -> DataFrame:
    """Estimate the fractions of source rows that are missing or mismatched in the target.

    Samples up to ``sample_rows`` keys with the smallest hashes, so the sample is deterministic and
    unbiased by clustered errors. The sampled keys and row hashes are broadcast, so the target is
    never shuffled.
    """
    if not 0 < sample_rows <= MAX_SAMPLE_ROWS:
        raise ValueError(f"sample_rows must be between 1 and {MAX_SAMPLE_ROWS}")
    keys, source_count = spec.key_refs, source.count()
    key_hash = F.shiftrightunsigned(F.xxhash64(*keys), 1)
    # xxhash64 skips nulls, so also hash each column's null flag.
    row_hash = F.xxhash64(*spec.refs, *map(F.isnull, spec.refs))
    # Pre-filter on the key hash so that each task sorts only its share of the candidates.
    threshold = min(2 * sample_rows * 2**63 // max(source_count, 1), 2**63 - 1)
    sample_df = (
        source.filter(key_hash <= threshold)
        .select(*keys, row_hash.alias("_expected"))
        .orderBy(key_hash, *keys)
        .limit(sample_rows)
    )
    matched_df = target.join(F.broadcast(sample_df), spec.key_names).select(
        *keys, (row_hash == F.col("_expected")).alias("_is_right")
    )
    per_key = (
        union_all([sample_df, matched_df])
        .groupBy(*keys)
        .agg(F.bool_or("_is_right").alias("_right"))
    )
    return per_key.select(
        F.lit(source_count).cast("long").alias("source_rows"),
        F.count("*").alias("sampled_rows"),
        F.avg(F.isnull("_right").cast("int")).alias("missing_share"),
        F.avg(F.col("_right").eqNullSafe(False).cast("int")).alias("wrong_share"),
    )
