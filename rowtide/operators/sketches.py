"""Fixed-size sketches that approximate aggregations which would otherwise need a full shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rowtide.functions.times import epoch_millis
from rowtide.operators.decode import CHANGE_OPS, parse_envelopes

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error below n / 5,000 with 99% confidence.
_RANK_SKETCH_SIZE = 16_384
# Dividing this by the frequency threshold gives a sketch size with error below threshold * n / 5.
_FREQUENT_ITEMS_PER_SHARE = 15
# Merge per-task sketches in this many groups first, so that no single task merges them all.
_MERGE_GROUPS = 256


def estimate_distinct_keys_per_day(records: DataFrame) -> DataFrame:
    """Count rows and estimate daily and trailing 7-day distinct keys per topic and arrival day."""
    key_sketch = F.hll_sketch_agg(F.xxhash64("record_key"), _DISTINCT_SKETCH_BITS)
    week_window = (
        Window.partitionBy("topic")
        .orderBy(F.unix_date("arrival_day"))
        .rangeBetween(-6, 0)
    )
    return (
        records.filter("record_key IS NOT NULL")
        .groupBy("topic", F.col("append_time").cast("date").alias("arrival_day"))
        .agg(F.count("*").alias("row_count"), key_sketch.alias("keys"))
        .withColumn("day_keys", F.hll_sketch_estimate("keys"))
        .withColumn(
            "week_keys",
            F.hll_sketch_estimate(F.hll_union_agg("keys").over(week_window)),
        )
        .drop("keys")
    )


def quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count`` and approximate ``quantiles`` of a column's non-null integers per group.

    The sketch preserves 64-bit values exactly, whereas ``percentile_approx`` would cast them to
    doubles and return values that are not in the data.
    """
    sketch = F.kll_sketch_agg_bigint(F.col(column).cast("long"), _RANK_SKETCH_SIZE)
    merged_sketch = F.kll_merge_agg_bigint("sketch", _RANK_SKETCH_SIZE)
    quantile_values = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit(list(probabilities))
    )
    return (
        _group_for_partial_merge(df.filter(F.isnotnull(column)), *by)
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(*by)
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("row_count"))
        .filter("row_count > 0")
        .select(*by, "row_count", quantile_values.alias("quantiles"))
    )


def estimate_delivery_lag_quantiles(
    records: DataFrame, permilles: Sequence[int]
) -> DataFrame:
    """Estimate per-topic quantiles of the lag between source commit and arrival at the broker."""
    changes = parse_envelopes(records).filter(F.col("op").isin(*CHANGE_OPS))
    lags = changes.withColumn(
        "lag_ms", F.try_subtract(epoch_millis("append_time"), "source_ts_ms")
    )
    pairs = F.arrays_zip(F.lit(list(permilles)), "quantiles")
    return (
        quantiles(
            lags, "lag_ms", [permille / 1000 for permille in permilles], by=["topic"]
        )
        .select("*", F.inline(pairs).alias("permille", "lag_ms"))
        .select("topic", "permille", "row_count", "lag_ms")
    )


def find_frequent_keys(records: DataFrame, min_frequency: float) -> DataFrame:
    """Return all keys with a relative frequency of at least ``min_frequency``, none below half that.

    The sketch's error bound is guaranteed regardless of row order.
    """
    max_items_tracked = F.lit(int(_FREQUENT_ITEMS_PER_SHARE / min_frequency))
    item = F.to_json(F.struct("topic", "record_key"))
    top_items = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(int(2 / min_frequency))
    )
    return (
        _group_for_partial_merge(records.filter("record_key IS NOT NULL"))
        .agg(
            F.call_function("approx_top_k_accumulate", item, max_items_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
        # Without a grouping key, an empty partition emits an empty sketch, which makes Spark fail.
        .groupBy(F.lit("all"))
        .agg(
            F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
                "sketch"
            ),
            F.sum("rows").alias("total_rows"),
        )
        .select(F.inline(top_items).alias("item", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= 0.75 * min_frequency * F.col("total_rows"))
        .withColumn("item", F.from_json("item", "topic string, record_key string"))
        .select("item.*", "estimated_rows", "total_rows")
    )


def estimate_split_points(df: DataFrame, key: str, ranges: int) -> list[int]:
    """Estimate the integer key values that split the rows into ``ranges`` ranges of similar size."""
    probabilities = [i / ranges for i in range(1, ranges)]
    result = quantiles(df, key, probabilities).first() if probabilities else None
    return result.quantiles if result else []


def rows_up_to(df: DataFrame, key: str, split_points: Sequence[int]) -> DataFrame:
    """Return the exact row count at or below each split point, computed in a single pass."""
    counts = F.array(*(F.count_if(F.col(key) <= point) for point in split_points)).cast(
        "array<bigint>"
    )
    upper_ids = F.lit(list(split_points)).cast("array<bigint>")
    return (
        df.agg(counts.alias("counts"), F.count("*").alias("total_rows"))
        .select(F.posexplode("counts").alias("place", "rows_up_to"), "total_rows")
        .withColumns(
            {"split_no": F.col("place") + 1, "upper_id": F.get(upper_ids, "place")}
        )
        .select("split_no", "upper_id", "rows_up_to", "total_rows")
    )


def _group_for_partial_merge(df: DataFrame, *by: str) -> GroupedData:
    return df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        *by, "_group"
    )
