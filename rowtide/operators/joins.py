"""Joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import all_of, all_not_null, quoted

MAX_BROADCAST_BYTES = 64 * 2**20
# Hash table overhead per row, excluding the row's values.
_ROW_OVERHEAD_BYTES = 64

# A key is salted if it has about this many rows or more, and is among the most frequent ones.
HOT_KEY_ROWS = 10_000
_MAX_SALTED_KEYS = 100
_SAMPLE_FRACTION = 0.01


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join possibly skewed rows to a lookup table that has at most a few rows per key.

    ``on`` lists shared column names, or maps the table's columns to columns or struct fields of
    ``rows``. The table's join keys are dropped from the result, and null keys never match.

    Adaptive query execution (AQE) broadcasts the table if it is small and otherwise splits skewed
    partitions across tasks, but only when both join inputs come directly from a shuffle. An input
    that was just grouped by the join key is not shuffled again. Null-safe equality joins on derived
    keys, which forces that shuffle without affecting broadcast joins.
    """
    key_mapping = on if isinstance(on, Mapping) else {name: quoted(name) for name in on}
    aliases = {name: f"_lookup{index}" for index, name in enumerate(key_mapping)}
    lookup_table = table.withColumnsRenamed(aliases).filter(
        all_not_null(aliases.values())
    )
    join_condition = all_of(
        F.equal_null(left_key, aliases[name]) for name, left_key in key_mapping.items()
    )
    return rows.join(lookup_table, join_condition, how).drop(*aliases.values())


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a salted ``lookup_join`` on materialized rows that null keys or duplicates may skew.

    AQE detects skew from compressed sizes, and duplicate rows compress to almost nothing. Hot keys
    are therefore found by sampling; their rows are salted across all tasks, and the matching lookup
    rows are replicated for each salt. The sample affects only partitioning, never the join result.
    """
    key_refs = [quoted(name) for name in on]
    key_hash = F.xxhash64(
        F.struct(*key_refs).cast(rows.select(*key_refs).schema.toNullable())
    )
    sample_counts = rows.sample(_SAMPLE_FRACTION, seed=0).groupBy(key_hash).count()
    frequent_keys = sample_counts.filter(
        F.col("count") >= HOT_KEY_ROWS * _SAMPLE_FRACTION
    )
    hot_key_hashes = [
        hash_value
        for hash_value, _ in frequent_keys.orderBy(F.desc("count")).take(
            _MAX_SALTED_KEYS
        )
    ]
    if not hot_key_hashes:
        return lookup_join(rows, table, on, how)

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(key_hash.isin(hot_key_hashes), num_partitions).otherwise(1)
    # Unlike a random salt, the input partition ID is stable across task retries.
    salted_rows = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_table = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup_join(salted_rows, replicated_table, [*on, "_salt"], how).drop("_salt")


def broadcast_if_small(rows: DataFrame, otherwise: str | None = None) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``rows`` is within ``MAX_BROADCAST_BYTES``.

    The estimate triggers a job, so ``rows`` should be cheap to recompute. ``otherwise`` is the join
    hint to use if they are too large.
    """
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    total_bytes = rows.select(F.sum(row_bytes)).first()[0] or 0
    if total_bytes <= MAX_BROADCAST_BYTES:
        return F.broadcast(rows)
    return rows.hint(otherwise) if otherwise else rows


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to the distinct ``keys`` on all columns of ``keys``.

    A small batch of keys is broadcast, so a large table is filtered without a shuffle.
    """
    return lookup_join(rows, broadcast_if_small(keys), keys.columns, "left_semi")
