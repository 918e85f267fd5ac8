import pytest
from pyspark.sql import functions as F

from rowtide.execution import create_small_dataframe
from rowtide.operators import joins
from rowtide.operators.joins import lookup_join, salted_lookup_join, filter_by_keys
from tests.support.results import to_multiset, get_final_plan, collect_rows, settings

LARGE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_null_join_keys_never_match(spark):
    df = create_small_dataframe(spark, [[1], [2], [None]], "k int")
    lookup_df = create_small_dataframe(
        spark, [(1, "one"), (None, "none")], "k int, label string"
    )
    assert collect_rows(lookup_join(df, lookup_df, ["k"])) == to_multiset(
        (1, "one"), (2, None), (None, None)
    )
    assert collect_rows(lookup_join(df, lookup_df, ["k"], "left_anti")) == to_multiset(
        [2], [None]
    )


def test_skew_join_optimization_applies_with_aggregated_lookup_table(spark):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(0, 30_000, 1, 8).select(
        join_key.alias("k"), F.xxhash64("id").alias("payload")
    )
    with settings(spark, LARGE_JOIN_CONF):
        plan = get_final_plan(
            lookup_join(skewed_df, skewed_df.groupBy("k").count(), ["k"])
        )
    assert "skew=true" in plan


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_salting_distributes_duplicate_and_null_keys_without_changing_results(
    spark, how
):
    join_key = F.expr("int(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END)")
    skewed_df = spark.range(0, 60_000, 1, 32).select(join_key.alias("k"))
    lookup_df = spark.range(1, 60_000, 2).select(
        F.col("id").alias("k"), F.lit("odd").alias("label")
    )
    with settings(spark, {**LARGE_JOIN_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_lookup_join(skewed_df, lookup_df, ["k"], how)
        assert collect_rows(joined_df) == collect_rows(
            skewed_df.join(lookup_df, "k", how)
        )
        assert (
            max(collect_rows(joined_df.select(F.spark_partition_id())).values())
            < 20_000 / 3
        )


@pytest.mark.parametrize(
    ("count", "width", "is_broadcast"),
    [(10, 3, True), (200, 3, False), (10, 1000, False)],
)
def test_keys_are_broadcast_only_within_size_limit(
    spark, monkeypatch, count, width, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 5000)
    df, keys_df = (
        spark.range(n).select(F.lpad("id", width, "0").alias("k")) for n in (300, count)
    )
    with settings(spark, LARGE_JOIN_CONF):
        matched_df = filter_by_keys(df, keys_df)
        assert ("BroadcastHashJoin" in get_final_plan(matched_df)) == is_broadcast
        assert matched_df.count() == count
