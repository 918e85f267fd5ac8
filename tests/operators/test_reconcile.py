import pytest
from pyspark.sql import functions as F

from rowtide.execution import create_small_dataframe
from rowtide.operators import reconcile
from tests.support.records import ITEMS
from tests.support.results import to_multiset, collect_rows


def test_compare_ranges_detects_values_swapped_between_rows(spark):
    source_df = create_small_dataframe(
        spark, [(1, "a"), (2, "b"), (-1, "c")], ITEMS.schema
    )
    target_df = create_small_dataframe(
        spark, [(1, "b"), (2, "a"), (-1, "c"), (None, "d")], ITEMS.schema
    )
    ranges_df = reconcile.compare_ranges(source_df, target_df, ITEMS, 50)
    assert collect_rows(ranges_df) == to_multiset((0, 2, 2, False), (-50, 1, 1, True))


def test_sampling_detects_drift_clustered_in_recent_keys(spark):
    source_df = spark.range(500_000).withColumn("label", F.lit("right"))
    label = F.when(F.col("id") < 375_000, "right")
    target_df = spark.range(450_000).withColumn("label", label)
    # A key counts as correct if any of its target rows matches the source.
    target_df = target_df.unionByName(
        spark.range(100_000).withColumn("label", F.lit("other"))
    )

    estimate = reconcile.estimate_drift(source_df, target_df, ITEMS, 50_000).first()
    assert (estimate.source_rows, estimate.sampled_rows) == (500_000, 50_000)
    assert estimate.missing_share == pytest.approx(0.10, abs=0.02)
    assert estimate.wrong_share == pytest.approx(0.15, abs=0.02)
    repartitioned_df = source_df.repartition(3)
    assert (
        reconcile.estimate_drift(repartitioned_df, target_df, ITEMS, 50_000).first()
        == estimate
    )
