import re
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowtide.execution import create_small_dataframe
from rowtide.operators.sliced_window import (
    SlicedWindow,
    following,
    previous,
    running_max,
    running_sum,
    aggregate_over_key,
)
from tests.support.results import collect_rows, settings


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with one hot key (half the rows), many single-row keys and a null key."""
    rng = Random(5)
    keys = [0] * 300 + [None] * 30 + [rng.randrange(1, 200) for _ in range(270)]
    rng.shuffle(keys)
    values = [rng.choice([None, rng.randrange(-50, 50)]) for _ in keys]
    positions = [None, *range(1, len(keys))]
    return create_small_dataframe(
        spark, zip(keys, positions, values, strict=True), "k int, place int, value int"
    )


@pytest.mark.parametrize("slice_bits", [None, 0, 1, 5, 20])
def test_results_match_native_window_functions(spark, rows, slice_bits):
    amount = F.zeroifnull("value")
    key_window = Window.partitionBy("k")
    ordered_window = key_window.orderBy("place")
    expression_pairs = {
        "earlier": (previous("value"), F.lag("value").over(ordered_window)),
        "later": (following("value"), F.lead("value").over(ordered_window)),
        "so_far": (running_sum(amount), F.sum(amount).over(ordered_window)),
        "peak": (running_max("value"), F.max("value").over(ordered_window)),
        "least": (aggregate_over_key(F.min, "value"), F.min("value").over(key_window)),
        "total": (aggregate_over_key(F.sum, "value"), F.sum("value").over(key_window)),
    }
    slice_by = None if slice_bits is None else F.shiftright("place", slice_bits)
    sliced_window = SlicedWindow(["k"], ["place"], slice_by)
    expected_df = rows.withColumns(
        {name: native for name, (_, native) in expression_pairs.items()}
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        actual_df = sliced_window.annotate(
            rows, **{name: sliced for name, (sliced, _) in expression_pairs.items()}
        )
        assert collect_rows(actual_df.select(expected_df.columns)) == collect_rows(
            expected_df
        )


def test_filtered_result_can_be_annotated_again(rows):
    sliced_window = SlicedWindow(["k"], ["place"])
    native_window = Window.partitionBy("k").orderBy("place")
    increases_df = sliced_window.annotate(rows, earlier=previous("value")).filter(
        "value > earlier + 40"
    )
    actual_df = sliced_window.annotate(increases_df, number=running_sum(F.lit(1)))
    expected_df = (
        rows.withColumn("earlier", F.lag("value").over(native_window))
        .filter("value > earlier + 40")
        .withColumn("number", F.row_number().over(native_window))
    )
    assert collect_rows(actual_df.select(expected_df.columns)) == collect_rows(
        expected_df
    )


def test_hot_key_is_distributed_across_tasks(spark):
    hot_key_df = spark.range(40_000).withColumn("k", F.col("id") * 0)
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        numbered_df = SlicedWindow(["k"], ["id"]).annotate(
            hot_key_df, number=running_sum(F.lit(1))
        )
        partition_ids_df = numbered_df.filter("number = id + 1").select(
            F.spark_partition_id()
        )
        rows_per_task = collect_rows(partition_ids_df)
    assert rows_per_task.total() == 40_000
    assert max(rows_per_task.values()) < 40_000 / 8


def test_two_annotations_shuffle_all_rows_only_once_after_slicing(rows):
    sliced_window = SlicedWindow(["k"], ["place"])
    lagged_df = sliced_window.annotate(
        rows.withColumn("payload", F.hex("value")), earlier=previous("value")
    )
    numbered_df = sliced_window.annotate(
        lagged_df.filter("value > earlier"), number=running_sum(F.lit(1))
    )
    numbered_df.collect()
    explain = numbered_df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(numbered_df._jdf.queryExecution(), "formatted")
    assert len(re.findall(r"\) ShuffleQueryStage\nOutput .*payload", plan)) == 1
