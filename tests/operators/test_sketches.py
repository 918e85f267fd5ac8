"""Test sketch error bounds on inputs that are far larger than the sketches."""

from bisect import bisect_right

from pyspark.sql import functions as F

from rowtide.operators import sketches

ROW_COUNT = 1_000_000


def test_split_points_are_existing_keys_at_approximate_quantiles(spark):
    # Sparse keys, skewed toward the low end, that doubles cannot represent exactly.
    keys_df = spark.range(0, ROW_COUNT, 1, 12).select(
        F.expr("4611686018427387904 + id * id").alias("k")
    )
    sorted_keys = [2**62 + i * i for i in range(ROW_COUNT)]
    splits = sketches.rows_up_to(
        keys_df, "k", sketches.estimate_split_points(keys_df, "k", 32)
    ).collect()

    assert [split.split_no for split in splits] == list(range(1, 32))
    for split_no, upper_id, cumulative_rows, total_rows in splits:
        assert (cumulative_rows, total_rows) == (
            bisect_right(sorted_keys, upper_id),
            ROW_COUNT,
        )
        assert sorted_keys[cumulative_rows - 1] == upper_id
        assert abs(cumulative_rows - ROW_COUNT * split_no / 32) <= ROW_COUNT / 2000


def test_finds_frequent_keys_in_long_tailed_distribution(spark):
    key = F.expr(
        """CASE WHEN id % 100 = 0 THEN 'spread' WHEN id % 250 = 1 THEN 'too rare'
                WHEN id % 3 = 0 THEN 'hot' WHEN id > 980000 THEN 'late' ELSE string(id) END"""
    )
    records_df = spark.range(0, ROW_COUNT, 1, 12).select(
        F.lit("t").alias("topic"), key.alias("record_key")
    )
    exact_counts = dict(
        records_df.groupBy("record_key").count().filter("count > 1").collect()
    )

    frequent_keys = sketches.find_frequent_keys(records_df, 0.01).collect()
    assert sorted(row.record_key for row in frequent_keys) == ["hot", "late", "spread"]
    for row in frequent_keys:
        assert row.total_rows == ROW_COUNT
        assert abs(row.estimated_rows - exact_counts[row.record_key]) <= ROW_COUNT / 200


def test_estimates_distinct_keys_per_day_and_trailing_week(spark):
    # Each day has 100,000 keys, half of which overlap with the previous day.
    records_df = spark.range(ROW_COUNT).selectExpr(
        "'t' AS topic",
        "TIMESTAMP_NTZ'2025-03-01 23:59:59' + make_dt_interval(int(id DIV 100000)) AS append_time",
        "string(id - id DIV 100000 * 50000) AS record_key",
    )
    daily_estimates = sketches.estimate_distinct_keys_per_day(records_df).collect()
    assert len(daily_estimates) == 10
    for row in daily_estimates:
        assert row.row_count == 100_000
        assert abs(row.day_keys / 100_000 - 1) <= 0.05
        assert (
            abs(row.week_keys / (50_000 * (min(row.arrival_day.day, 7) + 1)) - 1)
            <= 0.05
        )
