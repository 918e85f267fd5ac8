"""Verify that estimates are within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import mean

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from rowtide.jobs import estimates
from tests.support.results import collect_rows, run_sql

TRAINING_END = datetime(2025, 3, 24)
KEYED_RECORDS_SQL = "SELECT topic, append_time::DATE, record_key FROM topic_records WHERE record_key NOT NULL"
CHANGES_SQL = """
    SELECT topic, date_trunc('hour', append_time) AS hour,
        epoch_ms(append_time) - TRY_CAST(payload->>'$.source.ts_ms' AS BIGINT) AS lag
    FROM (SELECT *, try(record_content::JSON->'payload') AS payload FROM topic_records)
    WHERE (payload->>'op') IN ('c', 'u', 'd')
"""
DRIFT_SQL = """
    SELECT count(*), avg((is_right IS NULL)::INT), avg((is_right IS FALSE)::INT)
    FROM (SELECT (SELECT bool_or(t IS NOT DISTINCT FROM s) FROM brz_orders t WHERE t.id = s.id)
                 AS is_right
          FROM src_orders s)
"""


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_rows(data_dir, statement):
    columns = (column.to_pylist() for column in run_sql(data_dir, statement).columns)
    return list(zip(*columns, strict=True))


def test_changed_keys(spark, data_dir):
    keys = defaultdict(list)
    for topic, day, key in query_rows(data_dir, KEYED_RECORDS_SQL):
        keys[topic, day].append(key)
    daily_estimates = estimates.approx_changed_keys(spark, data_dir).collect()

    assert sorted(row[:2] for row in daily_estimates) == sorted(keys)
    for topic, day, row_count, day_key_count, week_key_count in daily_estimates:
        week_keys = {
            key
            for days_ago in range(7)
            for key in keys[topic, day - timedelta(days_ago)]
        }
        assert row_count == len(keys[topic, day])
        assert day_key_count == pytest.approx(
            len(set(keys[topic, day])), rel=0.05, abs=3
        )
        assert week_key_count == pytest.approx(len(week_keys), rel=0.05, abs=3)


def test_delivery_lag_quantiles(spark, data_dir):
    lags = defaultdict(list)
    for topic, _, lag in query_rows(
        data_dir, f"{CHANGES_SQL} AND lag NOT NULL ORDER BY lag"
    ):
        lags[topic].append(lag)
    quantiles = estimates.approx_delivery_lag_quantiles(spark, data_dir).collect()

    assert Counter(row.topic for row in quantiles) == dict.fromkeys(lags, 4)
    for topic, permille, count, lag in quantiles:
        ranks = range(
            bisect_left(lags[topic], lag) + 1, bisect_right(lags[topic], lag) + 1
        )
        assert count == len(lags[topic])
        assert (
            min(abs(rank - count * permille / 1000) for rank in ranks)
            <= count / 2000 + 1
        )


def test_hot_keys(spark, data_dir):
    counts = Counter(
        (topic, key) for topic, _, key in query_rows(data_dir, KEYED_RECORDS_SQL)
    )
    total = counts.total()
    reported = {
        row[:2]: row for row in estimates.approx_hot_keys(spark, data_dir).collect()
    }

    assert (
        set(reported)
        >= {key for key, count in counts.items() if count >= total / 100}
        != set()
    )
    for key, row in reported.items():
        assert counts[key] >= total / 200 >= abs(row.estimated_rows - counts[key])
        assert row.total_rows == total


def test_snapshot_split_points(spark, data_dir):
    ids = [
        key for (key,) in query_rows(data_dir, "SELECT id FROM src_orders ORDER BY id")
    ]
    splits = estimates.approx_snapshot_split_points(spark, data_dir).collect()

    assert len(splits) == 31
    for split_number, upper_id, cumulative_rows, total in splits:
        assert (ids[cumulative_rows - 1], total) == (upper_id, len(ids))
        assert abs(cumulative_rows - total * split_number / 32) <= total / 500 + 1


def test_drift_by_sample(spark, data_dir):
    ((row_count, missing_rate, mismatch_rate),) = query_rows(data_dir, DRIFT_SQL)
    estimate = estimates.estimate_drift_by_sample(spark, data_dir).first()
    assert estimate.source_rows == row_count >= estimate.sampled_rows
    assert estimate[2:] == pytest.approx((missing_rate, mismatch_rate), abs=0.02)


def test_forecast_matches_or_beats_hourly_mean_on_holdout_days(spark, medium_dir):
    volumes = Counter(
        (topic, hour) for topic, hour, _ in query_rows(medium_dir, CHANGES_SQL)
    )
    by_hour = Counter(
        (t, hour.hour) for t, hour in volumes.elements() if hour < TRAINING_END
    )
    by_topic = Counter(topic for topic, _ in by_hour.elements())

    errors = defaultdict(list)
    baseline_errors = defaultdict(list)
    for row in estimates.forecast_hourly_changes(spark, medium_dir).collect():
        topic, hour, training_rows, predicted = row
        assert (
            training_rows == by_topic[topic] and predicted >= 0 and hour >= TRAINING_END
        )
        errors[topic].append(abs(predicted - volumes[topic, hour]))
        baseline_errors[topic].append(
            abs(by_hour[topic, hour.hour] / 23 - volumes[topic, hour])
        )

    assert {topic: len(values) for topic, values in errors.items()} == dict.fromkeys(
        by_topic, 168
    )
    hot_topics = [topic for topic, row_count in by_topic.items() if row_count >= 5000]
    assert hot_topics and all(
        mean(errors[t]) <= mean(baseline_errors[t]) for t in hot_topics
    )


def test_forecast_ignores_records_after_training_cutoff(spark, small_dir, tmp_path):
    records = pq.read_table(f"{small_dir}/topic_records.parquet")
    training_records = records.filter(pc.field("append_time") < TRAINING_END)
    pq.write_table(training_records, tmp_path / "topic_records.parquet")
    full_data_forecast = estimates.forecast_hourly_changes(spark, small_dir)
    assert collect_rows(
        estimates.forecast_hourly_changes(spark, str(tmp_path))
    ) == collect_rows(full_data_forecast)
