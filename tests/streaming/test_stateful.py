import pytest
from pyspark.sql import functions as F

from rowtide.operators.decode import decode_events
from rowtide.storage.table import ParquetTable
from rowtide.streaming.history import VersionHistory
from rowtide.streaming.job import FileJob
from rowtide.streaming.stateful import (
    CurrentRows,
    deduplicate_event_stream,
    deduplicate_stream,
    interval_join,
)
from tests.support.records import ITEMS, item
from tests.support.results import to_multiset, collect_rows


def test_publishes_state_only_on_change(broker, out_dir):
    current_rows = CurrentRows(broker.topics.stream(), ITEMS, out_dir)
    broker.send(item("c", 1, "a", ts=5), item("c", 2, "b", ts=5))
    current_rows.job.catch_up()
    broker.send(item("u", 1, "stale", ts=4), item("d", 2, ts=6))
    current_rows.job.catch_up()
    broker.send(item("u", 2, "stale", ts=5))
    current_rows.job.catch_up()

    published_df = current_rows.published.table.read().select("id", "label", "_op")
    assert collect_rows(published_df) == to_multiset(
        (1, "a", "c"), (2, "b", "c"), (2, None, "d")
    )


@pytest.mark.parametrize("remember_for", [None, "7 days"])
def test_deduplicates_events_across_batches(broker, out_dir, remember_for):
    events_df = deduplicate_event_stream(broker.topics.stream(), [ITEMS], remember_for)
    dedup_job = FileJob("clean", events_df, out_dir)
    for processed_ts in (1, 2):
        broker.send(
            *[item("c", 1, processed=processed_ts)] * 3, item("u", 1, ts=processed_ts)
        )
        dedup_job.catch_up()
    assert collect_rows(dedup_job.read().select("op", "source_ts_ms")) == to_multiset(
        ("c", 1), ("u", 1), ("u", 2)
    )


def test_deduplication_preserves_keys_differing_only_in_nulls_or_low_bits(spark):
    keys = [(None, 1), (1, None), (None, None), (2**63 - 1, None), (2**63 - 2, None)]
    input_df = spark.createDataFrame(keys * 50, "a long, b long")
    assert collect_rows(deduplicate_stream(input_df, ["a", "b"])) == to_multiset(*keys)


def test_interval_join_includes_both_bounds_regardless_of_arrival_order(
    broker, out_dir
):
    def read_event_times(op, column_name):
        events_df = decode_events(broker.topics.stream(), ITEMS, [op])
        return events_df.select("key.id", F.col("source_ts_ms").alias(column_name))

    joined_df = interval_join(
        read_event_times("c", "earlier_ms"),
        read_event_times("u", "later_ms"),
        "id",
        limit_ms=10,
    )
    join_job = FileJob("matches", joined_df, out_dir)
    start_times = range(-24, 24, 5)
    end_times = range(-30, 40)
    for op, timestamps in (
        ("u", end_times[:40]),
        ("c", start_times),
        ("u", end_times[30:]),
    ):
        broker.send(*(item(op, 1, ts=ts) for ts in timestamps))
        join_job.catch_up()

    expected = [
        (1, start, end)
        for start in start_times
        for end in end_times
        if 0 <= end - start <= 10
    ]
    assert collect_rows(join_job.read()) == to_multiset(*expected)


def test_late_event_splits_existing_validity_interval(broker, out_dir):
    history = VersionHistory(broker.topics.stream(), ITEMS, out_dir)
    broker.send(
        item("c", 1, "a", ts=10), item("u", 1, "b", ts=20), item("c", 1, "d", ts=50)
    )
    history.job.catch_up()
    broker.send(
        item("d", 1, ts=40), item("u", 1, "c", ts=30), item("u", 1, "copy", ts=20)
    )
    history.job.catch_up()
    assert collect_rows(history.read()) == to_multiset(
        (1, 1, "a", 10, 20, "u"),
        (1, 2, "b", 20, 30, "u"),
        (1, 3, "c", 30, 40, "d"),
        (1, 4, "d", 50, None, None),
    )


def test_in_order_event_rewrites_only_latest_history_row(spark, broker, out_dir):
    history = VersionHistory(broker.topics.stream(), ITEMS, out_dir)
    for timestamps in (range(100), [100]):
        broker.send(*(item("u", 1, ts=ts) for ts in timestamps))
        history.job.catch_up()
    version = ParquetTable(spark, f"{out_dir}/history").current()
    last_segment_df = version.read(version.segments[-1:]).select(
        "version_no", "valid_to_ms"
    )
    assert collect_rows(last_segment_df) == to_multiset((100, 100), (101, None))
