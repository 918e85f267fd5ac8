import json
from dataclasses import replace
from datetime import UTC, datetime

import pyarrow.parquet as pq

from rowtide.execution import create_small_dataframe
from rowtide.plans.records import RECORD_SCHEMA
from rowtide.sources.topics import (
    KafkaTopics,
    RecordedTopics,
    kafka_messages_to_records,
)
from rowtide.streaming.job import FileJob
from tests.support.records import ITEMS, make_record_table, table
from tests.support.results import to_multiset, collect_rows


def collect_record_contents(stream_df, out_dir):
    job = FileJob("copy", stream_df, out_dir)
    job.catch_up()
    return collect_rows(job.read().select("record_content"))


def test_subscription_starts_at_the_given_offsets(broker, out_dir):
    boxes_spec = table(name="boxes")
    broker.send(*"abc")
    broker.send("d", spec=boxes_spec)
    broker.send("e", spec=table(name="unwanted"))
    topics = replace(broker.topics, start_offsets={ITEMS.topic: {0: 1, 5: 99}})
    assert collect_record_contents(
        topics.stream([ITEMS.topic, boxes_spec.topic]), out_dir
    ) == to_multiset(*"bcd")


def test_streaming_a_single_file_ignores_sibling_files(spark, tmp_path, out_dir):
    for name in "ab":
        pq.write_table(make_record_table([name]), tmp_path / f"{name}.parquet")
    topics = RecordedTopics(spark, str(tmp_path / "a.parquet"))
    assert collect_record_contents(topics.stream(), out_dir) == to_multiset("a")


def test_kafka_options(spark):
    broker = KafkaTopics(spark, "broker.example.test:9092")
    assert broker.options(None)["startingOffsets"] == "earliest"

    options = replace(broker, start_offsets={"a": {0: 4}}).options(["a", "b"])
    assert json.loads(options["startingOffsets"]) == {"a": {"0": 4}}
    assert options["subscribe"] == "a,b"


def test_converts_kafka_messages_to_records(spark):
    append_time = datetime(2025, 3, 9, 2, 30)
    messages_df = create_small_dataframe(
        spark,
        [("é".encode(), None, "t", 3, 2**40, append_time.replace(tzinfo=UTC))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    records_df = kafka_messages_to_records(messages_df)
    assert records_df.schema == RECORD_SCHEMA
    assert collect_rows(records_df) == to_multiset(
        ("t", 3, 2**40, append_time, "é", None)
    )
