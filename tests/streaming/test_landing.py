from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowtide.plans.tables import TableId, TableSpec
from rowtide.storage import table as table_module
from rowtide.storage.table import ParquetTable
from rowtide.streaming.landing import FlushLimits, Landing, LandingJob, TextSink
from tests.support.records import ITEMS, item, make_record_table, table
from tests.support.results import (
    to_multiset,
    collect_rows,
    count_scanned_rows,
    wait_until,
)

# The payloads are synthetic. Most are not valid envelopes, since landing does not parse them.


def test_routes_raw_records_by_table_and_retains_unmatched_records(
    spark, broker, out_dir
):
    same_name_spec = TableSpec(TableId("lab", "archive", "dbo", "items"), ())
    broker.send("{broken", None)
    broker.send("other database", spec=same_name_spec)
    broker.send("other case", spec=table(name="Items"))
    landing = Landing(spark, out_dir)
    assert landing.read([ITEMS.id]).count() == 0
    LandingJob(
        landing, broker.topics.stream(), [ITEMS.id, same_name_spec.id]
    ).catch_up()
    landed_df = landing.read([ITEMS.id, same_name_spec.id])

    assert collect_rows(
        landed_df.select("landing_table", "record_content")
    ) == to_multiset(
        ("DBO_items", "{broken"),
        ("DBO_items", None),
        ("DBO_items", "other database"),
        (None, "other case"),
    )
    assert collect_rows(
        landing.log(ITEMS.id).read().select("offset_no")
    ) == to_multiset([0], [1])


@pytest.mark.parametrize("limits", [FlushLimits(records=3), FlushLimits(bytes=6)])
def test_flushes_when_table_reaches_record_or_byte_limit(
    spark, broker, out_dir, limits
):
    landing = Landing(spark, out_dir)
    job = LandingJob(landing, broker.topics.stream(), [ITEMS.id], limits)
    job.interval_seconds = 0.1
    broker.send("é", "é")
    job.resume()
    try:
        wait_until(lambda: job.status().last_batch == 0)
        assert landing.log(ITEMS.id).read().isEmpty()
        broker.send("é")
        wait_until(lambda: landing.log(ITEMS.id).flushed == 1, seconds=30)
    finally:
        job.stop()
    landed_df = landing.log(ITEMS.id).read()
    assert (landed_df.count(), len(landed_df.inputFiles())) == (3, 1)


def test_flushes_single_record_after_time_limit(spark, broker, out_dir):
    landing = Landing(spark, out_dir)
    job = LandingJob(
        landing, broker.topics.stream(), [ITEMS.id], FlushLimits(seconds=0.5)
    )
    broker.send("a")
    job.resume()
    try:
        wait_until(lambda: landing.log(ITEMS.id).flushed == 1)
    finally:
        job.stop()


def test_writes_backlog_to_single_file_regardless_of_flush_limits(
    spark, broker, out_dir
):
    landing = Landing(spark, out_dir)
    broker.send(*"abcde")
    LandingJob(
        landing, broker.topics.stream(), [ITEMS.id], FlushLimits(2, 5, 1)
    ).catch_up()
    assert len(landing.log(ITEMS.id).read().inputFiles()) == 1


def test_scans_prune_change_events_other_days_and_other_tables(spark, broker, out_dir):
    boxes_spec = table(name="boxes")
    landing = Landing(spark, out_dir)
    job = LandingJob(landing, broker.topics.stream(), [ITEMS.id, boxes_spec.id])
    for encoded_op in ('"r"', r'"\u0072"'):
        broker.send(
            item("r", 1).replace('"r"', encoded_op),
            *(item("u", key) for key in range(50)),
        )
        broker.send("box", spec=boxes_spec)
        job.catch_up()

    log = landing.log(ITEMS.id)
    assert count_scanned_rows(log.snapshots()) == 2
    assert count_scanned_rows(log.read(after=1)) == 51
    assert (
        count_scanned_rows(log.rows().filter(F.col("arrival_day") > date(2025, 3, 1)))
        == 0
    )
    assert all(
        path.startswith(log.table.path) for path, *_ in log.table.current().segments
    )


def test_deduplicates_records_using_offset_bitmap(spark, broker, out_dir, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_SEGMENTS", 2)
    landing = Landing(spark, out_dir)
    job = LandingJob(landing, broker.topics.stream(), [ITEMS.id], once=True)
    for batch_id, first_offset in enumerate((640, 0, 320, 1000)):
        record_table = make_record_table(["x"] * 640, first_offset=first_offset)
        pq.write_table(record_table, broker.folder / f"{batch_id}.parquet")
        job.catch_up()

    log = landing.log(ITEMS.id)
    assert collect_rows(log.read().select("offset_no")) == to_multiset(
        *zip(range(1640))
    )
    assert log.read(after=1, through=2).count() == 640
    assert (
        ParquetTable(spark, f"{log.table.path}/positions").read().count() == 1280 / 64
    )


def test_text_sink_writes_one_line_per_record(spark, broker, out_dir):
    broker.send("two\r\nlines", "", None, "é ", "same", "same")
    sink = TextSink(spark, broker.topics.stream(), out_dir)
    sink.job.catch_up()
    expected_lines = ["two  lines", "", "null", "é ", "same", "same"]
    assert collect_rows(sink.read()) == to_multiset(*zip(expected_lines))
