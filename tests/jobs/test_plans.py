"""Verify the physical plan properties that determine performance at scale."""

import os
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from rowtide.execution import create_small_dataframe
from rowtide.jobs import all_jobs
from rowtide.jobs.inputs import INPUT_SCHEMAS, Inputs
from rowtide.operators.monitor import backlog, with_start_offsets
from tests.support.records import ITEMS, make_record_table
from tests.support.results import get_final_plan, settings


@pytest.fixture
def plan_of(spark, tiny_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda job: get_final_plan(all_jobs()[job](spark, tiny_dir))


@pytest.mark.parametrize(
    "job",
    [
        "decode_customer_events",
        "latest_change_per_customer",
        "max_timestamp_per_key",
        "merge_order_conflicts",
        "orders_as_of_instant",
    ],
)
def test_plan_scans_parses_and_shuffles_once(plan_of, job):
    plan = plan_of(job)
    steps = ("FileScan", "from_json(StructField(_items", "Exchange hashpartitioning")
    assert [plan.count(step) for step in steps] == [1, 1, 1]
    assert "Window" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("job", "condition"),
    [
        ("latest_change_per_customer", "EqualTo(topic,hub1.shop.dbo.customers)"),
        ("max_timestamp_per_key", "In(topic, "),
        ("change_table_lsn_range", "LessThanOrEqual(start_lsn,"),
        ("forecast_hourly_changes", "LessThan(append_time,"),
    ],
)
def test_filters_are_pushed_down(plan_of, job, condition):
    assert condition in re.search(r"PushedFilters: (.*), ReadSchema", plan_of(job))[1]


@pytest.mark.parametrize("job", ["offset_gaps", "busiest_keys", "approx_hot_keys"])
def test_offset_and_key_reports_prune_content_column(plan_of, job):
    assert "record_content" not in plan_of(job)


def test_parses_only_requested_fields(plan_of):
    plan = plan_of("latest_parcel_change_by_pos")
    assert "carrier" in plan and "manifest" not in plan


def test_top_keys_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("busiest_keys"))


def test_start_offsets_use_broadcast_join_for_large_commit_log(spark, tiny_dir):
    inputs = Inputs(spark, tiny_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(
            with_start_offsets(inputs.records, inputs.read("sink_commits"))
        )
    assert "BroadcastHashJoin" in plan


def test_backlog_skips_content_of_landed_files(spark, tmp_path):
    landed_path = tmp_path / "landed.parquet"
    arrival_time = datetime(2025, 3, 2)
    pq.write_table(make_record_table(["old"]), landed_path, use_dictionary=False)
    pending = make_record_table(["newer"], first_offset=1).set_column(
        3, "append_time", [[arrival_time]]
    )
    pq.write_table(pending, tmp_path / "pending.parquet")
    # Deliberately corrupt this file's content column so that any read of it fails.
    content_chunk = pq.read_metadata(landed_path).row_group(0).column(5)
    with landed_path.open("r+b") as file:
        file.seek(content_chunk.data_page_offset)
        file.write(b"\xff" * content_chunk.total_compressed_size)
    os.utime(landed_path, (0, 0))

    commits = create_small_dataframe(
        spark, [(ITEMS.topic, 0, 1, arrival_time)], INPUT_SCHEMAS["sink_commits"]
    )
    (report,) = backlog(spark.read.parquet(str(tmp_path)), commits).collect()
    assert (report.pending_records, report.pending_bytes) == (1, 5)
