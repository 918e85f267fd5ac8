"""Verify that job output is unaffected by batch boundaries, crashes and reruns."""

import shutil
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rowtide.jobs import all_jobs
from rowtide.storage import table as table_module
from rowtide.storage.table import ParquetTable
from tests.support.results import assert_matches_definition

STREAMING_JOBS = [
    "land_topics",
    "land_from_live_broker",
    "tee_topic_to_text",
    "replicate_database",
    "publish_named_targets",
    "replicate_parcels",
    "reset_offsets_and_replay",
    "stream_merge_customers",
    "stream_merge_with_new_column",
    "stream_current_stock",
    "stream_dedupe_events",
    "stream_history_products",
    "stream_units_per_product",
    "stream_orders_view",
    "stream_match_orders_to_parcels",
    "stream_hourly_change_counts",
    "stream_partition_activity",
]
IDEMPOTENT_JOBS = [
    "capture_change_table",
    "bootstrap_customers",
    "bootstrap_create_products",
    "bootstrap_then_merge_orders",
    "resync_all_tables",
    "merge_customers",
    "merge_orders_daily_batches",
    "merge_change_table_direct",
    "merge_with_strict_casts",
    "rollback_orders",
    "reload_order_ranges",
    "quarantine_bad_records",
    "conform_parcels_export",
]


def stage_inputs_incrementally(source_dir: str, staging_dir: Path, parts: int):
    """Copy the inputs, adding records in interleaved parts and yielding the path after each."""
    shutil.copytree(
        source_dir, staging_dir, ignore=shutil.ignore_patterns("topic_records.parquet")
    )
    (staging_dir / "topic_records.parquet").mkdir()
    records = pq.read_table(f"{source_dir}/topic_records.parquet")
    for part in range(parts):
        pq.write_table(
            records[part::parts],
            staging_dir / "topic_records.parquet" / f"{part}.parquet",
        )
        yield str(staging_dir)


def simulate_crash_before_commit(out_dir: str) -> None:
    """Delete each checkpoint's last commit to simulate a crash just after the table writes."""
    for commits_dir in Path(out_dir).glob("**/checkpoints/*/commits"):
        last_batch = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        (commits_dir / str(last_batch)).unlink()
        (commits_dir / f".{last_batch}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_recovers_from_crash(
    spark, awkward_dir, tmp_path, out_dir, monkeypatch, job
):
    monkeypatch.setattr(table_module, "MAX_SEGMENTS", 2)
    for part, data_dir in enumerate(
        stage_inputs_incrementally(awkward_dir, tmp_path / "in", parts=3)
    ):
        result = all_jobs()[job](spark, data_dir, out_dir)
        if part == 1:
            simulate_crash_before_commit(out_dir)
    assert_matches_definition(result, job, awkward_dir)


@pytest.mark.parametrize(
    ("job", "failing_table"),
    [
        ("stream_units_per_product", "replica"),
        ("stream_orders_view", "view"),
        ("stream_merge_customers", "target"),
    ],
)
def test_stream_recovers_from_partially_committed_batch(
    spark, awkward_dir, tmp_path, out_dir, monkeypatch, job, failing_table
):
    original_commit = ParquetTable.commit
    failed_batches = []

    def crash_in_second_batch(table, base, segments, batch=None, *args, **kwargs):
        if table.path.endswith(f"/{failing_table}") and batch and batch.number == 1:
            failed_batches.append(batch)
            raise OSError("lost the connection")
        return original_commit(table, base, segments, batch, *args, **kwargs)

    with monkeypatch.context() as patch, suppress(StreamingQueryException):
        patch.setattr(ParquetTable, "commit", crash_in_second_batch)
        for data_dir in stage_inputs_incrementally(
            awkward_dir, tmp_path / "in", parts=2
        ):
            all_jobs()[job](spark, data_dir, out_dir)
    assert len(failed_batches) == 1
    assert_matches_definition(
        all_jobs()[job](spark, data_dir, out_dir), job, awkward_dir
    )


@pytest.mark.parametrize("job", IDEMPOTENT_JOBS)
def test_job_is_idempotent(spark, awkward_dir, out_dir, job):
    all_jobs()[job](spark, awkward_dir, out_dir)
    assert_matches_definition(
        all_jobs()[job](spark, awkward_dir, out_dir), job, awkward_dir
    )


def test_repeated_merge_leaves_no_extra_files(spark, awkward_dir, out_dir):
    for _ in range(3):
        all_jobs()["merge_customers"](spark, awkward_dir, out_dir)
    assert len(list(Path(out_dir, "data").iterdir())) == 1
