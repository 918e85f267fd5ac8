import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rowtide.storage import table as table_module
from rowtide.storage.files import ConcurrentWriteError
from rowtide.storage.table import Batch, ParquetTable
from tests.support.results import to_multiset, collect_rows


def exists_on_disk(segment) -> bool:
    return Path(segment.path.removeprefix("file:")).exists()


def test_read_raises_for_missing_table(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        ParquetTable(spark, out_dir).read()


def test_replace_accepts_dataframe_derived_from_same_table(spark, out_dir):
    table = ParquetTable(spark, out_dir).replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert collect_rows(ParquetTable(spark, out_dir).read()) == to_multiset([10], [11])


def test_copied_table_reads_its_own_files(spark, out_dir):
    ParquetTable(spark, out_dir).replace(spark.range(2))
    copied_df = ParquetTable(spark, shutil.copytree(out_dir, f"{out_dir}-copy")).read()
    assert copied_df.count() == 2
    assert all("-copy/" in path for path in copied_df.inputFiles())


def test_failed_write_leaves_rows_and_marks_unchanged(spark, out_dir):
    table = ParquetTable(spark, out_dir).replace(spark.range(2), {"at": 1})
    failing_df = spark.range(1000).filter(
        F.assert_true(F.col("id") < 999, "last row").isNull()
    )
    with pytest.raises(Exception, match="last row"):
        table.replace(failing_df, {"at": 2})
    version = ParquetTable(spark, out_dir).current()
    assert (collect_rows(version.read()), version.marks) == (
        to_multiset([0], [1]),
        {"at": 1},
    )


def test_commit_fails_after_concurrent_write(spark, out_dir):
    slow_writer = ParquetTable(spark, out_dir).replace(spark.range(1))
    base_version = slow_writer.current()
    staged_segment = slow_writer.stage(spark.range(5, 6))
    ParquetTable(spark, out_dir).append(spark.range(1, 2))
    with pytest.raises(ConcurrentWriteError):
        slow_writer.commit(base_version, [*base_version.segments, staged_segment])
    assert collect_rows(slow_writer.read()) == to_multiset([0], [1])


def test_batch_append_is_idempotent_per_feed(spark, out_dir):
    for feed, batch_id in [("a", 0), ("a", 0), ("a", 2), ("a", 1), ("b", 0)]:
        ParquetTable(spark, out_dir).append(
            spark.range(batch_id, batch_id + 1), Batch(feed, batch_id)
        )
    assert collect_rows(ParquetTable(spark, out_dir).read()) == to_multiset(
        [0], [2], [0]
    )


def test_append_matches_columns_by_name(spark, out_dir):
    table = ParquetTable(spark, out_dir).replace(
        spark.sql("SELECT 'a1' AS a, 'b1' AS b")
    )
    table.append(spark.sql("SELECT 'b2' AS b, 'a2' AS a"))
    assert collect_rows(table.read()) == to_multiset(("a1", "b1"), ("a2", "b2"))
    with pytest.raises(ValueError, match="cannot append"):
        table.append(spark.sql("SELECT 'a3' AS a"))


def test_compacts_small_batches_without_rewriting_large_segment(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_SEGMENTS", 3)
    table = ParquetTable(spark, out_dir).replace(spark.range(100_000))
    (large_segment,) = table.current().segments
    for _ in range(8):
        table.append(spark.range(1, numPartitions=1))
        table.compact_recent()
        assert len(table.current().segments) <= 3
    assert table.current().segments[0] == large_segment
    assert table.read().count() == 100_008


def test_cleanup_deletes_only_directories_written_by_current_run(
    spark, out_dir, tmp_path
):
    spark.range(1).write.parquet(str(tmp_path / "given"))
    previous_run_table = ParquetTable(spark, out_dir).create(
        spark.range(1).schema, str(tmp_path / "given")
    )
    previous_run_table.append(spark.range(1))

    table = ParquetTable(spark, out_dir, retention_seconds=0)
    table.append(spark.range(1))
    external, previous_run, current_run = table.current().segments
    table.replace(spark.range(1))

    assert [
        exists_on_disk(segment) for segment in (external, previous_run, current_run)
    ] == [True, True, False]
    assert table.unused_folders() == [previous_run.path]


def test_snapshot_remains_readable_after_replace(spark, out_dir):
    table = ParquetTable(spark, out_dir).replace(spark.range(1))
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    assert collect_rows(snapshot_df) == to_multiset([0])
