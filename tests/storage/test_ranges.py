from itertools import chain
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from rowtide.execution import create_small_dataframe
from rowtide.jobs import all_jobs
from rowtide.plans.tables import ColumnSpec
from rowtide.storage import ranges
from rowtide.storage.incremental import UpsertTable
from rowtide.storage.table import Segment
from rowtide.storage.targets import Target
from tests.support.merging import CHANGE_SCHEMA, merge_row_by_row
from tests.support.records import ITEMS, table
from tests.support.results import (
    assert_matches_definition,
    to_multiset,
    collect_rows,
    count_scanned_rows,
)

STRING_KEY_SPEC = table(
    ColumnSpec("id", "varchar", key=True), ColumnSpec("label", "varchar")
)


def test_finds_exactly_the_overlapping_segments(spark):
    rng = Random(2)
    spans = [(low, low + rng.randrange(12)) for low in rng.sample(range(500), 60)]
    segments = [
        Segment("", 0, span) for span in [*spans, (-(2**63), 0), (490, 2**63 - 1)]
    ]
    intervals = [
        (low, low + rng.choice([0, 0, 9])) for low in rng.sample(range(520), 25)
    ]
    assert ranges.find_overlapping_segments(
        segments, create_small_dataframe(spark, intervals, "low long, high long")
    ) == [
        segment
        for segment in segments
        if any(
            low <= segment.span[1] and high >= segment.span[0]
            for low, high in intervals
        )
    ]


@pytest.mark.parametrize(
    "spec", [ITEMS, STRING_KEY_SPEC], ids=["integer key", "text key"]
)
def test_small_merge_does_not_read_or_rewrite_unaffected_ranges(
    spark, out_dir, monkeypatch, spec
):
    monkeypatch.setattr(ranges, "RANGE_BYTES", 1500)
    rows = [(key, f"v{key}") for key in range(4000)] + [(None, "n"), (7, "twin")]
    target = Target(spark, out_dir, spec).replace(
        create_small_dataframe(spark, rows, ITEMS.schema)
    )
    initial_version = target.table.current()
    changes = [(7, "new", "u"), (8, None, "d"), (-5, "below", "c")]
    changes_df = create_small_dataframe(spark, changes, CHANGE_SCHEMA)
    range_keys = changes_df.to(spec.schema).select(ranges.range_key(spec)).collect()
    unaffected_segments = [
        s
        for s in initial_version.segments
        if not any(s.span[0] <= key <= s.span[1] for (key,) in range_keys)
    ]
    assert len(unaffected_segments) >= 4

    segment_dirs = (
        Path(segment.path.removeprefix("file:")) for segment in unaffected_segments
    )
    original_contents = {
        file: file.read_bytes()
        for segment_dir in segment_dirs
        for file in segment_dir.glob("*.parquet")
    }
    for file in original_contents:
        # Deliberately corrupt these files so that any attempt to read them fails.
        file.write_bytes(b"unreadable")
    target.merge(changes_df).compact()
    for file, content in original_contents.items():
        file.write_bytes(content)

    assert set(unaffected_segments) <= set(target.table.current().segments)
    merged_df = target.read().select(F.col("id").cast("long"), "label")
    assert collect_rows(merged_df) == to_multiset(*merge_row_by_row(rows, changes))


def test_ranges_stay_disjoint_after_merging_at_both_ends(spark, out_dir, monkeypatch):
    range_counts = iter([6])
    monkeypatch.setattr(ranges, "range_count", lambda size: next(range_counts, 1))
    target = Target(spark, out_dir, ITEMS).replace(
        spark.range(600).selectExpr("id", "'v' label")
    )
    inserts = [(key, "new", "c") for key in (-1, *range(1000, 1100))]
    target.apply(create_small_dataframe(spark, inserts, CHANGE_SCHEMA))
    bounds = list(
        chain(*sorted(segment.span for segment in target.table.current().segments))
    )
    assert bounds == sorted(bounds) and (len(bounds), bounds[0], bounds[-1]) == (
        12,
        -1,
        1099,
    )


@pytest.mark.parametrize(
    "job", ["merge_orders_daily_batches", "rollback_orders", "reload_order_ranges"]
)
def test_job_results_are_unchanged_with_multiple_ranges(
    spark, awkward_dir, out_dir, monkeypatch, job
):
    range_counts = iter([5])
    monkeypatch.setattr(ranges, "range_count", lambda size: next(range_counts, 1))
    for _ in range(2):
        assert_matches_definition(
            all_jobs()[job](spark, awkward_dir, out_dir), job, awkward_dir
        )


def test_point_lookups_scan_a_small_fraction_of_a_large_table(spark, out_dir):
    unsorted_df = spark.range(2_000_000).selectExpr(
        "id * 7919 % 2000000 AS id", "0L AS _order"
    )
    upsert_table = UpsertTable(spark, out_dir, unsorted_df.schema, ["id"])
    upsert_table.add(unsorted_df.coalesce(2))
    keys_df = create_small_dataframe(spark, [[3], [1_999_000]], "id long")
    assert collect_rows(
        upsert_table.read_matching(keys_df).select("id")
    ) == collect_rows(keys_df)
    assert count_scanned_rows(upsert_table.stored_around(keys_df)) <= 100_000
