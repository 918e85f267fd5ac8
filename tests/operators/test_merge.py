from random import Random

import pytest
from pyspark.sql import functions as F

from rowtide.execution import create_small_dataframe, union_all
from rowtide.functions.ordering import LOG_ORDER, MERGE_ORDER, SNAPSHOT_THEN_CHANGES
from rowtide.operators.decode import decode, decode_events
from rowtide.operators.latest import last_events
from rowtide.operators.load import bootstrap, live_rows, get_rows_at_latest_commit
from rowtide.operators.merge import apply_changes, collapse_batches
from tests.support.merging import CHANGE_SCHEMA, merge_row_by_row
from tests.support.records import ITEMS, item, records
from tests.support.results import to_multiset, collect_rows


@pytest.mark.parametrize(
    ("order", "winner", "loser"),
    [
        # The combined sort keys exceed 64 bits and differ by one.
        (MERGE_ORDER, {"processed": 2**62, "ts": 2}, {"processed": 2**62, "ts": 1}),
        (MERGE_ORDER, {"processed": 1, "ts": 10**14 + 1}, {"processed": 2, "ts": 0}),
        (MERGE_ORDER, {"processed": -5, "ts": 0}, {"processed": 9, "ts": None}),
        (
            MERGE_ORDER,
            {"processed": None, "commit_lsn": "b"},
            {"ts": None, "commit_lsn": "a"},
        ),
        (LOG_ORDER, {"processed": 1, "ts": 2}, {"processed": 9, "ts": 1}),
        (LOG_ORDER, {"event_serial_no": 1}, {"event_serial_no": None}),
        (SNAPSHOT_THEN_CHANGES, {"ts": 1}, {"op": "r", "ts": 9}),
    ],
)
def test_selects_latest_event_by_given_order(spark, order, winner, loser):
    contents = (
        item(**{"op": "u", "key": 1, "label": label, **fields})
        for label, fields in (("won", winner), ("lost", loser))
    )
    events_df = decode_events(records(spark, *contents), ITEMS)
    assert collect_rows(last_events(events_df, ITEMS, order=order)) == to_multiset(
        (1, "won", "u")
    )


def test_merge_handles_all_matched_and_unmatched_cases(spark):
    target_rows = [
        (1, "a"),
        (1, "b"),
        (2, "c"),
        (2, "d"),
        (3, "e"),
        (4, "f"),
        (4, "f"),
        (None, "g"),
    ]
    changes = [
        (1, None, "d"),
        (2, None, "u"),
        (3, "x", "c"),
        (5, "y", "u"),
        (6, None, "d"),
    ]
    merged_df = apply_changes(
        create_small_dataframe(spark, target_rows, ITEMS.schema),
        create_small_dataframe(spark, changes, CHANGE_SCHEMA),
        ITEMS,
    )
    assert collect_rows(merged_df) == to_multiset(
        *[(2, None), (4, "f")] * 2, (3, "x"), (5, "y"), (None, "g")
    )


def test_merging_collapsed_batches_matches_sequential_merges(spark):
    rng = Random(3)
    rows = [(rng.choice([None, *range(30)]), "old") for _ in range(60)]
    target_df = create_small_dataframe(spark, rows, ITEMS.schema)
    batches = []
    for batch_no in range(5):
        keys = rng.sample(range(40), 15)
        changes = [(key, f"v{batch_no}", rng.choice("cud")) for key in keys]
        rows = merge_row_by_row(rows, changes)
        batches.append(
            create_small_dataframe(spark, changes, CHANGE_SCHEMA).withColumn(
                "no", F.lit(batch_no)
            )
        )
    net_changes_df = collapse_batches(union_all(batches), ITEMS, "no")
    assert collect_rows(apply_changes(target_df, net_changes_df, ITEMS)) == to_multiset(
        *rows
    )


def test_bootstrap_deduplicates_rows_across_all_snapshots(spark):
    contents = [
        item("r", 1, "abcdeX"),
        item("r", 1, "abcdeX"),
        item("r", 1, "abcdeY", ts=2),
    ]
    decoded_df = decode(records(spark, *contents, item("c", 2, "new")), ITEMS)
    assert collect_rows(bootstrap(decoded_df, ITEMS)) == to_multiset(
        (1, "abcdeX"), (1, "abcdeY")
    )
    assert collect_rows(bootstrap(decoded_df, ITEMS, cut_text=True)) == to_multiset(
        (1, "abcde")
    )
    assert collect_rows(bootstrap(decoded_df, ITEMS, one_per_key=True)) == to_multiset(
        (1, "abcdeY")
    )


def test_latest_commit_rows_keep_ties_and_deletes_that_live_rows_resolves(spark):
    tied_updates = [item("u", 1, label, ts=2) for label in ("b", "b", "c")]
    log_df = records(
        spark,
        item("c", 1, "a"),
        *tied_updates,
        item("c", 2, "d"),
        item("d", 2, "d", ts=2),
    )
    latest_commit_df = get_rows_at_latest_commit(decode(log_df, ITEMS), ITEMS)
    assert collect_rows(latest_commit_df) == to_multiset((1, "b"), (1, "c"), (2, None))
    assert collect_rows(live_rows(decode_events(log_df, ITEMS), ITEMS)) == to_multiset(
        (1, "c")
    )
