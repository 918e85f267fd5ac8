from itertools import permutations
from random import Random

from pyspark.sql import functions as F

from rowtide.execution import create_small_dataframe
from rowtide.functions.ordering import LOG_ORDER
from rowtide.operators.decode import decode_events
from rowtide.plans.tables import ColumnSpec
from rowtide.storage import table as table_module
from rowtide.storage.incremental import UpsertTable
from rowtide.storage.table import Batch
from rowtide.storage.targets import GuardedTarget, Target
from tests.support.merging import CHANGE_SCHEMA, merge_row_by_row
from tests.support.records import ITEMS, make_envelope, item, records, table
from tests.support.results import to_multiset, get_final_plan, collect_rows


def create_events_df(spark, *contents):
    return decode_events(records(spark, *contents), ITEMS)


def test_target_matches_reference_merge_across_compactions(spark, out_dir, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_SEGMENTS", 2)
    random = Random(11)
    rows = [(random.choice([None, *range(10)]), "old") for _ in range(20)]
    target = Target(spark, out_dir, ITEMS).replace(
        create_small_dataframe(spark, rows, ITEMS.schema)
    )
    for batch_id in range(6):
        changes = [
            (key, f"v{batch_id}", random.choice("cud"))
            for key in random.sample(range(14), 5)
        ]
        rows = merge_row_by_row(rows, changes)
        target.merge(
            create_small_dataframe(spark, changes, CHANGE_SCHEMA),
            Batch("feed", batch_id),
        )
        assert collect_rows(target.read()) == to_multiset(*rows)

    target.merge(
        create_small_dataframe(spark, [(99, "late", "c")], CHANGE_SCHEMA),
        Batch("feed", 3),
    )
    assert collect_rows(Target(spark, out_dir, ITEMS).compact().read()) == to_multiset(
        *rows
    )
    (segment,) = target.table.current().segments
    assert collect_rows(spark.read.parquet(segment.path)) == to_multiset(*rows)


def test_guarded_merge_is_independent_of_arrival_order(spark, out_dir):
    # Even keys are created, updated and deleted; odd keys are updated, deleted and created again.
    event_sequences = []
    for index, timestamps in enumerate(permutations(range(3))):
        for key, ops in ((2 * index, "cud"), (2 * index + 1, "udc")):
            event_sequences.append(
                [item(ops[ts], key, ops[ts], ts=ts) for ts in timestamps]
            )

    target = GuardedTarget(spark, out_dir, ITEMS, LOG_ORDER)
    for batch in zip(*event_sequences, strict=True):
        target.merge(create_events_df(spark, *batch))
    expected = to_multiset(*((key, "c") for key in range(1, 12, 2)))
    assert collect_rows(target.read()) == expected

    target.deciding.compact()
    target.merge(create_events_df(spark, item("u", 0, "stale", ts=1)))
    assert collect_rows(target.read()) == expected


def test_preserves_initial_rows_until_matching_event_or_rebuild(spark, out_dir):
    unchanged_rows = [(3, "d"), (3, "d"), (None, "e")]
    initial_df = create_small_dataframe(
        spark, [(1, "a"), (1, "b"), (2, "c"), *unchanged_rows], ITEMS.schema
    )
    target = GuardedTarget(spark, out_dir, ITEMS, LOG_ORDER).start_from(initial_df)
    target.merge(create_events_df(spark, item("u", 1, "x"), item("d", 2)))
    assert collect_rows(target.read()) == to_multiset((1, "x"), *unchanged_rows)
    assert collect_rows(
        target.rebuild(create_events_df(spark, item("r", 4, "y"))).read()
    ) == to_multiset((4, "y"))


def test_target_schema_evolves_when_spec_adds_column(spark, out_dir):
    GuardedTarget(spark, out_dir, ITEMS, LOG_ORDER).merge(
        create_events_df(spark, item("c", 1, "a"))
    )
    evolved_spec = ITEMS.widened([ColumnSpec("size", "int")])
    target = GuardedTarget(spark, out_dir, evolved_spec, LOG_ORDER)
    assert collect_rows(target.read()) == to_multiset((1, "a", None))
    target.merge(
        decode_events(
            records(spark, make_envelope("c", after={"id": 2, "size": 5})), evolved_spec
        )
    )
    assert collect_rows(target.read()) == to_multiset((1, "a", None), (2, None, 5))


def test_targets_support_special_characters_in_column_names(spark, out_dir):
    spec = table(ColumnSpec("a.b", "int", key=True), ColumnSpec("c `d", "int"))
    events_df = decode_events(
        records(spark, make_envelope("c", after={"a.b": 1, "c `d": 2}), spec=spec), spec
    )
    guarded_target = GuardedTarget(spark, f"{out_dir}/guarded", spec, LOG_ORDER)
    unguarded_target = Target(spark, f"{out_dir}/plain", spec)
    for _ in range(2):
        guarded_target.merge(events_df)
        unguarded_target.merge(guarded_target.winners(events_df))
    for result_df in (guarded_target.read(), unguarded_target.compact().read()):
        assert (result_df.columns, collect_rows(result_df)) == (
            spec.names,
            to_multiset((1, 2)),
        )


def test_large_table_read_after_small_upsert_shuffles_only_affected_keys(
    spark, out_dir
):
    base_df = spark.range(50_000).withColumns(
        {"label": F.lit("old"), "_order": F.xxhash64("id") % 9}
    )
    upsert_table = UpsertTable(spark, out_dir, base_df.schema, ["id"])
    upsert_table.add(base_df)
    upsert_table.add(
        create_small_dataframe(
            spark, [(1, "new", 9), (2, "stale", -9), (-1, "new", 0)], base_df.schema
        )
    )

    assert "LeftAnti" in get_final_plan(upsert_table.read())
    assert collect_rows(upsert_table.read().groupBy("label").count()) == to_multiset(
        ("old", 49_999), ("new", 2)
    )
