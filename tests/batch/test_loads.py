from decimal import Decimal
from functools import partial

import pytest

from rowtide.batch import loads
from rowtide.execution import create_small_dataframe
from rowtide.functions.ordering import LOG_ORDER
from rowtide.jobs.inputs import INPUT_SCHEMAS
from rowtide.operators.discovery import declared_scales
from rowtide.plans.catalog import plan_replication
from rowtide.plans.tables import ColumnSpec
from rowtide.storage.table import ParquetTable
from rowtide.storage.targets import GuardedTarget
from tests.support.records import ITEMS, make_envelope, item, records, table
from tests.support.results import to_multiset, collect_rows

BOXES = table(*ITEMS.columns, name="boxes")
NOTES = table(ColumnSpec("value", "int"), ColumnSpec("a.b", "text"), name="notes")


def test_bootstraps_keyless_and_empty_tables_in_multiple_passes(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(loads, "_TABLES_PER_PASS", 2)
    notes = (make_envelope("r", after={"value": value}) for value in (1, 1, 2, None))
    log = records(spark, item("r", 1, "a")).unionByName(
        records(spark, *notes, spec=NOTES)
    )
    targets = loads.bootstrap_tables(log, [ITEMS, BOXES, NOTES], out_dir)
    assert collect_rows(loads.profile_target_columns(spark, targets)) == to_multiset(
        ("store.dbo.items", "id", 1, 0, 1),
        ("store.dbo.items", "label", 1, 0, 1),
        ("store.dbo.boxes", "id", 0, 0, 0),
        ("store.dbo.boxes", "label", 0, 0, 0),
        ("store.dbo.notes", "value", 3, 1, 2),
        ("store.dbo.notes", "a.b", 3, 3, 0),
    )


def test_resync_preserves_failed_table_and_rebuilds_others(spark, out_dir, monkeypatch):
    def make_log(label):
        items, boxes = (
            records(spark, item("c", 1, label), spec=spec) for spec in (ITEMS, BOXES)
        )
        return items.unionByName(boxes)

    def fail_for_items(target, *args):
        if target.path.endswith("items"):
            raise OSError("disk full")
        return original_stage(target, *args)

    original_stage = ParquetTable.stage
    loads.resync_tables(make_log("old"), [ITEMS, BOXES], out_dir)
    monkeypatch.setattr(ParquetTable, "stage", fail_for_items)
    with pytest.raises(OSError, match="disk full"):
        loads.resync_tables(make_log("new"), [ITEMS, BOXES], out_dir)

    for spec, label in ((ITEMS, "old"), (BOXES, "new")):
        target = GuardedTarget(spark, f"{out_dir}/{spec.id}", spec, LOG_ORDER)
        assert collect_rows(target.read()) == to_multiset((1, label))


def test_infers_decimal_scale_from_records_or_rejects_table(spark, out_dir):
    def make_event(scale):
        column = {"field": "price", "type": "bytes", "parameters": {"scale": scale}}
        schema = {"fields": [{"field": "after", "fields": [column]}]}
        return make_envelope("r", after={"price": "BNI="}, schema=schema)

    def build_plan(type_name, log):
        entry = ("store", "dbo", "items", 1, "price", type_name, 9, None, True, False)
        catalog = create_small_dataframe(
            spark, [entry], INPUT_SCHEMAS["source_columns"]
        )
        return plan_replication([ITEMS.id], catalog, partial(declared_scales, log))

    log = records(spark, make_event("2"))
    (target,) = loads.bootstrap_tables(
        log, build_plan("decimal", log).described, out_dir
    )
    assert collect_rows(target.read()) == to_multiset([Decimal("12.34")])
    assert (
        build_plan("numeric(9, 3)", records(spark)).described[0].columns[0].scale == 3
    )
    for ambiguous_log in (
        records(spark),
        records(spark, make_event("2"), make_event("3")),
    ):
        assert build_plan("decimal", ambiguous_log).reasons == {
            ITEMS.id: "no single scale is known for price"
        }
