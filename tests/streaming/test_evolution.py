from datetime import date
from decimal import Decimal

import pytest

from rowtide.streaming.evolution import SchemaEvolutionMerge
from tests.support.records import ITEMS, make_envelope, item
from tests.support.results import to_multiset, collect_rows

FIELD_SCHEMAS = [
    {"field": "due", "type": "int32", "name": "cdc.time.Date"},
    {
        "field": "price",
        "type": "bytes",
        "name": "cdc.data.Decimal",
        "parameters": {"scale": "2"},
    },
]
SCHEMA_BLOCK = {"fields": [{"field": "after", "fields": FIELD_SCHEMAS}]}


def catch_up(broker, out_dir) -> SchemaEvolutionMerge:
    merge = SchemaEvolutionMerge(broker.topics.stream(), ITEMS, out_dir)
    merge.job.catch_up()
    return merge


def test_new_fields_become_typed_columns_and_persist_across_restarts(
    broker, out_dir, caplog
):
    broker.send(item("c", 1, "old"))
    (first_segment,) = (
        catch_up(broker, out_dir).target.deciding.table.current().segments
    )

    new_fields = {"due": 1, "price": "AIA=", "undescribed": 5}
    broker.send(
        *(
            make_envelope("c", after={"id": key, **new_fields}, schema=SCHEMA_BLOCK)
            for key in (2, 3)
        )
    )
    catch_up(broker, out_dir)
    broker.send(item("u", 3, "plain", ts=2))
    merge = catch_up(broker, out_dir)

    assert collect_rows(merge.read()) == to_multiset(
        (1, "old", None, None, None),
        (2, None, date(1970, 1, 2), Decimal("1.28"), "5"),
        (3, "plain", None, None, None),
    )
    assert list(merge.added_columns) == list(new_fields)
    assert caplog.text.count("gains column") == 3
    assert merge.target.deciding.table.current().segments[0] == first_segment


def test_ignores_invalid_events_and_preserves_fields_with_special_names(
    broker, out_dir
):
    edge_case_fields = {"id": 1, "Label": "x", "_op": "d", "": "y", "a.b": "kept"}
    broker.send(
        make_envelope("c", after=edge_case_fields),
        make_envelope("x", after={"id": 2, "stray": 1}),
    )
    result_df = catch_up(broker, out_dir).read()
    assert [name[:6] for name in result_df.columns] == [
        "id",
        "label",
        "_00000",
        "_op",
        "a.b",
        "Label_",
    ]
    assert collect_rows(result_df) == to_multiset((1, None, "y", "d", "kept", "x"))


@pytest.mark.parametrize("step", [1, -1])
def test_preserves_values_on_case_and_type_conflicts(broker, out_dir, step):
    field_variants = [
        (1, "Phone", "stray", "string"),
        (2, "phone", 555, "int64"),
        (3, "phone", "+33", "string"),
    ]
    for key, field, value, wire_type in field_variants[::step]:
        schema_block = {
            "fields": [
                {"field": "after", "fields": [{"field": field, "type": wire_type}]}
            ]
        }
        broker.send(
            make_envelope("c", after={"id": key, field: value}, schema=schema_block)
        )
        result_df = catch_up(broker, out_dir).read().drop("label")
    assert result_df.columns[1] == "phone"
    assert collect_rows(result_df) == to_multiset(
        (1, None, "stray"), (2, "555", None), (3, "+33", None)
    )


def test_adds_all_fields_from_wide_record(broker, out_dir):
    fields = {f"field{index:04}": str(index) for index in range(1025)}
    broker.send(make_envelope("c", after={"id": 1, **fields}))
    assert catch_up(broker, out_dir).read().first().asDict() == {
        "id": 1,
        "label": None,
        **fields,
    }
