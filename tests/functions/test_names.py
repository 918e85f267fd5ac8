from rowtide.execution import create_small_dataframe
from rowtide.functions.names import key_text, landing_table_of
from rowtide.plans.tables import ColumnSpec, TableId
from tests.support.records import table
from tests.support.results import evaluate


def test_landing_table_name_from_topic_matches_table_id(spark):
    tables = [
        TableId.parse(name, "lab", "store") for name in ("dbo.Items", "a.b.c", "plain")
    ]
    actual = evaluate(
        spark, landing_table_of, [table_id.topic for table_id in tables], "string"
    )
    assert actual == [table_id.landing_table for table_id in tables]
    assert actual == ["DBO_Items", "B_c", "DEFAULTSCHEMA_plain"]


def test_composite_keys_serialize_without_collisions(spark):
    spec = table(
        ColumnSpec("a", "varchar", key=True), ColumnSpec("b", "varchar", key=True)
    )
    keys = [
        ("1", "23"),
        ("12", "3"),
        ("x:y", "z"),
        ("x", "y:z"),
        ("x\\", "y"),
        ("x", None),
    ]
    rows = (
        create_small_dataframe(spark, keys, spec.schema)
        .select(key_text(spec, ["a", "b"]))
        .collect()
    )
    assert [text for (text,) in rows] == [
        "1:23",
        "12:3",
        r"x\:y:z",
        r"x:y\:z",
        r"x\\:y",
        None,
    ]
