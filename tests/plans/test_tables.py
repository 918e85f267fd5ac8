import pytest

from rowtide.execution import create_small_dataframe
from rowtide.plans.catalog import listed_tables, plan_replication
from rowtide.plans.source_types import resolve_source_type_name
from rowtide.plans.tables import ColumnSpec, TableId
from tests.support.records import ITEMS, KEY_COLUMN, table

SPARK_TYPES = {
    "boolean": "bit",
    "bigint": "bigint",
    "int": "int integer",
    "smallint": "smallint tinyint",
    "double": "float real",
    "decimal(38,0)": "decimal numeric",
    "decimal(19,4)": "money",
    "decimal(10,4)": "smallmoney",
    "date": "date",
    "timestamp_ntz": "datetime datetime2 smalldatetime",
    "timestamp": "datetimeoffset",
    "binary": "binary varbinary image",
    "string": "time char varchar nvarchar ntext uniqueidentifier xml geometry never_heard_of",
}


@pytest.mark.parametrize("spark_type", SPARK_TYPES)
def test_source_type_name_variants_map_to_spark_types(spark_type):
    for source_type in SPARK_TYPES[spark_type].split():
        for variant in (
            source_type,
            source_type.upper(),
            f"{source_type} identity",
            f"{source_type}()",
        ):
            assert ColumnSpec("c", variant).data_type.simpleString() == spark_type


def test_column_size_applies_only_to_text_and_decimal_types():
    assert ColumnSpec("c", "numeric", 12, 3).data_type.simpleString() == "decimal(12,3)"
    sized_types = [
        ("varchar", 7),
        ("varchar", -1),
        ("varchar", None),
        ("time", 8),
        ("int", 10),
    ]
    assert [ColumnSpec("c", *type_args).max_length for type_args in sized_types] == [
        7,
        None,
        None,
        None,
        None,
    ]


def test_logical_types_are_recognised_in_any_package():
    assert resolve_source_type_name("int32", "org.example.time.Date") == "date"
    assert resolve_source_type_name("int32", None) == "int"
    assert resolve_source_type_name("struct", "org.example.Point") == "varchar"


def test_invalid_table_definitions_are_rejected():
    with pytest.raises(ValueError, match="differ at most in case"):
        table(KEY_COLUMN, ColumnSpec("ID", "int"))
    with pytest.raises(ValueError, match="has no key"):
        table(ColumnSpec("label", "text")).keys_in("key")
    with pytest.raises(ValueError, match="has no columns"):
        ITEMS.only("colour")


def test_equivalent_table_references_are_deduplicated(spark):
    table_refs_df = create_small_dataframe(
        spark, [["dbo.items"], ["store.dbo.items"], ["bare"]], "table_ref string"
    )
    names = [str(table_id) for table_id in listed_tables(table_refs_df, "lab", "store")]
    assert names == ["store.dbo.items", "store.defaultSchema.bare"]


def test_replication_plan_orders_columns_and_reports_tables_missing_from_catalog(spark):
    catalog_df = create_small_dataframe(
        spark,
        [
            ("store", "dbo", "items", 2, "label", "varchar", 5, True, False),
            ("store", "dbo", "items", 1, "id", "bigint", None, True, True),
            ("store", "dbo", "notes", 1, "body", "text", None, True, False),
            ("store", "dbo", "unlisted", 1, "id", "bigint", None, True, True),
        ],
        "db_name string, schema_name string, table_name string, ordinal_no int, column_name string,"
        "type_name string, column_size int, is_nullable boolean, is_key boolean",
    )
    notes_id, misspelled_id = (
        TableId("lab", "store", "dbo", name) for name in ("notes", "Items")
    )
    plan = plan_replication([ITEMS.id, notes_id, misspelled_id], catalog_df)
    assert [spec.id for spec in plan.described] == [ITEMS.id, notes_id]
    assert plan.keyed == [ITEMS]
    assert plan.undescribed == (misspelled_id,)
