import json

from pyspark.sql import functions as F

from rowtide.operators.definitions import extract_table_definitions, with_image_counts
from tests.support.records import ITEMS, make_envelope, records
from tests.support.results import to_multiset, collect_rows


def make_schema_change_message(ts, *table_changes):
    return json.dumps(
        {"payload": {"source": {"ts_ms": ts}, "tableChanges": table_changes}}
    )


def entry(change_type, *column_names, table=str(ITEMS.id)):
    return {
        "type": change_type,
        "id": table,
        "columns": [{"name": name} for name in column_names],
    }


def test_row_images_are_validated_against_the_schema_at_commit_time(spark):
    schema_changes_df = records(
        spark,
        make_schema_change_message(10, entry("CREATE", "label", "id", "id", None)),
        make_schema_change_message(20, entry("ALTER", "superseded")),
        make_schema_change_message(
            20, entry("ALTER", "too"), 7, entry("ALTER", "id", "Size"), {"type": "X"}
        ),
        make_schema_change_message(30, {"type": "DROP", "id": str(ITEMS.id)}),
        make_schema_change_message(None, entry("ALTER", "timeless")),
    ).withColumn("topic", F.lit("lab"))
    old_image = {"id": 1, "label": None}
    new_image = {"Size": 2, "id": 1}
    events = [
        (9, old_image),
        (10, old_image),
        (19, new_image),
        (20, new_image),
        (21, {"id": 1, "size": 2}),
    ]
    events += [(22, None), (23, 5)]
    events_df = records(
        spark, *(make_envelope("x", after=after, ts=ts) for ts, after in events)
    )
    log_df = schema_changes_df.unionByName(events_df).unionByName(events_df)

    history_df = with_image_counts(extract_table_definitions(log_df, "lab"), log_df)
    columns = (
        "valid_to_ms",
        "change_type",
        "added_columns",
        "dropped_columns",
        "records",
        "misfits",
    )
    assert collect_rows(history_df.select(*columns)) == to_multiset(
        (20, "CREATE", "id,label", "", 2, 1),
        (30, "ALTER", "Size", "label", 2, 1),
        (None, "DROP", "", "Size,id", 0, 0),
    )
