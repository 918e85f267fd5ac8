import json
from random import Random

from pyspark.sql.types import StringType

from rowtide.operators.decode import (
    CHANGE_OPS,
    EnvelopeField,
    decode,
    decode_tables,
    decode_keys,
    select_table_events,
    decode_events,
    parse_envelopes,
    row_image_columns,
)
from rowtide.operators.validate import with_reason
from rowtide.plans.tables import ColumnSpec
from tests.support.records import ITEMS, make_envelope, item, records, table
from tests.support.results import to_multiset, collect_rows

# The malformed records in this file are synthetic test data.
VALID_RECORD = item("c", 1, "a")
INVALID_TIMESTAMP_RECORD = make_envelope(
    "c", after={"id": 1, "label": "a"}, ts="yesterday"
)


def test_only_a_single_complete_json_object_is_well_formed(spark):
    malformed = [
        None,
        "",
        " ",
        "null",
        "17",
        '"{}"',
        "[]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    for text in (VALID_RECORD, INVALID_TIMESTAMP_RECORD):
        malformed += [text[:length] for length in range(1, len(text))]
        malformed += [
            f"{text}{suffix}"
            for suffix in ("}", "]", "]}", ",", " x", text, f",{text}")
        ]
        malformed.append(f"[{text}]")
    well_formed = [
        "{}",
        f" \r\n{VALID_RECORD}\t",
        INVALID_TIMESTAMP_RECORD,
        '{"payload": 5}',
        '{"_is_marker": "x"}',
    ]
    records_df = records(spark, *malformed, *well_formed)

    assert collect_rows(
        parse_envelopes(records_df).select("record_content")
    ) == to_multiset(*zip(well_formed))
    flags_df = parse_envelopes(records_df, keep_malformed=True).select("well_formed")
    assert collect_rows(flags_df) == {
        (False,): len(malformed),
        (True,): len(well_formed),
    }


def read_by_python(content):
    """Return a record's operation, commit time, id and label, or None if it is invalid JSON."""

    def get_field(value, *path):
        for name in path:
            value = value.get(name) if isinstance(value, dict) else None
        return value

    def as_int64(value):
        return value if type(value) is int and -(2**63) <= value < 2**63 else None

    try:
        document = json.loads(content)
    except ValueError:
        return None
    payload = get_field(document, "payload")
    int_fields = (
        as_int64(get_field(payload, *path))
        for path in (("source", "ts_ms"), ("after", "id"))
    )
    return get_field(payload, "op"), *int_fields, get_field(payload, "after", "label")


def test_decode_matches_reference_parser_on_fuzzed_records(spark):
    rng, contents = Random(17), []
    fragments = [*'{}[]",:\\ \n-.0e', "", "", "null", '"x":', "\\u00", "/*", "\0"]
    for _ in range(20_000):
        text = rng.choice(
            [
                VALID_RECORD,
                INVALID_TIMESTAMP_RECORD,
                make_envelope("u", [{"a": [1]}], {"id": [2]}, ts={}),
            ]
        )
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index] + rng.choice(fragments) + text[index + rng.randint(0, 1) :]
            )
        contents.append(text)

    decoded_df = decode(records(spark, *contents), ITEMS)
    actual = decoded_df.select("offset_no", "op", "source_ts_ms", "after.*").collect()
    expected = {
        offset: row for offset, row in enumerate(map(read_by_python, contents)) if row
    }
    assert {row[0]: row[1:] for row in actual} == expected
    assert len(expected) > 2000


def test_invalid_field_does_not_affect_other_fields(spark):
    payload = {
        "ts_ms": {"nested": [1, {"op": "d"}]},
        "before": [{"id": 9}],
        "source": {"ts_ms": 2**70, "event_serial_no": [1], "commit_lsn": "a"},
        "after": {"id": 1, "label": "kept"},
        "op": "u",
    }
    event = decode_events(
        records(spark, json.dumps({"payload": payload})), ITEMS
    ).first()
    assert (event.op, event.commit_lsn, tuple(event.after)) == ("u", "a", (1, "kept"))
    for name in ("processed_ts_ms", "source_ts_ms", "event_serial_no", "before"):
        assert event[name] is None


def test_each_key_column_coalesces_before_and_after_images(spark):
    spec = table(ColumnSpec("a", "int", key=True), ColumnSpec("b", "tinyint", key=True))
    contents = [
        make_envelope("u", before={"a": 1, "b": 2}, after={"a": 8, "b": 9}),
        make_envelope("u", before={"a": 3, "b": 256}, after={"a": 8, "b": 4}),
        make_envelope("u", before={"a": 5}, after={"a": 8}),
    ]
    keys_df = decode_events(records(spark, *contents, spec=spec), spec).select("key.*")
    assert collect_rows(keys_df) == to_multiset((1, 2), (3, 4))


def test_decode_events_filters_by_known_operation_and_exact_topic(spark):
    items_df = records(
        spark, *(item(op, 1) for op in ("r", "c", "u", "d", "t", "C", "c ", None))
    )
    mixed_df = items_df.unionByName(
        records(spark, VALID_RECORD, spec=table(name="Items"))
    )
    assert collect_rows(decode_events(mixed_df, ITEMS).select("op")) == to_multiset(
        "r", "c", "u", "d"
    )
    assert collect_rows(
        decode_events(mixed_df, ITEMS, CHANGE_OPS).select("op")
    ) == to_multiset("c", "u", "d")


def test_any_envelope_path_can_be_projected(spark):
    records_df = records(spark, make_envelope("r", connector="relational"))
    decoded_df = parse_envelopes(
        records_df, {"kind": EnvelopeField("payload.source.connector", StringType())}
    )
    assert decoded_df.first().kind == "relational"


def test_supports_arbitrary_column_names(spark):
    names = ["a.b", "c`d", "e f", "${x}", "op", "*"]
    spec = table(*(ColumnSpec(name, "int", key=name == "a.b") for name in names))
    records_df = records(
        spark,
        make_envelope("c", after=dict(zip(names, range(6), strict=True))),
        spec=spec,
    )
    for events_df in (
        decode_events(records_df, spec),
        select_table_events(decode_tables(records_df, [spec]), spec),
    ):
        image_df = events_df.select(*row_image_columns(spec))
        assert (image_df.columns, collect_rows(image_df)) == (
            names,
            to_multiset(range(6)),
        )


def test_decodes_tables_with_same_key_name_and_different_types(spark):
    string_key_spec = table(ColumnSpec("id", "varchar", key=True), name="texts")
    contents = [make_envelope("c", after={"id": key}) for key in (7, "seven")]
    records_df = records(spark, *contents).unionByName(
        records(spark, *contents, spec=string_key_spec)
    )
    keys_df = (
        decode_keys(records_df, [ITEMS, string_key_spec])
        .filter("has_key")
        .select("topic", "key_text")
    )
    assert collect_rows(keys_df) == to_multiset(
        (ITEMS.topic, "7"),
        (string_key_spec.topic, "7"),
        (string_key_spec.topic, "seven"),
    )

    decoded_df = decode_tables(records_df, [ITEMS, string_key_spec])
    assert collect_rows(
        select_table_events(decoded_df, ITEMS).select("key.id")
    ) == to_multiset([7])
    assert collect_rows(
        select_table_events(decoded_df, string_key_spec).select("key.id")
    ) == to_multiset(["7"], ["seven"])


def test_row_image_must_be_an_object_not_a_json_string_or_array(spark):
    image = {"id": 1, "label": "a"}
    records_df = records(
        spark,
        *(
            make_envelope("c", after=invalid_image)
            for invalid_image in (json.dumps(image), [image])
        ),
    )
    assert decode_events(records_df, ITEMS).isEmpty()
    assert select_table_events(decode_tables(records_df, [ITEMS]), ITEMS).isEmpty()


def test_validation_reports_first_matching_reason(spark):
    expected_reasons = {
        None: None,
        VALID_RECORD: None,
        item("d", 1): None,
        VALID_RECORD[:-1]: "malformed",
        make_envelope(None, ts=None): "bad_op",
        make_envelope("c", after={"id": "1"}, ts=None): "no_key",
        make_envelope("u", before={"id": 1}, after="gone", ts=None): "no_after",
        INVALID_TIMESTAMP_RECORD: "no_time",
    }
    decoded_df = decode(records(spark, *expected_reasons), ITEMS, keep_malformed=True)
    validated_df = with_reason(decoded_df, suspect_events=True).select(
        "offset_no", "reason"
    )
    assert collect_rows(validated_df) == to_multiset(
        *enumerate(expected_reasons.values())
    )
    assert with_reason(decoded_df).filter("reason IS NOT NULL").count() == 3


def test_rejects_records_that_spoof_the_parser_wrapper(spark):
    # Deliberate injection attempts: an envelope followed by text closing the parser's wrapper array.
    envelope = make_envelope("c", after={"id": 1})
    injections = [
        envelope + ',{"_is_marker":true}]}',
        envelope + '],"_items":[' + envelope,
    ]
    assert decode(records(spark, envelope, *injections), ITEMS).count() == 1
