"""Generate small input tables with many edge cases that are rare in production data.

All names, addresses and malformed payloads are synthetic. Values are sampled from small pools
to produce frequent duplicate keys, timestamps and log positions.
"""

from __future__ import annotations

import json
import shutil
from collections.abc import Iterator, Sequence
from datetime import UTC, date, datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

MARCH_1 = datetime(2025, 3, 1)
SKEWED_ID = 7
IDS = [*range(1, 40), -3, -51, 0, 2**53 + 1, 2**53 + 2, 2**63 - 1]
NAMES = ["Ann", "ann", "Ann ", "", "Zoë", "Zoë", "O'Hara", "\U0001d538" * 300, None]
EMAILS = [
    *(f"user{n}@example.test" for n in range(400)),
    " USER1@example.test ",
    "",
    " ",
    None,
]
LSNS = [
    bytes.fromhex(f"{high:08x}{low:08x}0000")
    for high in range(0x300, 0x500, 0x20)
    for low in (0, 0x7F, 0x80, 0xFF000000)
]
TIMES = [
    MARCH_1 + timedelta(days=day, hours=hour)
    for day in (-2, 0, 3, 8, 11, 14, 19, 20, 21, 29, 30)
    for hour in (0, 2.5, 12)
]

# Candidate values for each table's row image fields. Most lists end with invalid values.
_TEXT_VALUES = [*NAMES, 12, True, [1, 2], {"a": "b"}]
_COUNT_VALUES = [0, 1, 2, 3, -4, 2**31 - 1, None, 2**31, "3", 1.5, [1]]
_FOREIGN_KEY_VALUES = [*IDS, *[SKEWED_ID] * 20, 999, None, "7", 2**63]
_DATE_VALUES = [20150, 20151, 0, -1, None, "2025-03-01", 20150.5, 2**31 - 1]
_IMAGE_FIELDS = {
    "shop.dbo.customers": {
        "first_name": _TEXT_VALUES,
        "last_name": NAMES[:2],
        "email": EMAILS,
    },
    "shop.dbo.orders": {
        "order_date": _DATE_VALUES,
        "purchaser": _FOREIGN_KEY_VALUES,
        "quantity": _COUNT_VALUES,
        "product_id": _FOREIGN_KEY_VALUES,
    },
    "shop.dbo.products": {
        "name": _TEXT_VALUES,
        "description": ["line\nbreak", "x" * 512, "x" * 513, None],
        "weight": [0.5, 3, -1e-3, None, "1.5", "NaN", True],
    },
    "shop.dbo.products_on_hand": {"quantity": _COUNT_VALUES},
    "depot.ops.parcels": {
        "tracking_uid": ["u" * 36, "u" * 40, None],
        "carrier": _TEXT_VALUES,
        "fragile": [True, False, None, 1, "true"],
        "priority": [0, 255, None, 256, -1],
        "weight_kg": [2.25, 7, None, "heavy"],
        "fee": [
            "F7Q=",
            "/w==",
            "AIA=",
            "gA==",
            "f/////////8=",
            None,
            "",
            "F7Q",
            1234,
            True,
        ],
        "ship_date": _DATE_VALUES,
        "packed_at": [1741487400123, -1, None, "1741487400123", 2**62],
        "scanned_at": [1741487400123456, -1, None, 1.5, 2**63 - 1],
        "promised_at": [
            "2025-03-09T02:30:00Z",
            "2025-03-09T02:30:00.125-08:00",
            None,
            "2025-03-09T02:30:00",
            "2025-02-30T00:00:00Z",
            2025,
        ],
        "pickup_time": [0, 86399999, None, 86400000, -1, "08:00"],
        "seal": ["", "AAE=", None, "A", "not base64", 1234, True],
        "manifest": ['<a b="c"/>', None, 5],
    },
    "shop_test.dbo.customers": {"email": EMAILS},
    "shop.DBO.customers": {"email": EMAILS},
}
_KEY_FIELDS = {"products_on_hand": ["product_id"], "parcels": ["order_id", "parcel_no"]}
_INVALID_ENVELOPES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "17",
    '"text"',
    "{}",
    '{"payload":[]}',
    "{'a':1}",
]

_EXPORT_VALUES = {
    "order_id": [
        "1",
        " -7 ",
        "007",
        "9223372036854775807",
        "9223372036854775808",
        "+1",
        "1.0",
    ],
    "parcel_no": ["1", "-32768", "32768", "one", "\t2"],
    "tracking_uid": ["u" * 36, " " + "u" * 40],
    "carrier": ["Velo", "\U0001d538" * 21, "x" * 19 + " y"],
    "fragile": ["0", "1", "TRUE", "False", "yes", "t", "2"],
    "priority": ["0", "255", "256", "-1", "1e1"],
    "weight_kg": ["1.5", "-2e3", "1E400", "NaN", "Infinity", "1,5", "1d", "0x1p3"],
    "fee": [
        "1",
        "-0.00005",
        "0.00004",
        "999999999999999.9999",
        "999999999999999.99995",
        "1e2",
    ],
    "ship_date": [
        "2024-02-29",
        "2025-02-29",
        "2025-1-31",
        "2025-01-31 00:00",
        "31/01/2025",
    ],
    "packed_at": [
        "2025-03-09 02:30:00.250",
        "2025-03-09 02:30:00",
        "2025-03-09 24:00:00.000",
    ],
    "promised_at": [
        "2025-01-31 08:15:00 +01:00",
        "2025-01-31 08:15:00 Z",
        "2025-01-31 08:15:00",
    ],
    "seal": ["0x", "0x0aFF", "0xA", "0Xff", "ff", "0xzz"],
}
_AMOUNTS = [
    0.0,
    1.00005,
    -1.00005,
    2.675,
    999999.99995,
    1e15,
    1e-9,
    float("nan"),
    float("inf"),
]


def write_edge_case_tables(out_dir: Path, catalog_dir: Path, seed: int = 1) -> None:
    """Write all input tables. The table list and catalog are copied unchanged; the rest are generated."""
    random = Random(seed)
    for name in ("captured_tables", "source_columns"):
        shutil.copyfile(catalog_dir / f"{name}.parquet", out_dir / f"{name}.parquet")

    def write_table(
        name: str,
        rows: Sequence[dict],
        num_duplicates: int = 0,
        **column_types: pa.DataType,
    ) -> None:
        rows = [*rows, *random.choices(rows, k=num_duplicates)]
        random.shuffle(rows)
        columns = {
            column: pa.array([row[column] for row in rows], column_types.get(column))
            for column in rows[0]
        }
        pq.write_table(pa.table(columns), out_dir / f"{name}.parquet")

    records = list(_records(random))
    write_table("topic_records", records, num_duplicates=200)
    write_table(
        "sink_commits",
        [
            _generate_offset_commit(random, record)
            for record in random.sample(records, 30)
        ],
        num_duplicates=5,
    )
    write_table(
        "customers_ct",
        list(_generate_change_rows(random)),
        40,
        op_code=pa.int32(),
        command_id=pa.int32(),
    )
    commits = [
        {"start_lsn": lsn, "commit_time": random.choice(TIMES)} for lsn in LSNS[3:]
    ]
    write_table("commit_times", commits)
    write_table(
        "connector_offsets",
        [_generate_stored_position(random) for _ in range(30)],
        num_duplicates=3,
    )

    for table, generate_row in (("customers", _generate_customer), ("orders", _order)):
        source_rows = [generate_row(random, key, nulls=False) for key in IDS[4:]]
        extra_rows = [
            generate_row(random, random.choice([*IDS, None, None]), nulls=True)
            for _ in range(25)
        ]
        write_table(f"src_{table}", source_rows, quantity=pa.int32())
        write_table(
            f"brz_{table}",
            [*source_rows[8:], *extra_rows],
            num_duplicates=8,
            quantity=pa.int32(),
        )

    write_table(
        "parcels_export",
        [_generate_export_row(random) for _ in range(300)],
        num_duplicates=10,
    )
    write_table(
        "lineitem",
        [_generate_line_item(random) for _ in range(200)],
        10,
        l_linenumber=pa.int32(),
    )


def _format_lsn(lsn: bytes) -> str:
    return f"{lsn[:4].hex()}:{lsn[4:8].hex()}:{lsn[8:].hex()}"


def _to_epoch_millis(timestamp: datetime) -> int:
    return int(timestamp.replace(tzinfo=UTC).timestamp() * 1000)


def _maybe_corrupt(random: Random, value: object, *replacements: object) -> object:
    return value if random.random() < 0.9 else random.choice([None, *replacements])


def _generate_skewed_id(random: Random) -> int:
    return SKEWED_ID if random.random() < 1 / 3 else random.choice(IDS)


def _records(random: Random) -> Iterator[dict]:
    for table in _IMAGE_FIELDS:
        offsets = [0, 2**18 - 50, 2**40]
        sent_messages = []
        for _ in range(330 if table.startswith(("shop.dbo", "depot")) else 20):
            is_redelivery = sent_messages and random.random() < 0.1
            key, envelope = (
                random.choice(sent_messages)
                if is_redelivery
                else _envelope(random, table)
            )
            envelope["payload"]["ts_ms"] = _maybe_corrupt(
                random, _to_epoch_millis(random.choice(TIMES)), "now"
            )
            sent_messages.append((key, envelope))
            partition = random.randrange(len(offsets))
            offsets[partition] += random.choice([1, 1, 1, 1, 2, 70])
            yield {
                "topic": f"hub1.{table}",
                "partition_no": partition,
                "offset_no": offsets[partition],
                "append_time": random.choice(TIMES)
                + timedelta(
                    hours=random.randrange(3), microseconds=random.choice([0, 0, 1])
                ),
                "record_key": _maybe_corrupt(
                    random, json.dumps(key), "{", '{"id":"7"}'
                ),
                "record_content": _serialize_with_noise(random, envelope),
            }


def _envelope(random: Random, table: str) -> tuple[dict, dict]:
    db, _, table_name = table.split(".")
    key = dict(
        zip(
            _KEY_FIELDS.get(table_name, ["id"]),
            [_generate_skewed_id(random), random.choice([1, 2])],
        )
    )
    fields = dict(_IMAGE_FIELDS[table])
    if table_name == "customers" and random.random() < 0.5:
        fields["phone"] = ["555-0100", "555-0101", None]

    def generate_row_image() -> object:
        values = {field: random.choice(pool) for field, pool in fields.items()}
        values |= {
            field: _maybe_corrupt(random, value, "7", 7.5)
            for field, value in key.items()
        }
        row_image = {
            field: value for field, value in values.items() if random.random() < 0.97
        }
        return _maybe_corrupt(random, row_image, "text", [row_image], {})

    op = random.choice("rccuuudd")
    field_schemas = [
        {"field": field, "type": "string", "optional": True}
        for field in [*key, *fields]
    ]
    source = {
        "name": _maybe_corrupt(random, "hub1", "HUB1"),
        "db": _maybe_corrupt(random, db),
        "ts_ms": _maybe_corrupt(
            random,
            _to_epoch_millis(random.choice(TIMES)) - random.choice([0, 0, 1]),
            "soon",
        ),
        "commit_lsn": _maybe_corrupt(random, _format_lsn(random.choice(LSNS[:-8]))),
        "change_lsn": _maybe_corrupt(random, _format_lsn(random.choice(LSNS[:3]))),
        "event_serial_no": _maybe_corrupt(random, random.choice([1, 2]), "1"),
        "pos": _maybe_corrupt(random, random.choice([5, 10**14, 2**63 - 1]), 1.5),
    }
    payload = {
        "before": generate_row_image() if op in "ud" else None,
        "after": generate_row_image() if op != "d" or random.random() < 0.1 else None,
        "source": source if random.random() < 0.98 else "lost",
        "op": _maybe_corrupt(random, op, "t", "U", 1),
        "transaction": random.choice([None, {"total_order": random.randint(1, 4)}]),
    }
    image_schemas = [
        {"field": "before", "fields": []},
        {"field": "after", "fields": field_schemas},
    ]
    schema = _maybe_corrupt(
        random,
        {"fields": image_schemas},
        {"fields": [1, *image_schemas, {"field": "after"}]},
        5,
    )
    return key, {"schema": schema, "payload": payload}


def _serialize_with_noise(random: Random, envelope: dict) -> str | None:
    text = json.dumps(envelope, separators=(",", ":"), ensure_ascii=False)
    if random.random() < 0.85:
        return text
    pretty_json = json.dumps(envelope, indent=1, sort_keys=True).replace("\n", "\r\n")
    malformed_variants = [
        text[:-1],
        text[: random.randrange(len(text))],
        f"{text}}}",
        f"{text}{text}",
    ]
    return random.choice(
        [
            *[pretty_json] * 8,
            *malformed_variants,
            f"{text},{text}",
            f"[{text}]",
            *_INVALID_ENVELOPES,
        ]
    )


def _generate_offset_commit(random: Random, record: dict) -> dict:
    return {
        "topic": record["topic"],
        "partition_no": record["partition_no"] + random.choice([0, 0, 0, 10]),
        "next_offset": record["offset_no"] + random.choice([0, 0, 10**6]),
        "committed_at": random.choice(TIMES[:2]),
    }


def _generate_change_rows(random: Random) -> Iterator[dict]:
    for start_lsn, seqval in product(LSNS, LSNS[:3]):
        key = _generate_skewed_id(random)
        command_id = random.randint(1, 2)
        for op_code in random.choice(
            [[1], [2], [3, 4], [3, 4], [1, 2], [3], [4], [5], [2, 3, 4]]
        ):
            yield {
                "start_lsn": start_lsn,
                "seqval": seqval,
                "op_code": op_code,
                "command_id": command_id,
                "update_mask": random.choice(
                    [b"\x0e", b"\x0a", b"\x0f\x08", b"\xfe", b"", None]
                ),
                **_generate_customer(
                    random,
                    key if random.random() < 0.9 else _generate_skewed_id(random),
                    nulls=True,
                ),
            }


def _generate_stored_position(random: Random) -> dict:
    return {
        "stored_at": random.choice(TIMES[:3]),
        "server_name": random.choice(["hub1", "hub2"]),
        "db_name": random.choice(["shop", "depot"]),
        "commit_lsn": _maybe_corrupt(random, _format_lsn(random.choice(LSNS[:40]))),
        "change_lsn": random.choice([None, _format_lsn(LSNS[1])]),
    }


def _sample_value(random: Random, pool: Sequence, nulls: bool) -> object:
    non_null_values = [value for value in pool if value is not None]
    return (
        _maybe_corrupt(random, random.choice(non_null_values))
        if nulls
        else random.choice(non_null_values)
    )


def _generate_customer(random: Random, key: int | None, nulls: bool) -> dict:
    pools = {"first_name": NAMES, "last_name": NAMES[:2], "email": EMAILS}
    return {
        "id": key,
        **{name: _sample_value(random, pool, nulls) for name, pool in pools.items()},
    }


def _order(random: Random, key: int | None, nulls: bool) -> dict:
    pools = {
        "order_date": [date(2025, 3, 3), date(1969, 12, 31)],
        "purchaser": [SKEWED_ID, 2**53 + 1],
        "quantity": [1, 2**31 - 1],
        "product_id": [SKEWED_ID],
    }
    return {
        "id": key,
        **{name: _sample_value(random, pool, nulls) for name, pool in pools.items()},
    }


def _generate_export_row(random: Random) -> dict:
    is_clean = random.random() < 0.2
    return {
        name: (
            pool[0]
            if is_clean
            else _maybe_corrupt(random, random.choice(pool), "", "  ")
        )
        for name, pool in _EXPORT_VALUES.items()
    }


def _generate_line_item(random: Random) -> dict:
    pools = {
        "l_partkey": IDS,
        "l_suppkey": IDS,
        "l_linenumber": [1, -32768, 32768],
        **dict.fromkeys(
            ["l_quantity", "l_extendedprice", "l_discount", "l_tax"], _AMOUNTS
        ),
        "l_returnflag": NAMES,
        "l_linestatus": ["F", " O"],
        "l_shipdate": [*TIMES, datetime(1969, 12, 31, 23, 59)],
    }
    values = {
        name: _sample_value(random, pool, nulls=True) for name, pool in pools.items()
    }
    return {"l_orderkey": _generate_skewed_id(random), **values}
