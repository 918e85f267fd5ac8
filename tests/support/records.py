"""Helpers for building broker records in tests."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rowtide.plans.records import RECORD_SCHEMA
from rowtide.plans.tables import ColumnSpec, TableId, TableSpec
from rowtide.sources.topics import RecordedTopics

KEY_COLUMN = ColumnSpec("id", "bigint", key=True)


def table(*columns: ColumnSpec, name: str = "items") -> TableSpec:
    return TableSpec(TableId("lab", "store", "dbo", name), columns)


ITEMS = table(KEY_COLUMN, ColumnSpec("label", "varchar", 5))


def make_envelope(
    op, before=None, after=None, ts=1, processed=1, schema=None, **source
) -> str:
    source = {"ts_ms": ts, **source}
    payload = {
        "before": before,
        "after": after,
        "source": source,
        "op": op,
        "ts_ms": processed,
    }
    return json.dumps({"schema": schema, "payload": payload})


def item(op: str, key: int, label: str | None = None, ts: int = 1, **overrides) -> str:
    """Build a change event for ``ITEMS``, committed and processed at ``ts``."""
    image = {"id": key, "label": label}
    images = (image, None) if op == "d" else (None, image)
    return make_envelope(op, *images, **{"ts": ts, "processed": ts, **overrides})


def make_record_table(
    contents, spec: TableSpec = ITEMS, first_offset: int = 0
) -> pa.Table:
    metadata = {
        "topic": spec.topic,
        "partition_no": 0,
        "append_time": datetime(2025, 3, 1),
    }
    rows = [
        {**metadata, "offset_no": offset, "record_content": content}
        for offset, content in enumerate(contents, first_offset)
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(RECORD_SCHEMA))


def records(
    spark: SparkSession, *contents: str | None, spec: TableSpec = ITEMS
) -> DataFrame:
    return spark.createDataFrame(make_record_table(contents, spec), RECORD_SCHEMA)


class FakeBroker:
    """File-backed test broker that writes one Parquet file per ``send`` call."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        folder.mkdir()
        self.folder = folder
        self.topics = RecordedTopics(spark, str(folder))
        self._next_offset = 0

    def send(self, *contents: str | None, spec: TableSpec = ITEMS) -> None:
        batch = make_record_table(contents, spec, self._next_offset)
        # Spark skips hidden files, so a running stream never reads a partially written file.
        temp_path = self.folder / ".draft"
        pq.write_table(batch, temp_path)
        temp_path.rename(self.folder / f"{self._next_offset}.parquet")
        self._next_offset += len(contents)
