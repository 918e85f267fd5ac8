"""The schema shared by broker records and landing table rows."""

from __future__ import annotations

from pyspark.sql.types import StructType

RECORD_SCHEMA = (
    StructType()
    .add("topic", "string")
    .add("partition_no", "long")
    .add("offset_no", "long")
    .add("append_time", "timestamp_ntz")
    .add("record_key", "string")
    .add("record_content", "string")
)
RECORD_COLUMNS = tuple(RECORD_SCHEMA.names)

PARTITION_COLUMNS = ("topic", "partition_no")

#: Columns that uniquely identify a record. Rows with the same values are duplicates.
POSITION_COLUMNS = (*PARTITION_COLUMNS, "offset_no")
