"""Run this package's Python code in Spark tasks over size-bounded Arrow batches."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.llm.arrays import run_offsets
from rowtide.storage.files import FileSystem
from rowtide.storage.scratch import get_shared_folder

#: Text is processed in slices of about this size so that the working arrays fit in the CPU cache.
SLICE_BYTES = 512 << 10

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Any]
Task = Callable[[Batches], Iterable[Columns]]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_PREPARED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors so it needs no installation, and cap the Arrow batch size."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    if spark.sparkContext in _PREPARED_CONTEXTS:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files("rowtide"), "rowtide"):
            archive.writestr(name, source)
    filesystem = FileSystem(spark)
    path = filesystem.qualified(
        f"{get_shared_folder(spark)}/rowtide-{uuid.uuid4().hex}.zip"
    )
    filesystem.publish_bytes(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _PREPARED_CONTEXTS.add(spark.sparkContext)


def map_batches(df: DataFrame, task: Task, schema: str) -> DataFrame:
    """Apply ``task`` to each partition's batches. It must yield name-to-column mappings."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in task(batch for batch in batches if batch.num_rows):
            arrays = [
                pa.array(columns[field.name], field.type) for field in arrow_schema
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(df: DataFrame, key: str, task: Task, schema: str) -> DataFrame:
    """Like ``map_batches``, but rows with the same integer ``key`` are contiguous in one batch.

    A batch holds many groups, which avoids per-group call overhead. The caller must limit group size.
    """
    grouped_df = df.repartition(key).sortWithinPartitions(key)
    return map_batches(
        grouped_df, lambda batches: task(_align_batches_to_groups(batches, key)), schema
    )


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries into slices with about ``size`` bytes of ``column``."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        for start, end in pairwise(run_offsets((np.cumsum(lengths) - lengths) // size)):
            yield batch.slice(start, end - start)


def _align_batches_to_groups(batches: Batches, key: str) -> Batches:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or buffer and buffer[-1][key][-1] != batch[key][0]:
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
