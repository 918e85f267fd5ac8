"""Range partitioning and the commit protocol for folders of shard files.

Tasks access the folder through ``pyarrow.fs``, so it can be on a mounted filesystem, HDFS, S3 or
GCS. Each file is written to a temporary path and renamed once complete. File names and contents
depend only on the data, so task retries are idempotent. The manifest is committed last, and
readers see only the files it lists.
"""

from __future__ import annotations

import math
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.execution import cached
from rowtide.llm.tasks import prepare_workers
from rowtide.storage.files import FileSystem

_SAMPLES_PER_RANGE = 32
_BUFFER_BYTES = 1 << 20


def target_partition_bytes(total_bytes: int) -> int:
    """Scale partition size with the square root of the total: 32 MB for 1 GB, 10 GB for 100 TB."""
    return max(8 << 20, math.isqrt(total_bytes << 20))


def compute_range_bounds(
    df: DataFrame, key: str, row_size: Column, range_bytes: int | None
) -> np.ndarray:
    """Compute bounds on the integer ``key`` that split rows into ranges of about ``range_bytes``.

    Keys are sampled by hash, weighted by row size, and every 32nd sampled key becomes a bound.
    Unlike Spark's built-in range sampling, this is independent of the input partitioning. Only
    the sampled keys, 32 integers per range, are collected to the driver.
    """
    with cached(df.select(key, row_size.cast("long").alias("size"))) as sizes_df:
        range_bytes = range_bytes or target_partition_bytes(
            sizes_df.agg(F.sum("size")).first()[0] or 0
        )
        is_sampled = (
            F.pmod(F.xxhash64(key), F.lit(range_bytes))
            < F.col("size") * _SAMPLES_PER_RANGE
        )
        sampled_keys = sizes_df.filter(is_sampled).select(key).distinct().toArrow()[key]
    return np.sort(sampled_keys.to_numpy())[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def range_partition_and_sort(
    df: DataFrame, key: str, bounds: np.ndarray, *tiebreakers: Column
) -> DataFrame:
    """Repartition into one sorted partition per range, adding the range index as ``range_no``."""
    prepare_workers(df.sparkSession)

    @F.arrow_udf("int")
    def assign_range(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy(), "right"), pa.int32())

    with_range_df = df.withColumn("range_no", assign_range(key))
    return with_range_df.repartitionById(
        len(bounds) + 1, "range_no"
    ).sortWithinPartitions(key, *tiebreakers)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``path`` only if the block succeeds."""
    filesystem, fs_path = _locate(path)
    temp_path = f"{fs_path}.{uuid.uuid4().hex}.open"
    filesystem.create_dir(posixpath.dirname(fs_path))
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, fs_path)


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = _locate(path)
    return filesystem.open_input_file(fs_path)


class Manifest:
    """A Parquet table listing a folder's files. Publishing the manifest commits them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._files = FileSystem(spark)
        self.folder = self._files.qualified(folder)
        self._pointer = f"{self.folder}/MANIFEST"

    def commit(self, entries: DataFrame) -> None:
        """Run the write job that produces ``entries`` and publish them, at most once per folder."""
        self.publish(self.stage(entries))

    def stage(self, entries: DataFrame) -> str:
        """Write the entries to a staging table not yet visible to readers, and return its path."""
        if self._files.exists(self._pointer):
            raise FileExistsError(f"{self.folder} already holds committed files")
        table_path = f"{self.folder}/manifest-{uuid.uuid4().hex}"
        entries.write.parquet(table_path)
        return table_path

    def publish(self, table_path: str) -> None:
        self._files.publish_text(self._pointer, posixpath.basename(table_path))

    def read(self) -> DataFrame:
        if not self._files.exists(self._pointer):
            raise FileNotFoundError(f"nothing was committed to {self.folder}")
        return self._spark.read.parquet(
            f"{self.folder}/{self._files.read_text(self._pointer)}"
        )


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(path, safe="/:@"))
