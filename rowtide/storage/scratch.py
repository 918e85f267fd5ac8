"""Scratch folders on shared storage that all executors can access and that survive their loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from rowtide.session import is_local
from rowtide.storage.files import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path for this run under the shared folder."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


class ScratchSpace:
    """Materializes intermediate tables to truncate lineage and give the planner accurate sizes.

    As a context manager, it deletes all its tables at the end of the block, so a result that
    depends on them must first be materialized with ``stored``. Without a ``with`` block, the
    tables are deleted when Python exits.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._files = FileSystem(spark)
        self._folder = self._files.new_folder(f"{get_shared_folder(spark)}/scratch")
        self._saved: dict[DataFrame, str] = {}
        atexit.register(self._release)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        atexit.unregister(self._release)
        self._release()

    def new_folder(self) -> str:
        return self._files.qualified(self._files.new_folder(self._folder))

    def save(self, df: DataFrame, *partition_by: str) -> DataFrame:
        folder = self._files.new_folder(self._folder)
        df.write.partitionBy(*partition_by).parquet(folder)
        saved_df = self._spark.read.schema(df.schema).parquet(folder)
        self._saved[saved_df] = folder
        return saved_df

    def drop(self, saved_df: DataFrame) -> None:
        """Delete a table returned by ``save``. It must not be read afterwards."""
        self._files.remove_if_own(self._saved.pop(saved_df))

    def _release(self) -> None:
        # The JVM may already have shut down when Python exits.
        with suppress(Py4JError, ConnectionError):
            self._files.remove_if_own(self._folder)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared folder, where it is kept until Python exits."""
    return ScratchSpace(df.sparkSession).save(df)
