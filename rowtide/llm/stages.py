"""Checkpoint each stage of a long pipeline run, so only the failed stage needs to be rerun."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowtide.storage.files import FileSystem, Journal


class StageFolder:
    """A checkpoint folder with one Parquet table per stage, renamed into place once complete.

    The folder records its input path and stage names, and rejects runs that do not match. It
    cannot detect changes to the input data, so use a new folder for new data.
    """

    def __init__(
        self, spark: SparkSession, folder: str, data_dir: str, stages: Sequence[str]
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._files = FileSystem(spark)
        run_config = {"input": self._files.qualified(data_dir), "stages": list(stages)}
        stored_config = Journal(self._files, f"{folder}/_run").update(
            lambda existing: existing or run_config
        )
        if stored_config != run_config:
            raise ValueError(f"{folder} belongs to another run: {stored_config}")

    def has(self, stage: str) -> bool:
        return self._files.exists(f"{self._folder}/{stage}")

    def read(self, stage: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{stage}")

    def write(self, stage: str, df: DataFrame) -> None:
        temp_dir = self._files.new_folder(f"{self._folder}/_drafts")
        try:
            df.write.parquet(temp_dir)
            self._files.rename(temp_dir, f"{self._folder}/{stage}")
        finally:
            self._files.remove_if_own(temp_dir)
