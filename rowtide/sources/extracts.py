"""Read extracts from a folder with one Parquet file or directory per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.storage.files import FileSystem


class Extracts:
    """A Parquet extract reader that applies a table's schema from ``schemas`` if one is declared."""

    def __init__(
        self, spark: SparkSession, folder: str, schemas: Mapping[str, StructType | str]
    ) -> None:
        self.spark = spark
        self._folder = folder.rstrip("/")
        self._schemas = schemas

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return FileSystem(self.spark).exists(self.path(name))

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(self.path(name))
