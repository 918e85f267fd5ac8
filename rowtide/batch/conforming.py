"""Split a conformed table into typed rows and rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.plans.tables import TableSpec
from rowtide.storage.table import ParquetTable


class ConformedTables:
    """A typed table and its rejects, stored as two partitions written and committed together."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec) -> None:
        self._spec = spec
        self._both = ParquetTable(spark, folder)

    def replace(self, conformed: DataFrame) -> ConformedTables:
        """Overwrite both tables with the output of ``conform_to_schema`` in a single pass."""
        outcome = F.when(F.col("failed_casts") == 0, "typed").otherwise("rejects")
        self._both.replace(
            conformed.withColumn("outcome", outcome), partition_by=["outcome"]
        )
        return self

    def typed(self) -> DataFrame:
        """Return the rows with no failed casts, selecting the spec's columns in order."""
        return self._both.read().filter("outcome = 'typed'").select(*self._spec.refs)

    def rejects(self) -> DataFrame:
        """Return the rejected rows, with their cast failures and raw values."""
        return self._both.read().filter("outcome = 'rejects'").drop("outcome")

    def read(self) -> DataFrame:
        """Return the rows of both tables, including ``bad_columns`` and ``failed_casts``."""
        return self._both.read().drop("outcome", "raw")
