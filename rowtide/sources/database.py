"""Snapshot sources: a live JDBC database or Parquet extracts of one."""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from itertools import pairwise
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rowtide.execution import collect_at_most
from rowtide.functions.lsn import lsn_text
from rowtide.plans.source_types import Encoding
from rowtide.plans.tables import TableId, TableSpec

_SAMPLES_PER_CONNECTION = 1000


class SnapshotPoint(NamedTuple):
    """The last commit LSN that a snapshot is known to include, and the snapshot timestamp."""

    commit_lsn: str | None
    ts_ms: int


class SourceDatabase(Protocol):
    spark: SparkSession

    def now(self) -> SnapshotPoint:
        """Return the database's current log position."""

    def read(self, spec: TableSpec) -> DataFrame:
        """Read all rows of a table."""


@dataclass(frozen=True)
class ExtractedDatabase:
    """Parquet extracts that were all taken at the same log position."""

    spark: SparkSession
    paths: Mapping[TableId, str]
    taken_at: SnapshotPoint

    def now(self) -> SnapshotPoint:
        return self.taken_at

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.schema).parquet(self.paths[spec.id])


@dataclass(frozen=True)
class JdbcDatabase:
    """A live database. Each table is read over ``connections`` parallel JDBC connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 32
    position_query: str = "SELECT sys.fn_cdc_get_max_lsn() AS lsn"
    sample_clause: str = "TABLESAMPLE (1 PERCENT)"

    def now(self) -> SnapshotPoint:
        commit_lsn = self._query(self.position_query).select(lsn_text("lsn")).first()[0]
        return SnapshotPoint(commit_lsn, time.time_ns() // 1_000_000)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table, partitioned into ranges of its first key column with similar row counts.

        Spark's built-in JDBC partitioning uses equal-width ranges, so a single connection would
        read most of a table with sparse keys.
        """
        table = f"{_quote_identifier(spec.id.schema)}.{_quote_identifier(spec.id.name)}"
        partition_column = _quote_identifier((spec.keys or spec.columns)[0].name)
        df = self.load(
            table,
            build_range_predicates(
                partition_column, self._upper_bounds(table, partition_column)
            ),
        )
        time_columns = {
            column.name: F.date_format(column.ref, "HH:mm:ss.SSS")
            for column in spec.columns
            if column.encoding is Encoding.DAY_MILLIS
        }
        return df.withColumns(time_columns).select(*spec.refs)

    def load(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        """Load a table or aliased subquery, using one connection per predicate."""
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def _query(self, query: str) -> DataFrame:
        return self.load(f"({query}) answer")

    def _upper_bounds(self, table: str, column: str) -> list:
        """Compute partition bounds from a page sample, or a full sort if the sample is too small."""
        tiles = self._tiles(f"{table} {self.sample_clause}", column)
        if (
            sum(tile.size for tile in tiles)
            < _SAMPLES_PER_CONNECTION * self.connections
        ):
            tiles = self._tiles(table, column)
        return [tile.bound for tile in tiles[:-1]]

    def _tiles(self, from_clause: str, column: str) -> list[Row]:
        ntile_expr = f"NTILE({self.connections}) OVER (ORDER BY {column})"
        subquery = f"SELECT {column} AS bound, {ntile_expr} AS tile FROM {from_clause} WHERE {column} IS NOT NULL"
        select_list = "tile, MAX(bound) AS bound, COUNT(*) AS size"
        bounds_df = self._query(
            f"SELECT {select_list} FROM ({subquery}) tiles GROUP BY tile"
        )
        return sorted(collect_at_most(bounds_df, self.connections, "tiles"))


def build_range_predicates(column: str, upper_bounds: Sequence) -> list[str]:
    """Build standard SQL predicates from ascending bounds so that each row matches exactly one."""
    bounds = list(dict.fromkeys(map(_sql_literal, upper_bounds)))
    if not bounds:
        return ["1 = 1"]
    inner_predicates = (
        f"{column} > {low} AND {column} <= {high}" for low, high in pairwise(bounds)
    )
    return [
        f"{column} <= {bounds[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} > {bounds[-1]}",
    ]


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _sql_literal(value: object) -> str:
    if isinstance(value, int | float | Decimal):
        return str(value)
    if isinstance(value, bytes | bytearray):
        return f"0x{value.hex()}"
    return "'" + str(value).replace("'", "''") + "'"
