"""Helpers for comparing Spark results and reference SQL results as multisets of rows."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.execution import create_small_dataframe
from rowtide.jobs.sql import get_job_queries


def collect_rows(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def to_multiset(*rows: Sequence) -> Counter:
    return Counter(map(tuple, rows))


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    data_type: str,
) -> list:
    """Evaluate a column expression on each value and return the results."""
    df = create_small_dataframe(
        spark, [[value] for value in values], f"value {data_type}"
    )
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a shuffle-free DataFrame and count the rows output by its file scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    row_metrics = (
        leaves.apply(i).metrics().apply("numOutputRows") for i in range(leaves.size())
    )
    return sum(metric.value() for metric in row_metrics)


def measure_peak_memory(df: DataFrame) -> int:
    """Execute a DataFrame and return the highest peak memory of any sort or aggregate.

    Each operator's peak memory is measured in bytes and summed across its tasks.
    """
    df.collect()
    peak_bytes = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.metrics().contains("peakMemory"):
            peak_bytes = max(peak_bytes, node.metrics().apply("peakMemory").value())
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return peak_bytes


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_matches_definition(
    result_df: DataFrame, job_name: str, data_dir: str
) -> None:
    actual = result_df.toArrow()
    expected = run_sql(data_dir, get_job_queries()[job_name])
    assert sorted(actual.column_names) == sorted(expected.column_names)
    actual_rows = _arrow_to_multiset(actual)
    expected_rows = _arrow_to_multiset(expected.select(actual.column_names))
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"surplus: {extra[:3]}\nlacking: {missing[:3]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def wait_until(condition: Callable[[], bool], seconds: float = 60) -> None:
    deadline = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.1)


def _arrow_to_multiset(table: pa.Table) -> Counter:
    def round_if_float(value: object) -> object:
        return float(f"{value:.12g}") if isinstance(value, float) else value

    columns = (map(round_if_float, column.to_pylist()) for column in table.columns)
    return Counter(zip(*columns, strict=True))
