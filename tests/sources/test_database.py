from dataclasses import dataclass, field, replace

import duckdb
import pyarrow as pa
import pytest

from rowtide.batch.capture import SNAPSHOT_MARKER, publish_snapshot
from rowtide.operators.decode import decode
from rowtide.operators.load import bootstrap
from rowtide.plans.tables import ColumnSpec
from rowtide.sources.database import JdbcDatabase
from rowtide.storage.table import ParquetTable
from tests.support.records import ITEMS, table
from tests.support.results import to_multiset, collect_rows

# Sparse keys and synthetic labels with duplicates, quotes and nulls.
ROWS = [(i**5, [None, "it's", "x", "y"][i % 4]) for i in range(400)]


@dataclass(frozen=True)
class InProcessDatabase(JdbcDatabase):
    """Test double that runs queries in DuckDB instead of over JDBC."""

    engine: object = None
    rows_per_connection: list[int] = field(default_factory=list)

    def load(self, table, predicates=None):
        queries = [
            f"SELECT * FROM {table} WHERE {predicate}"
            for predicate in predicates or ["true"]
        ]
        partitions = [self.engine.sql(query).to_arrow_table() for query in queries]
        if predicates:
            self.rows_per_connection.extend(map(len, partitions))
        return self.spark.createDataFrame(pa.concat_tables(partitions))


@pytest.fixture
def database(spark):
    with duckdb.connect() as engine:
        engine.execute("CREATE SCHEMA dbo")
        engine.execute("CREATE SEQUENCE commits")
        engine.execute("CREATE TABLE dbo.items (id BIGINT, label TEXT)")
        engine.executemany("INSERT INTO dbo.items VALUES (?, ?)", ROWS)
        next_lsn_query = "SELECT unhex(printf('%020x', nextval('commits'))) AS lsn"
        yield InProcessDatabase(
            spark, "", connections=8, position_query=next_lsn_query, engine=engine
        )


def test_sparse_keys_are_read_in_balanced_partitions_and_published_at_one_lsn(
    database, out_dir
):
    topic = publish_snapshot(database, [ITEMS], out_dir)[ITEMS.id]
    decoded_df = decode(topic.read(), ITEMS)
    assert database.rows_per_connection == [50] * 8
    assert collect_rows(bootstrap(decoded_df, ITEMS)) == to_multiset(*ROWS)

    snapshot_marker = topic.table.current().marks[SNAPSHOT_MARKER]
    positions = collect_rows(decoded_df.select("commit_lsn", "source_ts_ms"))
    assert positions == {
        ("00000000:00000000:0001", snapshot_marker["ts_ms"]): len(ROWS)
    }


def test_keyless_table_is_partitioned_by_first_column_without_losing_rows(database):
    keyless_spec = table(ColumnSpec("label", "text"), ColumnSpec("id", "bigint"))
    assert collect_rows(
        database.read(keyless_spec).select("id", "label")
    ) == to_multiset(*ROWS)
    assert len(database.rows_per_connection) > 1


def test_snapshot_requiring_quiesced_source_is_not_published_if_lsn_advances(
    database, out_dir
):
    with pytest.raises(RuntimeError, match="changed while"):
        publish_snapshot(database, [ITEMS], out_dir, require_still=True)
    assert not ParquetTable(database.spark, f"{out_dir}/{ITEMS.topic}").exists()


def test_large_table_is_partitioned_using_a_sample(database):
    database.engine.execute(
        "INSERT INTO dbo.items SELECT -range - 1, 'z' FROM range(200000)"
    )
    sampled_db = replace(
        database, sample_clause="TABLESAMPLE bernoulli(10 PERCENT) REPEATABLE (1)"
    )
    assert sampled_db.read(ITEMS).count() == 200_000 + len(ROWS)
    assert (
        20_000
        < min(sampled_db.rows_per_connection)
        < max(sampled_db.rows_per_connection)
        < 30_000
    )
