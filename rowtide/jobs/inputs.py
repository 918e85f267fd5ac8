"""Input tables and output directories for jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs.tables import CUSTOMERS, DEFAULT_DB, ORDERS, SERVER
from rowtide.operators.discovery import declared_scales
from rowtide.plans.catalog import ReplicationPlan, listed_tables, plan_replication
from rowtide.plans.records import RECORD_SCHEMA
from rowtide.plans.tables import TableId
from rowtide.session import apply_defaults
from rowtide.sources.extracts import Extracts
from rowtide.sources.topics import RecordedTopics
from rowtide.storage.scratch import new_run_folder

#: Extraction timestamp of the source tables: 2025-04-01 00:00 UTC.
EXTRACTED_AT_MS = 1_743_465_600_000

INPUT_SCHEMAS = {
    "topic_records": RECORD_SCHEMA,
    "sink_commits": (
        "topic string, partition_no bigint, next_offset bigint, committed_at timestamp_ntz"
    ),
    "customers_ct": (
        "start_lsn binary, seqval binary, command_id int, op_code int, update_mask binary, "
        "id bigint, first_name string, last_name string, email string"
    ),
    "commit_times": "start_lsn binary, commit_time timestamp_ntz",
    "connector_offsets": (
        "stored_at timestamp_ntz, server_name string, db_name string, "
        "commit_lsn string, change_lsn string"
    ),
    "captured_tables": "table_ref string",
    "source_columns": (
        "db_name string, schema_name string, table_name string, ordinal_no int, "
        "column_name string, type_name string, column_size int, column_scale int, "
        "is_nullable boolean, is_key boolean"
    ),
    "src_customers": CUSTOMERS.schema,
    "src_orders": ORDERS.schema,
    "brz_customers": CUSTOMERS.schema,
    "brz_orders": ORDERS.schema,
}


class Inputs(Extracts):
    """Read-only access to the input tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        super().__init__(apply_defaults(spark), data_dir, INPUT_SCHEMAS)

    @property
    def records(self) -> DataFrame:
        """The records from all topics."""
        return self.read("topic_records")

    @property
    def topics(self) -> RecordedTopics:
        """The topic records as a streaming source."""
        return RecordedTopics(self.spark, self.path("topic_records"))

    def captured(self) -> list[TableId]:
        return listed_tables(self.read("captured_tables"), SERVER, DEFAULT_DB)

    def plan(self) -> ReplicationPlan:
        catalog_df = self.read("source_columns")
        return plan_replication(
            self.captured(),
            catalog_df,
            lambda table: declared_scales(self.records, table),
        )


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, defaulting to a new directory under the cluster's shared directory."""
    return out_dir.rstrip("/") if out_dir else new_run_folder(spark, "run")
