"""Streaming replication jobs. Each processes all available records and returns its targets."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.batch.chain import replicate_table
from rowtide.batch.loads import profile_table_columns
from rowtide.execution import map_concurrently, create_small_dataframe, union_all
from rowtide.functions.columns import alias_columns, quoted
from rowtide.functions.ordering import LOG_ORDER, MERGE_ORDER, SNAPSHOT_THEN_CHANGES
from rowtide.jobs.inputs import EXTRACTED_AT_MS, Inputs, output_folder
from rowtide.jobs.tables import (
    CUSTOMERS,
    ORDERS,
    PARCELS,
    PRODUCTS,
    REPLICATED_TABLES,
    SHOP_TABLES,
)
from rowtide.operators.decode import CHANGE_OPS, decode_events
from rowtide.operators.joins import lookup_join
from rowtide.sources.database import ExtractedDatabase, SnapshotPoint
from rowtide.storage.names import DEFAULT_TARGET_SCHEMA, find_invalid_view_names
from rowtide.storage.table import ParquetTable
from rowtide.storage.targets import GuardedTarget, Target
from rowtide.streaming.evolution import SchemaEvolutionMerge
from rowtide.streaming.job import State, StreamJob
from rowtide.streaming.merge import batch_wise_merge, guarded_merge
from rowtide.streaming.replication import Replication

_VIEW_COLUMNS_SCHEMA = "table_id string, target_name string, column_name string, column_no int, column_type string"
_SHOP_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "order_date",
    "purchaser",
    "product_id",
    "quantity",
    "name",
    "description",
    "weight",
)


def replicate_database(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replicate the shop database end to end: land, quarantine, bootstrap and merge.

    Returns the union of all four targets in a common schema: each row's key as ``id``, and the
    after-image values of its winning event.
    """
    topics = Inputs(spark, data_dir).topics
    replication = Replication(spark, topics, SHOP_TABLES, output_folder(spark, out_dir))
    replication.catch_up()
    combined_df = union_all(map(_read_labelled_images, replication.targets.values()))
    return combined_df.select("table_name", F.col("key").alias("id"), *_SHOP_COLUMNS)


def replicate_from_source(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ts_ms: int = EXTRACTED_AT_MS,
) -> DataFrame:
    """Replicate the customers snapshot and change table to a target via a topic and landing table.

    Returns each live row with its winning event and its event count in the landing table.
    """
    inputs = Inputs(spark, data_dir)
    extract_paths = {CUSTOMERS.id: inputs.path("src_customers")}
    replication = replicate_table(
        ExtractedDatabase(spark, extract_paths, SnapshotPoint(None, ts_ms)),
        CUSTOMERS,
        spark.read.parquet(inputs.path("customers_ct")),
        inputs.read("commit_times"),
        output_folder(spark, out_dir),
    )
    landed_df = decode_events(
        replication.landing.log(CUSTOMERS.id).read(), CUSTOMERS.only()
    )
    counts_df = landed_df.groupBy("key.id").agg(F.count("*").alias("events_landed"))
    event_columns = {
        "op": "_op",
        "commit_lsn": "_order.commit_lsn",
        "source_ts_ms": "_source_ts_ms",
    }
    return (
        replication.targets[CUSTOMERS.id]
        .read(*alias_columns(event_columns))
        .join(counts_df, "id")
    )


def publish_named_targets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schema: str = DEFAULT_TARGET_SCHEMA,
) -> DataFrame:
    """Replicate every captured table and publish it as the SQL view ``<schema>.<table>``.

    Listed tables that cannot be published are recorded in the ``unpublished`` table with a reason.
    Returns each view's columns with their types and counts, obtained by querying the view by name.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, out_dir)
    plan = inputs.plan()
    keyless_reasons = {
        spec.id: "it has no key" for spec in plan.described if not spec.keys
    }
    skip_reasons = {
        **plan.reasons,
        **keyless_reasons,
        **find_invalid_view_names(spec.id for spec in plan.keyed),
    }
    unpublished_rows = [(str(table), reason) for table, reason in skip_reasons.items()]
    unpublished_df = create_small_dataframe(
        spark, unpublished_rows, "table_id string, reason string"
    )
    ParquetTable(spark, f"{folder}/unpublished").replace(unpublished_df)

    specs = [spec for spec in plan.keyed if spec.id not in skip_reasons]
    Replication(spark, inputs.topics, specs, folder, target_schema=schema).catch_up()
    views = {
        spec: spark.table(f"{quoted(schema)}.{quoted(spec.id.name)}") for spec in specs
    }
    columns_df = create_small_dataframe(
        spark,
        [
            (str(spec.id), f"{schema}.{spec.id.name}", name, ordinal, data_type)
            for spec, view_df in views.items()
            for ordinal, (name, data_type) in enumerate(view_df.dtypes, 1)
        ],
        _VIEW_COLUMNS_SCHEMA,
    )
    profile_df = lookup_join(
        columns_df, profile_table_columns(spark, views), ["table_id", "column_name"]
    )
    return profile_df.drop("table_id")


def replicate_parcels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replicate parcels, a table with a composite key and the full range of source types."""
    records_df = Inputs(spark, data_dir).topics.stream()
    folder = output_folder(spark, out_dir)
    target = GuardedTarget(
        spark, f"{folder}/target", PARCELS, SNAPSHOT_THEN_CHANGES, cut_text=True
    )
    guarded_merge(records_df, target, folder).catch_up()
    return target.read()


def stream_merge_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream changes into a copy of the customers replica, tolerating late events and replays."""
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, out_dir)
    target = GuardedTarget(spark, f"{folder}/target", CUSTOMERS, MERGE_ORDER)
    target.start_from(inputs.read("brz_customers"))
    guarded_merge(inputs.topics.stream(), target, folder, CHANGE_OPS).catch_up()
    return target.read()


def stream_merge_orders_unguarded(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = 2 << 30,
) -> DataFrame:
    """Merge each micro-batch of order changes into a copy of the replica; later batches overwrite.

    No per-key state is kept, so this merge is cheaper when events arrive in order. The result
    depends on batch boundaries, so they are set by ``batch_bytes``, independent of the cluster.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, out_dir)
    target = Target(spark, f"{folder}/target", ORDERS).create(inputs.path("brz_orders"))
    records_df = replace(inputs.topics, batch_bytes=batch_bytes).stream()
    batch_wise_merge(records_df, target, folder).catch_up()
    return target.compact().read()


def stream_merge_with_new_column(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replicate customers with schema evolution and return them with the ``phone`` column."""
    records_df = Inputs(spark, data_dir).topics.stream()
    folder = output_folder(spark, out_dir)
    merge = SchemaEvolutionMerge(records_df, CUSTOMERS, folder)
    merge.job.catch_up()
    phone = F.col("phone") if "phone" in merge.added_columns else F.lit(None)
    return merge.read().select(*CUSTOMERS.names, phone.cast("string").alias("phone"))


def reset_offsets_and_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stop the products replication job, reset its offsets and replay into the same target."""
    records_df = Inputs(spark, data_dir).topics.stream()
    folder = output_folder(spark, out_dir)
    target = GuardedTarget(spark, f"{folder}/target", PRODUCTS, LOG_ORDER)
    job = guarded_merge(records_df, target, folder)
    job.catch_up()
    job.stop()
    job.reset_positions()
    job.catch_up()
    return target.read(F.col("_source_ts_ms").alias("source_ts_ms"))


def job_lifecycle_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run each captured table's job through its lifecycle and report its state and progress.

    Each job is created suspended, catches up, and is then resumed, paused, restarted and stopped.
    A listed table without a definition has no job and is reported as undefined.
    """
    inputs = Inputs(spark, data_dir)
    captured_tables = inputs.captured()
    specs = [spec for spec in REPLICATED_TABLES if spec.id in captured_tables]
    folder = output_folder(spark, out_dir)
    replication = Replication(spark, inputs.topics, [*captured_tables, *specs], folder)
    map_concurrently(spark, set(replication.landing_jobs.values()), StreamJob.catch_up)

    merge_jobs = replication.merges
    results = dict(
        zip(
            merge_jobs,
            map_concurrently(spark, merge_jobs.values(), _run_job_lifecycle),
            strict=True,
        )
    )
    replication.stop()
    undefined_result = (State.UNDEFINED, State.UNDEFINED, None)
    status_df = create_small_dataframe(
        spark,
        [
            (str(table), *results.get(table, undefined_result))
            for table in captured_tables
        ],
        "table_id string, states_passed string, state string, failure string",
    )
    return status_df.join(replication.progress(), "table_id", "left").fillna(0)


def _read_labelled_images(target: GuardedTarget) -> DataFrame:
    (key,) = target.spec.key_refs
    labels = alias_columns({"table_name": F.lit(target.spec.id.name), "key": key})
    return target.read("_after_key").select(
        *labels, "_after_key.*", *target.spec.value_refs
    )


def _run_job_lifecycle(job: StreamJob) -> tuple[str, str, str | None]:
    states = [job.state]
    for step in (job.catch_up, job.resume, job.pause, job.restart, job.stop):
        with suppress(StreamingQueryException):
            step()
        states.append(job.state)
        if job.state is State.FAILED:
            break
    return ",".join(states), job.state, job.status().failure
