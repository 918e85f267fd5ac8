"""Source-side CDC jobs that read snapshots and change tables and publish them as events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.batch.capture import ChangeCapture, publish_snapshot
from rowtide.execution import create_small_dataframe, union_all
from rowtide.functions.columns import ColumnOrName
from rowtide.functions.lsn import lsn_text
from rowtide.jobs.inputs import EXTRACTED_AT_MS, Inputs, output_folder
from rowtide.jobs.tables import CUSTOMERS, DEFAULT_DB, ORDERS, SERVER
from rowtide.operators import change_table
from rowtide.operators.decode import (
    TOTAL_ORDER,
    before_after_columns,
    decode,
    parse_envelopes,
    row_image_columns,
)
from rowtide.operators.monitor import get_stored_positions
from rowtide.plans.records import RECORD_SCHEMA
from rowtide.plans.tables import TableSpec
from rowtide.sources.database import ExtractedDatabase, JdbcDatabase, SnapshotPoint


def capture_snapshot_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ts_ms: int = EXTRACTED_AT_MS,
) -> DataFrame:
    """Publish the orders table as snapshot events for the initial replication load.

    Returns the published records along with their decoded envelope values.
    """
    extract_paths = {ORDERS.id: Inputs(spark, data_dir).path("src_orders")}
    source = ExtractedDatabase(spark, extract_paths, SnapshotPoint(None, ts_ms))
    topic = publish_snapshot(source, [ORDERS], output_folder(spark, out_dir))[ORDERS.id]
    return decode(topic.read(), ORDERS).select(
        "key.id",
        "topic",
        "record_key",
        "record_content",
        "op",
        "source_ts_ms",
        F.unix_date("after.order_date").alias("order_day"),
        "after.purchaser",
        "after.quantity",
        "after.product_id",
    )


def snapshot_from_live_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    jdbc_urls: Mapping[str, str] | None = None,
    jdbc_properties: Mapping[str, str] | None = None,
    require_still: bool = True,
) -> DataFrame:
    """Snapshot the captured tables in parallel, at one log position per database.

    ``jdbc_urls`` maps database names to JDBC URLs. If omitted, the ``src_`` extracts in
    ``data_dir`` are used as the shop database. Connections read at different times, so a database
    is not published if its log advances during the snapshot. Set ``require_still=False`` to skip
    this check when changes after the snapshot position will be merged anyway.

    Returns one row per published event, plus one per skipped table with the reason in ``skipped``.
    """
    inputs = Inputs(spark, data_dir)
    output_path = output_folder(spark, out_dir)
    plan, topics = inputs.plan(), {}
    specs = plan.described
    for db, url in (jdbc_urls or {}).items():
        database = JdbcDatabase(spark, url, jdbc_properties or {})
        db_specs = [spec for spec in specs if spec.id.db == db]
        topics |= publish_snapshot(database, db_specs, output_path, require_still)
    if not jdbc_urls:
        shop_db = _load_shop_extract(inputs, specs)
        topics = publish_snapshot(
            shop_db, [spec for spec in specs if spec.id in shop_db.paths], output_path
        )

    published_dfs = [
        create_small_dataframe(spark, [], RECORD_SCHEMA),
        *(t.read() for t in topics.values()),
    ]
    events_df = parse_envelopes(union_all(published_dfs)).select(
        "topic", "record_key", "op", "source_ts_ms", "commit_lsn"
    )
    unpublished_ids = (spec.id for spec in specs if spec.id not in topics)
    skip_reasons = {
        **plan.reasons,
        **dict.fromkeys(unpublished_ids, "there is no connection or extract for it"),
    }
    skipped_rows = [(table.topic, reason) for table, reason in skip_reasons.items()]
    return union_all(
        [
            events_df,
            create_small_dataframe(spark, skipped_rows, "topic string, skipped string"),
        ]
    )


def capture_change_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the customers change table as create, update and delete events with commit times.

    Unpaired update images and unrecognized rows are quarantined. Returns the events in the topic.
    """
    inputs = Inputs(spark, data_dir)
    capture = ChangeCapture(spark, output_folder(spark, out_dir), CUSTOMERS)
    capture.send(inputs.read("customers_ct"), inputs.read("commit_times"))
    return _decode_published_events(
        capture.topic.read(), "key.id", *before_after_columns(CUSTOMERS), "source_ts_ms"
    )


def capture_resume_from_offset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume capture from the stored log position and return only the newly published events."""
    inputs = Inputs(spark, data_dir)
    positions_df = get_stored_positions(inputs.read("connector_offsets"), SERVER)
    stored_position = (
        positions_df.filter(F.col("db_name") == CUSTOMERS.id.db).drop("db_name").first()
    )
    published_df = ChangeCapture(spark, output_folder(spark, out_dir), CUSTOMERS).send(
        inputs.read("customers_ct"),
        inputs.read("commit_times") if inputs.has("commit_times") else None,
        start_after=stored_position and change_table.LogPosition(*stored_position),
    )
    return _decode_published_events(published_df, *row_image_columns(CUSTOMERS))


def change_table_lsn_range(
    spark: SparkSession,
    data_dir: str,
    from_lsn: str | None = "0x00000380000000000000",
    to_lsn: str | None = "0x00000480000000000000",
) -> DataFrame:
    """Read the change table rows in an LSN range, including the before images of updates."""
    changes_df = change_table.filter_lsn_range(
        Inputs(spark, data_dir).read("customers_ct"), from_lsn, to_lsn
    )
    return changes_df.distinct().select(
        *change_table.position_columns(),
        "command_id",
        "op_code",
        F.lower(F.hex("update_mask")).alias("mask_hex"),
        *CUSTOMERS.names,
    )


def change_table_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the change table to one net create, update or delete per customer."""
    return change_table.compute_net_changes(
        Inputs(spark, data_dir).read("customers_ct"), CUSTOMERS
    )


def change_table_mask_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each update mask against the update's before and after images."""
    return change_table.audit_update_masks(
        Inputs(spark, data_dir).read("customers_ct"), CUSTOMERS
    )


def _decode_published_events(
    records_df: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    events_df = decode(records_df, CUSTOMERS, before=True, extra=TOTAL_ORDER)
    command_id = F.col("total_order").cast("int").alias("command_id")
    return events_df.select("commit_lsn", "change_lsn", command_id, "op", *columns)


def _load_shop_extract(inputs: Inputs, specs: Sequence[TableSpec]) -> ExtractedDatabase:
    extract_names = {
        spec.id: f"src_{spec.id.name}" for spec in specs if spec.id.db == DEFAULT_DB
    }
    paths = {
        table: inputs.path(name)
        for table, name in extract_names.items()
        if inputs.has(name)
    }
    last_commit_lsn = None
    if inputs.has("commit_times"):
        last_commit_lsn = (
            inputs.read("commit_times").select(lsn_text(F.max("start_lsn"))).first()[0]
        )
    return ExtractedDatabase(
        inputs.spark, paths, SnapshotPoint(last_commit_lsn, EXTRACTED_AT_MS)
    )
