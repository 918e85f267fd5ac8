"""Verify the tables and state that jobs persist in addition to the rows they return."""

import json
import os
import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowtide.batch.capture import ChangeCapture
from rowtide.batch.conforming import ConformedTables
from rowtide.batch.merges import (
    ARRIVAL_DAY_FEED,
    CastError,
    merge_arrival_days,
    merge_strictly,
)
from rowtide.execution import create_small_dataframe
from rowtide.functions.ordering import MERGE_ORDER
from rowtide.functions.times import to_epoch_day, time_literal
from rowtide.jobs import capture, conforming, history, landing, maintenance, replication
from rowtide.jobs.inputs import EXTRACTED_AT_MS, Inputs
from rowtide.jobs.tables import CUSTOMERS, ORDERS, STOCK
from rowtide.operators.audit import find_keys_missing_from_snapshot
from rowtide.operators.change_table import NATIVE_COLUMNS
from rowtide.operators.decode import CHANGE_OPS, decode, decode_events, filter_by_tables
from rowtide.operators.latest import last_events
from rowtide.operators.load import bootstrap, live_rows
from rowtide.operators.merge import apply_changes
from rowtide.operators.reconcile import build_repair_changes
from rowtide.plans.records import POSITION_COLUMNS
from rowtide.sources import topics
from rowtide.storage.log import RecordLog
from rowtide.storage.table import ParquetTable
from rowtide.storage.targets import Target
from rowtide.streaming.landing import Landing
from tests.support.records import (
    ITEMS,
    FakeBroker,
    make_envelope,
    item,
    make_record_table,
    records,
)
from tests.support.results import assert_matches_definition, to_multiset, collect_rows


def read_landed_customers(spark, out_dir):
    return Landing(spark, f"{out_dir}/landing").log(CUSTOMERS.id).read()


def test_snapshot_is_published_once_as_plain_json(spark, awkward_dir, out_dir):
    capture.capture_snapshot_orders(spark, awkward_dir, out_dir)
    published = capture.capture_snapshot_orders(spark, awkward_dir, out_dir).collect()
    source_by_id = {
        row.id: row for row in Inputs(spark, awkward_dir).read("src_orders").collect()
    }

    assert sorted(row.id for row in published) == sorted(source_by_id)
    for row in published:
        content, order = json.loads(row.record_content), source_by_id[row.id]
        payload, day = content["payload"], to_epoch_day(order.order_date)
        topic_parts = [
            payload["source"][name] for name in ("name", "db", "schema", "table")
        ]
        (after_schema,) = (
            field for field in content["schema"]["fields"] if field["field"] == "after"
        )
        assert (row.topic, row.record_key) == (
            ".".join(topic_parts),
            f'{{"id":{row.id}}}',
        )
        assert (payload["before"], payload["after"]) == (
            None,
            order.asDict() | {"order_date": day},
        )
        assert [column["field"] for column in after_schema["fields"]] == ORDERS.names
        assert row[4:] == ("r", EXTRACTED_AT_MS, day, *order[2:])


def test_bootstrap_from_database_snapshot_matches_source(spark, awkward_dir, out_dir):
    published = capture.snapshot_from_live_database(spark, awkward_dir, out_dir)
    assert (
        published.select("op", "source_ts_ms", "commit_lsn").dropna().distinct().count()
        == 1
    )
    for spec in (CUSTOMERS, ORDERS):
        topic_df = RecordLog(spark, f"{out_dir}/{spec.topic}").read()
        source_df = Inputs(spark, awkward_dir).read(f"src_{spec.id.name}")
        assert collect_rows(bootstrap(decode(topic_df, spec), spec)) == collect_rows(
            source_df
        )
        assert (
            topic_df.dropna().select(*POSITION_COLUMNS).distinct().count()
            == source_df.count()
        )

    captured_topics = {table.topic for table in Inputs(spark, awkward_dir).captured()}
    skipped = published.filter("skipped IS NOT NULL").select("topic")
    assert collect_rows(skipped) == to_multiset(
        *zip(captured_topics - {CUSTOMERS.topic, ORDERS.topic})
    )


def test_resumed_capture_publishes_each_change_once(spark, awkward_dir, out_dir):
    published = capture.capture_resume_from_offset(
        spark, awkward_dir, out_dir
    ).collect()
    assert capture.capture_resume_from_offset(spark, awkward_dir, out_dir).isEmpty()

    cdc = ChangeCapture(spark, out_dir, CUSTOMERS)
    assert cdc.position == max((row.commit_lsn, row.change_lsn) for row in published)
    assert cdc.topic.read().count() == len(published)
    assert {row.reason for row in cdc.quarantined().collect()} == {
        "unpaired",
        "unknown_op_code",
    }


def test_resumed_landing_recovers_from_crash_before_offset_commit(
    spark, awkward_dir, out_dir, monkeypatch
):
    original_commit = ParquetTable.commit

    def crash_on_offset_commit(table, *args, **kwargs):
        if table.path.endswith("/offsets"):
            raise OSError("lost the connection")
        return original_commit(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "commit", crash_on_offset_commit)
        landing.land_resume_from_commits(spark, awkward_dir, out_dir)

    first_run, second_run = (
        landing.land_resume_from_commits(spark, awkward_dir, out_dir) for _ in "12"
    )
    assert_matches_definition(first_run, "land_resume_from_commits", awkward_dir)
    assert second_run.filter("records_landed > 0").isEmpty()
    landed = collect_rows(RecordLog(spark, f"{out_dir}/records").read())
    assert (
        landed.total()
        == len(landed)
        == first_run.agg(F.sum("records_landed")).first()[0]
    )
    assert landed <= collect_rows(Inputs(spark, awkward_dir).records)


def test_daily_merge_resumes_after_last_committed_day(spark, awkward_dir, out_dir):
    inputs = Inputs(spark, awkward_dir)
    target = Target(spark, out_dir, ORDERS).create(inputs.path("brz_orders"))
    early_records = inputs.records.filter(
        F.col("append_time") < time_literal(datetime(2025, 3, 14))
    )
    merge_arrival_days(early_records, target)
    assert target.table.current().marks[ARRIVAL_DAY_FEED] == to_epoch_day(
        date(2025, 3, 12)
    )

    resumed = merge_arrival_days(inputs.records, Target(spark, out_dir, ORDERS))
    assert_matches_definition(resumed.read(), "merge_orders_daily_batches", awkward_dir)


def test_partially_merged_day_is_reprocessed_when_new_records_arrive(
    spark, small_dir, out_dir
):
    inputs = Inputs(spark, small_dir)
    target = Target(spark, out_dir, ORDERS).create(inputs.path("brz_orders"))
    for cutoff in (
        datetime(2025, 3, 27, 10),
        datetime(2025, 3, 27, 15),
        datetime(2026, 1, 1),
    ):
        merge_arrival_days(
            inputs.records.filter(F.col("append_time") < time_literal(cutoff)), target
        )
    assert_matches_definition(target.read(), "merge_orders_daily_batches", small_dir)


def test_delete_superseded_on_same_day_removes_no_rows(spark, out_dir):
    duplicate_keys_df = create_small_dataframe(
        spark, [(1, "a"), (1, "b")], ITEMS.schema
    )
    target = Target(spark, out_dir, ITEMS).replace(duplicate_keys_df)
    events = [item("d", 1), item("u", 1, "new", ts=2)]
    assert merge_arrival_days(records(spark, *events[:1]), target).read().isEmpty()
    assert collect_rows(merge_arrival_days(records(spark, *events), target).read()) == {
        (1, "new"): 2
    }


@pytest.mark.parametrize(("options", "quantity"), [({}, 2), ({"batch_bytes": 1}, 1)])
def test_unguarded_stream_batching_is_independent_of_cluster_size(
    spark, tmp_path, monkeypatch, options, quantity
):
    broker = FakeBroker(spark, tmp_path / "topic_records.parquet")
    for ts in (2, 1):
        broker.send(
            make_envelope("u", after={"id": 1, "quantity": ts}, ts=ts), spec=ORDERS
        )
    os.utime(broker.folder / "0.parquet", (1e9, 1e9))
    create_small_dataframe(spark, [], ORDERS.schema).write.parquet(
        str(tmp_path / "brz_orders.parquet")
    )
    for bytes_per_core in (1, 2**30):
        monkeypatch.setattr(topics, "BATCH_BYTES_PER_CORE", bytes_per_core)
        merged = replication.stream_merge_orders_unguarded(
            spark, str(tmp_path), **options
        )
        assert collect_rows(merged.select("quantity")) == to_multiset([quantity])


def test_failed_strict_merge_reports_record_and_leaves_target_unchanged(spark, out_dir):
    events = [
        item("c", 1, "a"),
        make_envelope("u", {"id": "one"}, {"id": 1}),
        item("c", 2, None),
    ]
    records_df = records(spark, *events)
    target = Target(spark, out_dir, ITEMS).create()
    with pytest.raises(CastError, match="cannot cast id at partition 0, offset 1"):
        merge_strictly(records_df, target, f"{out_dir}/rejects", stop_on_error=True)
    assert target.read().isEmpty()

    rejects = merge_strictly(records_df, target, f"{out_dir}/rejects").read()
    assert collect_rows(target.read()) == to_multiset((1, "a"), (2, None))
    assert collect_rows(rejects.select("record_content", "bad_columns")) == to_multiset(
        (events[1], "id")
    )


def test_replication_from_source_publishes_only_new_changes(
    spark, awkward_dir, tmp_path, out_dir
):
    shutil.copytree(
        awkward_dir, tmp_path / "in", ignore=shutil.ignore_patterns("customers_ct.*")
    )
    changes = Inputs(spark, awkward_dir).read("customers_ct")
    commit_lsns = sorted({row.start_lsn for row in changes.collect()})
    early_changes = changes.filter(
        F.col("start_lsn") < commit_lsns[len(commit_lsns) // 2]
    )
    native_df = early_changes.withColumnsRenamed(
        {alias: name for name, alias in NATIVE_COLUMNS.items()}
    )
    native_df.write.parquet(str(tmp_path / "in" / "customers_ct.parquet"))

    replication.replicate_from_source(spark, str(tmp_path / "in"), out_dir)
    result = replication.replicate_from_source(spark, awkward_dir, out_dir)
    assert_matches_definition(result, "replicate_from_source", awkward_dir)


def test_single_batch_unguarded_stream_matches_batch_merge(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    changes = last_events(
        decode_events(inputs.records, ORDERS, CHANGE_OPS), ORDERS, order=MERGE_ORDER
    )
    streamed = replication.stream_merge_orders_unguarded(spark, awkward_dir)
    assert collect_rows(streamed) == collect_rows(
        apply_changes(inputs.read("brz_orders"), changes, ORDERS)
    )


def test_update_without_after_image_keeps_only_key(spark, tmp_path):
    valid_row, malformed_row = ({"product_id": key, "quantity": 5} for key in (1, 2))
    updates = make_record_table(
        [
            make_envelope("u", valid_row, valid_row),
            make_envelope("u", malformed_row, None),
        ],
        STOCK,
    )
    pq.write_table(updates, tmp_path / "topic_records.parquet")
    result = replication.replicate_database(spark, str(tmp_path))
    assert collect_rows(result.select("id", "product_id", "quantity")) == to_multiset(
        (1, 1, 5), (2, None, None)
    )


def test_merging_repair_events_reconciles_target_with_source(
    spark, awkward_dir, out_dir
):
    inputs = Inputs(spark, awkward_dir)
    assert not maintenance.repair_events_from_diff(
        spark, awkward_dir, out_dir
    ).isEmpty()
    repairs = decode_events(ParquetTable(spark, out_dir).read(), ORDERS, CHANGE_OPS)
    changes = last_events(repairs, ORDERS, order=MERGE_ORDER)
    repaired = apply_changes(inputs.read("brz_orders"), changes, ORDERS)
    assert build_repair_changes(inputs.read("src_orders"), repaired, ORDERS).isEmpty()


def test_sweep_deletes_all_keys_missing_from_snapshot(spark, small_dir, out_dir):
    missing_keys = maintenance.resnapshot_sweep(spark, small_dir, out_dir)
    deletes = ParquetTable(spark, out_dir).read()
    assert deletes.count() == missing_keys.count() > 0
    combined_df = Inputs(spark, small_dir).records.unionByName(deletes)
    assert find_keys_missing_from_snapshot(
        decode_events(combined_df, CUSTOMERS), CUSTOMERS
    ).isEmpty()


def test_landing_compaction_preserves_live_rows(spark, awkward_dir, out_dir, tmp_path):
    report = maintenance.compact_landing(spark, awkward_dir, out_dir)
    original_df = Inputs(spark, awkward_dir).records
    compacted_df = read_landed_customers(spark, out_dir)
    assert collect_rows(compacted_df) < collect_rows(
        filter_by_tables(original_df, [CUSTOMERS])
    )
    before, after = (
        live_rows(decode_events(df, CUSTOMERS), CUSTOMERS)
        for df in (original_df, compacted_df)
    )
    assert collect_rows(after) == collect_rows(before)

    compacted_df.write.parquet(str(tmp_path / "again" / "topic_records.parquet"))
    assert collect_rows(
        maintenance.compact_landing(spark, str(tmp_path / "again"))
    ) == collect_rows(report)


def test_erasure_removes_exactly_the_reported_records(spark, awkward_dir, out_dir):
    inputs = Inputs(spark, awkward_dir)
    report = maintenance.erase_deleted_customers(spark, awkward_dir, out_dir).collect()
    is_erased = F.col("id").isin([row.id for row in report])
    landed_df = filter_by_tables(inputs.records, [CUSTOMERS])
    retained_df = read_landed_customers(spark, out_dir)
    erased_positions = (
        landed_df.exceptAll(retained_df).select(*POSITION_COLUMNS).distinct()
    )

    assert (
        decode_events(retained_df, CUSTOMERS)
        .select("key.id")
        .filter(is_erased)
        .isEmpty()
    )
    assert collect_rows(erased_positions.select("topic")) == {
        (CUSTOMERS.topic,): sum(row.records_removed for row in report)
    }
    assert collect_rows(retained_df) == collect_rows(
        landed_df.join(erased_positions, list(POSITION_COLUMNS), "left_anti")
    )
    expected_df = inputs.read("brz_customers").filter(F.isnull("id") | ~is_erased)
    assert collect_rows(
        Target(spark, f"{out_dir}/target", CUSTOMERS).read()
    ) == collect_rows(expected_df)
    assert maintenance.erase_deleted_customers(spark, awkward_dir, out_dir).isEmpty()


def test_conforming_splits_rows_and_strict_mode_commits_nothing(
    spark, awkward_dir, out_dir
):
    result = conforming.conform_parcels_export(spark, awkward_dir, out_dir)
    with pytest.raises(Exception, match="cannot conform depot.ops.parcels"):
        conforming.conform_parcels_export(spark, awkward_dir, out_dir, strict=True)

    tables = ConformedTables(spark, f"{out_dir}/parcels", conforming.EXPORTED_PARCELS)
    rejected_rows = collect_rows(tables.rejects().select("raw.*"))
    assert collect_rows(tables.typed()) == collect_rows(
        result.filter("bad_columns = ''").drop("bad_columns")
    )
    assert rejected_rows.total() == result.filter("bad_columns <> ''").count()
    assert rejected_rows <= collect_rows(
        Inputs(spark, awkward_dir).read("parcels_export")
    )
    failures = ParquetTable(spark, f"{out_dir}/failures").read()
    assert_matches_definition(failures, "conform_failures_by_column", awkward_dir)


def test_closing_stock_is_partitioned_by_day(spark, tiny_dir, out_dir):
    history.daily_stock_snapshots(spark, tiny_dir, out_dir)
    partitions = {path.name for path in Path(out_dir).rglob("closing_day=*")}
    assert partitions == {f"closing_day=2025-03-{day:02}" for day in range(1, 31)}


def test_lifecycle_report_covers_all_captured_tables(spark, tiny_dir):
    rows = replication.job_lifecycle_status(spark, tiny_dir).collect()
    report = {row.table_id: row for row in rows}
    inputs = Inputs(spark, tiny_dir)
    assert set(report) == set(map(str, inputs.captured()))

    orders = report["shop.dbo.orders"]
    refunds = report["shop.dbo.refunds"]
    assert orders.states_passed == "suspended,paused,running,paused,running,stopped"
    assert (
        orders.landed_rows
        == filter_by_tables(inputs.records, [ORDERS]).count()
        > orders.live_rows
        > 0
    )
    assert (refunds.state, refunds.landed_rows) == ("undefined", 0)
