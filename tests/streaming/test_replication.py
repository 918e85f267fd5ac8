from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rowtide.plans.tables import ColumnSpec
from rowtide.streaming.control import Control
from rowtide.streaming.job import State
from rowtide.streaming.landing import FlushLimits
from rowtide.streaming.replication import Replication
from tests.support.records import ITEMS, item, table
from tests.support.results import to_multiset, collect_rows, wait_until

BOXES = table(*ITEMS.columns, name="boxes")


@pytest.fixture
def replication(spark, broker, out_dir):
    limits = FlushLimits(seconds=0.1)
    pipeline = Replication(spark, broker.topics, [ITEMS, BOXES], out_dir, limits=limits)
    yield pipeline
    pipeline.stop()


def test_running_jobs_replicate_records_from_broker_to_targets(broker, replication):
    items_target = replication.targets[ITEMS.id]
    assert {status.state for status in replication.status()} == {State.SUSPENDED}
    replication.resume()
    broker.send(item("r", 1, "a"), item("r", 2, "b"), item("x", 3))
    wait_until(lambda: items_target.read().count() == 2)
    broker.send(item("u", 1, "c", ts=2), item("d", 2, ts=2), None)
    wait_until(lambda: collect_rows(items_target.read()) == to_multiset((1, "c")))

    expected_progress = to_multiset(
        ("store.dbo.items", 6, 1, 1), ("store.dbo.boxes", 0, 0, 0)
    )
    assert collect_rows(replication.progress()) == expected_progress


def test_failed_table_does_not_block_others_and_can_be_restarted(
    broker, replication, monkeypatch
):
    boxes_target = replication.targets[BOXES.id]
    broker.send(item("c", 1, "item"))
    broker.send(item("c", 1, "box"), spec=BOXES)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(boxes_target, "deciding", None)
        replication.catch_up()
    assert collect_rows(replication.targets[ITEMS.id].read()) == to_multiset(
        (1, "item")
    )

    assert [status.job for status in replication.restart_failed()] == [
        "merge store.dbo.boxes"
    ]
    assert replication.control.status()[BOXES.id].state is State.FAILED
    wait_until(lambda: collect_rows(boxes_target.read()) == to_multiset((1, "box")))
    replication.settle()
    recovered_status = replication.control.status()[BOXES.id]
    assert (
        recovered_status.state is State.RUNNING
        and "NoneType" in recovered_status.last_failure
    )


def test_backfills_newly_added_table(spark, broker, out_dir):
    broker.send(item("c", 1, "item"))
    broker.send(item("c", 1, "box"), spec=BOXES)
    Replication(spark, broker.topics, [ITEMS], out_dir).catch_up()
    broker.send(item("c", 2, "crate"), spec=BOXES)
    pipeline = Replication(spark, broker.topics, [ITEMS, BOXES], out_dir)
    pipeline.catch_up()
    assert collect_rows(pipeline.targets[BOXES.id].read()) == to_multiset(
        (1, "box"), (2, "crate")
    )
    assert pipeline.landing.log(ITEMS.id).read().count() == 1


def test_external_pause_persists_across_restarts(spark, broker, out_dir, replication):
    control = Control(spark, out_dir)
    undefined_table_id = table(name="unknown").id
    replication.resume()
    control.pause(ITEMS.id)
    control.add(undefined_table_id)
    replication.resume()
    broker.send(item("c", 1, "a"), "not an event")
    replication.settle()
    assert {table_id: status[:3] for table_id, status in control.status().items()} == {
        ITEMS.id: (State.PAUSED, 1, 0),
        BOXES.id: (State.RUNNING, 0, 0),
        undefined_table_id: (State.UNDEFINED, 0, 0),
    }
    replication.stop()

    control.remove(BOXES.id)
    restarted = Replication(spark, broker.topics, [], out_dir)
    restarted.catch_up()
    assert collect_rows(restarted.backlog()) == to_multiset(
        ("store.dbo.items", 2, 1, 0)
    )
    control.resume(ITEMS.id)
    restarted.catch_up()
    assert collect_rows(restarted.backlog()) == to_multiset(
        ("store.dbo.items", 2, 0, 1)
    )


def test_catalog_query_returns_current_rows_after_each_commit(spark, broker, out_dir):
    def replicate_and_query(spec):
        Replication(
            spark, broker.topics, [spec], out_dir, target_schema="mirror"
        ).catch_up()
        return collect_rows(spark.newSession().sql("SELECT * FROM mirror.items"))

    assert replicate_and_query(ITEMS) == to_multiset()
    broker.send(item("r", 1, "a"), item("r", 2, "b"), item("r", 3, "c"))
    assert replicate_and_query(ITEMS) == to_multiset((1, "a"), (2, "b"), (3, "c"))
    broker.send(item("d", 1, ts=2), item("u", 2, "x", ts=2))
    assert replicate_and_query(
        ITEMS.widened([ColumnSpec("size", "int")])
    ) == to_multiset((2, "x", None), (3, "c", None))
    assert not spark.catalog.getTable("mirror.items").isTemporary


def test_bootstrap_loads_snapshot_before_backlog(broker, replication):
    broker.send(item("r", 1, "old"), item("u", 1, "new", ts=2))
    replication.landing_jobs[ITEMS.id].catch_up()
    replication.bootstrap(ITEMS.id)
    assert collect_rows(replication.targets[ITEMS.id].read()) == to_multiset((1, "old"))
    replication.catch_up()
    assert collect_rows(replication.targets[ITEMS.id].read()) == to_multiset((1, "new"))


def test_erased_key_remains_only_in_files_listed_for_removal(spark, broker, out_dir):
    def find_files_with_key():
        files = Path(out_dir).rglob("*.parquet")
        return [
            file
            for file in files
            if "424242" in str(pq.ParquetFile(file).read().to_pylist())
        ]

    def send_and_replicate(replication, *contents):
        broker.send(*contents)
        replication.catch_up()
        return replication

    first_run = Replication(spark, broker.topics, [ITEMS], out_dir)
    send_and_replicate(
        first_run, item("r", 424242, "gone"), item("r", 1, "stays"), item("x", 424242)
    )
    send_and_replicate(first_run, item("d", 424242, ts=2)).compact_landing(
        ITEMS.id, timedelta(hours=1)
    )
    assert len(find_files_with_key()) > 3
    assert (
        first_run.erase_deleted(ITEMS.id).folders_to_remove
        == find_files_with_key()
        == []
    )

    send_and_replicate(first_run, item("c", 2, "later"), item("d", 424242, ts=3))
    second_run = Replication(spark, broker.topics, [ITEMS], out_dir)
    folders_to_remove = tuple(second_run.erase_deleted(ITEMS.id).folders_to_remove)
    assert all(
        f"file:{file}".startswith(folders_to_remove) for file in find_files_with_key()
    )
    assert collect_rows(second_run.targets[ITEMS.id].read()) == to_multiset(
        (1, "stays"), (2, "later")
    )
