import threading
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rowtide.functions.ordering import LOG_ORDER
from rowtide.storage.targets import GuardedTarget, Target
from rowtide.streaming.job import BatchJob, State
from rowtide.streaming.merge import batch_wise_merge, guarded_merge
from tests.support.records import ITEMS, item
from tests.support.results import to_multiset, collect_rows, wait_until


@pytest.fixture
def target(spark, out_dir):
    return GuardedTarget(spark, f"{out_dir}/target", ITEMS, LOG_ORDER)


@pytest.fixture
def job(broker, target, out_dir):
    merge_job = guarded_merge(broker.topics.stream(), target, out_dir)
    merge_job.interval_seconds = 0.1
    yield merge_job
    merge_job.stop()


def test_job_processes_records_only_while_running(broker, target, job):
    broker.send(item("c", 1, "a"))
    assert (job.state, target.read().count()) == (State.SUSPENDED, 0)

    job.resume()
    wait_until(lambda: job.status().recent_rows == 1)
    job.pause()
    broker.send(item("c", 2, "b"))
    assert (job.state, collect_rows(target.read())) == (
        State.PAUSED,
        to_multiset((1, "a")),
    )

    job.restart()
    job.catch_up()
    assert (job.state, collect_rows(target.read())) == (
        State.RUNNING,
        to_multiset((1, "a"), (2, "b")),
    )
    job.stop()
    assert job.state is State.STOPPED


def test_failed_batch_is_reported_and_retried(broker, out_dir):
    attempts = []

    def fail_once(batch_df, batch):
        attempts.append((batch, batch_df.count()))
        if len(attempts) == 1:
            raise OSError("disk full")

    broker.send(item("c", 1))
    job = BatchJob("flaky", broker.topics.stream(), out_dir, fail_once)
    with pytest.raises(StreamingQueryException):
        job.catch_up()
    assert job.state is State.FAILED
    assert "disk full" in job.status().failure

    job.catch_up()
    assert attempts == [attempts[0]] * 2
    assert job.status().failure is None


def test_stop_waits_for_batch_handler(broker, out_dir):
    started = threading.Event()
    finished = threading.Event()

    def slow_handler(batch_df, batch):
        started.set()
        time.sleep(1)
        finished.set()

    broker.send(item("c", 1))
    job = BatchJob("slow", broker.topics.stream(), out_dir, slow_handler)
    job.resume()
    assert started.wait(60)
    job.stop()
    assert finished.is_set()


def test_checkpoint_reset_replays_all_records_without_reverting_rows(
    broker, target, job, out_dir
):
    broker.send(item("c", 1, "old", ts=1), item("c", 2, "old", ts=1))
    job.catch_up()
    broker.send(item("u", 1, "new", ts=2), item("d", 2, ts=2))
    job.catch_up()
    assert job.status().recent_rows == 2

    job.resume()
    with pytest.raises(RuntimeError, match="before resetting"):
        job.reset_positions()
    job.stop()
    job.reset_positions()
    assert not list(Path(out_dir, "checkpoints").iterdir())

    job.catch_up()
    assert job.status().recent_rows == 4
    assert collect_rows(target.read()) == to_multiset((1, "new"))


def test_unguarded_merge_applies_batches_in_arrival_order_and_rejects_replay(
    spark, broker, out_dir
):
    target = Target(spark, f"{out_dir}/target", ITEMS).create()
    job = batch_wise_merge(broker.topics.stream(), target, out_dir)
    broker.send(
        item("u", 1, "new", ts=3), item("c", 1, "old", ts=1), item("d", 2, ts=3)
    )
    job.catch_up()
    assert collect_rows(target.read()) == to_multiset((1, "new"))

    broker.send(
        item("u", 1, "late", ts=2), item("u", 2, "late", ts=2), item("r", 3, "snap")
    )
    job.catch_up()
    assert collect_rows(target.read()) == to_multiset((1, "late"), (2, "late"))
    with pytest.raises(RuntimeError, match="replay"):
        job.reset_positions()


def test_batch_without_valid_events_is_quarantined_and_not_merged(broker, target, job):
    # Synthetic invalid records: a truncated envelope, an unknown operation and a missing key.
    broker.send(None, item("c", 1)[:20], item("x", 1), item("c", None))
    job.catch_up()
    assert target.deciding.is_empty()
    quarantined_df = job.quarantine.read().select("offset_no", "reason")
    assert collect_rows(quarantined_df) == to_multiset(
        (1, "malformed"), (2, "bad_op"), (3, "no_key")
    )
