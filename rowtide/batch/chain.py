"""End-to-end replication of one table from source to target, without a message broker."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowtide.batch.capture import SNAPSHOT_MARKER, ChangeCapture, publish_snapshot
from rowtide.functions.ordering import CHANGE_TABLE_ORDER, CHANGES_FIRST
from rowtide.plans.tables import TableSpec
from rowtide.sources.database import SourceDatabase
from rowtide.sources.topics import PublishedTopic
from rowtide.streaming.replication import Replication


def replicate_table(
    database: SourceDatabase,
    spec: TableSpec,
    change_rows: DataFrame,
    commit_times: DataFrame | None,
    folder: str,
) -> Replication:
    """Publish a snapshot and the change table to a topic, then land it and merge it into a target.

    The snapshot is taken only once. Every step checkpoints its progress, so the next run resumes
    from there, even after a crash.
    """
    spark = database.spark
    topics_path = f"{folder}/topics"
    capture = ChangeCapture(spark, topics_path, spec)
    if SNAPSHOT_MARKER not in capture.topic.table.current().marks:
        publish_snapshot(database, [spec], topics_path)
    capture.send(change_rows, commit_times)

    order = CHANGES_FIRST + CHANGE_TABLE_ORDER
    replication = Replication(
        spark, PublishedTopic(capture.topic), [spec], folder, order=order
    )
    replication.catch_up()
    return replication
