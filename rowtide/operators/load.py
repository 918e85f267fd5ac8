"""Build a full table from its change log, for the initial load or a rebuild after a desync."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.columns import ColumnOrName
from rowtide.functions.ordering import LOG_ORDER
from rowtide.operators.decode import SNAPSHOT_OPS, is_event, row_image_columns
from rowtide.operators.latest import last_events, latest_per_key
from rowtide.plans.tables import TableSpec


def bootstrap(
    decoded: DataFrame,
    spec: TableSpec,
    *,
    cut_text: bool = False,
    one_per_key: bool = False,
) -> DataFrame:
    """Return the distinct rows of all snapshots, or the latest per key if ``one_per_key`` is set."""
    snapshot = decoded.filter(is_event(SNAPSHOT_OPS))
    row_columns = row_image_columns(spec, cut_text=cut_text)
    if one_per_key:
        return latest_per_key(snapshot, spec.keys_in("key"), LOG_ORDER, row_columns)
    return snapshot.select(*row_columns).distinct()


def get_rows_at_latest_commit(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the distinct after images at each key's latest commit time.

    The operation type is ignored: ties produce several rows for a key, and a delete produces its
    key with null values. See ``live_rows`` for the strict version. Each task keeps only its latest
    rows per key before ranking, and the log is scanned once instead of self-joined to its maxima.
    """
    latest_first = Window.partitionBy(*spec.key_refs).orderBy(F.desc("_committed"))
    return (
        decoded.filter("has_key AND source_ts_ms IS NOT NULL")
        .groupBy(*row_image_columns(spec))
        .agg(F.max("source_ts_ms").alias("_committed"))
        .withColumn("_place", F.rank().over(latest_first))
        .filter("_place = 1")
        .select(*spec.refs)
    )


def live_rows(events: DataFrame, spec: TableSpec, *extra: ColumnOrName) -> DataFrame:
    """Return exactly one row per key whose last event in log order is not a delete."""
    return last_events(events, spec, *extra).filter("_op <> 'd'").drop("_op")
