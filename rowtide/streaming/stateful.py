"""Stateful streaming operations: latest row per key, deduplication and interval joins."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import floor_div, alias_columns
from rowtide.functions.ordering import CHANGE_IDENTITY, LOG_ORDER, sort_key
from rowtide.operators.decode import decode_keys, decode_events, is_event
from rowtide.operators.latest import last_events
from rowtide.plans.records import RECORD_COLUMNS
from rowtide.plans.tables import TableSpec
from rowtide.storage.incremental import UpsertTable
from rowtide.streaming.job import BatchJob, with_cached_batch


class CurrentRows:
    """Keeps each key's latest event in log order as state, and publishes it whenever it changes.

    The state is a streaming aggregate, so the events of a hot key are reduced before the shuffle.
    """

    def __init__(self, records: DataFrame, spec: TableSpec, folder: str) -> None:
        # current_timestamp() is the micro-batch timestamp, even on retry. Ties are broken in favour
        # of the stored event, so only keys whose latest event changed carry this batch's timestamp.
        batch_ts = F.unix_micros(F.current_timestamp())
        events = decode_events(records, spec).withColumn("_seen", batch_ts)
        meta_cols = alias_columns(
            {"_source_ts_ms": "source_ts_ms", "_order": sort_key(LOG_ORDER)}
        )
        latest_df = last_events(
            events, spec, *meta_cols, "_seen", order=(*LOG_ORDER, "-_seen")
        )
        changed_df = latest_df.filter(F.col("_seen") == batch_ts).drop("_seen")
        self.published = UpsertTable(
            records.sparkSession,
            f"{folder}/published",
            changed_df.schema,
            spec.key_names,
        )
        publish = with_cached_batch(self.published.add)
        self.job = BatchJob(
            f"current {spec.id}", changed_df, folder, publish, replay_safe=True
        )


def deduplicate_stream(
    stream: DataFrame, key_cols: Sequence[str], state_ttl: str | None = None
) -> DataFrame:
    """Deduplicate a stream on ``key_cols``. Rows are never dropped for arriving late.

    The state holds one small entry per key. ``state_ttl``, such as ``"7 days"``, bounds its size
    by expiring each entry that long after it was read (in processing time).
    """
    prefiltered_df = stream.filter(_is_first_in_chunk(F.to_json(F.struct(*key_cols))))
    if state_ttl is None:
        return prefiltered_df.dropDuplicates(list(key_cols))
    return (
        prefiltered_df.withColumn("_read_at", F.current_timestamp())
        .withWatermark("_read_at", state_ttl)
        .dropDuplicatesWithinWatermark(list(key_cols))
        .drop("_read_at")
    )


def deduplicate_event_stream(
    records: DataFrame, specs: Sequence[TableSpec], state_ttl: str | None = None
) -> DataFrame:
    """Return the first record seen for each source change, with its deduplication key columns."""
    key_cols = ["key_text", *CHANGE_IDENTITY]
    events = (
        decode_keys(records, specs)
        .filter(is_event())
        .select(*RECORD_COLUMNS, *key_cols)
    )
    return deduplicate_stream(events, ["topic", *key_cols], state_ttl)


def interval_join(
    earlier: DataFrame,
    later: DataFrame,
    join_key: str,
    limit_ms: int,
    num_salts: int = 4,
) -> DataFrame:
    """Join two deduplicated streams on ``join_key`` where the later row is within ``limit_ms``.

    The time columns are ``earlier_ms`` and ``later_ms``. Time is split into buckets sized to the
    limit and the bucket is added to the join key, so a later row is compared only with its own
    bucket and the previous one, not all rows of its key. Stream joins do not adapt to skew, so the
    later rows of each key and bucket are also salted across ``num_salts`` tasks. There is no
    watermark, as either side may be arbitrarily late.
    """
    left = (
        deduplicate_stream(earlier, earlier.columns)
        .withColumn("_span", floor_div("earlier_ms", limit_ms + 1))
        .withColumn("_salt", F.explode(F.lit(list(range(num_salts)))))
    )
    later_bucket = floor_div("later_ms", limit_ms + 1)
    right = (
        deduplicate_stream(later, later.columns)
        .withColumn("_salt", F.pmod(F.hash(*later.columns), F.lit(num_salts)))
        .withColumn("_span", F.explode(F.array(later_bucket, later_bucket - 1)))
    )
    within_limit = (F.col("later_ms") - F.col("earlier_ms")).between(0, limit_ms)
    return (
        left.join(right, [join_key, "_span", "_salt"])
        .filter(within_limit)
        .drop("_span", "_salt")
    )


def _is_first_in_chunk(key: Column) -> Column:
    """Flag the first occurrence of each key within an Arrow batch.

    A streaming ``dropDuplicates`` shuffles every row, so all duplicates of a hot key would go to
    one task. This keeps one per batch of 10,000 rows, and only the keys are sent to Python.
    """

    @F.arrow_udf("boolean")
    def is_first(keys: pa.Array) -> pa.Array:
        codes = keys.dictionary_encode().indices.to_numpy()
        mask = np.zeros(len(codes), dtype=bool)
        mask[np.unique(codes, return_index=True)[1]] = True
        return pa.array(mask)

    return is_first.asNondeterministic()(key)
