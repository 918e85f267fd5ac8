from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rowtide.execution import create_small_dataframe, union_all
from rowtide.functions.ordering import LOG_ORDER
from rowtide.functions.times import time_literal
from rowtide.operators import joins
from rowtide.operators.retention import compact_records
from rowtide.plans.records import RECORD_SCHEMA
from rowtide.storage.log import with_pruning_columns
from tests.support.records import ITEMS, item
from tests.support.results import (
    to_multiset,
    measure_peak_memory,
    collect_rows,
    settings,
)

OLD = datetime(2025, 3, 1)
HORIZON = datetime(2025, 3, 5)
RECORDS, WIDE = 4000, 40_000


@pytest.fixture(params=[joins.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", request.param)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("arrival", [OLD, HORIZON], ids=["older", "recent"])
def test_compaction_does_not_buffer_record_contents(spark, either_join, arrival):
    def count_retained_records(width):
        # Synthetic whitespace padding controls the size of each record.
        content = F.format_string(item("c", 77).replace("77", "%d") + " " * width, "id")
        records_df = spark.range(0, RECORDS, 1, 1).select(
            F.lit(ITEMS.topic).alias("topic"),
            (F.col("id") % 2).alias("partition_no"),
            F.col("id").alias("offset_no"),
            time_literal(arrival).alias("append_time"),
            F.lit(None).cast("string").alias("record_key"),
            content.alias("record_content"),
        )
        compacted_df = compact_records(
            with_pruning_columns(records_df, F.lit(1)), ITEMS, HORIZON, LOG_ORDER
        )
        return compacted_df.select(F.count_if(F.octet_length("record_content") > width))

    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        narrow_df = count_retained_records(0)
        wide_df = count_retained_records(WIDE)
        assert (
            measure_peak_memory(wide_df) - measure_peak_memory(narrow_df)
            < RECORDS * WIDE / 10
        )
        assert collect_rows(wide_df) == to_multiset([RECORDS])


def test_compaction_deduplicates_and_keeps_full_records_from_earliest_flush(
    spark, either_join
):
    def make_record(partition, offset, content, arrival=OLD):
        return (ITEMS.topic, partition, offset, arrival, None, content)

    last_update = make_record(0, 63, item("u", 1, "new", ts=3))
    deletion = make_record(1, 64, item("d", 2, ts=2))
    recent_update = make_record(None, None, item("u", 1, ts=4), HORIZON)
    tombstone = make_record(0, 67, None, HORIZON)
    obsolete = [
        make_record(0, 64, item("u", 1, ts=2)),
        make_record(1, 63, item("c", 2)),
        make_record(0, 65, None),
    ]
    flushes = {
        1: [last_update, last_update, *obsolete],
        2: [last_update, deletion, recent_update, tombstone, tombstone],
    }
    log_df = union_all(
        with_pruning_columns(
            create_small_dataframe(spark, records, RECORD_SCHEMA), F.lit(flush_no)
        )
        for flush_no, records in flushes.items()
    )
    compacted_df = compact_records(log_df, ITEMS, HORIZON, LOG_ORDER).select(
        *RECORD_SCHEMA.names, "flush_no"
    )
    assert collect_rows(compacted_df) == to_multiset(
        (*last_update, 1), (*deletion, 2), (*recent_update, 2), (*tombstone, 2)
    )
