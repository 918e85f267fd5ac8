"""A seasonal forecast of each topic's hourly change volume."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowtide.functions import times
from rowtide.functions.columns import floor_div
from rowtide.operators.decode import CHANGE_OPS, parse_envelopes

# Cap each hour at about this multiple of its median volume so that a spike after an outage
# does not skew the daily seasonality.
_BURST_FACTOR = 2
_SATURDAY = 5


def forecast_hourly_volume(
    records: DataFrame, start_date: date, training_days: int, forecast_days: int
) -> DataFrame:
    """Forecast hourly volume after the training period, ignoring records that arrived later.

    Each prediction is the median daily volume for the day type (weekday or weekend) multiplied by
    the hour's typical share of daily volume. The initial aggregation reduces each topic to one row
    per hour, regardless of its record count.
    """
    volume = F.col("volume")
    median_volume = F.median(volume).over(_topic_window("is_weekend", "hour"))
    capped_volume = F.when(
        volume.isNotNull(), F.least(volume, _BURST_FACTOR * (median_volume + 1))
    )
    daily_baseline = F.coalesce(
        F.median("day_volume").over(_topic_window("is_weekend")),
        F.median("day_volume").over(_topic_window()),
    )
    hourly_share = F.sum("calm").over(_topic_window("hour")) / F.sum("calm").over(
        _topic_window()
    )
    return (
        _count_hourly_volumes(
            records, datetime.combine(start_date, time()), training_days, forecast_days
        )
        .withColumns(
            {
                "calm": capped_volume,
                "day_volume": F.sum(volume).over(_topic_window("day")),
            }
        )
        .withColumn("predicted", daily_baseline * hourly_share)
        .filter(volume.isNull())
        .select("topic", "hour_start", "training_rows", "predicted")
    )


def _count_hourly_volumes(
    records: DataFrame, start: datetime, training_days: int, forecast_days: int
) -> DataFrame:
    """Return one row per topic and hour. ``volume`` is the change count, or null for forecast hours."""
    training_start, training_end = map(
        times.time_literal, (start, start + timedelta(days=training_days))
    )
    append_time = F.col("append_time")
    hour_no = F.col("hour_no")
    topic_volumes = (
        parse_envelopes(
            records.filter(
                (append_time >= training_start) & (append_time < training_end)
            )
        )
        .filter(F.col("op").isin(*CHANGE_OPS))
        .withColumn(
            "hour_no",
            floor_div(times.millis_between(training_start, append_time), times.HOUR_MS),
        )
        .groupBy("topic", hour_no)
        .count()
        .groupBy("topic")
        .agg(
            F.sum("count").alias("training_rows"),
            F.map_from_entries(F.collect_list(F.struct(hour_no, "count"))).alias(
                "volumes"
            ),
        )
    )
    all_hours = F.sequence(F.lit(0), F.lit(24 * (training_days + forecast_days) - 1))
    hour_start = F.timestamp_add("HOUR", hour_no, training_start)
    observed_volume = F.zeroifnull(F.try_element_at("volumes", hour_no))
    return topic_volumes.withColumn("hour_no", F.explode(all_hours)).withColumns(
        {
            "hour_start": hour_start,
            "day": hour_start.cast("date"),
            "hour": hour_no % 24,
            "is_weekend": F.weekday(hour_start.cast("date")) >= _SATURDAY,
            "volume": F.when(hour_start < training_end, observed_volume),
        }
    )


def _topic_window(*columns: str) -> WindowSpec:
    return Window.partitionBy("topic", *columns)
