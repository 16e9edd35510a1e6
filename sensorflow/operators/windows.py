"""Event-time window statistics: sliding one-minute windows and hourly station rollups.

Windows are grouped by (device, station, window), so the hot-device problem does not
arise: the window start is part of the key and the aggregate is partial + final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import CRITICAL, DEFAULT_RULES, WARNING, Rules
from ..functions.columns import arrival_batch
from ..schemas import names, WINDOW_STATS_SCHEMA
from ..session import written_once

WINDOW_STATS_COLUMNS = names(WINDOW_STATS_SCHEMA)
_MEASURES = ("pm25", "pm10", "co2", "temperature", "humidity")


def _window_aggs():
    return [
        F.count(F.lit(1)).alias("sample_count"),
        *[F.avg(m).alias(f"avg_{m}") for m in _MEASURES],
        F.avg(F.col("aqi").cast("double")).alias("avg_aqi"),
        F.max("aqi").alias("max_aqi"),
    ]


def rolling_stats(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sliding-window statistics per (device, station, window) over valid readings.

    Windows are ``window_size_s`` long and start at every multiple of ``window_slide_s``
    since the epoch; each reading lies in size/slide windows. Every row counts (no
    de-duplication), and ``day`` is the UTC date of the window start.
    """
    w = F.window("ts", f"{rules.window_size_s} seconds", f"{rules.window_slide_s} seconds")
    return (
        valid.select("device_id", "location_id", "ts", *_MEASURES, "aqi")
        .groupBy("device_id", "location_id", w.alias("w"))
        .agg(*_window_aggs())
        .select(
            "device_id", "location_id", F.to_date("w.start").alias("day"),
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "sample_count", *[f"avg_{m}" for m in _MEASURES], "avg_aqi", "max_aqi",
        )
    )


def window_starts(rules: Rules = DEFAULT_RULES):
    """Array column of the epoch-aligned window starts (in microseconds) containing ``ts``."""
    slide = rules.window_slide_s * 1_000_000
    n = rules.window_size_s // rules.window_slide_s
    last = F.floor(F.unix_micros("ts") / F.lit(slide)) * F.lit(slide)
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: last - k * F.lit(slide))


def batch_watermarks(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Event-time watermark in force for each arrival batch.

    The watermark of batch b is the greatest ``ts`` of all earlier batches minus the
    allowed lateness; the first batch has none. The table has one row per arrival batch,
    so its size follows the time span of the log, not its volume.
    """
    per_batch = valid.groupBy(arrival_batch("arrived_at", rules).alias("batch_id")).agg(F.max("ts").alias("_bmax"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(
        "batch_id",
        (F.max("_bmax").over(earlier) - F.make_interval(secs=F.lit(rules.watermark_s))).alias("watermark"),
    )


def rolling_stats_with_watermark(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Final window table of the stateful stream processing arrival batches in order.

    A row counts only in those of its windows that end after its batch's watermark
    (windows already evicted ignore it). This is what the streaming job's upserted
    window table holds once the log is consumed, computed as one batch job.
    """
    size = rules.window_size_s * 1_000_000
    valid = written_once(valid.select("device_id", "location_id", "ts", "arrived_at", *_MEASURES, "aqi"))
    marks = batch_watermarks(valid, rules)
    rows = valid.withColumn("batch_id", arrival_batch("arrived_at", rules))
    exploded = (
        rows.join(marks, "batch_id", "left")
        .withColumn("_start_us", F.explode(window_starts(rules)))
        .filter(F.col("watermark").isNull() | (F.col("_start_us") + F.lit(size) > F.unix_micros("watermark")))
    )
    return (
        exploded.groupBy("device_id", "location_id", "_start_us")
        .agg(*_window_aggs())
        .select(
            "device_id", "location_id",
            F.to_date(F.timestamp_micros("_start_us")).alias("day"),
            F.timestamp_micros("_start_us").alias("window_start"),
            F.timestamp_micros(F.col("_start_us") + F.lit(size)).alias("window_end"),
            "sample_count", *[f"avg_{m}" for m in _MEASURES], "avg_aqi", "max_aqi",
        )
    )


def hourly_station_rollup(readings: DataFrame) -> DataFrame:
    """Tumbling one-hour statistics per station over de-duplicated valid readings."""
    lv = F.col("alert_level")
    return (
        readings.groupBy("location_id", F.date_trunc("hour", "ts").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.countDistinct("device_id").alias("devices"),
            F.avg(F.col("aqi").cast("double")).alias("avg_aqi"),
            F.avg("pm25").alias("avg_pm25"),
            F.avg("co2").alias("avg_co2"),
            F.max("aqi").alias("max_aqi"),
            F.count_if(lv == F.lit(CRITICAL)).alias("critical_readings"),
            F.count_if(lv == F.lit(WARNING)).alias("warning_readings"),
        )
    )

