"""Read-side views: per-key top-k lookups, public exports, trend series and merges.

Lookups answer every key at once: "newest N of a device on a day" becomes
``row_number() <= N`` per (device, day). Spark plans that as a window group limit,
which keeps only the top N per key inside each input partition before the shuffle,
so a busy key never moves more than N rows per partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import NORMAL
from ..functions.columns import js_round
from ..functions.ordered import global_position, with_position
from ..schemas import LATEST_COLUMNS
from ..session import written_once


def _check_limit(limit: int) -> int:
    if not isinstance(limit, int) or limit < 1:
        raise ValueError(f"limit must be a positive integer, got {limit!r}")
    return limit


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int, out: str = "rank") -> DataFrame:
    """Rows ranked 1..limit within each key by ``order`` (ties broken by ``order`` itself)."""
    _check_limit(limit)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).filter(F.col(out) <= limit)


_READING_VALUES = ["pm25", "pm10", "co2", "temperature", "humidity", "aqi", "anomaly_score", "alert_level",
                   "quality_status", "processed_at", "processing_latency_ms"]


def only(df: DataFrame, **wanted) -> DataFrame:
    """Rows whose columns equal the values given; a None leaves its column free.

    On a table stored by day the day picks the partitions to read, and the key is tested
    inside the Parquet scan.
    """
    for column, value in wanted.items():
        if value is not None:
            df = df.filter(F.col(column) == F.lit(value))
    return df


def device_readings(by_device: DataFrame, limit: int = 100, device_id: str | None = None,
                    day: dt.date | None = None) -> DataFrame:
    """Newest readings of every (device_id, day), or of the one asked for, rank 1 the newest."""
    ranked = top_per_key(only(by_device, device_id=device_id, day=day), ["device_id", "day"], [F.col("ts").desc()], limit)
    return ranked.select("device_id", "day", "rank", "ts", "location_id", *_READING_VALUES)


def location_readings(by_location: DataFrame, limit: int = 100, location_id: str | None = None,
                      day: dt.date | None = None) -> DataFrame:
    """Newest readings of every (location_id, day), or of the one asked for, ties by device_id ascending."""
    ranked = top_per_key(only(by_location, location_id=location_id, day=day), ["location_id", "day"],
                         [F.col("ts").desc(), F.col("device_id").asc()], limit)
    return ranked.select("location_id", "day", "rank", "ts", "device_id", *_READING_VALUES)


def device_alerts(alerts: DataFrame, limit: int = 20, device_id: str | None = None,
                  day: dt.date | None = None) -> DataFrame:
    """Newest alerts of every (device_id, day), or of the one asked for, ties by alert_type ascending."""
    ranked = top_per_key(only(alerts, device_id=device_id, day=day), ["device_id", "day"],
                         [F.col("ts").desc(), F.col("alert_type").asc()], limit)
    return ranked.select("device_id", "day", "rank", "ts", "alert_type", "location_id", "alert_level", "message",
                         "metric", "metric_value", "threshold", "anomaly_score")


def device_aggregates(windows: DataFrame, limit: int = 30, device_id: str | None = None,
                      day: dt.date | None = None) -> DataFrame:
    """Newest window statistics of every (device_id, day), or of the one asked for, ties by location_id ascending."""
    ranked = top_per_key(only(windows, device_id=device_id, day=day), ["device_id", "day"],
                         [F.col("window_start").desc(), F.col("location_id").asc()], limit)
    return ranked.select("device_id", "day", "rank", "window_start", "window_end", "location_id", "sample_count",
                         "avg_pm25", "avg_pm10", "avg_co2", "avg_temperature", "avg_humidity", "avg_aqi", "max_aqi")


def latest_reading(latest: DataFrame, ids: DataFrame | None = None, id_column: str = "device_id") -> DataFrame:
    """Current reading of the requested devices (all when ``ids`` is None); unknown ids give no row."""
    rows = latest.select(*LATEST_COLUMNS)
    if ids is None:
        return rows
    wanted = ids.select(F.col(id_column).alias("device_id")).filter(F.col("device_id").isNotNull())
    return rows.join(wanted, "device_id", "left_semi")


def list_devices(devices: DataFrame, location_id: str | None = None, ids: Sequence[str] | None = None) -> DataFrame:
    """Devices numbered by name (binary order, then device_id) overall and within their station.

    Only those at ``location_id`` or among ``ids`` are listed and numbered, where given.
    """
    devices = only(devices, location_id=location_id)
    if ids is not None:
        devices = devices.filter(F.col("device_id").isin(*ids))
    ranked = global_position(devices, ["name", "device_id"], "position")
    w = Window.partitionBy("location_id").orderBy("name", "device_id")
    return ranked.withColumn("station_position", F.row_number().over(w)).select(
        "device_id", "position", "station_position", "name", "external_id", "location_id", "status", "metrics",
        "installed_at", "last_seen_at",
    )


def list_locations(stations: DataFrame, ids: Sequence[str] | None = None) -> DataFrame:
    """Stations, or those among ``ids``, numbered by name (binary order, then location_id)."""
    if ids is not None:
        stations = stations.filter(F.col("location_id").isin(*ids))
    return global_position(stations, ["name", "location_id"], "position").select(
        "location_id", "position", "name", "description", "latitude", "longitude", "address", "city", "country",
    )


def reading_series(by_device: DataFrame) -> DataFrame:
    """Trend series per device, oldest first: aqi, pm25 and CO2 in tens (rounded half up)."""
    base = written_once(by_device.select("device_id", "ts", "aqi", "pm25", "co2")).withColumn(
        "_bucket", F.date_trunc("hour", "ts")
    )
    numbered = with_position(base, ["device_id"], ["ts"], "_bucket", "position")
    return numbered.select("device_id", "position", "ts", "aqi", "pm25",
                           js_round(F.col("co2") / F.lit(10.0)).cast("bigint").alias("co2_tens"))


def aggregate_series(windows: DataFrame) -> DataFrame:
    """Trend series of window statistics per device, oldest first."""
    base = written_once(windows.select("device_id", "location_id", "window_start", "avg_aqi", "max_aqi")).withColumn(
        "_bucket", F.date_trunc("hour", "window_start")
    )
    numbered = with_position(base, ["device_id"], ["window_start", "location_id"], "_bucket", "position")
    return numbered.select("device_id", "position", "location_id", "window_start",
                           js_round("avg_aqi").cast("bigint").alias("avg_aqi_rounded"), "max_aqi")


# Public (camelCase) names of the stored columns, per exported table.
_API_NAMES = {
    "device_id": "deviceId", "location_id": "locationId", "ts": "timestamp", "anomaly_score": "anomalyScore",
    "alert_level": "alertLevel", "quality_status": "qualityStatus", "processed_at": "processedAt",
    "processing_latency_ms": "processingLatencyMs", "alert_type": "alertType", "metric_value": "metricValue",
    "window_start": "windowStart", "window_end": "windowEnd", "sample_count": "sampleCount",
    "avg_pm25": "avgPm25", "avg_pm10": "avgPm10", "avg_co2": "avgCo2", "avg_temperature": "avgTemperature",
    "avg_humidity": "avgHumidity", "avg_aqi": "avgAqi", "max_aqi": "maxAqi", "updated_at": "updatedAt",
    "batch_id": "batchId", "records_processed": "recordsProcessed", "invalid_records": "invalidRecords",
    "alerts_generated": "alertsGenerated", "avg_latency_ms": "avgLatencyMs", "max_latency_ms": "maxLatencyMs",
}


def _api(df: DataFrame, columns: Sequence[str], overrides: dict | None = None) -> DataFrame:
    overrides = overrides or {}
    return df.select(*[overrides.get(c, F.col(c)).alias(_API_NAMES.get(c, c)) for c in columns])


def to_api_shape(df: DataFrame, kind: str) -> DataFrame:
    """Export readings, alerts, aggregates or metrics under their public camelCase names."""
    if kind == "readings":
        cols = ["device_id", "location_id", "ts", "pm25", "pm10", "co2", "temperature", "humidity", "aqi",
                "anomaly_score", "alert_level", "quality_status", "processed_at", "processing_latency_ms"]
        return _api(df, cols, {"processing_latency_ms": F.coalesce(F.col("processing_latency_ms").cast("double"),
                                                                   F.lit(0.0))})
    if kind == "alerts":
        cols = ["device_id", "location_id", "ts", "alert_level", "alert_type", "message", "metric", "metric_value",
                "threshold", "anomaly_score"]
        return _api(df, cols)
    if kind == "aggregates":
        cols = ["device_id", "location_id", "window_start", "window_end", "sample_count", "avg_pm25", "avg_pm10",
                "avg_co2", "avg_temperature", "avg_humidity", "avg_aqi", "max_aqi"]
        return _api(df, cols)
    if kind == "metrics":
        cols = ["updated_at", "batch_id", "records_processed", "invalid_records", "alerts_generated",
                "avg_latency_ms", "max_latency_ms"]
        return _api(df, cols, {"max_latency_ms": F.col("max_latency_ms").cast("double")})
    raise ValueError(f"unknown export kind {kind!r}")


_HISTORY_VALUES = ["location_id", "pm25", "pm10", "co2", "temperature", "humidity", "aqi"]


def merge_history(current: DataFrame, incoming: DataFrame, keep: int = 60) -> DataFrame:
    """Union two histories per device; incoming wins on (device_id, ts); keep the newest ``keep``.

    Kept rows are numbered by ts ascending (position 1 the oldest kept).
    """
    _check_limit(keep)
    both = current.select("device_id", "ts", *_HISTORY_VALUES).withColumn("source", F.lit("current")).unionByName(
        incoming.select("device_id", "ts", *_HISTORY_VALUES).withColumn("source", F.lit("incoming"))
    )
    # One row per (device_id, ts): incoming first, then any stored copy.
    pref = F.when(F.col("source") == "incoming", 1).otherwise(0)
    packed = F.struct(pref.alias("_p"), *[F.col(c) for c in ("source", *_HISTORY_VALUES)])
    dedup = both.groupBy("device_id", "ts").agg(F.max(packed).alias("_b")).select(
        "device_id", "ts", *[F.col(f"_b.{c}").alias(c) for c in ("source", *_HISTORY_VALUES)]
    )
    newest = top_per_key(dedup, ["device_id"], [F.col("ts").desc()], keep, "_newest")
    kept = Window.partitionBy("device_id")
    return newest.withColumn("position", (F.count(F.lit(1)).over(kept) - F.col("_newest") + 1).cast("int")).select(
        "device_id", "position", "ts", "source", *_HISTORY_VALUES
    )


def merge_latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per device, the incoming reading when it is not older than the current one, else the current.

    ``current`` and ``incoming`` hold at most one row per device. A device present on
    one side only keeps that side's row.
    """
    cols = ["location_id", "ts", "pm25", "pm10", "co2", "temperature", "humidity", "aqi", "alert_level"]
    c = current.select("device_id", *[F.col(x).alias(f"c_{x}") for x in cols], F.lit(True).alias("_hc"))
    i = incoming.select("device_id", *[F.col(x).alias(f"i_{x}") for x in cols], F.lit(True).alias("_hi"))
    j = c.join(i, "device_id", "full_outer")
    take_in = F.col("_hi").isNotNull() & (F.col("_hc").isNull() | (F.col("i_ts") >= F.col("c_ts")))
    return j.select(
        "device_id",
        F.when(take_in, F.lit("incoming")).otherwise(F.lit("current")).alias("source"),
        *[F.when(take_in, F.col(f"i_{x}")).otherwise(F.col(f"c_{x}")).alias(x) for x in cols],
    )


def recent_alerts(stored: DataFrame, live: DataFrame, keep: int = 5) -> DataFrame:
    """The ``keep`` newest alerts per device from the stored log and the live feed.

    Live alerts are padded as AIR_QUALITY / AQI with zero value, threshold and score;
    for the same (device_id, ts) the stored alert wins.
    """
    _check_limit(keep)
    s = stored.select("device_id", "ts", "alert_level", "message", "alert_type", "metric", "metric_value",
                      "threshold", "anomaly_score", F.lit("stored").alias("source"), F.lit(1).alias("_p"))
    lv = live.select(
        "device_id", "ts", "alert_level", "message", F.lit("AIR_QUALITY").alias("alert_type"),
        F.lit("AQI").alias("metric"), F.lit(0.0).alias("metric_value"), F.lit(0.0).alias("threshold"),
        F.lit(0.0).alias("anomaly_score"), F.lit("live").alias("source"), F.lit(0).alias("_p"),
    )
    vals = ["source", "alert_level", "message", "alert_type", "metric", "metric_value", "threshold", "anomaly_score"]
    dedup = (
        s.unionByName(lv).groupBy("device_id", "ts")
        .agg(F.max(F.struct("_p", *vals)).alias("_b"))
        .select("device_id", "ts", *[F.col(f"_b.{c}").alias(c) for c in vals])
    )
    ranked = top_per_key(dedup, ["device_id"], [F.col("ts").desc()], keep)
    return ranked.select("device_id", "rank", "ts", *vals)


_PAGE_MEASURES = ["pm25", "pm10", "co2", "temperature", "humidity", "aqi"]


def device_page(readings: DataFrame, alerts: DataFrame, windows: DataFrame, device_id: str, day: dt.date,
                limit: int = 60) -> DataFrame:
    """One device on one day: its newest readings, alerts and window statistics, position 1 the newest.

    The three stored tables are read for that day alone; columns a section lacks are NULL.
    """
    shown = device_readings(readings, limit, device_id, day).select(
        F.lit("reading").alias("section"), F.col("rank").alias("position"), "ts", "location_id",
        *_PAGE_MEASURES[:-1], F.col("aqi").cast("double").alias("aqi"), "anomaly_score", "alert_level",
        F.lit(None).cast("string").alias("message"), F.lit(None).cast("bigint").alias("sample_count"),
        F.lit(None).cast("int").alias("max_aqi"),
    )
    raised = device_alerts(alerts, limit, device_id, day).select(
        F.lit("alert").alias("section"), F.col("rank").alias("position"), "ts", "location_id",
        F.col("metric_value").alias("aqi"), "anomaly_score", "alert_level", "message",
    )
    averaged = device_aggregates(windows, limit, device_id, day).select(
        F.lit("window").alias("section"), F.col("rank").alias("position"), F.col("window_start").alias("ts"), "location_id",
        *[F.col(f"avg_{m}").alias(m) for m in _PAGE_MEASURES], "sample_count", "max_aqi",
    )
    return shown.unionByName(raised, allowMissingColumns=True).unionByName(averaged, allowMissingColumns=True)


def station_page(devices: DataFrame, latest: DataFrame, readings: DataFrame, location_id: str, day: dt.date,
                 limit: int = 100) -> DataFrame:
    """One station on one day: all devices registered there by name, and the newest readings taken there.

    A device shows its latest reading, whatever its day or station; without one its level is NORMAL.
    """
    by_name = Window.partitionBy("location_id").orderBy("name", "device_id")
    here = only(devices, location_id=location_id).withColumn("position", F.row_number().over(by_name))
    state = latest.select("device_id", "ts", *_PAGE_MEASURES, "alert_level")
    registered = here.select("position", "device_id", F.col("name").alias("device_name"), "status").join(
        state, "device_id", "left"
    ).select(
        F.lit("device").alias("section"), "position", "device_id", "device_name", "status", "ts", *_PAGE_MEASURES,
        F.coalesce("alert_level", F.lit(NORMAL)).alias("alert_level"),
    )
    taken = location_readings(readings, limit, location_id, day).select(
        F.lit("reading").alias("section"), F.col("rank").alias("position"), "device_id", "ts", *_PAGE_MEASURES, "alert_level",
    )
    return registered.unionByName(taken, allowMissingColumns=True)
