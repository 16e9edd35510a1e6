"""Fleet and station views: registry joined with stations and with each device's current reading.

These are set-based joins between dimension-sized tables (devices, stations) and the
per-device current state; Catalyst picks broadcast or sort-merge by the measured size.
The only explicit broadcasts are of one-row aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import CRITICAL, NORMAL, UNKNOWN_LOCATION_NAME, WARNING
from ..functions.columns import place_label, severity_name, severity_rank

UNKNOWN_STATION = "unknown location"


def sensor_metadata(devices: DataFrame, stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each device with its station's name; devices whose station is missing are rejected.

    Returns ``(metadata, rejects)``; rejects hold ``device_id`` and ``reason``.
    """
    names = stations.select("location_id", F.col("name").alias("location_name"))
    meta = devices.join(names, "location_id", "inner").select(
        "device_id", "external_id", "name", "location_id", "location_name", "status",
        F.array_sort(F.array_distinct("metrics")).alias("metrics"),
        "installed_at", "last_seen_at", "updated_at",
    )
    rejects = devices.join(names, "location_id", "left_anti").select(
        "device_id", F.lit(UNKNOWN_STATION).alias("reason")
    )
    return meta, rejects


def with_last_seen(metadata: DataFrame, latest: DataFrame) -> DataFrame:
    """Metadata with last_seen_at / updated_at advanced by each device's latest reading.

    A device with a reading but no metadata row gets one holding only the device id and
    these two times.
    """
    r = latest.select("device_id", F.col("ts").alias("_ts"), F.col("processed_at").alias("_pa"))
    j = metadata.join(r, "device_id", "full_outer")
    return j.select(
        "device_id", "external_id", "name", "location_id", "location_name", "status", "metrics", "installed_at",
        F.greatest("last_seen_at", "_ts").alias("last_seen_at"),
        F.greatest("updated_at", "_pa").alias("updated_at"),
    )


def device_status(devices: DataFrame, stations: DataFrame, latest: DataFrame) -> DataFrame:
    """Every registered device with its station name and latest reading, if any."""
    names = stations.select("location_id", F.col("name").alias("location_name"))
    r = latest.select("device_id", "ts", "pm25", "pm10", "co2", "temperature", "humidity", "aqi",
                      F.col("alert_level").alias("_lv"))
    return (
        devices.join(names, "location_id", "left").join(r, "device_id", "left")
        .select(
            "device_id", "name", "status", "location_id",
            F.coalesce("location_name", F.lit(UNKNOWN_LOCATION_NAME)).alias("location_name"),
            "ts", "pm25", "pm10", "co2", "temperature", "humidity", "aqi",
            F.coalesce("_lv", F.lit(NORMAL)).alias("alert_level"),
        )
    )


def station_sensors(stations: DataFrame, devices: DataFrame, latest: DataFrame,
                    ids: Sequence[str] | None = None) -> DataFrame:
    """Per station (or those among ``ids``), its registered devices with their latest values and a place label."""
    if ids is not None:
        stations = stations.filter(F.col("location_id").isin(*ids))
    s = stations.select("location_id", F.col("name").alias("station_name"), place_label().alias("place"))
    d = devices.select("device_id", F.col("name").alias("device_name"), "location_id")
    r = latest.select("device_id", "ts", "aqi", "pm25", "co2", "temperature", F.col("alert_level").alias("_lv"))
    return (
        s.join(d, "location_id", "inner").join(r, "device_id", "left")
        .select("location_id", "station_name", "place", "device_id", "device_name", "ts", "aqi", "pm25", "co2",
                "temperature", F.coalesce("_lv", F.lit(NORMAL)).alias("alert_level"))
    )


def station_health(stations: DataFrame, devices: DataFrame, latest: DataFrame) -> DataFrame:
    """Per station: registered device count and the worst latest level among its devices."""
    levels = devices.select("device_id", "location_id").join(
        latest.select("device_id", "alert_level"), "device_id", "left"
    )
    per_station = levels.groupBy("location_id").agg(
        F.count("device_id").alias("device_count"), F.max(severity_rank("alert_level")).alias("_worst")
    )
    return stations.select("location_id", "name").join(per_station, "location_id", "left").select(
        "location_id", "name",
        F.coalesce("device_count", F.lit(0)).cast("bigint").alias("device_count"),
        severity_name(F.coalesce("_worst", F.lit(0))).alias("worst_level"),
    )


def fleet_summary(stations: DataFrame, devices: DataFrame, latest: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row: stations, devices, alerting devices and the rounded latency of the last batch."""
    a = stations.agg(F.count(F.lit(1)).alias("stations"))
    b = devices.agg(F.count(F.lit(1)).alias("devices"))
    c = latest.agg(F.count_if(F.col("alert_level").isin(WARNING, CRITICAL)).alias("alerting_devices"))
    last = metrics.agg(F.max_by("avg_latency_ms", "batch_id").alias("_lat"))
    return (
        a.crossJoin(F.broadcast(b)).crossJoin(F.broadcast(c)).crossJoin(F.broadcast(last))
        .select(
            F.col("stations").cast("bigint"), F.col("devices").cast("bigint"),
            F.col("alerting_devices").cast("bigint"),
            F.floor(F.col("_lat") + F.lit(0.5)).cast("bigint").alias("last_batch_latency_ms"),
        )
    )


def station_extent(stations: DataFrame, pad: float = 0.01) -> DataFrame:
    """Padded bounding box of all station coordinates; 0..1 on both axes with no stations."""
    box = stations.agg(
        F.min("latitude").alias("a"), F.max("latitude").alias("b"),
        F.min("longitude").alias("c"), F.max("longitude").alias("d"),
        F.count(F.lit(1)).alias("n"),
    )
    empty = F.col("n") == 0
    return box.select(
        F.when(empty, F.lit(0.0)).otherwise(F.col("a") - pad).alias("min_latitude"),
        F.when(empty, F.lit(1.0)).otherwise(F.col("b") + pad).alias("max_latitude"),
        F.when(empty, F.lit(0.0)).otherwise(F.col("c") - pad).alias("min_longitude"),
        F.when(empty, F.lit(1.0)).otherwise(F.col("d") + pad).alias("max_longitude"),
    )


def station_positions(stations: DataFrame, pad: float = 0.01) -> DataFrame:
    """Each station's (x, y) on a 12..88 map grid, min-max scaled within the padded box."""
    box = station_extent(stations, pad)
    span_lon = F.greatest(F.col("max_longitude") - F.col("min_longitude"), F.lit(0.001))
    span_lat = F.greatest(F.col("max_latitude") - F.col("min_latitude"), F.lit(0.001))
    return stations.crossJoin(F.broadcast(box)).select(
        "location_id",
        (F.lit(12.0) + (F.col("longitude") - F.col("min_longitude")) / span_lon * F.lit(76.0)).alias("x"),
        (F.lit(88.0) - (F.col("latitude") - F.col("min_latitude")) / span_lat * F.lit(76.0)).alias("y"),
    )


def station_map(stations: DataFrame, devices: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per station: name, place label, map position, device count and worst level."""
    pos = station_positions(stations)
    health = station_health(stations, devices, latest).select("location_id", "device_count", "worst_level")
    return (
        stations.select("location_id", "name", place_label().alias("place"))
        .join(pos, "location_id").join(health, "location_id")
        .select("location_id", "name", "place", "x", "y", "device_count", "worst_level")
    )


def station_latest_rollup(stations: DataFrame, devices: DataFrame, latest: DataFrame) -> DataFrame:
    """Per station, mean and peak AQI over the latest readings of its registered devices."""
    placed = devices.select("device_id", "location_id").distinct()
    rolled = placed.join(latest.select("device_id", "aqi", "ts"), "device_id").groupBy("location_id").agg(
        F.count(F.lit(1)).alias("reporting_devices"), F.avg(F.col("aqi").cast("double")).alias("mean_aqi"),
        F.max("aqi").alias("peak_aqi"), F.max("ts").alias("last_ts"),
    )
    return stations.select("location_id", "name", "latitude", "longitude").join(rolled, "location_id", "left").select(
        "location_id", "name", "latitude", "longitude", F.coalesce("reporting_devices", F.lit(0)).alias("reporting_devices"),
        "mean_aqi", "peak_aqi", "last_ts",
    )
