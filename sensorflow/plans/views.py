"""Jobs answering read-side questions: lookups, exports, trend series, fleet and station views,
and operational reports. Each takes ``(spark, folder)`` and returns a lazy DataFrame."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import fleet as fl
from ..operators import readings as rd
from ..operators import reports as rp
from ..operators import serving as sv
from ..operators import windows as wn
from ..operators.enrich import valid_readings
from ..session import job_folder, prepare, written_once
from ..sources.inputs import read_input, spread
from ..sources.messages import decode_readings
from ..sources.store import read_declared, write_partitioned
from ..streaming import changes as ch
from .pipeline import decoded, enriched, hourly_station_rollup, upsert_readings


def _inputs(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    prepare(spark)
    return [read_input(spark, folder, t) for t in tables]


def _latest(spark, folder):
    return rd.latest_per_device(enriched(spark, folder))


# ---- lookups -------------------------------------------------------------------------

def device_readings(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """Newest readings of every device on every day, limited per device and day."""
    return sv.device_readings(rd.readings_by_device_day(enriched(spark, folder)), limit)


def location_readings(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """Newest readings at every station on every day, limited per station and day."""
    return sv.location_readings(rd.readings_by_location_day(enriched(spark, folder)), limit)


def device_alerts(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """Newest alerts of every device on every day, limited per device and day."""
    return sv.device_alerts(rd.alerts_by_device_day(enriched(spark, folder)), limit)


def device_aggregates(spark: SparkSession, folder: str, limit: int = 30) -> DataFrame:
    """Newest window statistics of every device on every day, limited per device and day."""
    return sv.device_aggregates(wn.rolling_stats(valid_readings(enriched(spark, folder))), limit)


def latest_reading_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Current reading of every device that clients subscribe to."""
    (subs,) = _inputs(spark, folder, "subscriptions")
    return sv.latest_reading(_latest(spark, folder), subs)


def list_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Registered devices in name order, overall and per station."""
    (devices,) = _inputs(spark, folder, "sensors")
    return sv.list_devices(devices)


def list_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations in name order."""
    (stations,) = _inputs(spark, folder, "stations")
    return sv.list_locations(stations)


# ---- exports and series ----------------------------------------------------------------

def api_reading_export(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings under their public camelCase names."""
    (stored,) = _inputs(spark, folder, "stored_readings")
    return sv.to_api_shape(stored, "readings")


def api_alert_export(spark: SparkSession, folder: str) -> DataFrame:
    """The alert log under its public camelCase names."""
    return sv.to_api_shape(rd.alerts_by_device_day(enriched(spark, folder)), "alerts")


def api_aggregate_export(spark: SparkSession, folder: str) -> DataFrame:
    """Window statistics under their public camelCase names."""
    return sv.to_api_shape(wn.rolling_stats(valid_readings(enriched(spark, folder))), "aggregates")


def api_metrics_export(spark: SparkSession, folder: str) -> DataFrame:
    """The current batch metrics row under its public names."""
    return sv.to_api_shape(rd.latest_metrics(rd.batch_metrics(enriched(spark, folder))), "metrics")


def reading_series(spark: SparkSession, folder: str) -> DataFrame:
    """Trend series of every device, oldest first."""
    return sv.reading_series(rd.readings_by_device_day(enriched(spark, folder)))


def aggregate_series(spark: SparkSession, folder: str) -> DataFrame:
    """Trend series of window statistics per device, oldest first."""
    return sv.aggregate_series(wn.rolling_stats(valid_readings(enriched(spark, folder))))


def merge_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored and fresh histories merged per device, keeping the newest sixty."""
    (stored,) = _inputs(spark, folder, "stored_readings")
    return sv.merge_history(stored, rd.readings_by_device_day(enriched(spark, folder)), 60)


def merge_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Stored latest state merged with the fresh one, never moving back in time."""
    (stored,) = _inputs(spark, folder, "stored_readings")
    current = rd.keep_last(stored, ["device_id"], ["ts"])
    return sv.merge_latest(current, _latest(spark, folder))


def recent_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The five most recent alerts per device from the stored log and the live feed."""
    e = written_once(valid_readings(enriched(spark, folder)))
    live = ch.live_alerts(ch.reading_changes_batch(e))
    return sv.recent_alerts(rd.alerts_by_device_day(e), live, 5)


# ---- fleet and stations -----------------------------------------------------------------

def sensor_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Each registered device with its station's name."""
    devices, stations = _inputs(spark, folder, "sensors", "stations")
    return fl.sensor_metadata(devices, stations)[0]


def sensor_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Device metadata with last-seen times advanced by the latest readings."""
    devices, stations = _inputs(spark, folder, "sensors", "stations")
    return fl.with_last_seen(fl.sensor_metadata(devices, stations)[0], _latest(spark, folder))


def device_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered device with its station name and latest reading."""
    devices, stations = _inputs(spark, folder, "sensors", "stations")
    return fl.device_status(devices, stations, _latest(spark, folder))


def station_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, its devices with their latest values and a place label."""
    devices, stations = _inputs(spark, folder, "sensors", "stations")
    return fl.station_sensors(stations, devices, _latest(spark, folder))


def station_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: device count and worst latest alert level."""
    devices, stations = _inputs(spark, folder, "sensors", "stations")
    return fl.station_health(stations, devices, _latest(spark, folder))


def fleet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row fleet overview."""
    devices, stations = _inputs(spark, folder, "sensors", "stations")
    e = written_once(enriched(spark, folder))
    return fl.fleet_summary(stations, devices, rd.latest_per_device(e), rd.batch_metrics(e))


def station_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Padded bounding box of all stations."""
    (stations,) = _inputs(spark, folder, "stations")
    return fl.station_extent(stations)


def station_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's scaled map position."""
    (stations,) = _inputs(spark, folder, "stations")
    return fl.station_positions(stations)


def station_map(spark: SparkSession, folder: str) -> DataFrame:
    """The map view of every station in one table."""
    devices, stations = _inputs(spark, folder, "sensors", "stations")
    return fl.station_map(stations, devices, _latest(spark, folder))


# ---- reports ----------------------------------------------------------------------------

def silent_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Registered devices with no reading in the hour before 2026-03-05T00:00Z."""
    (devices,) = _inputs(spark, folder, "sensors")
    return rp.silent_devices(devices, _latest(spark, folder), "2026-03-05T00:00:00Z", 3600)


def inactive_devices_reporting(spark: SparkSession, folder: str) -> DataFrame:
    """Devices not ACTIVE in the registry that still send valid readings."""
    (devices,) = _inputs(spark, folder, "sensors")
    return rp.inactive_devices_reporting(devices, rd.readings_by_device_day(enriched(spark, folder)))


def device_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and day: readings, level mix, mean and peak AQI."""
    return rp.device_daily_summary(rd.readings_by_device_day(enriched(spark, folder)))


def station_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and day: readings, devices, alert share and PM levels."""
    return rp.station_daily_summary(rd.readings_by_location_day(enriched(spark, folder)))


def device_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Where devices report from, compared with their registered station."""
    (devices,) = _inputs(spark, folder, "sensors")
    return rp.device_relocations(devices, rd.readings_by_device_day(enriched(spark, folder)))


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps over ten minutes between a device's consecutive valid readings."""
    return rp.reading_gaps(rd.readings_by_device_day(enriched(spark, folder)))


def subscription_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Followers and open subscriptions per device at 2026-03-05T00:00Z."""
    subs, devices = _inputs(spark, folder, "subscriptions", "sensors")
    return rp.subscription_fanout(subs, devices, "2026-03-05T00:00:00Z")


def aqi_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate AQI quantiles per station and day."""
    return rp.aqi_quantiles_approx(rd.readings_by_location_day(enriched(spark, folder)))


def daily_active_devices_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reporting devices per day."""
    return rp.daily_active_devices_approx(decoded(spark, folder))


def top_polluted_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten stations with the highest mean AQI each day."""
    (stations,) = _inputs(spark, folder, "stations")
    return rp.top_polluted_stations(rd.readings_by_location_day(enriched(spark, folder)), stations)


def critical_alert_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty devices with the most critical alerts."""
    return rp.critical_alert_leaders(rd.alerts_by_device_day(enriched(spark, folder)))


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readings delivered more than once, and whether the copies agree."""
    (messages,) = _inputs(spark, folder, "sensor_messages")
    return rp.duplicate_delivery_report(decode_readings(spread(messages), keep=("msg_value",)))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, how late and how out of order readings arrive."""
    return rp.late_arrival_report(decoded(spark, folder))


def device_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Devices whose clocks run ahead of the broker."""
    return rp.device_clock_skew(decoded(spark, folder))


def unregistered_reporters(spark: SparkSession, folder: str) -> DataFrame:
    """Devices that send readings but are not registered."""
    (devices,) = _inputs(spark, folder, "sensors")
    return rp.unregistered_reporters(decoded(spark, folder), devices)


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's alerts grouped into episodes separated by quiet gaps."""
    return rp.alert_episodes(rd.alerts_by_device_day(enriched(spark, folder)))


def station_latest_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and peak AQI of every station's devices, for a map layer."""
    devices, stations = _inputs(spark, folder, "sensors", "stations")
    return fl.station_latest_rollup(stations, devices, _latest(spark, folder))


def sensor_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trend of each measure of each device over its stored and fresh readings."""
    return rp.sensor_drift_report(upsert_readings(spark, folder))


def forecast_station_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly AQI forecasts of every station for 2026-03-04, beside what was measured."""
    return rp.forecast_station_aqi(written_once(hourly_station_rollup(spark, folder)), dt.date(2026, 3, 4))


# ---- pages over the stored tables -----------------------------------------------------------

def _by_day(rows: DataFrame, root: str, name: str, cluster: tuple) -> DataFrame:
    """``rows`` stored by day under ``root``, as ingest keeps them, and read back."""
    path = os.path.join(root, name)
    write_partitioned(rows, path, ("day",), cluster)
    return read_declared(rows.sparkSession, path, rows.schema)


def device_page(spark: SparkSession, folder: str, device_id: str = "65e1c4020000000000000000",
                day: dt.date = dt.date(2026, 3, 3), limit: int = 60) -> DataFrame:
    """Newest readings, alerts and window statistics of one device on one day, from tables stored by day."""
    valid, root = written_once(valid_readings(enriched(spark, folder))), job_folder(spark, "device_page")
    return sv.device_page(
        _by_day(rd.readings_by_device_day(valid), root, "readings", ("device_id", "ts")),
        _by_day(rd.alerts_by_device_day(valid), root, "alerts", ("device_id", "ts")),
        _by_day(wn.rolling_stats(valid), root, "windows", ("device_id", "window_start")),
        device_id, day, limit,
    )


def station_page(spark: SparkSession, folder: str, location_id: str = "65e1c4010000000000000000",
                 day: dt.date = dt.date(2026, 3, 3), limit: int = 100) -> DataFrame:
    """Devices registered at one station and the newest readings taken there on one day."""
    (devices,) = _inputs(spark, folder, "sensors")
    valid, root = written_once(valid_readings(enriched(spark, folder))), job_folder(spark, "station_page")
    stored = _by_day(rd.readings_by_location_day(valid), root, "readings", ("location_id", "-ts", "device_id"))
    return sv.station_page(devices, rd.latest_per_device(valid), stored, location_id, day, limit)
