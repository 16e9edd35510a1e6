"""Registry maintenance jobs: apply device and station change requests, sync an external listing.

Each job returns its main result; the registry writers below publish the new tables and
the rejected requests (with change_id and reason) to a destination folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import fleet as fl
from ..operators import registry as rg
from ..session import job_folder, prepare
from ..sources.inputs import read_input, table_path


def _inputs(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    prepare(spark)
    return [read_input(spark, folder, t) for t in tables]


def add_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every device create request, with the values it stores."""
    devices, changes, stations = _inputs(spark, folder, "sensors", "sensor_changes", "stations")
    return rg.add_devices_report(devices, changes, stations)


def add_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every station create request, with trimmed values."""
    stations, changes = _inputs(spark, folder, "stations", "station_changes")
    return rg.add_locations_report(stations, changes)


def patch_devices(spark: SparkSession, folder: str) -> DataFrame:
    """The device table after applying update requests in order."""
    devices, changes, stations = _inputs(spark, folder, "sensors", "sensor_changes", "stations")
    return rg.patch_devices(devices, changes, stations)[0]


def patch_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The station table after applying update requests in order."""
    stations, changes = _inputs(spark, folder, "stations", "station_changes")
    return rg.apply_station_changes(stations, changes.filter(F.col("op") == "update"))[1]


def remove_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Registered devices named by remove requests, as they were."""
    devices, changes = _inputs(spark, folder, "sensors", "sensor_changes")
    return rg.remove_from_dimension(devices, changes.filter(F.col("op") == "remove"), "device_id")[0]


def remove_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations named by remove requests, as they were; their devices stay."""
    stations, changes = _inputs(spark, folder, "stations", "station_changes")
    return rg.remove_from_dimension(stations, changes.filter(F.col("op") == "remove"), "location_id")[0]


def apply_sensor_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The device table after applying every create, update and remove request in order."""
    devices, changes, stations = _inputs(spark, folder, "sensors", "sensor_changes", "stations")
    return rg.apply_device_changes(devices, changes, stations)[1]


def apply_station_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The station table after applying every station request in order."""
    stations, changes = _inputs(spark, folder, "stations", "station_changes")
    return rg.apply_station_changes(stations, changes)[1]


def sync_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Per external id of the listing: the device it maps to after an idempotent load."""
    feed, stations, devices = _inputs(spark, folder, "registry_feed", "stations", "sensors")
    return rg.sync_registry(feed, stations, devices, "2026-03-05T00:00:00Z")[0]


def refresh_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole registry job: publish stations, devices, metadata and rejects; return the metadata."""
    root = job_folder(spark, "refresh_registry")
    publish_refreshed_registry(spark, folder, root)
    return spark.read.parquet(table_path(root, "sensor_metadata")).select("external_id", "device_id", "name", "location_id",
                                                                           "location_name", "status", "metrics", "installed_at", "last_seen_at", "updated_at")


def registry_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Registry defects: orphans, out-of-enum values, untrimmed text, duplicate station names."""
    devices, stations = _inputs(spark, folder, "sensors", "stations")
    return rg.registry_integrity_report(devices, stations)


def publish_device_changes(spark: SparkSession, folder: str, dest: str) -> None:
    """Apply a day's device requests and write the registry, its rejects and the metadata."""
    devices, changes, stations = _inputs(spark, folder, "sensors", "sensor_changes", "stations")
    outcomes, registry = rg.apply_device_changes(devices, changes, stations)
    registry.write.mode("overwrite").parquet(os.path.join(dest, "sensors"))
    outcomes.filter(~F.col("accepted")).select("change_id", "device_id", "reason").write.mode("overwrite").parquet(
        os.path.join(dest, "sensor_change_rejects"))
    meta, orphans = fl.sensor_metadata(spark.read.parquet(os.path.join(dest, "sensors")), stations)
    meta.write.mode("overwrite").parquet(os.path.join(dest, "sensor_metadata"))
    orphans.write.mode("overwrite").parquet(os.path.join(dest, "sensor_metadata_rejects"))


def publish_registry_sync(spark: SparkSession, folder: str, dest: str) -> None:
    """Load the external listing and write both registries and the metadata; a rerun on the result changes nothing."""
    feed, stations, devices = _inputs(spark, folder, "registry_feed", "stations", "sensors")
    _, new_stations, new_devices = rg.sync_registry(feed, stations, devices, "2026-03-05T00:00:00Z")
    written = []
    for name, rows in (("sensors", new_devices), ("stations", new_stations)):
        path = table_path(dest, name)
        rows.write.mode("overwrite").parquet(path)
        written.append(spark.read.parquet(path))
    meta, orphans = fl.sensor_metadata(*written)
    meta.write.mode("overwrite").parquet(table_path(dest, "sensor_metadata"))
    orphans.write.mode("overwrite").parquet(table_path(dest, "sensor_metadata_rejects"))


def publish_station_changes(spark: SparkSession, folder: str, dest: str) -> None:
    """Apply station requests and write the registry, its rejects and refreshed metadata names."""
    stations, changes, devices = _inputs(spark, folder, "stations", "station_changes", "sensors")
    outcomes, registry = rg.apply_station_changes(stations, changes)
    registry.write.mode("overwrite").parquet(os.path.join(dest, "stations"))
    outcomes.filter(~F.col("accepted")).select("change_id", "location_id", "reason").write.mode("overwrite").parquet(
        os.path.join(dest, "station_change_rejects"))
    meta, _ = fl.sensor_metadata(devices, spark.read.parquet(os.path.join(dest, "stations")))
    meta.write.mode("overwrite").parquet(os.path.join(dest, "sensor_metadata"))


def publish_refreshed_registry(spark: SparkSession, folder: str, dest: str) -> None:
    """Replay the change requests, load the external listing, and write the result to ``dest``.

    Tables: stations, sensors, sensor_metadata, orphans (devices without a registered station)
    and rejects (requests turned down, with reasons). The metadata is made from the registries
    as written, so that the three agree; it is written last.
    """
    stations, devices, station_changes, device_changes, feed = _inputs(
        spark, folder, "stations", "sensors", "station_changes", "sensor_changes", "registry_feed")
    tables = rg.refresh_registry(stations, devices, station_changes, device_changes, feed)
    for name in ("stations", "sensors", "rejects"):
        tables[name].write.mode("overwrite").parquet(table_path(dest, name))
    written = (spark.read.parquet(table_path(dest, name)) for name in ("sensors", "stations"))
    for name, rows in zip(("sensor_metadata", "orphans"), fl.sensor_metadata(*written)):
        rows.write.mode("overwrite").parquet(table_path(dest, name))
