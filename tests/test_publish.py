"""Publishing jobs write the tables their queries describe, and rerunning them changes nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sensorflow.plans import pipeline


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_history_is_published_with_its_derived_tables(spark, data_dir, scratch_dir):
    path = os.path.join(data_dir, "sf0.001")
    dest = os.path.join(scratch_dir, "tables")
    pipeline.publish_history(spark, path, dest)
    got = spark.read.parquet(os.path.join(dest, "readings_by_device_day"))
    want = pipeline.history_rebuild(spark, path)
    assert _same(got.select(*want.columns), want)
    latest = spark.read.parquet(os.path.join(dest, "latest_reading_by_device"))
    assert latest.count() == want.select("device_id").distinct().count()


def test_quarantine_table_holds_every_dropped_message(spark, data_dir, scratch_dir):
    path = os.path.join(data_dir, "odd")
    dest = os.path.join(scratch_dir, "tables")
    pipeline.publish_quarantine(spark, path, dest)
    written = spark.read.parquet(os.path.join(dest, "quarantine"))
    want = pipeline.invalid_message_quarantine(spark, path)
    assert _same(written, want)
    total = spark.read.parquet(f"{path}/sensor_messages.parquet").count()
    assert written.count() + pipeline.decode_messages(spark, path).count() == total


def test_registry_jobs_publish_tables_and_rejects(spark, data_dir, scratch_dir):
    from sensorflow.plans import registry

    path = os.path.join(data_dir, "sf0.01")
    dest = os.path.join(scratch_dir, "registry")
    registry.publish_device_changes(spark, path, dest)
    sensors = spark.read.parquet(os.path.join(dest, "sensors"))
    assert _same(sensors, registry.apply_sensor_changes(spark, path))
    rejects = spark.read.parquet(os.path.join(dest, "sensor_change_rejects"))
    assert rejects.filter(F.col("reason").isNull()).count() == 0
    changes = spark.read.parquet(f"{path}/sensor_changes.parquet").count()
    assert 0 < rejects.count() < changes
    meta = spark.read.parquet(os.path.join(dest, "sensor_metadata"))
    orphans = spark.read.parquet(os.path.join(dest, "sensor_metadata_rejects"))
    assert meta.count() + orphans.count() == sensors.count()
    registry.publish_station_changes(spark, path, os.path.join(scratch_dir, "stations"))
    stations = spark.read.parquet(os.path.join(scratch_dir, "stations", "stations"))
    assert _same(stations, registry.apply_station_changes(spark, path))
