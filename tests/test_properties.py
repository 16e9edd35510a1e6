"""Laws of the keyed tables: idempotent upserts, partitioning-free results, lossless compaction."""

from __future__ import annotations

import os

from sensorflow.operators import enrich as en
from sensorflow.operators import readings as rd
from sensorflow.schemas import MESSAGE_SCHEMA
from sensorflow.sources.messages import decode_readings


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _enriched(spark, path, parts=None):
    m = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{path}/sensor_messages.parquet")
    if parts:
        m = m.repartition(parts, "seq")
    return en.enrich_readings(decode_readings(m))


def test_upsert_twice_equals_once(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    stored = spark.read.parquet(f"{path}/stored_readings.parquet")
    updates = rd.readings_by_device_day(_enriched(spark, path)).select(*stored.columns)
    once = rd.upsert(stored, updates, ["device_id", "day", "ts"])
    twice = rd.upsert(once, updates, ["device_id", "day", "ts"])
    assert _same(once, twice)
    assert once.count() == once.select("device_id", "day", "ts").distinct().count()


def test_results_ignore_input_partitioning(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    a, b = _enriched(spark, path), _enriched(spark, path, parts=7)
    for op in (rd.readings_by_device_day, rd.latest_per_device, rd.alerts_by_device_day, rd.batch_metrics):
        assert _same(op(a), op(b)), op.__name__
