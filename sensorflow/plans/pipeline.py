"""Jobs of the ingest pipeline: decode, enrich, and the keyed tables derived from the log.

Each job takes ``(spark, folder)``, where ``folder`` holds the service's tables as
``<name>.parquet``, and returns a lazy DataFrame over the whole input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..config import DEFAULT_RULES
from ..operators import enrich as en
from ..operators import readings as rd
from ..operators import windows as wn
from ..schemas import ALERT_SCHEMA, LATEST_COLUMNS, STORED_READING_SCHEMA
from ..session import checkpoint_root, prepare
from ..sources.inputs import read_input, spread
from ..sources.messages import decode_readings as _decode
from ..sources.messages import encode_readings as _encode
from ..sources.messages import quarantine_messages
from ..sources.store import path_exists, read_declared, upsert_partitioned, write_partitioned


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return _decode(spread(read_input(spark, folder, "sensor_messages")))


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    return en.enrich_readings(decoded(spark, folder), clock="arrived_at", rules=DEFAULT_RULES)


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings decoded from the message log; undecodable messages are dropped."""
    return decoded(spark, folder)


def enrich_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded readings with quality status, anomaly score, alert level and latency."""
    return enriched(spark, folder)


def readings_by_device_day(spark: SparkSession, folder: str) -> DataFrame:
    """Stored valid readings keyed by (device_id, day, ts), last write winning."""
    return rd.readings_by_device_day(enriched(spark, folder))


def readings_by_location_day(spark: SparkSession, folder: str) -> DataFrame:
    """Stored valid readings keyed by (location_id, day, ts, device_id), last write winning."""
    return rd.readings_by_location_day(enriched(spark, folder))


def latest_reading_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's newest valid reading by event time."""
    return rd.latest_per_device(enriched(spark, folder))


def latest_reading_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's newest valid reading of the last arrival batch that touched it."""
    return rd.latest_by_arrival(enriched(spark, folder))


def alerts_by_device_day(spark: SparkSession, folder: str) -> DataFrame:
    """Alert log: one alert per stored valid WARNING or CRITICAL reading."""
    return rd.alerts_by_device_day(enriched(spark, folder))


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Processing metrics per arrival batch."""
    return rd.batch_metrics(enriched(spark, folder))


def latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics row of the last processed batch, as metric_id 'latest'."""
    return rd.latest_metrics(rd.batch_metrics(enriched(spark, folder)))


def rolling_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding one-minute statistics every ten seconds over all valid readings."""
    return wn.rolling_stats(en.valid_readings(enriched(spark, folder)))


def rolling_window_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Final window table of the watermarked stream consuming the log in arrival batches."""
    return wn.rolling_stats_with_watermark(en.valid_readings(enriched(spark, folder)))


def hourly_station_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Tumbling one-hour statistics per station over de-duplicated valid readings."""
    return wn.hourly_station_rollup(rd.readings_by_device_day(enriched(spark, folder)))


def recompute_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """AQI recomputed from particulates, flagged where it disagrees with the reported one."""
    return en.recompute_aqi(decoded(spark, folder))


def invalid_message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that decoding drops, with the first reason each fails."""
    prepare(spark)
    return quarantine_messages(spread(read_input(spark, folder, "sensor_messages")))


def read_stored_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings read with the current declared schema."""
    prepare(spark)
    return read_input(spark, folder, "stored_readings")


def ingest_direct(spark: SparkSession, folder: str) -> DataFrame:
    """By-device contents after the bulk backfill of directly posted readings."""
    prepare(spark)
    return rd.ingest_direct(read_input(spark, folder, "direct_readings")).drop("received_at")


def encode_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings published as keyed wire messages."""
    prepare(spark)
    return _encode(read_input(spark, folder, "stored_readings"))


def history_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Complete by-device history from the store, direct posts and the message log."""
    prepare(spark)
    stored = read_input(spark, folder, "stored_readings")
    direct_rows = rd.ingest_direct(read_input(spark, folder, "direct_readings"))
    stream_rows = rd.readings_by_device_day(enriched(spark, folder))
    return rd.history_rebuild(stored, direct_rows, stream_rows)


def backfill_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings, those that predate the enrichment columns scored and classified."""
    prepare(spark)
    return en.backfill_enrichment(read_input(spark, folder, "stored_readings"))


def upsert_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored by-device history after upserting the freshly processed readings."""
    prepare(spark)
    stored = read_input(spark, folder, "stored_readings")
    updates = rd.readings_by_device_day(enriched(spark, folder))
    return rd.upsert(stored, updates, ["device_id", "day", "ts"], list(stored.columns))



# ---- publishing jobs: write the tables the queries above describe ------------------------------

_BY_DEVICE_ORDER = ("device_id", "ts")
_BY_LOCATION_ORDER = ("location_id", "-ts", "device_id")
_READING_KEYS = ("device_id", "day", "ts")


def _publish_reading_tables(spark: SparkSession, rows: DataFrame, dest: str) -> None:
    """Upsert rows into the by-device and by-station tables and advance the latest table."""
    upsert_partitioned(spark, os.path.join(dest, "readings_by_device_day"), rows, _READING_KEYS,
                       STORED_READING_SCHEMA, "day", _BY_DEVICE_ORDER)
    upsert_partitioned(spark, os.path.join(dest, "readings_by_location_day"), rows,
                       ("location_id", "day", "ts", "device_id"), STORED_READING_SCHEMA, "day", _BY_LOCATION_ORDER)
    latest_path = os.path.join(dest, "latest_reading_by_device")
    fresh = rd.latest_from_history(rows.select(*STORED_READING_SCHEMA.fieldNames()))
    merged = fresh
    if path_exists(spark, latest_path):
        current = spark.read.parquet(latest_path).select(*LATEST_COLUMNS)
        merged = rd.keep_last(current.unionByName(fresh), ["device_id"], ["ts"], LATEST_COLUMNS)
    merged.checkpoint(eager=True).write.mode("overwrite").parquet(latest_path)


def publish_direct_readings(spark: SparkSession, folder: str, dest: str) -> None:
    """Backfill directly posted readings into the by-device, by-station and latest tables.

    The latest table keeps each device's greatest ts, so a backfill never moves it back.
    """
    prepare(spark)
    rows = rd.ingest_direct(read_input(spark, folder, "direct_readings"))
    _publish_reading_tables(spark, rows.select(*STORED_READING_SCHEMA.fieldNames()), dest)


def publish_upserted_readings(spark: SparkSession, folder: str, store: str) -> None:
    """Upsert freshly processed readings into a day-partitioned by-device store at ``store``."""
    prepare(spark)
    updates = rd.readings_by_device_day(enriched(spark, folder)).select(*STORED_READING_SCHEMA.fieldNames())
    upsert_partitioned(spark, store, updates, _READING_KEYS, STORED_READING_SCHEMA, "day", _BY_DEVICE_ORDER)


def publish_backfill(spark: SparkSession, store: str, alert_log: str) -> None:
    """Complete a by-device store at ``store`` and add the alerts of the completed rows to ``alert_log``.

    Both are kept by day and only days with such rows are rewritten. Alerts go first: a run
    that stops midway finds the same rows again.
    """
    prepare(spark)
    checkpoint_root(spark)
    rows = en.backfill_enrichment(read_declared(spark, store, STORED_READING_SCHEMA)).filter("backfilled").checkpoint()
    upsert_partitioned(spark, alert_log, en.alert_records(en.valid_readings(rows)), (*_READING_KEYS, "alert_type"),
                       ALERT_SCHEMA, "day", _BY_DEVICE_ORDER)
    upsert_partitioned(spark, store, rows, _READING_KEYS, STORED_READING_SCHEMA, "day", _BY_DEVICE_ORDER)


def publish_history(spark: SparkSession, folder: str, dest: str) -> None:
    """Write the rebuilt by-device history by day, then the latest and by-station tables from it."""
    history = history_rebuild(spark, folder).checkpoint(eager=True)
    write_partitioned(history, os.path.join(dest, "readings_by_device_day"), ("day",), _BY_DEVICE_ORDER)
    with_origin = T.StructType(list(STORED_READING_SCHEMA.fields) + [T.StructField("origin", T.StringType())])
    stored = read_declared(spark, os.path.join(dest, "readings_by_device_day"), with_origin)
    write_partitioned(rd.location_table_from_history(stored), os.path.join(dest, "readings_by_location_day"),
                      ("day",), _BY_LOCATION_ORDER)
    rd.latest_from_history(stored).write.mode("overwrite").parquet(os.path.join(dest, "latest_reading_by_device"))


def publish_quarantine(spark: SparkSession, folder: str, dest: str) -> None:
    """Write the messages decoding drops, with their reasons, to their own table."""
    invalid_message_quarantine(spark, folder).write.mode("overwrite").parquet(os.path.join(dest, "quarantine"))
