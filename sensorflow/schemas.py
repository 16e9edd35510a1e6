"""Declared schemas of the wire format, the stored tables and the registry.

Schemas are always declared, never inferred: the message log is parsed with
:data:`WIRE_SCHEMA` and stored tables are read back with their declared types so
that files written before a column existed read it as NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
TS, DT = T.TimestampType(), T.DateType()
STRS = T.ArrayType(T.StringType())


def struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


# JSON payload of one reading as devices publish it (camelCase).
WIRE_SCHEMA = struct(
    ("deviceId", S), ("locationId", S), ("timestamp", S),
    ("pm25", D), ("pm10", D), ("co2", D), ("temperature", D), ("humidity", D), ("aqi", I),
)

# The keyed message log as a stream source delivers it.
MESSAGE_SCHEMA = struct(
    ("seq", L), ("msg_key", T.BinaryType()), ("msg_value", T.BinaryType()),
    ("topic", S), ("topic_partition", I), ("arrived_at", TS),
)

MEASURE_FIELDS = (("pm25", D), ("pm10", D), ("co2", D), ("temperature", D), ("humidity", D), ("aqi", I))
ENRICHMENT_FIELDS = (
    ("anomaly_score", D), ("alert_level", S), ("quality_status", S),
    ("processed_at", TS), ("processing_latency_ms", L),
)

DECODED_SCHEMA = struct(
    ("seq", L), ("arrived_at", TS), ("device_id", S), ("location_id", S), ("ts", TS), ("day", DT),
    *MEASURE_FIELDS,
)
ENRICHED_SCHEMA = struct(*[(f.name, f.dataType) for f in DECODED_SCHEMA.fields], *ENRICHMENT_FIELDS)

# Stored reading row keyed by (device_id, day, ts); the by-location table has the same columns.
STORED_READING_SCHEMA = struct(
    ("device_id", S), ("day", DT), ("ts", TS), ("location_id", S), *MEASURE_FIELDS, *ENRICHMENT_FIELDS,
)
READING_COLUMNS = names(STORED_READING_SCHEMA)

# Current state of a device: a stored reading without the day bucket.
LATEST_COLUMNS = ["device_id", "location_id", "ts", *[n for n, _ in MEASURE_FIELDS], *[n for n, _ in ENRICHMENT_FIELDS]]

ALERT_SCHEMA = struct(
    ("device_id", S), ("day", DT), ("ts", TS), ("alert_type", S), ("location_id", S), ("alert_level", S),
    ("message", S), ("metric", S), ("metric_value", D), ("threshold", D), ("anomaly_score", D),
)

WINDOW_STATS_SCHEMA = struct(
    ("device_id", S), ("location_id", S), ("day", DT), ("window_start", TS), ("window_end", TS),
    ("sample_count", L), ("avg_pm25", D), ("avg_pm10", D), ("avg_co2", D), ("avg_temperature", D),
    ("avg_humidity", D), ("avg_aqi", D), ("max_aqi", I),
)

BATCH_METRICS_SCHEMA = struct(
    ("batch_id", L), ("updated_at", TS), ("records_processed", L), ("invalid_records", L),
    ("alerts_generated", L), ("avg_latency_ms", D), ("max_latency_ms", L),
)

STATION_SCHEMA = struct(
    ("location_id", S), ("name", S), ("description", S), ("latitude", D), ("longitude", D),
    ("address", S), ("city", S), ("country", S), ("created_at", TS), ("updated_at", TS),
)

DEVICE_SCHEMA = struct(
    ("device_id", S), ("external_id", S), ("name", S), ("location_id", S), ("status", S),
    ("metrics", STRS), ("installed_at", TS), ("last_seen_at", TS), ("created_at", TS), ("updated_at", TS),
)

SENSOR_METADATA_SCHEMA = struct(
    ("device_id", S), ("external_id", S), ("name", S), ("location_id", S), ("location_name", S),
    ("status", S), ("metrics", STRS), ("installed_at", TS), ("last_seen_at", TS), ("updated_at", TS),
)

SENSOR_CHANGE_SCHEMA = struct(
    ("change_id", L), ("op", S), ("device_id", S), ("external_id", S), ("name", S), ("location_id", S),
    ("status", S), ("metrics", STRS), ("clear", STRS), ("requested_at", TS),
)

STATION_CHANGE_SCHEMA = struct(
    ("change_id", L), ("op", S), ("location_id", S), ("name", S), ("description", S),
    ("latitude", D), ("longitude", D), ("address", S), ("city", S), ("country", S),
    ("clear", STRS), ("requested_at", TS),
)

DIRECT_READING_SCHEMA = struct(
    ("request_id", L), ("device_id", S), ("location_id", S), ("ts", TS), *MEASURE_FIELDS, ("received_at", TS),
)

SUBSCRIPTION_SCHEMA = struct(
    ("subscription_id", L), ("client_id", S), ("device_id", S), ("subscribed_at", TS), ("unsubscribed_at", TS),
)

REGISTRY_FEED_SCHEMA = struct(
    ("feed_row", L), ("external_id", S), ("device_name", S), ("location_name", S), ("latitude", D),
    ("longitude", D), ("description", S), ("address", S), ("city", S), ("country", S),
)

MESSAGE_BATCH_SCHEMA = struct(("batch_id", L), ("first_seq", L), ("last_seq", L))

# Declared schemas of the input tables, by table name.
INPUT_SCHEMAS = {
    "sensor_messages": MESSAGE_SCHEMA,
    "stations": STATION_SCHEMA,
    "sensors": DEVICE_SCHEMA,
    "sensor_changes": SENSOR_CHANGE_SCHEMA,
    "station_changes": STATION_CHANGE_SCHEMA,
    "direct_readings": DIRECT_READING_SCHEMA,
    "stored_readings": STORED_READING_SCHEMA,
    "subscriptions": SUBSCRIPTION_SCHEMA,
    "registry_feed": REGISTRY_FEED_SCHEMA,
    "message_batches": MESSAGE_BATCH_SCHEMA,
}
