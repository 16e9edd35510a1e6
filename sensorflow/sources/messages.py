"""The keyed message log: read it, decode JSON payloads into typed readings, encode back.

Decoding parses each payload once with the declared wire schema. Malformed input never
raises: a field of the wrong JSON type is NULL, and a payload that is not a UTF-8 JSON
object, or lacks a device, a station or a parseable timestamp, is dropped (and can be
routed to a quarantine table with its reason by :func:`quarantine_messages`).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import any_of
from ..schemas import MESSAGE_SCHEMA, WIRE_SCHEMA

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(list(WIRE_SCHEMA.fields) + [T.StructField(_CORRUPT, T.StringType(), True)])
_PARSE_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE",
                  "allowSingleQuotes": "false"}

# ISO-8601 date and time with 'T' or a space, optional fraction and optional offset.
# Bare years, dates and epoch numbers are rejected before parsing.
ISO_TIMESTAMP = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?\s*$"

# Most that one micro-batch reads of a backlog.
TRIGGER_LIMIT = {"parquet": {"maxBytesPerTrigger": str(64 << 30)}, "kafka": {"maxOffsetsPerTrigger": "200000000"}}

# Reasons a message is dropped, in the order they are tested.
NOT_JSON = "not json"
MISSING_DEVICE = "missing device"
MISSING_LOCATION = "missing location"
BAD_TIMESTAMP = "bad timestamp"


def read_messages(spark: SparkSession, source: str, options: dict | None = None, stream: bool = False,
                  fmt: str = "parquet") -> DataFrame:
    """The message log as a table or as a stream.

    ``source`` is a Parquet file or folder holding ``seq, msg_key, msg_value, topic,
    topic_partition, arrived_at``; a stream reads the folder with the declared schema.
    With ``fmt="kafka"`` the broker's ``key, value, offset, partition, topic, timestamp``
    are renamed to the same shape, ``seq`` being the offset. A single file is streamed by
    watching its folder with a file-name filter. A micro-batch takes no more than
    ``TRIGGER_LIMIT``, unless ``options`` set a limit of their own.
    """
    options = dict(options or {})
    if stream and not any(name.startswith("max") for name in options):
        options.update(TRIGGER_LIMIT.get(fmt, {}))
    if fmt == "kafka":
        reader = spark.readStream if stream else spark.read
        raw = reader.format("kafka").options(**options).load()
        return raw.select(
            F.col("offset").alias("seq"), F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
            "topic", F.col("partition").alias("topic_partition"), F.col("timestamp").alias("arrived_at"),
        )
    if not stream:
        return spark.read.schema(MESSAGE_SCHEMA).options(**options).format(fmt).load(source)
    path = source
    if source.endswith(".parquet") and os.path.isfile(source):
        path, fname = os.path.split(source)
        options.setdefault("pathGlobFilter", fname)
    return spark.readStream.schema(MESSAGE_SCHEMA).options(**options).format(fmt).load(path)


# An id written as a JSON number. The JSON reader would turn 12.50 into 12.5, so such an id is
# put in quotes first and keeps its digits.
_NUMERIC_ID = r'"(deviceId|locationId)"(\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])'


def _parsed(messages: DataFrame, keep: tuple = ()) -> DataFrame:
    """Parse each payload once: ``_j`` holds the wire fields (and a corrupt-record marker)."""
    text = F.when(F.expr("is_valid_utf8(msg_value)"), F.regexp_replace(F.col("msg_value").cast("string"), _NUMERIC_ID, '"$1"$2"$3"'))
    cols = ["seq", "arrived_at", *[c for c in keep if c not in ("seq", "arrived_at")]]
    return messages.select(*cols, text.alias("_txt")).select(
        *cols, "_txt", F.from_json("_txt", _PARSE_SCHEMA, _PARSE_OPTIONS).alias("_j")
    )


def _strict() -> Column:
    """True when the payload is one JSON value, with no text after it and no bare NaN or infinity.

    A text whose only closing brace is its last character, and in which no such word stands
    outside quotes, needs no further test; others must form an array of one element when
    put in brackets.
    """
    alone = F.json_array_length(F.concat(F.lit("["), "_txt", F.lit("]"))) == 1
    word = any_of([F.contains("_txt", F.lit(w)) for w in ("NaN", "INF", "Inf")]) & F.col("_txt").rlike(r"[:,\[]\s*[+-]?(NaN|INF|Inf)")
    plain = F.col("_txt").rlike(r"^[^}]*\}\s*$") & ~word
    return plain | F.coalesce(alone, F.lit(False))


def _measure(name: str) -> Column:
    """A parsed measure; of the texts for infinity, only "Infinity" and "-Infinity" count."""
    value = F.col(f"_j.{name}")
    spelled = F.get_json_object("_txt", f"$.{name}").isin("Infinity", "-Infinity")
    return F.when(F.abs(value) != float("inf"), value).when(F.isnan(value) | spelled, value)


def _is_object() -> Column:
    """True when the payload is a JSON object.

    The corrupt-record marker is set both for malformed text and for a field of the wrong
    JSON type; only the latter keeps parsed fields. When no field parsed, the rare row is
    checked once more for being an object (say ``{"pm25": "12"}``).
    """
    corrupt = F.col(f"_j.{_CORRUPT}")
    any_field = any_of([F.col(f"_j.{f}").isNotNull() for f in WIRE_SCHEMA.fieldNames()])
    return (
        F.when(F.col("_j").isNull() | ~_strict(), F.lit(False))
        .when(corrupt.isNull() | any_field, F.lit(True))
        .otherwise(F.json_object_keys("_txt").isNotNull())
    )


def _event_time() -> Column:
    raw = F.col("_j.timestamp")
    parsed = F.try_to_timestamp(raw)
    return F.when(raw.rlike(ISO_TIMESTAMP), F.date_trunc("millisecond", parsed))


def decode_readings(messages: DataFrame, keep: tuple = ()) -> DataFrame:
    """Typed readings from the message log: one row per decodable message, repeats kept.

    Columns: seq, arrived_at, device_id, location_id, ts (UTC, milliseconds), day (UTC date
    of ts), pm25, pm10, co2, temperature, humidity (double) and aqi (int), followed by any
    message columns named in ``keep``.
    """
    parsed = _parsed(messages, keep).withColumn("_ts", _event_time())  # a column of its own, so that it is parsed once
    ts = F.col("_ts")
    ok = _is_object() & F.col("_j.deviceId").isNotNull() & F.col("_j.locationId").isNotNull() & ts.isNotNull()
    fields = [
        F.col("seq"), F.col("arrived_at"),
        F.col("_j.deviceId").alias("device_id"),
        F.col("_j.locationId").alias("location_id"),
        ts.alias("ts"),
        F.to_date(ts).alias("day"),
        *[_measure(m).alias(m) for m in ("pm25", "pm10", "co2", "temperature", "humidity")],
        F.col("_j.aqi").alias("aqi"),
        *[F.col(c) for c in keep],
    ]
    rows = parsed.select(F.explode(F.when(ok, F.array(F.struct(*fields)))).alias("_r"))
    return rows.select("_r.*")


def drop_reason() -> Column:
    """The first reason a parsed message is dropped, or NULL when it decodes."""
    return (
        F.when(~_is_object(), F.lit(NOT_JSON))
        .when(F.col("_j.deviceId").isNull(), F.lit(MISSING_DEVICE))
        .when(F.col("_j.locationId").isNull(), F.lit(MISSING_LOCATION))
        .when(_event_time().isNull(), F.lit(BAD_TIMESTAMP))
    )


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages that :func:`decode_readings` drops, each with the first reason it fails."""
    parsed = _parsed(messages, ("msg_key", "msg_value"))
    reason = drop_reason()
    fields = [
        F.col("seq"), F.col("arrived_at"),
        F.when(F.expr("is_valid_utf8(msg_key)"), F.col("msg_key").cast("string")).alias("msg_key"),
        F.col("msg_value"), reason.alias("reason"),
    ]
    rows = parsed.select(F.explode(F.when(reason.isNotNull(), F.array(F.struct(*fields)))).alias("_r"))
    return rows.select("_r.*")


def iso_millis(ts) -> Column:
    """ISO-8601 UTC text with milliseconds and a Z suffix (session zone must be UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def encode_readings(readings: DataFrame) -> DataFrame:
    """Readings as keyed wire messages: key = device id, value = camelCase JSON.

    Measures are written as JSON numbers and NULL as ``null``, so decoding the output
    gives back the ids, the millisecond timestamp, the day and the six measures.
    """
    payload = F.struct(
        F.col("device_id").alias("deviceId"),
        F.col("location_id").alias("locationId"),
        iso_millis(F.col("ts")).alias("timestamp"),
        *[F.col(m) for m in ("pm25", "pm10", "co2", "temperature", "humidity", "aqi")],
    )
    return readings.select(
        "device_id", "ts",
        F.col("device_id").alias("msg_key"),
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("msg_value"),
    )
