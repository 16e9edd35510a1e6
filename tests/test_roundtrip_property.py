"""Decoding inverts encoding for arbitrary readings (Hypothesis-generated rows)."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorflow.schemas import STORED_READING_SCHEMA
from sensorflow.sources.messages import decode_readings, encode_readings

UTC = dt.timezone.utc
_ids = st.text(alphabet="abcdef0123456789-_ XYZ\t", min_size=0, max_size=12)
_measure = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=64))
_aqi = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
_ts = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31)).map(
    lambda d: d.replace(microsecond=(d.microsecond // 1000) * 1000, tzinfo=UTC)
)
_row = st.tuples(_ids, _ids, _ts, _measure, _measure, _measure, _measure, _measure, _aqi)


def _key(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(_row, min_size=1, max_size=40))
def test_decode_inverts_encode(spark, rows):
    data = [(d, ts.date(), ts, loc, p25, p10, co2, t, h, aqi, None, None, None, None, None)
            for d, loc, ts, p25, p10, co2, t, h, aqi in rows]
    readings = spark.createDataFrame(data, STORED_READING_SCHEMA)
    wire = encode_readings(readings).select(
        F.lit(0).cast("bigint").alias("seq"), F.col("msg_key").cast("binary").alias("msg_key"),
        F.col("msg_value").cast("binary").alias("msg_value"), F.lit("t").alias("topic"),
        F.lit(0).alias("topic_partition"), F.current_timestamp().alias("arrived_at"),
    )
    cols = ["device_id", "location_id", "ts", "day", "pm25", "pm10", "co2", "temperature", "humidity", "aqi"]
    back = sorted((tuple(_key(v) for v in r) for r in decode_readings(wire).select(*cols).collect()), key=repr)
    want = sorted((tuple(_key(v) for v in r) for r in readings.select(*cols).collect()), key=repr)
    assert back == want
