"""Classification, decoding and formula edge cases on small rows built here."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import enrich as en
from sensorflow.operators import fleet as fl
from sensorflow.operators import readings as rd
from sensorflow.schemas import MESSAGE_SCHEMA
from sensorflow.sources.messages import decode_readings, encode_readings, quarantine_messages

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 12, 0, tzinfo=UTC)


def messages(spark, payloads):
    rows = []
    for i, p in enumerate(payloads):
        raw = p if isinstance(p, (bytes, type(None))) else (p if isinstance(p, str) else json.dumps(p)).encode()
        rows.append((i, b"dev", raw, "t", 0, T0 + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def reading(pm25, pm10, co2, temperature, humidity, aqi, ts="2026-03-02T12:00:00.000Z", **extra):
    return {"deviceId": "d1", "locationId": "l1", "timestamp": ts, "pm25": pm25, "pm10": pm10, "co2": co2,
            "temperature": temperature, "humidity": humidity, "aqi": aqi, **extra}


# (pm25, pm10, co2, temperature, humidity, aqi) -> (score, level)
CLASSIFICATION = [
    ((12, 25, 450, 22, 48, 34), 0.1, "NORMAL"),
    ((35.5, 25, 420, 20, 50, 100), 0.671, "NORMAL"),
    ((35.6, 25, 420, 20, 50, 101), 0.674, "WARNING"),
    ((53.2, 25, 420, 20, 50, 150), 1.177, "WARNING"),
    ((53.3, 25, 420, 20, 50, 151), 1.18, "CRITICAL"),
    ((12, 25, 1199.9, 20, 50, 34), 0.975, "NORMAL"),
    ((12, 25, 1200, 20, 50, 34), 0.975, "WARNING"),
    ((12, 25, 2000, 20, 50, 34), 1.975, "CRITICAL"),
    ((12, 25, 420, -29.9, 50, 34), 2.495, "NORMAL"),
    ((12, 25, 420, -29.992, 50, 34), 2.5, "WARNING"),
    ((0, 0, 250, -50, 0, 1), 3.5, "WARNING"),
    ((500, 600, 10000, 70, 100, 500), 13.943, "CRITICAL"),
    ((12, 25, 450, 22, None, 34), 0.1, "DATA_QUALITY"),
    ((-25, 950, 15000, 125, 145, 500), 18.225, "DATA_QUALITY"),
]


def test_classification_edges(spark):
    payloads = [reading(*m, ts=f"2026-03-02T12:00:{i:02d}.000Z") for i, (m, _, _) in enumerate(CLASSIFICATION)]
    out = en.enrich_readings(decode_readings(messages(spark, payloads))).orderBy("seq").collect()
    assert len(out) == len(CLASSIFICATION)
    for row, (_, score, level) in zip(out, CLASSIFICATION):
        assert row.anomaly_score == pytest.approx(score), row
        assert row.alert_level == level, row
        assert row.quality_status == ("INVALID" if level == "DATA_QUALITY" else "VALID")


def test_decoding_rules(spark):
    ok = reading(12, 25, 450, 22, 48, 34)
    payloads = [
        ok,                                                   # 0 kept
        json.dumps(ok)[:60],                                  # 1 truncated: not json
        "",                                                   # 2 empty: not json
        json.dumps([ok]),                                     # 3 array: not json
        {k: v for k, v in ok.items() if k != "deviceId"},     # 4 missing device
        {k: v for k, v in ok.items() if k != "locationId"},   # 5 missing location
        {**ok, "timestamp": "junk"},                          # 6 bad timestamp
        {**ok, "timestamp": "1718280000000"},                 # 7 epoch text: bad timestamp
        {**ok, "timestamp": "2026-06-13T23:30:00.123456-02:00"},  # 8 offset honoured
        {**ok, "aqi": 34.0},                                  # 9 fractional aqi -> NULL, kept
        {**ok, "pm25": "12"},                                 # 10 quoted number -> NULL, kept
        {**ok, "pm25": "NaN"},                                # 11 NaN string -> NaN, kept
        {**ok, "deviceId": 7},                                # 12 numeric id -> "7"
        {**ok, "firmware": "1.0", "battery": 50},             # 13 extra fields ignored
        b'{"deviceId":"d1","\xe2\x82\xff',                    # 14 invalid UTF-8 (made up for the test)
        {**ok, "timestamp": "2026"},                          # 15 bare year: bad timestamp
        None,                                                 # 16 NULL payload: not json
        {"pm25": "12"},                                       # 17 object, wrong-typed field only
    ]
    m = messages(spark, payloads)
    dec = {r.seq: r for r in decode_readings(m).collect()}
    assert sorted(dec) == [0, 8, 9, 10, 11, 12, 13]
    assert dec[8].ts == dt.datetime(2026, 6, 14, 1, 30, 0, 123000) and str(dec[8].day) == "2026-06-14"
    assert dec[9].aqi is None and dec[10].pm25 is None and dec[11].pm25 != dec[11].pm25
    assert dec[12].device_id == "7"
    reasons = {r.seq: r.reason for r in quarantine_messages(m).collect()}
    assert reasons == {1: "not json", 2: "not json", 3: "not json", 4: "missing device", 5: "missing location",
                       6: "bad timestamp", 7: "bad timestamp", 14: "not json", 15: "bad timestamp",
                       16: "not json", 17: "missing device"}
    enriched = {r.seq: r for r in en.enrich_readings(decode_readings(m)).collect()}
    assert enriched[9].quality_status == "INVALID" and enriched[11].quality_status == "INVALID"


def test_encode_then_decode_round_trip(spark, data_dir):
    stored = spark.read.parquet(f"{data_dir}/sf0.001/stored_readings.parquet")
    wire = encode_readings(stored).select(
        F.lit(1).cast("bigint").alias("seq"), F.col("msg_key").cast("binary").alias("msg_key"),
        F.col("msg_value").cast("binary").alias("msg_value"), F.lit("t").alias("topic"),
        F.lit(0).alias("topic_partition"), F.current_timestamp().alias("arrived_at"),
    )
    cols = ["device_id", "location_id", "ts", "day", "pm25", "pm10", "co2", "temperature", "humidity", "aqi"]
    back = decode_readings(wire).select(*cols)
    original = stored.select(*cols)
    assert back.count() == original.count()
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_aqi_formula(spark):
    df = spark.createDataFrame(
        [(12.0, 25.0), (35.4, 0.0), (0.0, 0.0), (1000.0, 0.0), (None, 1.0), (float("nan"), 1.0), (17.7, 0.0)],
        "pm25 double, pm10 double",
    )
    got = [r.aqi_computed for r in en.with_aqi(df).collect()]
    assert got == [34, 100, 1, 500, None, None, 50]


def test_alert_message_and_threshold(spark):
    payloads = [reading(12, 25, 2100, 20, 50, 34), reading(35.6, 25, 1199.9, 20, 50, 101, ts="2026-03-02T12:00:01Z")]
    alerts = rd.alerts_by_device_day(en.enrich_readings(decode_readings(messages(spark, payloads)))).orderBy("ts")
    rows = alerts.collect()
    assert [r.message for r in rows] == ["Air quality CRITICAL: AQI 34, CO2 2100.0 ppm",
                                         "Air quality WARNING: AQI 101, CO2 1199.9 ppm"]
    assert [r.threshold for r in rows] == [151.0, 101.0] and rows[0].metric == "AQI"


def test_station_positions_example(spark):
    stations = spark.createDataFrame(
        [("a", 10.0, 20.0), ("b", 10.5, 21.0), ("c", 11.0, 20.2)], "location_id string, latitude double, longitude double"
    )
    got = {r.location_id: (round(r.x, 3), round(r.y, 3)) for r in fl.station_positions(stations).collect()}
    assert got == {"a": (12.745, 87.255), "b": (87.255, 50.0), "c": (27.647, 12.745)}
    empty = fl.station_extent(stations.limit(0)).collect()[0]
    assert tuple(empty) == (0.0, 1.0, 0.0, 1.0)


def test_window_law(spark, data_dir):
    from sensorflow.operators.windows import rolling_stats
    from sensorflow.plans.pipeline import enriched

    valid = en.valid_readings(enriched(spark, f"{data_dir}/sf0.001"))
    total = rolling_stats(valid).agg(F.sum("sample_count")).collect()[0][0]
    assert total == 6 * valid.count()


def test_limits_are_checked(spark, data_dir):
    from sensorflow.plans import views

    with pytest.raises(ValueError):
        views.device_readings(spark, f"{data_dir}/sf0.001", limit=0)


def test_only_one_strict_json_object_decodes(spark):
    """Payloads are deliberately corrupted for the test."""
    import datetime as dt

    from sensorflow.schemas import MESSAGE_SCHEMA
    from sensorflow.sources.messages import decode_readings, quarantine_messages

    good = '{"deviceId":"d","locationId":"l","timestamp":"2026-03-02T00:00:00Z","pm25":%s}'
    kept = {good % '"NaN"': "nan", good % '"-Infinity"': "-inf", good % '"+INF"': "None", good % "1.5" + " \n": "1.5",
            good[:-1] % "2" + ',"diag":{"a":"} {"}}': "2.0", good % '"12"': "None"}
    dropped = [good % "1" + " tail", good % "1" + good % "2", good % "1" + "," + good % "2", good % "1" + "}",
               (good % "1").replace('"', "'"), good % "NaN", "[" + good % "1" + "]", ""]
    rows = [(i, b"d", p.encode(), "t", 0, dt.datetime(2026, 3, 2)) for i, p in enumerate([*kept, *dropped])]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    assert {r.seq: str(r.pm25) for r in decode_readings(messages).collect()} == dict(enumerate(kept.values()))
    assert {r.seq for r in quarantine_messages(messages).collect()} == set(range(len(kept), len(rows)))


def test_numeric_ids_keep_their_digits(spark):
    """Payloads are made up for the test."""
    text = '{"deviceId": %s, "locationId" :%s,"timestamp":"2026-03-02T12:00:00Z","extra":{"deviceId":1.50}}'
    ids = ["12.50", "1e3", "-0", "7", "1.0E+2", '"12.50"', "012", "1.", "+1", "true"]
    rows = [(i, None, (text % (value, value)).encode(), "t", 0, None) for i, value in enumerate(ids)]
    found = {r.seq: (r.device_id, r.location_id) for r in decode_readings(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    assert found == {i: (v, v) for i, v in enumerate(["12.50", "1e3", "-0", "7", "1.0E+2", "12.50"])} | {9: ("true", "true")}
