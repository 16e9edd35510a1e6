"""Views and reports on a few rows made up for the test, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import enrich, readings, reports, serving
from sensorflow.schemas import ALERT_SCHEMA, ENRICHED_SCHEMA, STORED_READING_SCHEMA
from sensorflow.streaming.changes import subscribed_readings

DAY = dt.datetime(2026, 3, 3)


def at(seconds: float) -> dt.datetime:
    return DAY + dt.timedelta(seconds=seconds)


def table(spark, schema, *rows: dict):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def found(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def reading(device: str, second: float, aqi: int = 10, **more) -> dict:
    return {"device_id": device, "location_id": "s1", "ts": at(second), "day": DAY.date(), "aqi": aqi, **more}


def test_merged_history_prefers_incoming_rows_and_keeps_the_newest(spark):
    current = table(spark, STORED_READING_SCHEMA, reading("a", 1), reading("a", 2), reading("a", 3), reading("b", 1))
    incoming = table(spark, STORED_READING_SCHEMA, reading("a", 2, 20), reading("a", 4, 40))
    assert found(serving.merge_history(current, incoming, 3), "device_id", "position", "source", "aqi") == [
        ("a", 1, "incoming", 20), ("a", 2, "current", 10), ("a", 3, "incoming", 40), ("b", 1, "current", 10)]


def test_merged_state_never_moves_back(spark):
    current = table(spark, STORED_READING_SCHEMA, reading("older", 5), reading("equal", 5), reading("newer", 5), reading("alone", 5))
    incoming = table(spark, STORED_READING_SCHEMA, reading("older", 4, 1), reading("equal", 5, 2), reading("newer", 6, 3), reading("fresh", 1, 4))
    assert found(serving.merge_latest(current, incoming), "device_id", "source", "aqi") == [
        ("alone", "current", 10), ("equal", "incoming", 2), ("fresh", "incoming", 4), ("newer", "incoming", 3), ("older", "current", 10)]


def test_recent_alerts_prefer_the_stored_copy(spark):
    stored = table(spark, ALERT_SCHEMA, reading("a", 1, alert_level="WARNING"), reading("a", 2, alert_level="CRITICAL"))
    live = stored.select("device_id", "location_id", "ts", "alert_level", "message").where("alert_level = 'CRITICAL'")
    live = live.unionByName(live.withColumn("ts", F.lit(at(3))))
    assert found(serving.recent_alerts(stored, live, 2), "rank", "source", "ts") == [(1, "live", at(3)), (2, "stored", at(2))]


def test_late_and_disordered_arrivals(spark):
    rows = [reading("a", s, seq=n, arrived_at=at(came)) for n, (s, came) in enumerate([(0, 1), (100, 103), (50, 170.001), (90, 300)])]
    report = reports.late_arrival_report(table(spark, ENRICHED_SCHEMA, *rows))
    # Lags: 1,000, 3,000, 120,001 and 210,000 ms; the last two come after the reading of second 100.
    assert found(report, *report.columns) == [("a", 4, 2, 210_000, 3_000, 2)]


def test_alert_episodes_end_after_five_quiet_minutes(spark):
    alerts = table(spark, ALERT_SCHEMA, *(
        reading("a", s, location_id=place, alert_level=level, metric_value=peak)
        for s, place, level, peak in [(0, "s2", "WARNING", 110.0), (300, "s1", "CRITICAL", 200.0), (600.001, "s1", "WARNING", 120.0)]))
    assert found(reports.alert_episodes(alerts), "started_at", "ended_at", "alerts", "critical_alerts", "peak_aqi", "location_id") == [
        (at(0), at(300), 2, 1, 200, "s2"), (at(600.001), at(600.001), 1, 0, 120, "s1")]


def test_repeated_deliveries(spark):
    rows = table(spark, ENRICHED_SCHEMA, *(
        reading("a", s, aqi, seq=seq) for seq, (s, aqi) in enumerate([(1, 5), (1, 5), (2, 5), (2, None), (3, 5)])))
    report = reports.duplicate_delivery_report(rows.withColumn("msg_value", F.coalesce(F.col("aqi").cast("string"), F.lit("")).cast("binary")))
    assert found(report, "ts", "copies", "distinct_seqs", "distinct_payloads", "first_seq", "last_seq", "conflicting") == [
        (at(1), 2, 2, 1, 0, 1, False), (at(2), 2, 2, 2, 2, 3, True)]


def test_devices_reporting_from_elsewhere(spark):
    devices = spark.createDataFrame([("home", "s1"), ("moved", "s2"), ("both", "s1")], "device_id string, location_id string")
    rows = table(spark, STORED_READING_SCHEMA, reading("home", 1), reading("moved", 1), reading("both", 1),
                 reading("both", 2, location_id="s3"), reading("unknown", 1))
    assert found(reports.device_relocations(devices, rows), "device_id", "location_id", "readings", "registered") == [
        ("both", "s1", 1, True), ("both", "s3", 1, False), ("moved", "s1", 1, False)]


def test_feed_goes_to_clients_subscribed_on_arrival(spark):
    feed = table(spark, ENRICHED_SCHEMA, *(reading("a", s, arrived_at=at(s)) for s in (1, 2, 3))).withColumn("emitted_batch", F.lit(0))
    follows = spark.createDataFrame(
        [("c1", "a", at(2), None), ("c1", "a", at(1), None), ("c2", "a", at(1), at(2)), ("c3", "b", at(0), None)],
        "client_id string, device_id string, subscribed_at timestamp, unsubscribed_at timestamp")
    assert found(subscribed_readings(feed, follows), "client_id", "channel", "ts") == [
        ("c1", "device:a", at(1)), ("c1", "device:a", at(2)), ("c1", "device:a", at(3)), ("c2", "device:a", at(1))]


def test_history_takes_the_latest_write(spark):
    stored = table(spark, STORED_READING_SCHEMA, reading("a", 1, 1), reading("a", 2, 1))
    direct = table(spark, STORED_READING_SCHEMA, reading("a", 2, 2), reading("a", 3, 2)).withColumn("received_at", F.lit(at(50)))
    stream = table(spark, STORED_READING_SCHEMA, reading("a", 2, 3, processed_at=at(50)), reading("a", 3, 3, processed_at=at(49)))
    assert found(readings.history_rebuild(stored, direct, stream), "ts", "aqi", "origin") == [
        (at(1), 1, "stored"), (at(2), 3, "stream"), (at(3), 2, "direct")]


def test_drift_is_the_slope_a_day(spark):
    half = 43_200
    rows = table(spark, STORED_READING_SCHEMA, *(
        reading("a", n * half, pm25=10.0 + 7 * n, pm10=5.0, co2=float("nan")) for n in range(2)), reading("b", 0, pm25=1.0))
    report = found(reports.sensor_drift_report(rows), "device_id", "measure", "readings", "slope_per_day", "drift_per_day")
    assert report[:2] == [("a", "pm10", 2, 0.0, 0.0), ("a", "pm25", 2, pytest.approx(14.0), pytest.approx(0.4))]
    assert report[2:] == [("b", "pm25", 1, None, None)]


def test_backfill_scores_only_rows_without_enrichment(spark):
    measures = {"pm25": 12.0, "pm10": 25.0, "co2": 820.0, "temperature": 22.0, "humidity": 45.0}
    rows = table(spark, STORED_READING_SCHEMA, reading("old", 1, 160, **measures), reading("gap", 1, None, **measures),
                 reading("kept", 1, 160, **measures, quality_status="VALID"))
    filled = enrich.backfill_enrichment(rows)
    assert found(filled, "device_id", "alert_level", "quality_status", "backfilled") == [
        ("gap", "DATA_QUALITY", "INVALID", True), ("kept", None, "VALID", False), ("old", "CRITICAL", "VALID", True)]
    assert found(enrich.backfill_enrichment(filled.drop("backfilled")), *rows.columns) == found(filled, *rows.columns)
