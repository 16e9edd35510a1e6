"""Structured Streaming jobs against their batch forms, late data, restarts and replays."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import enrich as en
from sensorflow.operators import readings as rd
from sensorflow.operators.fleet import sensor_metadata, station_health, with_last_seen
from sensorflow.operators.windows import rolling_stats_with_watermark
from sensorflow.schemas import MESSAGE_SCHEMA
from sensorflow.sources.inputs import read_input
from sensorflow.sources.messages import decode_readings, read_messages
from sensorflow.streaming import levels as lv
from sensorflow.streaming.windows import start_rolling_stats, stored_windows

UTC = dt.timezone.utc
ARRIVAL = dt.datetime(2026, 3, 2, 0, 0, 30, tzinfo=UTC)


def _payload(device, event_s, pm25=12.0):
    ts = dt.datetime.fromtimestamp(event_s, UTC).strftime("%Y-%m-%dT%H:%M:%S.000Z")
    return json.dumps({"deviceId": device, "locationId": "l1", "timestamp": ts, "pm25": pm25, "pm10": 25.0,
                       "co2": 450.0, "temperature": 22.0, "humidity": 48.0, "aqi": 34}).encode()


def write_batches(spark, folder, batches):
    """One Parquet file per arrival minute, with increasing modification times."""
    seq = 0
    for b, events in enumerate(batches):
        rows = []
        for event_s in events:
            rows.append((seq, b"d1", _payload("d1", event_s), "t", 0, ARRIVAL + dt.timedelta(minutes=b)))
            seq += 1
        path = os.path.join(folder, f"batch-{b:03d}")
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.utime(os.path.join(path, name), (1_000_000 + b * 10, 1_000_000 + b * 10))
    return spark.read.schema(MESSAGE_SCHEMA).parquet(*[os.path.join(folder, f"batch-{b:03d}") for b in
                                                        range(len(batches))])


def stream_of(spark, folder):
    return (spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder))


LATE = [[600], [900], [100, 745, 790]]


def test_late_rows_follow_the_watermark(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    table = write_batches(spark, src, LATE)
    q = start_rolling_stats(stream_of(spark, src), os.path.join(scratch_dir, "out"),
                            os.path.join(scratch_dir, "ck"), {"availableNow": True})
    q.awaitTermination()
    streamed = stored_windows(spark, os.path.join(scratch_dir, "out"))
    batch = rolling_stats_with_watermark(en.valid_readings(en.enrich_readings(decode_readings(table))))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    counts = {int(r.window_start.replace(tzinfo=UTC).timestamp()): r.sample_count
              for r in streamed.filter(F.col("window_start") >= F.timestamp_seconds(F.lit(730))).collect()}
    # Windows from 730 s on: the row at 745 keeps two of its windows; the row at 100 is lost.
    assert {k: v for k, v in counts.items() if k <= 790} == {730: 1, 740: 2, 750: 1, 760: 1, 770: 1, 780: 1, 790: 1}
    assert streamed.filter(F.col("window_start") < F.timestamp_seconds(F.lit(200))).count() == 0


@pytest.mark.parametrize("run_once", [True, False])
def test_service_ends_promptly_when_one_query_fails(spark, scratch_dir, monkeypatch, run_once):
    from sensorflow.streaming import service

    src = os.path.join(scratch_dir, "src")
    write_batches(spark, src, [[600], [900]])

    def failing(messages, dest, checkpoint, trigger, rules):
        def fail(batch, epoch):
            raise ValueError("made to fail")

        writer = messages.writeStream.foreachBatch(fail).option("checkpointLocation", checkpoint)
        return (writer.trigger(**trigger) if trigger else writer).start()

    monkeypatch.setattr(service, "start_rolling_stats", failing)
    began = time.monotonic()
    with pytest.raises(RuntimeError):
        service.run_pipeline(spark, src, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck"), run_once=run_once,
                             source_options={"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}, timeout_s=120)
    assert time.monotonic() - began < 60 and not spark.streams.active


# ---- folding, metadata and station levels ------------------------------------------------------

def _messages(spark, data_dir, scale="sf0.001"):
    return spark.read.schema(MESSAGE_SCHEMA).parquet(os.path.join(data_dir, scale, "sensor_messages.parquet"))


def _registry(spark, data_dir, scale="sf0.001"):
    folder = os.path.join(data_dir, scale)
    return read_input(spark, folder, "sensors"), read_input(spark, folder, "stations")


def _equal(a, b):
    a = a.select(*b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _slices(enriched, n):
    """The log in ``n`` parts by seq, as a stream would take it in."""
    rows = enriched.checkpoint()
    low, high = rows.agg(F.min("seq"), F.max("seq")).first()
    part = F.floor((F.col("seq") - low) * n / (high - low + 1))
    return [rows.filter(part == i) for i in range(n)]


def _plain_levels(enriched, batches, devices, stations):
    """Replay batch by batch in plain Python and list every change of a station's worst level."""
    severity = {"WARNING": 1, "CRITICAL": 2}
    names = ["NORMAL", "WARNING", "CRITICAL"]
    home = {r.device_id: r.location_id for r in devices.collect()}
    newest, level = {}, {r.location_id: 0 for r in stations.collect()}
    rows = sorted((r for r in enriched.collect() if r.quality_status == "VALID"), key=lambda r: r.seq)
    for b in sorted(batches.collect(), key=lambda r: r.batch_id):
        for r in rows:
            if b.first_seq <= r.seq <= b.last_seq:
                newest[r.device_id] = max(newest.get(r.device_id, (r.ts, -1, 0)), (r.ts, r.seq, severity.get(r.alert_level, 0)))
        now = dict.fromkeys(level, 0)
        for device, (_, _, rank) in newest.items():
            if home.get(device) in now:
                now[home[device]] = max(now[home[device]], rank)
        yield from ((b.batch_id, s, names[level[s]], names[now[s]]) for s in level if now[s] != level[s])
        level = now


def test_station_levels_equal_a_plain_replay(spark, data_dir, scratch_dir):
    devices, stations = _registry(spark, data_dir)
    messages = _messages(spark, data_dir)
    batches = read_input(spark, os.path.join(data_dir, "sf0.001"), "message_batches")
    enriched = en.enrich_readings(decode_readings(messages))
    expected = sorted(_plain_levels(enriched, batches, devices, stations))
    named = rd.in_batches(enriched, batches).checkpoint()
    numbers = sorted(r.batch_id for r in batches.collect())
    middle = numbers[len(numbers) // 2]
    dest = os.path.join(scratch_dir, "tables")
    first, second = named.filter(F.col("batch_id") < middle), named.filter(F.col("batch_id") >= middle)
    lv.write_level_batch(first, 0, dest, devices, stations)
    lv.write_level_batch(second, 1, dest, devices, stations)
    lv.write_level_batch(first, 0, dest, devices, stations)  # replays emit nothing twice
    lv.write_level_batch(second, 1, dest, devices, stations)
    assert sorted(map(tuple, lv.stored_level_feed(spark, dest).collect())) == expected and expected
    last = {s: level for _, s, _, level in expected}
    health = station_health(stations, devices, rd.latest_per_device(named)).collect()
    assert {r.location_id: r.worst_level for r in health} == {r.location_id: last.get(r.location_id, "NORMAL") for r in health}


def test_station_level_stream_resumes(spark, data_dir, scratch_dir):
    devices, stations = _registry(spark, data_dir)
    source, dest, checkpoint = (os.path.join(scratch_dir, name) for name in ("source", "tables", "checkpoint"))
    messages = _messages(spark, data_dir)
    low, high = messages.agg(F.min("seq"), F.max("seq")).first()
    late = F.col("seq") > (low + high) // 2
    for part in (messages.filter(~late), messages.filter(late)):
        part.coalesce(1).write.mode("append").parquet(source)
        stream = read_messages(spark, source, stream=True)
        lv.start_station_levels(stream, devices, stations, dest, checkpoint, trigger={"availableNow": True}).awaitTermination()
    found = lv.stored_level_feed(spark, dest).collect()
    last = {r.location_id: r.alert_level for r in sorted(found, key=lambda r: r.batch_id)}
    assert len({(r.batch_id, r.location_id) for r in found}) == len(found)
    health = station_health(stations, devices, rd.latest_per_device(en.enrich_readings(decode_readings(messages)))).collect()
    assert {r.location_id: r.worst_level for r in health} == {r.location_id: last.get(r.location_id, "NORMAL") for r in health}


def test_window_state_is_kept_on_disk(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    write_batches(spark, src, [[600]])
    start_rolling_stats(stream_of(spark, src), os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp"),
                                {"availableNow": True}).awaitTermination()
    with open(os.path.join(scratch_dir, "cp", "offsets", "0")) as f:
        assert "RocksDBStateStoreProvider" in f.read()
