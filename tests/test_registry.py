"""Registry maintenance against a plain sequential replay of the same requests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sensorflow.config import DEVICE_METRICS, DEVICE_STATUSES
from sensorflow.operators.fleet import sensor_metadata
from sensorflow.operators.registry import sync_registry, with_station_at_request
from sensorflow.plans import registry as jobs

from .rows import _canon, spark_rows

FOLDERS = ("sf0.001", "sf0.01", "odd")


def _blank(v):
    return v is None or v.strip() == ""


def _metric_list(v):
    return None if v is None else sorted(set(v))


def replay_devices(devices, changes, station_ids, ops=("create", "update", "remove")):
    """Apply requests one at a time to an in-memory registry; return (registry, outcomes)."""
    reg = {d["device_id"]: dict(d) for d in devices}
    outcomes = {}
    for c in sorted(changes, key=lambda r: (r["requested_at"], r["change_id"])):
        if c["op"] not in ops:
            continue
        did, reason = c["device_id"], None
        ext = c["external_id"].strip() if c["external_id"] is not None else None
        name = c["name"].strip() if c["name"] is not None else None
        if c["op"] == "create":
            status = c["status"] if c["status"] is not None else "ACTIVE"
            metrics = _metric_list(c["metrics"]) if c["metrics"] is not None else sorted(DEVICE_METRICS)
            if _blank(c["name"]):
                reason = "missing name"
            elif _blank(c["external_id"]):
                reason = "missing external_id"
            elif status not in DEVICE_STATUSES:
                reason = "invalid status"
            elif any(m not in DEVICE_METRICS for m in metrics):
                reason = "invalid metric"
            elif c["location_id"] not in station_ids:
                reason = "unknown location"
            elif did in reg:
                reason = "duplicate device_id"
            elif any(d["external_id"] == ext for d in reg.values()):
                reason = "duplicate external_id"
            if reason is None:
                reg[did] = {"device_id": did, "external_id": ext, "name": name, "location_id": c["location_id"],
                            "status": status, "metrics": metrics, "installed_at": None, "last_seen_at": None,
                            "created_at": c["requested_at"], "updated_at": c["requested_at"]}
        elif c["op"] == "update":
            metrics = _metric_list(c["metrics"])
            clear = list(c["clear"]) if c["clear"] is not None else []
            if did not in reg:
                reason = "unknown device_id"
            elif any(f not in ("installed_at", "last_seen_at") for f in clear):
                reason = "invalid clear"
            elif c["name"] is not None and _blank(c["name"]):
                reason = "missing name"
            elif c["external_id"] is not None and _blank(c["external_id"]):
                reason = "missing external_id"
            elif c["status"] is not None and c["status"] not in DEVICE_STATUSES:
                reason = "invalid status"
            elif metrics is not None and any(m not in DEVICE_METRICS for m in metrics):
                reason = "invalid metric"
            elif c["location_id"] is not None and c["location_id"] not in station_ids:
                reason = "unknown location"
            elif ext is not None and any(k != did and d["external_id"] == ext for k, d in reg.items()):
                reason = "duplicate external_id"
            if reason is None:
                row = reg[did]
                for f, v in (("external_id", ext), ("name", name), ("location_id", c["location_id"]),
                             ("status", c["status"]), ("metrics", metrics)):
                    if v is not None:
                        row[f] = v
                for f in clear:
                    row[f] = None
                row["updated_at"] = c["requested_at"]
        else:
            if did in reg:
                del reg[did]
            else:
                reason = "unknown device_id"
        outcomes[c["change_id"]] = reason
    return reg, outcomes


def _inputs(spark, path):
    devices = [r.asDict() for r in spark.read.parquet(f"{path}/sensors.parquet").collect()]
    changes = [r.asDict() for r in spark.read.parquet(f"{path}/sensor_changes.parquet").collect()]
    stations = {r.location_id for r in spark.read.parquet(f"{path}/stations.parquet").collect()}
    return devices, changes, stations


@pytest.mark.parametrize("folder", FOLDERS)
def test_apply_sensor_changes_matches_sequential_replay(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    devices, changes, stations = _inputs(spark, path)
    reg, _ = replay_devices(devices, changes, stations)
    got_df = jobs.apply_sensor_changes(spark, path)
    cols, _, got = spark_rows(got_df)
    want = sorted((tuple(_canon(row[c]) for c in cols) for row in reg.values()), key=repr)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_add_devices_outcomes_match_sequential_replay(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    devices, changes, stations = _inputs(spark, path)
    _, outcomes = replay_devices(devices, changes, stations, ops=("create",))
    got = {r.change_id: r.reason for r in jobs.add_devices(spark, path).collect()}
    assert got == outcomes


def test_station_changes_rules(spark, data_dir):
    from pyspark.sql import functions as F

    path = os.path.join(data_dir, "sf0.01")
    out = jobs.add_locations(spark, path)
    rows = {r.change_id: r for r in out.collect()}
    changes = {r.change_id: r for r in spark.read.parquet(f"{path}/station_changes.parquet")
               .filter(F.col("op") == "create").collect()}
    assert set(rows) == set(changes)
    for cid, r in rows.items():
        c = changes[cid]
        if _blank(c.name):
            assert r.reason == "missing name"
        elif c.latitude is None or c.longitude is None:
            assert r.reason == "missing coordinates"
        if r.accepted:
            assert r.name == c.name.strip() and r.created_at == c.requested_at
    final = jobs.apply_station_changes(spark, path)
    assert final.count() == final.select("location_id").distinct().count()


def replay_stations(stations, changes, ops=("create", "update", "remove")):
    """Apply station requests one at a time; return (registry, outcomes)."""
    text = ("name", "description", "address", "city", "country")
    reg = {s["location_id"]: dict(s) for s in stations}
    outcomes = {}
    for c in sorted(changes, key=lambda r: (r["requested_at"], r["change_id"])):
        if c["op"] not in ops:
            continue
        lid, reason = c["location_id"], None
        trimmed = {f: (c[f].strip() if c[f] is not None else None) for f in text}
        if c["op"] == "create":
            if _blank(c["name"]):
                reason = "missing name"
            elif c["latitude"] is None or c["longitude"] is None:
                reason = "missing coordinates"
            elif lid in reg:
                reason = "duplicate location_id"
            else:
                reg[lid] = {"location_id": lid, **trimmed, "latitude": c["latitude"], "longitude": c["longitude"],
                            "created_at": c["requested_at"], "updated_at": c["requested_at"]}
        elif c["op"] == "update":
            clear = list(c["clear"]) if c["clear"] is not None else []
            if lid not in reg:
                reason = "unknown location_id"
            elif any(f not in ("description", "address", "city", "country") for f in clear):
                reason = "invalid clear"
            elif c["name"] is not None and _blank(c["name"]):
                reason = "missing name"
            else:
                row = reg[lid]
                for f in text:
                    if trimmed[f] is not None:
                        row[f] = trimmed[f]
                for f in ("latitude", "longitude"):
                    if c[f] is not None:
                        row[f] = c[f]
                for f in clear:
                    row[f] = None
                row["updated_at"] = c["requested_at"]
        else:
            if lid in reg:
                del reg[lid]
            else:
                reason = "unknown location_id"
        outcomes[c["change_id"]] = reason
    return reg, outcomes


@pytest.mark.parametrize("folder", FOLDERS)
def test_station_changes_match_sequential_replay(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    stations = [r.asDict() for r in spark.read.parquet(f"{path}/stations.parquet").collect()]
    changes = [r.asDict() for r in spark.read.parquet(f"{path}/station_changes.parquet").collect()]
    reg, _ = replay_stations(stations, changes)
    cols, _, got = spark_rows(jobs.apply_station_changes(spark, path))
    assert got == sorted((tuple(_canon(row[c]) for c in cols) for row in reg.values()), key=repr)
    reg_u, _ = replay_stations(stations, changes, ops=("update",))
    cols, _, got_u = spark_rows(jobs.patch_locations(spark, path))
    assert got_u == sorted((tuple(_canon(row[c]) for c in cols) for row in reg_u.values()), key=repr)
    _, created = replay_stations(stations, changes, ops=("create",))
    assert {r.change_id: r.reason for r in jobs.add_locations(spark, path).collect()} == created


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_sync_registry_rerun_changes_nothing(spark, data_dir, folder):
    from sensorflow.operators import registry as rg

    path = os.path.join(data_dir, folder)
    feed = spark.read.parquet(f"{path}/registry_feed.parquet")
    stations = spark.read.parquet(f"{path}/stations.parquet")
    devices = spark.read.parquet(f"{path}/sensors.parquet")
    rows, new_stations, new_devices = rg.sync_registry(feed, stations, devices)
    new_stations, new_devices = new_stations.checkpoint(eager=True), new_devices.checkpoint(eager=True)
    rows2, stations2, devices2 = rg.sync_registry(feed, new_stations, new_devices)
    keep = ["external_id", "device_id", "name", "location_name", "location_id", "status", "installed_at"]
    assert sorted(map(tuple, rows.select(*keep).collect())) == sorted(map(tuple, rows2.select(*keep).collect()))
    assert rows2.filter("is_new").count() == 0
    assert sorted(map(tuple, devices2.drop("updated_at").collect())) == sorted(
        map(tuple, new_devices.drop("updated_at").collect()))
    assert stations2.count() == new_stations.count()
    assert rows.count() == feed.selectExpr("trim(external_id)").distinct().count()


def test_integrity_report_finds_each_defect(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    devices = [r.asDict() for r in spark.read.parquet(f"{path}/sensors.parquet").collect()]
    stations = [r.asDict() for r in spark.read.parquet(f"{path}/stations.parquet").collect()]
    known = {s["location_id"] for s in stations}
    want = set()
    for d in devices:
        if d["location_id"] not in known:
            want.add(("device", d["device_id"], "unknown station"))
        if d["status"] not in DEVICE_STATUSES:
            want.add(("device", d["device_id"], "invalid status"))
        if any(m not in DEVICE_METRICS for m in d["metrics"]):
            want.add(("device", d["device_id"], "invalid metric"))
        if len(d["metrics"]) == 0:
            want.add(("device", d["device_id"], "empty metrics"))
        if d["name"] != d["name"].strip():
            want.add(("device", d["device_id"], "untrimmed name"))
    names = {}
    for s in stations:
        names.setdefault(s["name"].strip(), []).append(s["location_id"])
        if s["name"] != s["name"].strip():
            want.add(("station", s["location_id"], "untrimmed name"))
        if s["city"] is not None and s["city"].strip() == "":
            want.add(("station", s["location_id"], "empty city"))
    for ids in names.values():
        if len(ids) > 1:
            want |= {("station", i, "duplicate name") for i in ids}
    got = {(r.entity, r.entity_id, r.issue) for r in jobs.registry_integrity_report(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("length", [24, 200])
def test_chains_of_external_ids_settle_in_one_replay(spark, length):
    """Each device asks for its neighbour's id; made up for the test, with ids freed at one end in half of the cases."""
    import datetime as dt

    from sensorflow.operators.registry import apply_device_changes
    from sensorflow.schemas import DEVICE_SCHEMA, INPUT_SCHEMAS

    start = dt.datetime(2026, 3, 1)
    at = [start + dt.timedelta(minutes=i) for i in range(length + 2)]
    devices = [{"device_id": f"d{i:03d}", "external_id": f"e{i:03d}", "name": "n", "location_id": "l", "status": "ACTIVE",
                "metrics": ["PM25"], "installed_at": None, "last_seen_at": None, "created_at": start, "updated_at": start}
               for i in range(length)]
    blank = dict.fromkeys(("external_id", "name", "location_id", "status", "metrics", "clear"))
    blocked = [{"change_id": i, "op": "update", "device_id": f"d{i:03d}", "requested_at": at[i], **blank, "external_id": f"e{i + 1:03d}"}
               for i in range(length - 1)]
    freed = [{"change_id": 0, "op": "remove", "device_id": f"d{length - 1:03d}", "requested_at": at[0], **blank}]
    freed += [{"change_id": length - i, "op": "update", "device_id": f"d{i:03d}", "requested_at": at[length - i], **blank,
               "external_id": f"e{i + 1:03d}"} for i in range(length - 1)]
    stations = spark.createDataFrame([("l",)], "location_id string")
    table = spark.createDataFrame([tuple(d[f.name] for f in DEVICE_SCHEMA) for d in devices], DEVICE_SCHEMA)
    for changes, accepted in ((blocked, 0), (freed, length)):
        schema = INPUT_SCHEMAS["sensor_changes"]
        requests = spark.createDataFrame([tuple(c[f.name] for f in schema) for c in changes], schema)
        outcomes, registry = apply_device_changes(table, requests, stations)
        assert outcomes.filter("accepted").count() == accepted
        expected, _ = replay_devices(devices, changes, {"l"})
        assert {r.device_id: r.external_id for r in registry.collect()} == {k: d["external_id"] for k, d in expected.items()}


def test_a_null_metric_is_invalid(spark):
    from sensorflow.operators.registry import prepare_device_changes
    from sensorflow.schemas import INPUT_SCHEMAS

    schema = INPUT_SCHEMAS["sensor_changes"]
    values = {"change_id": 1, "op": "create", "device_id": "d", "external_id": "e", "name": "n", "location_id": "l", "metrics": ["PM25", None]}
    request = spark.createDataFrame([tuple(values.get(f.name) for f in schema)], schema)
    assert prepare_device_changes(request, spark.createDataFrame([("l",)], "location_id string")).first()._reason == "invalid metric"


def test_published_sync_changes_nothing_when_repeated(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "odd")
    first, second = os.path.join(scratch_dir, "first"), os.path.join(scratch_dir, "second")
    jobs.publish_registry_sync(spark, folder, first)
    spark.read.parquet(f"{folder}/registry_feed.parquet").write.parquet(f"{first}/registry_feed.parquet")
    jobs.publish_registry_sync(spark, first, second)
    for name in ("sensors", "stations", "sensor_metadata"):
        a, b = (spark.read.parquet(f"{root}/{name}.parquet") for root in (first, second))
        assert a.count() > 0 and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name


def _rows(spark, path, name):
    return [r.asDict() for r in spark.read.parquet(f"{path}/{name}.parquet").collect()]


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
def test_refresh_replays_both_kinds_of_requests_together(spark, data_dir, scratch_dir, folder):
    path = os.path.join(data_dir, folder)
    stations, devices, station_changes, changes = (
        _rows(spark, path, name) for name in ("stations", "sensors", "station_changes", "sensor_changes"))
    reg, reasons = {d["device_id"]: d for d in devices}, {}
    for c in sorted(changes, key=lambda r: (r["requested_at"], r["change_id"])):
        before = [s for s in station_changes if s["requested_at"] <= c["requested_at"]]
        known, _ = replay_stations(stations, before)
        reg, outcome = replay_devices(reg.values(), [c], set(known))
        reasons |= {("device", k): reason for k, reason in outcome.items() if reason}
    final, outcome = replay_stations(stations, station_changes)
    reasons |= {("station", k): reason for k, reason in outcome.items() if reason}
    as_table = lambda rows, name: spark.createDataFrame(list(rows), spark.read.parquet(f"{path}/{name}.parquet").schema)
    feed = spark.read.parquet(f"{path}/registry_feed.parquet")
    _, new_stations, new_devices = sync_registry(feed, as_table(final.values(), "stations"), as_table(reg.values(), "sensors"))
    jobs.publish_refreshed_registry(spark, path, scratch_dir)
    for name, rows in (("stations", new_stations), ("sensors", new_devices), ("sensor_metadata", sensor_metadata(new_devices, new_stations)[0])):
        written = spark.read.parquet(f"{scratch_dir}/{name}.parquet")
        assert spark_rows(written) == spark_rows(rows.select(*written.columns)), name
    rejects = spark.read.parquet(f"{scratch_dir}/rejects.parquet").collect()
    assert {(r.request, r.change_id): r.reason for r in rejects} == reasons
    feed.write.parquet(f"{scratch_dir}/registry_feed.parquet")
    _, again_stations, again_devices = sync_registry(feed, *(spark.read.parquet(f"{scratch_dir}/{n}.parquet") for n in ("stations", "sensors")))
    assert spark_rows(again_devices) == spark_rows(new_devices) and spark_rows(again_stations) == spark_rows(new_stations)


def test_stations_count_from_their_creation_until_their_removal(spark):
    at = lambda minute: dt.datetime(2026, 3, 1, 12, minute)
    stations = spark.createDataFrame([("old",)], "location_id string")
    moves = spark.createDataFrame([(1, "create", "new", at(1)), (2, "remove", "old", at(2)), (3, "create", "bad", at(0))],
                                  "change_id long, op string, location_id string, requested_at timestamp")
    outcomes = moves.selectExpr("change_id", "op", "change_id < 3 as accepted")
    asked = spark.createDataFrame(
        [(0, "new", at(0)), (1, "new", at(1)), (2, "old", at(1)), (3, "old", at(2)), (4, "bad", at(5)), (5, None, at(5)), (6, "none", at(5))],
        "change_id long, location_id string, requested_at timestamp")
    found = with_station_at_request(asked, stations, moves, outcomes).collect()
    assert {r.change_id: r.station_exists for r in found} == {0: False, 1: True, 2: True, 3: False, 4: False, 5: None, 6: False}
