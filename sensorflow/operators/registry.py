"""Registry maintenance: apply create / update / remove requests to devices and stations.

Requests apply in (requested_at, change_id) order, each against the registry as it stands
after the earlier ones. Everything that depends only on the request itself (trimming,
enum and station checks, metric normalisation) is computed as Spark columns. The order-
dependent part — does the key exist, is the request accepted, what is the row now — is
replayed in tasks that stream the requests in order.

Devices add one rule across keys: an external id may be held by one device at a time.
Devices that are linked by the external ids they hold or claim are therefore replayed
together: the connected groups of that graph are found first, and one ordered pass over
each group settles all its claims, however long a chain of them is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEVICE_METRICS, DEVICE_STATUSES
from ..functions.columns import blank_to_null, trim_ws
from ..functions.components import components
from ..schemas import DEVICE_SCHEMA, STATION_SCHEMA, names
from ..session import checkpoint_root, ship_python_code
from .fleet import sensor_metadata

DEVICE_COLUMNS = names(DEVICE_SCHEMA)
STATION_COLUMNS = names(STATION_SCHEMA)

# Fields a device update may set, and those it may clear.
DEVICE_FIELDS = ("external_id", "name", "location_id", "status", "metrics")
DEVICE_CLEARABLE = ("installed_at", "last_seen_at")
# Fields a station update may set, and those it may clear.
STATION_FIELDS = ("name", "description", "latitude", "longitude", "address", "city", "country")
STATION_CLEARABLE = ("description", "address", "city", "country")

ROWS_AT_ONCE = 10_000


def _all_in(arr, allowed: Sequence[str]):
    allowed_arr = F.array(*[F.lit(a) for a in allowed])
    return F.coalesce(F.forall(arr, lambda x: x.isNotNull() & F.array_contains(allowed_arr, x)), F.lit(True))


# --------------------------------------------------------------------------------------
# Per-key sequencing (runs inside tasks on one key's rows)
# --------------------------------------------------------------------------------------

def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _replay(entries: Iterator[dict], spec: dict) -> Iterator[dict]:
    """Yield an outcome per request, then the registry rows as they are after all requests.

    ``entries`` holds the rows of one linked group and then its requests in order. Only the
    rows are kept; requests come and go one at a time.
    """
    key, cols, unique = spec["key"], spec["columns"], spec.get("unique")
    rows: dict[str, dict] = {}
    holder: dict[str, str] = {}
    for ch in entries:
        ch = {k: _none(v) for k, v in ch.items()}
        if ch["_side"] == 0:
            rows[ch[key]] = {c: ch[c] for c in cols}
            holder |= {ch[unique]: ch[key]} if unique else {}
            continue
        op, k, shown = ch["op"], ch[key], None
        row = rows.get(k)
        claimed = ch.get(f"_{unique}") if unique else None
        taken = f"duplicate {unique}" if claimed is not None and holder.get(claimed, k) != k else None
        if op == "create":
            reason = ch["_reason"] or (f"duplicate {key}" if row else None) or taken
            shown = spec["create_row"](ch)
            new = shown
        elif op == "update":
            reason = (ch["_reason"] or taken) if row else f"unknown {key}"
            if reason is None:
                given = {f: ch.get(f"_{f}") for f in spec["fields"]}
                cleared = ch["clear"] if ch.get("clear") is not None else []
                shown = new = row | {f: v for f, v in given.items() if v is not None} | dict.fromkeys(cleared)
                new["updated_at"] = ch["requested_at"]
        elif op == "remove":
            reason, shown, new = None if row else f"unknown {key}", row, None
        else:
            reason = "unknown op"
        if reason is None:
            if unique and row and holder.get(row[unique]) == k:
                del holder[row[unique]]
            if new is None:
                del rows[k]
            else:
                rows[k] = new
                holder |= {new[unique]: k} if unique else {}
        record = {"_kind": "change", key: k, "change_id": ch["change_id"], "op": op, "accepted": reason is None, "reason": reason}
        yield record | {c: shown.get(c) for c in cols if shown is not None and c != key}
    yield from ({"_kind": "state", **row} for row in rows.values())


def _result_schema(spec: dict) -> T.StructType:
    base = [f for f in spec["schema"].fields]
    extra = [
        T.StructField("_kind", T.StringType()), T.StructField("change_id", T.LongType()),
        T.StructField("op", T.StringType()), T.StructField("accepted", T.BooleanType()),
        T.StructField("reason", T.StringType()),
    ]
    return T.StructType(base + extra)


def _typed(records: list[dict], columns: list, kinds: dict) -> pd.DataFrame:
    """Build the output frame with dtypes Arrow converts without guessing (NULLs kept)."""
    out = {}
    for c in columns:
        vals = [_none(r.get(c)) for r in records]
        k = kinds[c]
        if isinstance(k, T.TimestampType):
            out[c] = pd.Series(pd.to_datetime(pd.Series(vals, dtype=object)), dtype="datetime64[ns]")
        elif isinstance(k, T.DoubleType):
            out[c] = pd.Series([float(v) if v is not None else float("nan") for v in vals], dtype="float64")
        elif isinstance(k, T.ArrayType):
            out[c] = pd.Series([list(v) if v is not None else None for v in vals], dtype=object)
        elif isinstance(k, T.LongType):
            out[c] = pd.Series([int(v) if v is not None else None for v in vals], dtype=object)
        elif isinstance(k, T.BooleanType):
            out[c] = pd.Series([bool(v) if v is not None else None for v in vals], dtype=object)
        else:
            out[c] = pd.Series([str(v) if v is not None else None for v in vals], dtype=object)
    return pd.DataFrame(out, columns=columns)


def _linked_keys(state: DataFrame, changes: DataFrame, key: str, unique: str) -> tuple[DataFrame, DataFrame]:
    """Keys that hold or claim a common value of ``unique``, directly or through others.

    Returns the registry's (key, value) pairs that the requests touch, and (_node, _group)
    with a group number for each linked key.
    """
    claims = changes.filter(F.col(f"_{unique}").isNotNull()).select(key, F.col(f"_{unique}").alias(unique)).distinct()
    held = state.select(key, unique)
    involved = held.join(changes.select(key).distinct(), key, "left_semi").unionByName(
        held.join(claims.select(unique).distinct(), unique, "left_semi")).distinct()
    links = involved.unionByName(claims)
    edges = links.select(_node(key).alias("a"), F.xxhash64(F.lit("value"), unique).alias("b"))
    return involved, components(edges).select(F.col("node").alias("_node"), F.col("component").alias("_group"))


def _node(key: str):
    return F.xxhash64(F.lit("key"), key)


def _run(state: DataFrame, changes: DataFrame, spec: dict) -> DataFrame:
    """Replay the requests of every key, together with the keys it is linked to.

    Registry rows that no request can touch pass through. The others are dealt out by linked
    group and sorted by request order; a task streams them, and holds no more than the registry
    rows of one group and ``ROWS_AT_ONCE`` results.
    """
    ship_python_code()
    schema = _result_schema(spec)
    names_out = [f.name for f in schema.fields]
    kinds = {f.name: f.dataType for f in schema.fields}
    key = spec["key"]
    if spec.get("unique"):
        involved, groups = _linked_keys(state, changes, key, spec["unique"])
        touched = involved.select(key).distinct()
    else:
        touched, groups = changes.select(key).distinct(), None

    def fn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        entries = (row for frame in frames for row in frame.to_dict("records"))
        results = (result for _, group in groupby(entries, itemgetter("_node")) for result in _replay(group, spec))
        while held := list(islice(results, ROWS_AT_ONCE)):
            yield _typed(held, names_out, kinds)

    rows = state.join(touched, key, "left_semi").withColumn("_side", F.lit(0)).unionByName(
        changes.withColumn("_side", F.lit(1)), allowMissingColumns=True).withColumn("_node", _node(key))
    if groups is not None:
        rows = rows.join(groups.withColumnRenamed("_node", "_key"), F.col("_node") == F.col("_key"), "left").withColumn(
            "_node", F.coalesce("_group", "_node")).drop("_group", "_key")
    ordered = rows.repartition("_node").sortWithinPartitions("_node", "_side", "requested_at", "change_id")
    passed = state.join(touched, key, "left_anti").select(*spec["columns"], F.lit("state").alias("_kind"))
    return ordered.mapInPandas(fn, schema).unionByName(passed, allowMissingColumns=True).select(*names_out)


# --------------------------------------------------------------------------------------
# Devices
# --------------------------------------------------------------------------------------

def _device_row(ch: dict) -> dict:
    return {
        "device_id": ch["device_id"], "external_id": ch["_external_id"], "name": ch["_name"],
        "location_id": ch["location_id"], "status": ch["_status"], "metrics": ch["_metrics"],
        "installed_at": None, "last_seen_at": None, "created_at": ch["requested_at"],
        "updated_at": ch["requested_at"],
    }


_DEVICE_SPEC = {
    "key": "device_id", "columns": DEVICE_COLUMNS, "fields": DEVICE_FIELDS, "schema": DEVICE_SCHEMA,
    "create_row": _device_row, "unique": "external_id",
}


def prepare_device_changes(changes: DataFrame, stations: DataFrame) -> DataFrame:
    """Request-local checks and normalised values of device change requests.

    Adds ``_external_id``, ``_name``, ``_status``, ``_metrics`` (the values a request would
    store) and ``_reason``, the first request-local reason to reject it (NULL if none). A
    request's station must be among ``stations`` or, if the requests carry a column
    ``station_exists`` (see :func:`with_station_at_request`), that column says whether it is known.
    """
    if "station_exists" in changes.columns:
        c = changes.withColumn("_loc_ok", F.when(F.col("station_exists"), True))
    else:
        known = stations.select(F.col("location_id").alias("_loc")).distinct().withColumn("_loc_ok", F.lit(True))
        c = changes.join(known, changes["location_id"] == F.col("_loc"), "left").drop("_loc")
    create = F.col("op") == "create"
    status = F.when(create, F.coalesce("status", F.lit("ACTIVE"))).otherwise(F.col("status"))
    metrics = F.when(create & F.col("metrics").isNull(), F.array(*[F.lit(m) for m in DEVICE_METRICS])).otherwise(
        F.col("metrics")
    )
    c = c.withColumns({
        "_external_id": trim_ws("external_id"),
        "_name": trim_ws("name"),
        "_status": status,
        "_metrics": F.array_sort(F.array_distinct(metrics)),
    })
    status_ok = F.col("_status").isNull() | F.col("_status").isin(*DEVICE_STATUSES)
    metrics_ok = _all_in(F.col("_metrics"), DEVICE_METRICS)
    loc_ok = F.col("_loc_ok").isNotNull() | (~create & F.col("location_id").isNull())
    name_blank = blank_to_null("name").isNull()
    ext_blank = blank_to_null("external_id").isNull()
    create_reason = (
        F.when(name_blank, "missing name").when(ext_blank, "missing external_id")
        .when(~status_ok, "invalid status").when(~metrics_ok, "invalid metric")
        .when(~loc_ok, "unknown location")
    )
    update_reason = (
        F.when(~_all_in(F.col("clear"), DEVICE_CLEARABLE), "invalid clear")
        .when(F.col("name").isNotNull() & name_blank, "missing name")
        .when(F.col("external_id").isNotNull() & ext_blank, "missing external_id")
        .when(~status_ok, "invalid status").when(~metrics_ok, "invalid metric")
        .when(~loc_ok, "unknown location")
    )
    c = c.withColumn("_reason", F.when(create, create_reason).when(F.col("op") == "update", update_reason))
    return c.select("change_id", "op", "device_id", "location_id", "clear", "requested_at", "_external_id", "_name",
                    "_status", "_metrics", F.col("location_id").alias("_location_id"), "_reason")


def apply_device_changes(devices: DataFrame, changes: DataFrame, stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply device requests in order. Returns ``(outcomes, registry)``.

    ``outcomes`` has one row per request: change_id, op, device_id, accepted, reason and
    the device's values as stored (or as they would have been stored). ``registry`` is the
    device table after all requests.
    """
    checkpoint_root(changes.sparkSession)
    prepared = prepare_device_changes(changes, stations)
    result = _run(devices.select(*DEVICE_COLUMNS), prepared, _DEVICE_SPEC).checkpoint(eager=True)
    outcomes = result.filter(F.col("_kind") == "change").select(
        "change_id", "op", "device_id", "accepted", "reason", *[c for c in DEVICE_COLUMNS if c != "device_id"]
    )
    registry = result.filter(F.col("_kind") == "state").select(*DEVICE_COLUMNS)
    return outcomes, registry


def add_devices(devices: DataFrame, changes: DataFrame, stations: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validate and register requested new devices. Returns ``(outcomes, registry, metadata)``."""
    outcomes, registry = apply_device_changes(devices, changes.filter(F.col("op") == "create"), stations)
    shown = outcomes.select("change_id", "device_id", "accepted", "reason", "external_id", "name", "location_id",
                            "status", "metrics", "created_at")
    return shown, registry, sensor_metadata(registry, stations)[0]


def add_devices_report(devices: DataFrame, changes: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per create request with its outcome and the values it stores (or would store)."""
    outcomes, _ = apply_device_changes(devices, changes.filter(F.col("op") == "create"), stations)
    return outcomes.select("change_id", "device_id", "accepted", "reason", "external_id", "name", "location_id",
                           "status", "metrics", "created_at")


def patch_devices(devices: DataFrame, changes: DataFrame, stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply update requests to devices. Returns ``(registry, rejects)``."""
    outcomes, registry = apply_device_changes(devices, changes.filter(F.col("op") == "update"), stations)
    return registry, outcomes.filter(~F.col("accepted")).select("change_id", "device_id", "reason")


def remove_from_dimension(table: DataFrame, removes: DataFrame, key: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete rows named by remove requests. Returns ``(removed, remaining, rejects)``.

    ``removed`` holds each deleted row as it was; ``rejects`` the requests naming no row.
    """
    ids = removes.select(key).distinct()
    removed = table.join(ids, key, "left_semi")
    remaining = table.join(ids, key, "left_anti")
    rejects = removes.join(table.select(key), key, "left_anti").select(
        "change_id", key, F.lit("unknown " + key).alias("reason")
    )
    return removed, remaining, rejects


# --------------------------------------------------------------------------------------
# Stations
# --------------------------------------------------------------------------------------

def _station_row(ch: dict) -> dict:
    return {
        "location_id": ch["location_id"], "name": ch["_name"], "description": ch["_description"],
        "latitude": ch["latitude"], "longitude": ch["longitude"], "address": ch["_address"],
        "city": ch["_city"], "country": ch["_country"], "created_at": ch["requested_at"],
        "updated_at": ch["requested_at"],
    }


_STATION_SPEC = {
    "key": "location_id", "columns": STATION_COLUMNS, "fields": STATION_FIELDS, "schema": STATION_SCHEMA,
    "create_row": _station_row,
}

_STATION_TEXT = ("name", "description", "address", "city", "country")


def prepare_station_changes(changes: DataFrame) -> DataFrame:
    """Request-local checks and trimmed values of station change requests."""
    create = F.col("op") == "create"
    c = changes.withColumns({f"_{t}": trim_ws(t) for t in _STATION_TEXT}).withColumns({
        "_latitude": F.col("latitude"), "_longitude": F.col("longitude"),
    })
    name_blank = blank_to_null("name").isNull()
    create_reason = F.when(name_blank, "missing name").when(
        F.col("latitude").isNull() | F.col("longitude").isNull(), "missing coordinates"
    )
    update_reason = F.when(~_all_in(F.col("clear"), STATION_CLEARABLE), "invalid clear").when(
        F.col("name").isNotNull() & name_blank, "missing name"
    )
    return c.withColumn("_reason", F.when(create, create_reason).when(F.col("op") == "update", update_reason))


def apply_station_changes(stations: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply station requests in order. Returns ``(outcomes, registry)``."""
    checkpoint_root(changes.sparkSession)
    prepared = prepare_station_changes(changes)
    result = _run(stations.select(*STATION_COLUMNS), prepared, _STATION_SPEC).checkpoint(eager=True)
    outcomes = result.filter(F.col("_kind") == "change").select(
        "change_id", "op", "location_id", "accepted", "reason", *[c for c in STATION_COLUMNS if c != "location_id"]
    )
    registry = result.filter(F.col("_kind") == "state").select(*STATION_COLUMNS)
    return outcomes, registry


def with_station_at_request(changes: DataFrame, stations: DataFrame, station_changes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Device requests with ``station_exists``: whether their station was registered when they were made.

    ``stations`` is the registry before any request, and ``outcomes`` says which of
    ``station_changes`` were accepted. Of requests made at the same time, those for stations
    come first. An as-of join: each request takes the last accepted change of its station.
    """
    done = outcomes.filter(F.col("accepted") & F.col("op").isin("create", "remove")).select("change_id")
    moves = station_changes.join(done, "change_id", "left_semi").select(
        "location_id", "requested_at", "change_id", (F.col("op") == "create").alias("exists"))
    start = stations.select("location_id", F.lit(None).cast("timestamp").alias("requested_at"),
                            F.lit(None).cast("bigint").alias("change_id"), F.lit(True).alias("exists"))
    events = start.unionByName(moves).select("*", F.lit(0).alias("_asks"))
    asked = changes.select("location_id", "requested_at", "change_id", F.lit(None).cast("boolean").alias("exists"), F.lit(1).alias("_asks"))
    order = Window.partitionBy("location_id").orderBy(F.asc_nulls_first("requested_at"), "_asks", "change_id")
    known = events.unionByName(asked.filter("location_id is not null")).withColumn(
        "station_exists", F.coalesce(F.last("exists", ignorenulls=True).over(order), F.lit(False)))
    return changes.join(known.filter("_asks = 1").select("change_id", "station_exists"), "change_id", "left")


def refresh_registry(stations: DataFrame, devices: DataFrame, station_changes: DataFrame, device_changes: DataFrame,
                     feed: DataFrame, now="2026-03-05T00:00:00Z") -> dict[str, DataFrame]:
    """Replay all change requests in the order they were made, then load an external listing.

    Returns the new ``stations`` and ``sensors``, the ``rejects`` of both kinds of requests, and
    ``sensor_metadata`` with its ``orphans``, devices whose station is not registered.
    """
    station_outcomes, new_stations = apply_station_changes(stations, station_changes)
    asked = with_station_at_request(device_changes, stations, station_changes, station_outcomes)
    device_outcomes, new_devices = apply_device_changes(devices, asked, stations)
    _, all_stations, all_devices = sync_registry(feed, new_stations, new_devices, now)
    metadata, orphans = sensor_metadata(all_devices, all_stations)
    rejects = [
        outcomes.filter(~F.col("accepted")).select(F.lit(kind).alias("request"), "change_id", F.col(key).alias("id"), "reason")
        for kind, key, outcomes in (("station", "location_id", station_outcomes), ("device", "device_id", device_outcomes))
    ]
    return {"stations": all_stations, "sensors": all_devices, "sensor_metadata": metadata, "orphans": orphans,
            "rejects": rejects[0].unionByName(rejects[1])}


def add_locations_report(stations: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per create request with its outcome and trimmed values."""
    outcomes, _ = apply_station_changes(stations, changes.filter(F.col("op") == "create"))
    return outcomes.select("change_id", "location_id", "accepted", "reason", "name", "description", "latitude",
                           "longitude", "address", "city", "country", "created_at")


# --------------------------------------------------------------------------------------
# Registry checks and idempotent sync
# --------------------------------------------------------------------------------------

def registry_integrity_report(devices: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per (entity, entity_id, issue): orphans, out-of-enum values, untrimmed text,
    empty metric lists, duplicate station names and empty cities."""
    known = stations.select(F.col("location_id").alias("_loc")).distinct()
    d = devices.join(known, devices["location_id"] == F.col("_loc"), "left")
    allowed = F.array(*[F.lit(m) for m in DEVICE_METRICS])
    bad_metric = F.filter("metrics", lambda x: ~F.array_contains(allowed, x) | x.isNull())
    dev_issues = [
        (F.col("_loc").isNull(), "unknown station", F.col("location_id")),
        (~F.coalesce(F.col("status").isin(*DEVICE_STATUSES), F.lit(False)), "invalid status", F.col("status")),
        (F.size(bad_metric) > 0, "invalid metric", bad_metric[0]),
        (F.coalesce(F.size("metrics") == 0, F.lit(False)), "empty metrics", F.lit("[]")),
        (trim_ws("name") != F.col("name"), "untrimmed name", F.col("name")),
    ]
    dev = [
        d.filter(cond).select(F.lit("device").alias("entity"), F.col("device_id").alias("entity_id"),
                              F.lit(issue).alias("issue"), detail.cast("string").alias("detail"))
        for cond, issue, detail in dev_issues
    ]
    dup_names = (
        stations.withColumn("_tn", trim_ws("name")).groupBy("_tn").agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
    )
    s = stations.withColumn("_tn", trim_ws("name"))
    st = [
        s.filter(trim_ws("name") != F.col("name")).select(
            F.lit("station").alias("entity"), F.col("location_id").alias("entity_id"),
            F.lit("untrimmed name").alias("issue"), F.col("name").alias("detail")),
        s.join(dup_names, "_tn", "left_semi").select(
            F.lit("station").alias("entity"), F.col("location_id").alias("entity_id"),
            F.lit("duplicate name").alias("issue"), F.col("_tn").alias("detail")),
        s.filter(trim_ws("city") == F.lit("")).select(
            F.lit("station").alias("entity"), F.col("location_id").alias("entity_id"),
            F.lit("empty city").alias("issue"), F.col("city").alias("detail")),
    ]
    out = dev[0]
    for part in dev[1:] + st:
        out = out.unionByName(part)
    return out


def sync_registry(feed: DataFrame, stations: DataFrame, devices: DataFrame,
                  now="2026-03-05T00:00:00Z") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Idempotent load of an external listing: stations by trimmed name, devices by external id.

    Natural keys are compared trimmed, stored ones too; of several stored rows with one key
    the smallest id takes the load. Returns ``(device_rows, new_stations, new_devices)``: the per-external-id result rows
    and the station and device tables after the load. Fresh ids are hashes of the natural
    key, so reruns give the same ids.
    """
    from .reports import _ts

    f = feed.withColumns({"_ext": trim_ws("external_id"), "_loc_name": trim_ws("location_name")})
    # Last feed row per station name wins for its fields; last feed row per external id for devices.
    st_cols = ["latitude", "longitude", "description", "address", "city", "country"]
    last_station = f.groupBy("_loc_name").agg(
        F.max(F.struct("feed_row", *[F.col(c) for c in st_cols])).alias("_b")
    ).select("_loc_name", *[F.col(f"_b.{c}").alias(c) for c in st_cols])
    matched = stations.withColumn("_tn", trim_ws("name")).groupBy("_tn").agg(
        F.min("location_id").alias("_lid")
    )
    st_rows = last_station.join(matched, last_station["_loc_name"] == matched["_tn"], "left").select(
        F.coalesce("_lid", F.concat(F.lit("loc-"), F.substring(F.sha2(F.col("_loc_name"), 256), 1, 20))).alias(
            "location_id"),
        F.col("_loc_name").alias("name"), *st_cols, F.col("_lid").isNull().alias("_is_new"),
    )
    now_ts = _ts(now)
    new_stations = stations.join(st_rows.select("location_id"), "location_id", "left_anti").select(
        *STATION_COLUMNS).unionByName(
        st_rows.join(stations.select("location_id", "created_at"), "location_id", "left").select(
            "location_id", "name", "description", "latitude", "longitude", "address", "city", "country",
            F.coalesce("created_at", now_ts).alias("created_at"), now_ts.alias("updated_at"),
        )
    )
    last_device = f.groupBy("_ext").agg(F.max(F.struct("feed_row", "device_name", "_loc_name")).alias("_b")).select(
        "_ext", F.col("_b.device_name").alias("_dname"), F.col("_b._loc_name").alias("_loc_name")
    )
    kept = ["device_id", "installed_at", "metrics", "created_at"]
    reg = devices.groupBy(trim_ws("external_id").alias("_ext")).agg(F.min(F.struct(*kept)).alias("_d")).select("_ext", "_d.*")
    rows = (
        last_device.join(st_rows.select(F.col("name").alias("_loc_name"), "location_id"), "_loc_name", "left")
        .join(reg, "_ext", "left")
        .select(
            F.col("_ext").alias("external_id"),
            F.coalesce("device_id", F.concat(F.lit("dev-"), F.substring(F.sha2(F.col("_ext"), 256), 1, 20))).alias(
                "device_id"),
            trim_ws("_dname").alias("name"),
            F.col("_loc_name").alias("location_name"), "location_id",
            F.lit("ACTIVE").alias("status"),
            F.when(F.col("device_id").isNotNull(), F.col("installed_at")).otherwise(now_ts).alias("installed_at"),
            F.col("device_id").isNull().alias("is_new"),
            F.coalesce("metrics", F.array(*[F.lit(m) for m in DEVICE_METRICS])).alias("metrics"),
            F.coalesce("created_at", now_ts).alias("created_at"),
        )
    )
    new_devices = devices.join(rows.select("device_id"), "device_id", "left_anti").select(*DEVICE_COLUMNS).unionByName(
        rows.join(devices.select("device_id", "last_seen_at"), "device_id", "left").select(
            "device_id", "external_id", "name", "location_id", "status",
            F.array_sort(F.array_distinct("metrics")).alias("metrics"), "installed_at", "last_seen_at",
            "created_at", now_ts.alias("updated_at"),
        )
    )
    result = rows.select("external_id", "device_id", "name", "location_name", "location_id", "status",
                         "installed_at", "is_new")
    return result, new_stations, new_devices
