"""Keyed reading tables derived from enriched readings: history, current state, alerts, metrics.

Every "last write wins" resolution is a grouped ``max`` over a struct whose leading
fields are the ordering (for example ``ts`` then ``seq``). That is an ordinary hash
aggregate with a map-side partial step, so a device sending a large share of the log
is reduced inside each input partition before anything is shuffled; no per-key window
sort is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import CRITICAL, DEFAULT_RULES, INVALID, WARNING, Rules
from ..functions.columns import arrival_batch
from ..schemas import LATEST_COLUMNS, READING_COLUMNS
from .enrich import alert_records, valid_readings

READING_COLUMNS_SEQ = READING_COLUMNS + ["seq"]
LATEST_COLUMNS_SEQ = LATEST_COLUMNS + ["seq"]


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (NULLs lowest).

    ``columns`` fixes the output columns and their order (default: all of ``df``).
    Rows that tie on the whole order tuple must be identical for the result to be
    deterministic; callers include a unique arrival column such as ``seq`` last.
    """
    columns = list(columns or df.columns)
    keys = list(keys)
    carried = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in carried])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    sel = {k: F.col(k) for k in keys}
    sel.update({c: F.col(f"_best._o{i}") for i, c in enumerate(order) if c not in keys})
    sel.update({c: F.col(f"_best.{c}") for c in carried})
    return best.select(*[sel[c].alias(c) for c in columns])


def in_batches(rows: DataFrame, batches: DataFrame, name: str = "batch_id", stride: int = 1024) -> DataFrame:
    """``rows`` with the number of the batch whose range of ``seq`` takes them in; others are dropped.

    Ranges are cut into strides of ``seq``, so that rows and batches meet in an ordinary join.
    """
    ranges = batches.select(
        F.col("batch_id").alias(name), "first_seq", "last_seq",
        F.explode(F.sequence(F.floor(F.col("first_seq") / stride), F.floor(F.col("last_seq") / stride))).alias("_stride"),
    )
    inside = F.col("seq").between(F.col("first_seq"), F.col("last_seq"))
    return rows.withColumn("_stride", F.floor(F.col("seq") / stride)).join(ranges, "_stride").filter(inside).select(*rows.columns, name)


def readings_by_device_day(enriched: DataFrame) -> DataFrame:
    """Valid readings, one per (device_id, day, ts); the highest ``seq`` wins."""
    return keep_last(valid_readings(enriched), ["device_id", "day", "ts"], ["seq"], READING_COLUMNS_SEQ)


def readings_by_location_day(enriched: DataFrame) -> DataFrame:
    """Valid readings, one per (location_id, day, ts, device_id); the highest ``seq`` wins."""
    return keep_last(valid_readings(enriched), ["location_id", "day", "ts", "device_id"], ["seq"], READING_COLUMNS_SEQ)


def latest_per_device(enriched: DataFrame) -> DataFrame:
    """Each device's newest valid reading by event time, ties to the highest ``seq``.

    A late reading never moves the state backwards, and devices with only invalid
    readings get no row.
    """
    return keep_last(valid_readings(enriched), ["device_id"], ["ts", "seq"], LATEST_COLUMNS_SEQ)


def latest_by_arrival(enriched: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Current state under arrival order: the newest valid row of the last batch touching a device.

    Batches are arrival windows of ``rules.batch_seconds``. A late batch can move a
    device's state backwards in event time, as a store that overwrites on write would.
    """
    v = valid_readings(enriched).withColumn("_batch", arrival_batch("arrived_at", rules))
    return keep_last(v, ["device_id"], ["_batch", "ts", "seq"], LATEST_COLUMNS_SEQ)


def alerts_by_device_day(enriched: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Alert log: one alert per (device_id, day, ts) among valid WARNING/CRITICAL rows.

    The highest ``seq`` wins; a later NORMAL resend of the same reading does not retract
    the alert, since only alerting rows compete.
    """
    alerting = valid_readings(enriched).filter(F.col("alert_level").isin(WARNING, CRITICAL))
    last = keep_last(alerting, ["device_id", "day", "ts"], ["seq"])
    return alert_records(last, rules).drop("seq")


def batch_metric_parts(enriched: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Additive per-batch counters, so metrics of one batch split over several writes merge exactly."""
    return (
        enriched.groupBy(arrival_batch("arrived_at", rules).alias("batch_id"))
        .agg(
            F.max("arrived_at").alias("updated_at"),
            F.count(F.lit(1)).alias("records_processed"),
            F.count_if(F.col("quality_status") == F.lit(INVALID)).alias("invalid_records"),
            F.count_if((F.col("quality_status") != F.lit(INVALID)) & F.col("alert_level").isin(WARNING, CRITICAL))
            .alias("alerts_generated"),
            F.sum("processing_latency_ms").alias("latency_sum"),
            F.count("processing_latency_ms").alias("latency_count"),
            F.max("processing_latency_ms").alias("max_latency_ms"),
        )
    )


def batch_metrics_from_parts(parts: DataFrame) -> DataFrame:
    """Combine counters per batch_id into the metrics row."""
    return (
        parts.groupBy("batch_id")
        .agg(
            F.max("updated_at").alias("updated_at"),
            F.sum("records_processed").alias("records_processed"),
            F.sum("invalid_records").alias("invalid_records"),
            F.sum("alerts_generated").alias("alerts_generated"),
            (F.sum("latency_sum") / F.sum("latency_count")).alias("avg_latency_ms"),
            F.max("max_latency_ms").alias("max_latency_ms"),
        )
        .select(
            F.col("batch_id").cast("bigint"), "updated_at",
            *[F.col(c).cast("bigint").alias(c) for c in ("records_processed", "invalid_records", "alerts_generated")],
            F.col("avg_latency_ms").cast("double"), F.col("max_latency_ms").cast("bigint"),
        )
    )


def batch_metrics(enriched: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per arrival batch: rows, invalid rows, alerting valid rows, mean and maximum latency."""
    return batch_metrics_from_parts(batch_metric_parts(enriched, rules))


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """The metrics row of the highest batch id, as the single current row (or no row)."""
    return metrics.orderBy(F.col("batch_id").desc()).limit(1).select(F.lit("latest").alias("metric_id"), *metrics.columns)


def ingest_direct(direct: DataFrame) -> DataFrame:
    """Bulk backfill of readings posted straight to storage, unvalidated and unscored.

    A missing ``ts`` becomes the receive time; ``ts`` is kept to milliseconds. The five
    enrichment columns are NULL. Repeated requests for one (device_id, day, ts) collapse
    to the one with the highest request_id.
    """
    rows = direct.select(
        "request_id", "received_at", "device_id", "location_id",
        F.date_trunc("millisecond", F.coalesce("ts", "received_at")).alias("ts"),
        "pm25", "pm10", "co2", "temperature", "humidity", "aqi",
    ).withColumn("day", F.to_date("ts"))
    for name, dtype in (("anomaly_score", "double"), ("alert_level", "string"), ("quality_status", "string"),
                        ("processed_at", "timestamp"), ("processing_latency_ms", "bigint")):
        rows = rows.withColumn(name, F.lit(None).cast(dtype))
    return keep_last(rows, ["device_id", "day", "ts"], ["request_id"], READING_COLUMNS + ["request_id", "received_at"])


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Keyed upsert: one row per key of either side; a key in ``updates`` takes its whole row.

    Applying the same updates twice gives the same result.
    """
    columns = list(columns or target.columns)
    t = target.select(*columns).withColumn("_side", F.lit(0))
    u = updates.select(*columns).withColumn("_side", F.lit(1))
    return keep_last(t.unionByName(u), keys, ["_side"], columns)


def history_rebuild(stored: DataFrame, direct_rows: DataFrame, stream_rows: DataFrame) -> DataFrame:
    """Complete by-device history from the store, direct posts and the stream.

    Stored rows count as written first. Otherwise the latest write wins: a stream row's
    write time is its processing (arrival) time, a direct row's its receive time; equal
    times prefer the stream. ``origin`` names the winning source.
    """
    def tag(df, origin, tier, written, pref):
        return df.select(
            *READING_COLUMNS, F.lit(origin).alias("origin"), F.lit(tier).alias("_tier"),
            F.col(written).alias("_written") if written else F.lit(None).cast("timestamp").alias("_written"),
            F.lit(pref).alias("_pref"),
        )

    s = tag(stored, "stored", 0, None, 0)
    d = tag(direct_rows, "direct", 1, "received_at", 0)
    r = tag(stream_rows, "stream", 1, "processed_at", 1)
    return keep_last(s.unionByName(d).unionByName(r), ["device_id", "day", "ts"], ["_tier", "_written", "_pref"],
                     READING_COLUMNS + ["origin"])


def latest_from_history(history: DataFrame) -> DataFrame:
    """Current state rebuilt from a history table: the greatest ``ts`` per device."""
    return keep_last(history, ["device_id"], ["ts"], LATEST_COLUMNS)


def location_table_from_history(history: DataFrame) -> DataFrame:
    """The by-location copy of a by-device history (same rows, clustered by station)."""
    return history.select(*READING_COLUMNS)
