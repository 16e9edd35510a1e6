"""Live feed: a device's newest reading each time it moves strictly forward in event time.

The stream form keeps one number per device in Spark's state store (the newest event
time emitted so far) with ``applyInPandasWithState``, so a restart resumes from the
checkpoint and never emits a reading twice. The table form computes the same feed for
a whole log split into arrival batches, with grouped aggregates and a window over each
device's per-batch maxima (one row per device and batch, whatever the volume).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..config import CRITICAL, DEFAULT_RULES, WARNING, Rules
from ..functions.columns import arrival_batch
from ..operators.enrich import alert_message, valid_readings
from ..operators.readings import keep_last
from ..session import ship_python_code

CHANGE_COLUMNS = ["emitted_batch", "device_id", "location_id", "ts", "pm25", "pm10", "co2", "temperature",
                  "humidity", "aqi", "anomaly_score", "alert_level", "seq"]
_CARRIED = ["location_id", "pm25", "pm10", "co2", "temperature", "humidity", "aqi", "anomaly_score", "alert_level",
            "arrived_at"]


def reading_changes_batch(enriched: DataFrame, rules: Rules = DEFAULT_RULES, carried: Sequence[str] = _CARRIED) -> DataFrame:
    """The change feed of a whole log consumed in arrival batches, in order.

    Per batch and device the newest valid reading (greatest ts, then seq) is emitted
    when its ts is strictly greater than every ts emitted before for that device.
    Carries ``arrived_at`` of the emitted reading for routing. ``carried`` names the columns
    to keep of each reading, besides its keys.
    """
    v = valid_readings(enriched).select("device_id", "ts", "seq", *carried, arrival_batch("arrived_at", rules).alias("emitted_batch"))
    per_batch = keep_last(v, ["device_id", "emitted_batch"], ["ts", "seq"], ["device_id", "emitted_batch", "ts", "seq", *carried])
    earlier = Window.partitionBy("device_id").orderBy("emitted_batch").rowsBetween(Window.unboundedPreceding, -1)
    flagged = per_batch.withColumn("_before", F.max("ts").over(earlier))
    return flagged.filter(F.col("_before").isNull() | (F.col("ts") > F.col("_before"))).select(
        *[c for c in CHANGE_COLUMNS if c in per_batch.columns], "arrived_at"
    )


def live_alerts(changes: DataFrame) -> DataFrame:
    """Alert events for the feed's WARNING and CRITICAL readings."""
    return changes.filter(F.col("alert_level").isin(WARNING, CRITICAL)).select(
        "emitted_batch", "device_id", "location_id", "ts", "alert_level",
        alert_message("alert_level", "aqi").alias("message"),
    )


def subscribed_readings(changes: DataFrame, subscriptions: DataFrame, parts: int = 32) -> DataFrame:
    """Route the feed to every client with an open subscription to the device at arrival.

    A subscription is open from subscribed_at (inclusive) to unsubscribed_at (exclusive,
    or forever). Repeated subscriptions of a client to a device give one delivery: they are
    merged into spans of time first, and a reading falls into one span at most. The feed has
    one row per device and event time.

    Every device's feed is dealt into ``parts`` by event time, and its subscriptions are
    repeated in each, so a busy device that many clients follow is shared by many tasks. The
    repeated rows are too many for one process, so the join must not collect them.
    """
    subs = followed_spans(subscriptions).withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).hint("merge")
    j = changes.select(
        "device_id", "ts", "emitted_batch", "alert_level", "aqi", "arrived_at",
        F.pmod(F.xxhash64("ts"), F.lit(parts)).cast("int").alias("_part"),
    ).join(subs, ["device_id", "_part"], "inner")
    open_now = (F.col("subscribed_at") <= F.col("arrived_at")) & (
        F.col("unsubscribed_at").isNull() | (F.col("arrived_at") < F.col("unsubscribed_at"))
    )
    return j.filter(open_now).select(
        "client_id", F.concat(F.lit("device:"), F.col("device_id")).alias("channel"), "device_id", "ts",
        "emitted_batch", "alert_level", "aqi")


def followed_spans(subscriptions: DataFrame) -> DataFrame:
    """The spans of time in which a client follows a device, without overlaps; an open end is NULL."""
    forever = F.lit("9999-12-31 23:59:59.999999").cast("timestamp")
    until = F.coalesce("unsubscribed_at", forever)
    rows = subscriptions.select("client_id", "device_id", "subscribed_at", until.alias("_until")).filter("subscribed_at < _until")
    own = Window.partitionBy("client_id", "device_id").orderBy("subscribed_at")
    reached = F.max("_until").over(own.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached >= F.col("subscribed_at"), 0).otherwise(1)
    spans = rows.withColumn("_begins", begins).withColumn("_span", F.sum("_begins").over(own.rowsBetween(Window.unboundedPreceding, 0)))
    return spans.groupBy("client_id", "device_id", "_span").agg(
        F.min("subscribed_at").alias("subscribed_at"), F.nullif(F.max("_until"), forever).alias("unsubscribed_at")).drop("_span")


# ---- stream form ------------------------------------------------------------------------------

_OUT_SCHEMA = (
    "emitted_batch long, device_id string, location_id string, ts timestamp, pm25 double, pm10 double, "
    "co2 double, temperature double, humidity double, aqi int, anomaly_score double, alert_level string, "
    "seq long, arrived_at timestamp"
)
_STATE_SCHEMA = "last_ts_us long"


def _advance(batch_seconds: int):
    def step(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        best = None
        for pdf in chunks:
            if len(pdf) == 0:
                continue
            top = pdf.sort_values(["ts", "seq"]).iloc[-1]
            if best is None or (top["ts"], top["seq"]) > (best["ts"], best["seq"]):
                best = top
        if best is None:
            return
        ts_us = int(pd.Timestamp(best["ts"]).value // 1000)
        last = state.get[0] if state.exists else None
        if last is not None and ts_us <= last:
            return
        state.update((ts_us,))
        row = best.to_dict()
        arrived_us = int(pd.Timestamp(row["arrived_at"]).value // 1000)
        row["emitted_batch"] = arrived_us // (batch_seconds * 1_000_000)
        cols = [c.split(" ")[0] for c in _OUT_SCHEMA.split(", ")]
        yield pd.DataFrame([{c: row.get(c) for c in cols}])

    return step


def reading_changes_stream(enriched: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Change feed of a streaming enriched DataFrame; one state value per device."""
    ship_python_code()
    v = valid_readings(enriched).select("device_id", "ts", "seq", *_CARRIED)
    return v.groupBy("device_id").applyInPandasWithState(
        _advance(rules.batch_seconds), _OUT_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start_reading_changes(enriched: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None,
                          rules: Rules = DEFAULT_RULES) -> StreamingQuery:
    """Write the change feed of a streaming enriched DataFrame to Parquet files (append)."""
    writer = (
        reading_changes_stream(enriched, rules).writeStream.format("parquet").outputMode("append")
        .option("path", sink_path).option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
