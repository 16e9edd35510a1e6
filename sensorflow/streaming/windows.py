"""Stateful sliding-window statistics over the valid reading stream.

Spark keeps each window's partial aggregate in the state store, emits changed windows
in update mode after every micro-batch and evicts windows behind the watermark. Each
batch's emissions are written to their own partition of the window table; the newest
emission of a window is its current value, so replays are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT_RULES, Rules
from ..operators.enrich import valid_readings
from ..operators.windows import WINDOW_STATS_COLUMNS
from ..schemas import WINDOW_STATS_SCHEMA
from ..operators.readings import keep_last
from ..sources.store import STORE_BATCH, KeyedTable, read_raw, write_batch
from .ingest import enriched_stream

WINDOW_TABLE = KeyedTable(
    "window_stats", ("device_id", "location_id", "window_start"), ("_emitted",),
    WINDOW_STATS_SCHEMA, partition=("day",), cluster=("device_id", "window_start"),
)

_QUERY_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def windowed_updates(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Watermarked sliding-window aggregate of a valid-reading stream."""
    w = F.window("ts", f"{rules.window_size_s} seconds", f"{rules.window_slide_s} seconds")
    return (
        valid.withWatermark("ts", f"{rules.watermark_s} seconds")
        .groupBy("device_id", "location_id", w.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("sample_count"),
            *[F.avg(m).alias(f"avg_{m}") for m in ("pm25", "pm10", "co2", "temperature", "humidity")],
            F.avg(F.col("aqi").cast("double")).alias("avg_aqi"),
            F.max("aqi").alias("max_aqi"),
        )
        .select(
            "device_id", "location_id", F.to_date("w.start").alias("day"),
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "sample_count", "avg_pm25", "avg_pm10", "avg_co2", "avg_temperature", "avg_humidity", "avg_aqi", "max_aqi",
        )
    )


def _write_windows(batch: DataFrame, epoch: int, dest: str) -> None:
    batch.persist()
    try:
        if not batch.isEmpty():
            write_batch(batch, dest, WINDOW_TABLE, epoch)
    finally:
        batch.unpersist()


def start_rolling_stats(messages: DataFrame, dest: str, checkpoint: str, trigger: dict | None = None,
                        rules: Rules = DEFAULT_RULES, query_name: str | None = None) -> StreamingQuery:
    """Start the window query over a streaming message DataFrame.

    Late rows are judged by the watermark in force for their own batch. Spark's support for
    several stateful operators in one query judges them by the batch before; this query has
    one such operator and starts with that support turned off. A backlog may hold more windows
    than fit in memory, so their state is kept in RocksDB, on disk. Batches without data would
    only look for old windows to evict, which the next batch with data does too. A query keeps
    the settings it started with, so the session gets its own back.
    """
    conf = messages.sparkSession.conf
    before = {name: conf.get(name) for name in _QUERY_SETTINGS}
    updates = windowed_updates(valid_readings(enriched_stream(messages, rules=rules)), rules)
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda df, epoch: _write_windows(df, epoch, dest))
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    try:
        for name, value in _QUERY_SETTINGS.items():
            conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            conf.set(name, value)


def stored_windows(spark: SparkSession, dest: str) -> DataFrame:
    """Current window table: the latest emission of every window."""
    raw = read_raw(spark, dest, WINDOW_TABLE).withColumnRenamed(STORE_BATCH, "_emitted")
    return keep_last(raw, WINDOW_TABLE.keys, ("_emitted",), WINDOW_STATS_COLUMNS)

