"""Live map feed: a row each time the worst alert level at a station changes.

The only state is each device's newest valid reading, a keyed table written by batch. A
micro-batch starts from that table as it was before it, so a batch that is replayed after a
failure writes the same changes again, in place of the first ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT_RULES, Rules
from ..functions.columns import severity_name, severity_rank
from ..operators.enrich import valid_readings
from ..operators.readings import in_batches, keep_last
from ..schemas import names, struct
from ..sources.store import KeyedTable, fold_batches, read_raw, read_table, write_batch
from .ingest import FOLD_EVERY, enriched_stream

DEVICE_LEVELS = KeyedTable(
    "device_levels", ("device_id",), ("ts", "seq"),
    struct(("device_id", T.StringType()), ("ts", T.TimestampType()), ("seq", T.LongType()), ("alert_level", T.StringType())),
)
LEVEL_FEED = KeyedTable(
    "station_level_feed", ("batch_id", "location_id"), ("alert_level",),
    struct(("batch_id", T.LongType()), ("location_id", T.StringType()), ("previous_level", T.StringType()),
           ("alert_level", T.StringType())),
)


def device_level_moves(readings: DataFrame, before: DataFrame) -> DataFrame:
    """Per device and batch, the severity of its newest reading where that changes: device_id, batch_id, old, new.

    ``before`` holds each device's newest reading of earlier batches. A late reading never
    moves a device back.
    """
    newest = keep_last(valid_readings(readings), ["device_id", "batch_id"], ["ts", "seq"], ["device_id", "batch_id", "ts", "seq", "alert_level"])
    rows = newest.unionByName(before.withColumn("batch_id", F.lit(None).cast("bigint")))
    order = Window.partitionBy("device_id").orderBy(F.asc_nulls_first("batch_id"))
    so_far = F.max(F.struct("ts", "seq", severity_rank("alert_level").alias("rank"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        rows.withColumn("_now", so_far)
        .withColumn("old", F.coalesce(F.lag("_now.rank").over(order), F.lit(0)))
        .select("device_id", "batch_id", "old", F.col("_now.rank").alias("new"))
        .filter("batch_id is not null and old <> new")
    )


def station_level_changes(readings: DataFrame, devices: DataFrame, stations: DataFrame, before: DataFrame) -> DataFrame:
    """Per batch and station whose worst device level changed: batch_id, location_id, previous_level, alert_level.

    ``readings`` are enriched and name their batch in ``batch_id``; a table may hold many
    batches. A station's level is the worst among the devices registered there: NORMAL if none
    has a reading. Where a reading was taken does not matter.
    """
    placed = devices.select("device_id", "location_id").join(stations.select("location_id"), "location_id", "left_semi")
    step = lambda rank: F.sum((F.col("new") == rank).cast("int") - (F.col("old") == rank).cast("int"))
    counts = (step(1).alias("warning"), step(2).alias("critical"))
    start = before.select("device_id", F.lit(None).cast("bigint").alias("batch_id"), F.lit(0).alias("old"), severity_rank("alert_level").alias("new"))
    moved = start.unionByName(device_level_moves(readings, before)).join(placed, "device_id")
    order = Window.partitionBy("location_id").orderBy(F.asc_nulls_first("batch_id"))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rank = F.when(F.sum("critical").over(so_far) > 0, 2).when(F.sum("warning").over(so_far) > 0, 1).otherwise(0)
    return (
        moved.groupBy("location_id", "batch_id").agg(*counts)
        .withColumn("_rank", rank)
        .withColumn("_old", F.coalesce(F.lag("_rank").over(order), F.lit(0)))
        .filter("batch_id is not null and _rank <> _old")
        .select("batch_id", "location_id", severity_name("_old").alias("previous_level"), severity_name("_rank").alias("alert_level"))
    )


def write_level_batch(readings: DataFrame, epoch: int, dest: str, devices: DataFrame, stations: DataFrame) -> None:
    """Add one micro-batch's changes to the feed and keep its devices' newest readings."""
    spark = readings.sparkSession
    readings.persist()
    try:
        if epoch and epoch % FOLD_EVERY == 0:
            fold_batches(spark, dest, DEVICE_LEVELS, epoch - 1)
        before = read_table(spark, dest, DEVICE_LEVELS, before=epoch)
        write_batch(station_level_changes(readings, devices, stations, before), dest, LEVEL_FEED, epoch)
        newest = keep_last(valid_readings(readings), DEVICE_LEVELS.keys, DEVICE_LEVELS.order, names(DEVICE_LEVELS.schema))
        write_batch(newest, dest, DEVICE_LEVELS, epoch)
    finally:
        readings.unpersist()


def start_station_levels(messages: DataFrame, devices: DataFrame, stations: DataFrame, dest: str, checkpoint: str,
                         batches: DataFrame | None = None, trigger: dict | None = None,
                         rules: Rules = DEFAULT_RULES) -> StreamingQuery:
    """Start the feed over a streaming message DataFrame.

    Changes are told apart by micro-batch or, if ``batches`` (batch_id, first_seq, last_seq) is
    given, by those batches; none of them may be split between micro-batches.
    """

    def run(readings: DataFrame, epoch: int) -> None:
        named = in_batches(readings, batches) if batches is not None else readings.withColumn("batch_id", F.lit(epoch).cast("bigint"))
        write_level_batch(named, epoch, dest, devices, stations)

    writer = enriched_stream(messages, rules=rules).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def stored_level_feed(spark: SparkSession, dest: str) -> DataFrame:
    """All changes the job has emitted."""
    return read_raw(spark, dest, LEVEL_FEED).select(*names(LEVEL_FEED.schema))
