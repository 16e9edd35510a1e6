"""Deliver the live reading feed to subscribed clients while clients subscribe and leave.

Two streams meet here: readings, and subscriptions. Each side stores what is new before it
looks at what the other has stored, so every match is found by the side that comes second,
or by both. Deliveries are keyed by client and reading, and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT_RULES, Rules
from ..operators.enrich import valid_readings
from ..operators.readings import in_batches, keep_last
from ..schemas import MEASURE_FIELDS, SUBSCRIPTION_SCHEMA, names, struct
from ..sources.store import KeyedTable, read_raw, read_table, write_batch
from .changes import subscribed_readings
from .ingest import enriched_stream

_READING = (("location_id", T.StringType()), *MEASURE_FIELDS, ("anomaly_score", T.DoubleType()), ("alert_level", T.StringType()))
FEED = KeyedTable(
    "sent_readings", ("device_id", "ts"), ("batch_id",),
    struct(("device_id", T.StringType()), ("ts", T.TimestampType()), ("batch_id", T.LongType()), ("sent_at", T.TimestampType()), *_READING),
)
LAST_SENT = KeyedTable("last_sent", ("device_id",), ("ts",), struct(("device_id", T.StringType()), ("ts", T.TimestampType())))
SUBSCRIPTIONS = KeyedTable("subscriptions", ("subscription_id",), ("subscribed_at",), SUBSCRIPTION_SCHEMA)
DELIVERIES = KeyedTable(
    "deliveries", ("client_id", "device_id", "ts"), ("channel",),
    struct(("client_id", T.StringType()), ("device_id", T.StringType()), ("ts", T.TimestampType()), ("channel", T.StringType())),
)


def sent_readings(readings: DataFrame, sent_at: DataFrame, before: DataFrame) -> DataFrame:
    """The readings that each batch sends: a device's newest, if newer than all it sent before.

    ``readings`` are enriched and name their batch; ``sent_at`` has a time for every batch, and
    ``before`` the newest time each device had sent earlier.
    """
    newest = keep_last(valid_readings(readings), ["device_id", "batch_id"], ["ts", "seq"]).join(sent_at, "batch_id")
    rows = newest.select(*names(FEED.schema)).unionByName(before, allowMissingColumns=True)
    earlier = Window.partitionBy("device_id").orderBy(F.asc_nulls_first("batch_id")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_last", F.max("ts").over(earlier))
        .filter("batch_id is not null and (_last is null or ts > _last)")
        .select(*names(FEED.schema))
    )


def matches(feed: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Clients whose subscription to a device is open when one of its readings is sent."""
    sent = feed.withColumnsRenamed({"batch_id": "emitted_batch", "sent_at": "arrived_at"})
    return subscribed_readings(sent, subscriptions).select(*names(DELIVERIES.schema))


def write_feed_batch(messages: DataFrame, epoch: int, dest: str, batches: DataFrame, rules: Rules = DEFAULT_RULES) -> None:
    """Send the readings of one micro-batch, told apart by ``batches``, to the clients known so far."""
    spark = messages.sparkSession
    sent_at = in_batches(messages, batches).groupBy("batch_id").agg(F.max("arrived_at").alias("sent_at"))
    readings = in_batches(enriched_stream(messages, rules=rules), batches)
    sent = sent_readings(readings, sent_at, read_table(spark, dest, LAST_SENT, before=epoch))
    sent.persist()
    try:
        write_batch(sent, dest, FEED, epoch)
        write_batch(sent.groupBy("device_id").agg(F.max("ts").alias("ts")), dest, LAST_SENT, epoch)
        write_batch(matches(sent, read_table(spark, dest, SUBSCRIPTIONS)), dest, DELIVERIES, 2 * epoch)
    finally:
        sent.unpersist()


def write_subscription_batch(subscriptions: DataFrame, epoch: int, dest: str) -> None:
    """Take in new or changed subscriptions, and deliver what was sent while they were open."""
    spark = subscriptions.sparkSession
    write_batch(subscriptions, dest, SUBSCRIPTIONS, epoch)
    write_batch(matches(read_table(spark, dest, FEED), subscriptions), dest, DELIVERIES, 2 * epoch + 1)


def start_delivery(messages: DataFrame, subscriptions: DataFrame, batches: DataFrame, dest: str, checkpoints: tuple[str, str],
                   trigger: dict | None = None) -> list[StreamingQuery]:
    """Start both sides, each with a checkpoint folder of its own."""
    sides = (
        (messages, lambda rows, epoch: write_feed_batch(rows, epoch, dest, batches)),
        (subscriptions, lambda rows, epoch: write_subscription_batch(rows, epoch, dest)),
    )
    writers = [rows.writeStream.foreachBatch(write).option("checkpointLocation", path) for (rows, write), path in zip(sides, checkpoints)]
    return [(writer.trigger(**trigger) if trigger else writer).start() for writer in writers]


def stored_deliveries(spark: SparkSession, dest: str) -> DataFrame:
    """Every reading delivered to a client, once."""
    sent = read_raw(spark, dest, FEED).select(*names(FEED.schema)).dropDuplicates(["device_id", "ts"])
    # A reading's deliveries meet in one task, where both sides' finds become one and get its values.
    found = read_raw(spark, dest, DELIVERIES).select(*names(DELIVERIES.schema)).repartition("device_id", "ts").distinct()
    return found.join(sent, ["device_id", "ts"]).select(
        "client_id", "device_id", "ts", "channel", "batch_id", "sent_at", *[name for name, _ in _READING])
