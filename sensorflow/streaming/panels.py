"""Device panels kept current from the stream: each device's newest readings and alerts.

A panel section is one row of a keyed table and holds a short list. A micro-batch merges its
readings into the lists of the devices it touches, as they were before it; a batch that is
replayed after a failure therefore writes the same lists again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..config import CRITICAL, DEFAULT_RULES, WARNING, Rules
from ..operators.enrich import valid_readings
from ..operators.readings import keep_last
from ..operators.serving import top_per_key
from ..schemas import MEASURE_FIELDS, struct
from ..sources.store import INITIAL, KeyedTable, current_version, fold_batches, read_table, write_batch
from .ingest import FOLD_EVERY, enriched_stream

SECTIONS = {"reading": 60, "alert": 5}
ENTRY = struct(("ts", T.TimestampType()), ("seq", T.LongType()), ("location_id", T.StringType()), *MEASURE_FIELDS,
               ("alert_level", T.StringType()))
PANELS = KeyedTable(
    "device_panels", ("device_id", "section"), ("version",),
    struct(("device_id", T.StringType()), ("section", T.StringType()), ("version", T.LongType()), ("entries", T.ArrayType(ENTRY))),
)


def merged_panels(panels: DataFrame, readings: DataFrame, version: int) -> DataFrame:
    """The panels that ``readings`` change, newest entry first.

    Each event time counts once in a section; the highest ``seq`` wins, and stored rows, which
    have none, lose. Alerts compete among themselves, so a normal resend withdraws none.
    """
    fields = ENTRY.fieldNames()
    rows = readings.select("device_id", *fields)
    alerts = rows.filter(F.col("alert_level").isin(WARNING, CRITICAL))
    fresh = rows.withColumn("section", F.lit("reading")).unionByName(alerts.withColumn("section", F.lit("alert")))
    touched = rows.select("device_id").distinct()
    old = panels.join(touched, "device_id", "left_semi").select("device_id", "section", F.inline("entries"))
    entries = keep_last(fresh.unionByName(old), ["device_id", "section", "ts"], ["seq"])
    newest = top_per_key(entries, ["device_id", "section"], [F.col("ts").desc()], max(SECTIONS.values()), "position")
    most = F.when(F.col("section") == "reading", SECTIONS["reading"]).otherwise(SECTIONS["alert"])
    return (
        newest.filter(F.col("position") <= most)
        .groupBy("device_id", "section").agg(F.sort_array(F.collect_list(F.struct(*fields)), asc=False).alias("entries"))
        .select("device_id", "section", F.lit(version).cast("bigint").alias("version"), "entries")
    )


def load_history(stored: DataFrame, dest: str) -> None:
    """Build the first panels from stored readings, once: a table that was folded since is left alone."""
    spark = stored.sparkSession
    if not current_version(spark, dest, PANELS)["number"]:
        empty = spark.createDataFrame([], PANELS.schema)
        write_batch(merged_panels(empty, stored.withColumn("seq", F.lit(None).cast("bigint")), INITIAL), dest, PANELS, INITIAL)


def write_panel_batch(readings: DataFrame, epoch: int, dest: str) -> None:
    """Merge one micro-batch of enriched readings into the panels."""
    spark = readings.sparkSession
    if epoch and epoch % FOLD_EVERY == 0:
        fold_batches(spark, dest, PANELS, epoch - 1)
    readings.persist()
    try:
        write_batch(merged_panels(read_table(spark, dest, PANELS, before=epoch), valid_readings(readings), epoch), dest, PANELS, epoch)
    finally:
        readings.unpersist()


def start_panels(messages: DataFrame, dest: str, checkpoint: str, trigger: dict | None = None,
                 rules: Rules = DEFAULT_RULES) -> StreamingQuery:
    """Start keeping the panels over a streaming message DataFrame."""
    writer = enriched_stream(messages, rules=rules).writeStream.foreachBatch(
        lambda readings, epoch: write_panel_batch(readings, epoch, dest)).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def stored_panels(spark: SparkSession, dest: str) -> DataFrame:
    """Every panel entry with its position, 1 being the newest."""
    placed = read_table(spark, dest, PANELS).select("device_id", "section", F.posexplode("entries").alias("position", "entry"))
    fields = [f"entry.{name}" for name in ENTRY.fieldNames() if name != "seq"]
    return placed.select("device_id", "section", (F.col("position") + 1).alias("position"), *fields)
