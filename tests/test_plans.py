"""Physical-plan shape: JSON parsed once, no Python evaluation in the SQL-only jobs."""

from __future__ import annotations

import os
import re

import pytest

from pyspark.sql import functions as F
from sensorflow.plans import pipeline, views
from sensorflow.streaming.changes import subscribed_readings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas",
                "MapInPandas", "AggregateInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_message_json_is_parsed_once(spark, data_dir):
    plan = _plan(pipeline.readings_by_device_day(spark, os.path.join(data_dir, "sf0.001")))
    assert len(re.findall(r"from_json\(", plan)) == 1, plan


@pytest.mark.parametrize("job", [views.late_arrival_report, views.alert_episodes, views.reading_gaps, views.reading_series,
                                 views.aggregate_series, views.recent_alerts, views.fleet_summary,
                                 views.duplicate_delivery_report, pipeline.rolling_window_stream])
def test_branches_read_the_parsed_log_from_a_checkpoint(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "from_json(" not in plan and "Scan ExistingRDD" in plan, plan


def test_busy_device_is_split_between_tasks(spark):
    changes = spark.range(3000).selectExpr(
        "'busy' device_id", "timestamp_seconds(id) ts", "id emitted_batch", "'NORMAL' alert_level", "1 aqi",
        "timestamp_seconds(id) arrived_at")
    follows = spark.createDataFrame([("a", "busy"), ("a", "busy"), ("b", "busy"), ("c", "idle")], "client_id string, device_id string")
    follows = follows.selectExpr("*", "timestamp_seconds(1000) subscribed_at", "timestamp_seconds(2000) unsubscribed_at")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        routed = subscribed_readings(changes, follows)
        per_task = [r["count"] for r in routed.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(per_task) == 2000 and max(per_task) < 1200, per_task


def test_repeated_subscriptions_are_not_collected_for_the_join(spark):
    changes = spark.range(5).selectExpr("'d' device_id", "timestamp_seconds(id) ts", "id emitted_batch", "'NORMAL' alert_level", "1 aqi",
                                        "timestamp_seconds(id) arrived_at")
    follows = spark.range(5).selectExpr("'c' client_id", "'d' device_id", "timestamp_seconds(id) subscribed_at",
                                        "timestamp_seconds(id + 1) unsubscribed_at")
    assert "Broadcast" not in _plan(subscribed_readings(changes, follows))


@pytest.mark.parametrize("job", [pipeline.rolling_window_stats, pipeline.latest_reading_by_device,
                                 views.reading_series, views.late_arrival_report, views.alert_episodes,
                                 views.station_map, views.subscription_fanout])
def test_no_python_in_plan(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = views.subscription_fanout(spark, os.path.join(data_dir, "sf0.001"))
    tree = df._jdf.queryExecution().executedPlan().treeString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", tree)
    assert schemas and all("subscription_id" not in s for s in schemas), schemas
