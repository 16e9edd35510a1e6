"""Operational reports over the stored readings, the decoded log and the registry.

Per-device scans that need an ordering (gaps, out-of-order arrivals, episodes, medians)
use the bucketed helpers of :mod:`sensorflow.functions.ordered`, so a device sending a
large share of the log is still processed by many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import CRITICAL, DEFAULT_RULES, NORMAL, WARNING, Rules
from ..functions.columns import epoch_ms
from ..functions.ordered import lower_median, with_previous, with_running_max_before, with_running_sum
from ..session import written_once

_MEASURES = ("pm25", "pm10", "co2", "temperature", "humidity", "aqi")


def _ts(value) -> F.Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def silent_devices(devices: DataFrame, latest: DataFrame, as_of="2026-03-05T00:00:00Z",
                   quiet_seconds: int = 3600) -> DataFrame:
    """Registered devices with no reading, or none since ``as_of`` minus ``quiet_seconds``."""
    cut = _ts(as_of)
    j = devices.join(latest.select("device_id", F.col("ts").alias("last_ts")), "device_id", "left")
    silent = F.col("last_ts").isNull() | (F.col("last_ts") < cut - F.make_interval(secs=F.lit(quiet_seconds)))
    return j.filter(silent).select(
        "device_id", "name", "status", "location_id", "last_ts",
        (epoch_ms(cut) - epoch_ms("last_ts")).alias("silent_ms"),
    )


def inactive_devices_reporting(devices: DataFrame, by_device: DataFrame) -> DataFrame:
    """Devices whose status is not exactly ACTIVE but that have stored valid readings."""
    per = by_device.groupBy("device_id").agg(F.count(F.lit(1)).alias("readings"), F.max("ts").alias("last_ts"))
    return (
        devices.filter(~F.col("status").eqNullSafe(F.lit("ACTIVE")))
        .select("device_id", "status").join(per, "device_id", "inner")
        .select("device_id", "status", "readings", "last_ts")
    )


def device_daily_summary(by_device: DataFrame) -> DataFrame:
    """Per device and UTC day: readings, level mix, mean and peak AQI, mean CO2, first and last ts."""
    lv = F.col("alert_level")
    return by_device.groupBy("device_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(lv == NORMAL).alias("normal"),
        F.count_if(lv == WARNING).alias("warning"),
        F.count_if(lv == CRITICAL).alias("critical"),
        F.avg(F.col("aqi").cast("double")).alias("avg_aqi"),
        F.max("aqi").alias("max_aqi"),
        F.avg("co2").alias("avg_co2"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def station_daily_summary(by_location: DataFrame) -> DataFrame:
    """Per station and UTC day: readings, reporting devices, alert share, PM means and peak AQI."""
    alerts = F.count_if(F.col("alert_level").isin(WARNING, CRITICAL))
    return (
        by_location.groupBy("location_id", "day").agg(
            F.count(F.lit(1)).alias("readings"),
            F.countDistinct("device_id").alias("devices"),
            alerts.alias("alerts"),
            F.avg("pm25").alias("avg_pm25"),
            F.avg("pm10").alias("avg_pm10"),
            F.max("aqi").alias("max_aqi"),
        )
        .withColumn("alert_share", F.col("alerts") / F.col("readings"))
        .select("location_id", "day", "readings", "devices", "alerts", "alert_share", "avg_pm25", "avg_pm10",
                "max_aqi")
    )


def device_relocations(devices: DataFrame, by_device: DataFrame) -> DataFrame:
    """Per registered device and reporting station, where the device reports from another
    station than its registered one, or from two or more stations."""
    per = by_device.groupBy("device_id", "location_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    reg = devices.select("device_id", F.col("location_id").alias("_home"))
    j = per.join(reg, "device_id", "inner")
    w = Window.partitionBy("device_id")
    flagged = j.withColumn("_places", F.count(F.lit(1)).over(w)).withColumn(
        "_away", F.max((F.col("location_id") != F.col("_home")).cast("int")).over(w)
    )
    return flagged.filter((F.col("_places") >= 2) | (F.col("_away") == 1)).select(
        "device_id", "location_id", "readings", "first_ts", "last_ts",
        (F.col("location_id") == F.col("_home")).alias("registered"),
    )


def reading_gaps(by_device: DataFrame, min_gap_ms: int = 600_000) -> DataFrame:
    """Gaps longer than ``min_gap_ms`` between a device's consecutive distinct reading times."""
    times = written_once(by_device.select("device_id", "ts").distinct()).withColumn("_bucket", F.date_trunc("hour", "ts"))
    prev = with_previous(times, ["device_id"], "ts", "_bucket", "_prev")
    gap = epoch_ms("ts") - epoch_ms("_prev")
    return prev.filter(F.col("_prev").isNotNull() & (gap > min_gap_ms)).select(
        "device_id", F.col("_prev").alias("gap_start"), F.col("ts").alias("gap_end"), gap.alias("gap_ms")
    )


def subscription_fanout(subscriptions: DataFrame, devices: DataFrame, as_of="2026-03-05T00:00:00Z") -> DataFrame:
    """Per followed device: distinct clients, subscriptions, subscriptions open at ``as_of``, registered."""
    at = _ts(as_of)
    open_at = (F.col("subscribed_at") <= at) & (F.col("unsubscribed_at").isNull() | (F.col("unsubscribed_at") > at))
    per = subscriptions.groupBy("device_id").agg(
        F.countDistinct("client_id").alias("clients"),
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_if(open_at).alias("open_at"),
    )
    known = devices.select("device_id").distinct().withColumn("_known", F.lit(True))
    return per.join(known, "device_id", "left").select(
        "device_id", "clients", "subscriptions", "open_at", F.coalesce("_known", F.lit(False)).alias("registered")
    )


def aqi_quantiles_approx(by_location: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of AQI per station and day, with the exact row count."""
    q = F.percentile_approx("aqi", [0.5, 0.9, 0.99], accuracy)
    return by_location.groupBy("location_id", "day").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        "location_id", "day", "readings",
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def daily_active_devices_approx(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting devices per UTC day (HyperLogLog++), with exact row counts."""
    return decoded.groupBy("day").agg(
        F.approx_count_distinct("device_id", rsd).alias("devices"), F.count(F.lit(1)).alias("readings")
    ).select("day", "devices", "readings")


def top_polluted_stations(by_location: DataFrame, stations: DataFrame, top: int = 10, min_readings: int = 10) -> DataFrame:
    """Per day, the ``top`` stations by mean AQI among those with at least ``min_readings``."""
    per = by_location.groupBy("location_id", "day").agg(
        F.avg(F.col("aqi").cast("double")).alias("avg_aqi"), F.count(F.lit(1)).alias("readings")
    ).filter(F.col("readings") >= min_readings)
    w = Window.partitionBy("day").orderBy(F.col("avg_aqi").desc(), F.col("location_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    names = stations.select("location_id", "name")
    return ranked.join(names, "location_id", "left").select("day", "rank", "location_id", "name", "avg_aqi",
                                                           "readings")


def critical_alert_leaders(alerts: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` devices by number of CRITICAL alerts, ties by device_id."""
    per = alerts.filter(F.col("alert_level") == CRITICAL).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("critical_alerts"), F.max("ts").alias("last_ts")
    )
    leaders = per.orderBy(F.col("critical_alerts").desc(), F.col("device_id").asc()).limit(top)
    w = Window.orderBy(F.col("critical_alerts").desc(), F.col("device_id").asc())
    return leaders.withColumn("rank", F.row_number().over(w)).select("rank", "device_id", "critical_alerts", "last_ts")


def duplicate_delivery_report(decoded: DataFrame) -> DataFrame:
    """Per (device_id, ts) delivered two or more times: copies, distinct seqs and payloads,
    first and last seq, and whether any measure differs between copies (NULLs equal)."""
    aggs = [
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("seq").alias("distinct_seqs"),
        F.countDistinct("_payload").alias("distinct_payloads"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    ]
    for m in _MEASURES:
        aggs += [F.min(m).alias(f"_mn_{m}"), F.max(m).alias(f"_mx_{m}"), F.count(m).alias(f"_c_{m}")]
    # Payloads are compared by digest, and only where two or more rows hold a reading.
    rows = written_once(decoded.select("device_id", "ts", "seq", F.sha2("msg_value", 256).alias("_payload"), *_MEASURES))
    repeated = rows.groupBy("device_id", "ts").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2)
    copies = rows.join(repeated.select("device_id", "ts"), ["device_id", "ts"], "left_semi")
    g = copies.groupBy("device_id", "ts").agg(*aggs)
    differs = F.lit(False)
    for m in _MEASURES:
        some_null = (F.col(f"_c_{m}") > 0) & (F.col(f"_c_{m}") < F.col("copies"))
        spread = F.coalesce(~F.col(f"_mn_{m}").eqNullSafe(F.col(f"_mx_{m}")), F.lit(False))
        differs = differs | some_null | spread
    return g.select("device_id", "ts", "copies", "distinct_seqs", "distinct_payloads", "first_seq", "last_seq",
                    differs.alias("conflicting"))


def late_arrival_report(decoded: DataFrame, late_ms: int = 120_000, seq_bucket: int = 1 << 16) -> DataFrame:
    """Per device: readings, late readings, largest and lower-median lag, out-of-order arrivals.

    lag = arrival minus event time in milliseconds. A reading is out of order when its
    ts is earlier than the newest ts among the device's readings with a smaller seq.
    """
    rows = written_once(decoded.select("device_id", "seq", "ts", "arrived_at")).withColumn(
        "lag_ms", epoch_ms("arrived_at") - epoch_ms("ts")
    ).withColumn("_bucket", F.floor(F.col("seq") / F.lit(seq_bucket)))
    base = rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("lag_ms") > late_ms).alias("late_readings"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
    # Ranges of seq bound the rows any one task orders, however many a device sends.
    ooo = with_running_max_before(rows, ["device_id"], "seq", "ts", "_bucket", "_newest_before")
    disorder = ooo.groupBy("device_id").agg(
        F.count_if(F.col("ts") < F.col("_newest_before")).alias("out_of_order")
    )
    median = lower_median(rows, ["device_id"], "lag_ms", "median_lag_ms")
    return base.join(median, "device_id", "left").join(disorder, "device_id", "left").select(
        "device_id", "readings", "late_readings", "max_lag_ms", "median_lag_ms",
        F.coalesce("out_of_order", F.lit(0)).cast("bigint").alias("out_of_order"),
    )


def device_clock_skew(decoded: DataFrame, lead_ms: int = 300_000) -> DataFrame:
    """Devices with readings timed more than ``lead_ms`` after their arrival."""
    lead = epoch_ms("ts") - epoch_ms("arrived_at")
    return (
        decoded.withColumn("lead_ms", lead).filter(F.col("lead_ms") > lead_ms)
        .groupBy("device_id").agg(
            F.count(F.lit(1)).alias("future_readings"), F.max("lead_ms").alias("max_lead_ms"),
            F.min("seq").alias("first_seq"),
        )
    )


def unregistered_reporters(decoded: DataFrame, devices: DataFrame) -> DataFrame:
    """Devices that send readings but are not registered (ids compared exactly)."""
    return (
        decoded.join(devices.select("device_id"), "device_id", "left_anti")
        .groupBy("device_id").agg(
            F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
            F.array_sort(F.collect_set("location_id")).alias("location_ids"),
        )
    )


def alert_episodes(alerts: DataFrame, quiet_ms: int = 300_000) -> DataFrame:
    """Runs of a device's alerts no more than ``quiet_ms`` apart, one row per run."""
    a = written_once(alerts.select("device_id", "ts", "location_id", "alert_level", "metric_value")).withColumn(
        "_bucket", F.date_trunc("hour", "ts")
    )
    prev = with_previous(a, ["device_id"], "ts", "_bucket", "_prev")
    starts = prev.withColumn(
        "_start", (F.col("_prev").isNull() | (epoch_ms("ts") - epoch_ms("_prev") > quiet_ms)).cast("int")
    )
    numbered = with_running_sum(starts, ["device_id"], ["ts", "location_id"], "_start", "_bucket", "_episode")
    first = F.min(F.struct("ts", "location_id"))
    return numbered.groupBy("device_id", "_episode").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("alert_level") == CRITICAL).alias("critical_alerts"),
        F.max("metric_value").cast("int").alias("peak_aqi"),
        first.alias("_first"),
    ).select("device_id", "started_at", "ended_at", "alerts", "critical_alerts", "peak_aqi",
             F.col("_first.location_id").alias("location_id"))


def sensor_drift_report(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Least-squares trend per day of each measure of each device, also in units of the measure's scale.

    NULL, NaN and infinite values are skipped. The slope is NULL with fewer than two distinct times.
    """
    measures = [m for m in _MEASURES if m != "aqi"]
    long = history.select("device_id", "ts", *measures).unpivot(["device_id", "ts"], measures, "measure", "value")
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") < float("inf"))
    days = F.unix_micros("ts") / F.lit(86_400_000_000)
    scale = F.create_map(*[F.lit(v) for m in measures for v in (m, float(rules.baselines[m][1]))])
    slope = F.when(F.col("_from") == F.col("_to"), None).when(F.col("_low") == F.col("_high"), 0.0).otherwise(F.col("_slope"))
    return (
        long.filter(finite).groupBy("device_id", "measure").agg(
            F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean_value"),
            F.regr_slope("value", days).alias("_slope"), F.min("ts").alias("_from"), F.max("ts").alias("_to"),
            F.min("value").alias("_low"), F.max("value").alias("_high"),
        )
        .withColumn("slope_per_day", slope)
        .select("device_id", "measure", "readings", "mean_value", "slope_per_day",
                (F.col("slope_per_day") / scale[F.col("measure")]).alias("drift_per_day"))
    )


def forecast_station_aqi(hourly: DataFrame, day: dt.date, weight_of_last: float = 0.15) -> DataFrame:
    """Forecast each station's mean AQI for every hour of ``day`` from its earlier hours.

    The forecast lies between the last hour's mean and the mean of all earlier readings;
    single hours hold few readings, so the long mean steadies it. ``last_aqi`` is the
    plain forecast to compare with. Hours without an earlier one are left out.
    """
    hours = Window.partitionBy("location_id").orderBy("hour_start")
    earlier = hours.rowsBetween(Window.unboundedPreceding, -1)
    usual = F.sum(F.col("avg_aqi") * F.col("readings")).over(earlier) / F.sum("readings").over(earlier)
    told = hourly.select(
        "location_id", "hour_start", F.col("avg_aqi").alias("actual_aqi"), F.lag("avg_aqi").over(hours).alias("last_aqi"),
        usual.alias("_usual"),
    )
    mixed = F.lit(weight_of_last) * F.col("last_aqi") + F.lit(1 - weight_of_last) * F.col("_usual")
    return told.filter((F.to_date("hour_start") == F.lit(day)) & F.col("last_aqi").isNotNull()).select(
        "location_id", "hour_start", F.greatest(F.lit(0.0), F.least(F.lit(500.0), mixed)).alias("predicted_aqi"),
        "actual_aqi", "last_aqi",
    )
