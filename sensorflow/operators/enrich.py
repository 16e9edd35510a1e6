"""Classify decoded readings: quality status, anomaly score, alert level and latency.

All steps are column expressions over the same row, so they fuse into the scan's
whole-stage code and run the same way over a table or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import (
    CRITICAL, DATA_QUALITY, DEFAULT_RULES, INVALID, MEASURES_WITH_AQI, NORMAL, VALID, WARNING, Rules,
)
from ..functions.columns import all_of, aqi_from_pm


def quality_status(rules: Rules = DEFAULT_RULES) -> Column:
    """VALID when all six measures lie inside their inclusive ranges; NULL or NaN fails."""
    checks = []
    for m in MEASURES_WITH_AQI:
        lo, hi = rules.valid_ranges[m]
        inside = F.col(m).isNotNull() & F.col(m).between(lo, hi)
        if m != "aqi":
            inside = inside & ~F.isnan(F.col(m))
        checks.append(F.coalesce(inside, F.lit(False)))
    ok = all_of(checks)
    return F.when(ok, F.lit(VALID)).otherwise(F.lit(INVALID))


def anomaly_score(rules: Rules = DEFAULT_RULES) -> Column:
    """Largest ``abs(x - centre) / scale`` over the scored measures, rounded half up.

    NULL terms are skipped (NULL when all are NULL) and any NaN term makes it NaN.
    """
    terms = [F.abs(F.col(m) - F.lit(c)) / F.lit(s) for m, (c, s) in rules.baselines.items()]
    return F.round(F.greatest(*terms), rules.score_digits)


def alert_level(rules: Rules = DEFAULT_RULES) -> Column:
    """First match of DATA_QUALITY, CRITICAL, WARNING, NORMAL. Uses the reported AQI."""
    aqi, co2, score = F.col("aqi"), F.col("co2"), F.col("anomaly_score")
    return (
        F.when(F.col("quality_status") == F.lit(INVALID), F.lit(DATA_QUALITY))
        .when((aqi >= rules.aqi_critical) | (co2 >= rules.co2_critical), F.lit(CRITICAL))
        .when((aqi >= rules.aqi_warning) | (co2 >= rules.co2_warning) | (score >= rules.score_warning), F.lit(WARNING))
        .otherwise(F.lit(NORMAL))
    )


def enrich_readings(decoded: DataFrame, clock="arrived_at", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add anomaly_score, alert_level, quality_status, processed_at and processing_latency_ms.

    ``clock`` names the column (or gives the Column) used as the processing time; the
    message's arrival time makes results reproducible, ``F.current_timestamp()`` gives
    wall-clock stamping. Latency is milliseconds from ``ts`` to that clock, never negative.
    """
    clock_col = F.col(clock) if isinstance(clock, str) else clock
    return (
        decoded
        .withColumn("anomaly_score", anomaly_score(rules))
        .withColumn("quality_status", quality_status(rules))
        .withColumn("alert_level", alert_level(rules))
        .withColumn("processed_at", clock_col)
        .withColumn(
            "processing_latency_ms",
            F.greatest(F.unix_millis(F.col("processed_at")) - F.unix_millis(F.col("ts")), F.lit(0)).cast("bigint"),
        )
        .select(*decoded.columns, "anomaly_score", "alert_level", "quality_status", "processed_at",
                "processing_latency_ms")
    )


def valid_readings(enriched: DataFrame) -> DataFrame:
    """Keep VALID rows: every stored reading table sits behind this filter."""
    return enriched.filter(F.col("quality_status") == F.lit(VALID))


def with_aqi(df: DataFrame, name: str = "aqi_computed", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the AQI recomputed from pm25 and pm10 (NULL when either is missing)."""
    return df.withColumn(name, aqi_from_pm("pm25", "pm10", rules))


def recompute_aqi(decoded: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each decoded reading with its recomputed AQI and whether the reported one agrees."""
    return with_aqi(decoded, rules=rules).select(
        "seq", "device_id", "ts", "pm25", "pm10", "aqi", "aqi_computed",
        (F.col("aqi") == F.col("aqi_computed")).alias("agrees"),
    )


def alert_message(level="alert_level", aqi="aqi", co2=None) -> Column:
    """'Air quality <level>: AQI <aqi>' and, when given, ', CO2 <co2> ppm'."""
    parts = [F.lit("Air quality "), F.col(level), F.lit(": AQI "), F.col(aqi).cast("string")]
    if co2 is not None:
        parts += [F.lit(", CO2 "), F.col(co2).cast("double").cast("string"), F.lit(" ppm")]
    return F.concat(*parts)


def alert_records(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One alert row per valid WARNING or CRITICAL reading (not de-duplicated).

    The alert always names AQI and an AQI threshold, even when CO2 or the anomaly score
    raised it; DATA_QUALITY rows never alert.
    """
    lv = F.col("alert_level")
    return valid.filter(lv.isin(WARNING, CRITICAL)).select(
        "device_id", "day", "ts",
        F.lit("AIR_QUALITY").alias("alert_type"),
        "location_id", "alert_level",
        alert_message("alert_level", "aqi", "co2").alias("message"),
        F.lit("AQI").alias("metric"),
        F.col("aqi").cast("double").alias("metric_value"),
        F.when(lv == F.lit(CRITICAL), F.lit(rules.alert_threshold_critical))
        .otherwise(F.lit(rules.alert_threshold_warning)).alias("threshold"),
        "anomaly_score",
        *[c for c in ("seq", "store_batch") if c in valid.columns],
    )


_ENRICHED = ("anomaly_score", "alert_level", "quality_status", "processed_at", "processing_latency_ms")


def backfill_enrichment(stored: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Score and classify stored rows that predate the enrichment columns; ``backfilled`` marks them.

    Such a row has none of the five columns. When it was processed is not known, so
    processed_at and the latency stay NULL. Other rows stay exactly as stored.
    """
    old = all_of([F.col(c).isNull() for c in _ENRICHED])
    scored = (
        stored.withColumn("backfilled", old).withColumnsRenamed({c: f"_{c}" for c in _ENRICHED[:3]})
        .withColumn("anomaly_score", anomaly_score(rules))
        .withColumn("quality_status", quality_status(rules))
        .withColumn("alert_level", alert_level(rules))
    )
    for c in _ENRICHED[:3]:
        scored = scored.withColumn(c, F.when(F.col("backfilled"), F.col(c)).otherwise(F.col(f"_{c}")))
    return scored.select(*stored.columns, "backfilled")
