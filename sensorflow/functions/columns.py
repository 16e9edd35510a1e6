"""Column expressions shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, Rules

# Leading or trailing white space of any kind (tabs and Unicode spaces included);
# Spark's trim only removes the space character.
_EDGE_WS = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Trim white space of any kind from both ends; NULL stays NULL."""
    return F.regexp_replace(col(c), _EDGE_WS, "")


def blank_to_null(c) -> Column:
    """NULL when the text is NULL or empty after trimming."""
    t = trim_ws(c)
    return F.when(F.length(t) > 0, t)


def js_round(c) -> Column:
    """Round half towards +infinity, as ``floor(x + 0.5)``: 2.5 -> 3, -2.5 -> -2."""
    return F.floor(col(c) + F.lit(0.5))


def epoch_ms(c) -> Column:
    """Milliseconds since the epoch of a timestamp."""
    return F.unix_millis(col(c))


def arrival_batch(c="arrived_at", rules: Rules = DEFAULT_RULES) -> Column:
    """Micro-batch number of an arrival time: whole ``batch_seconds`` since the epoch."""
    return F.floor(F.unix_micros(col(c)) / F.lit(rules.batch_seconds * 1_000_000)).cast("bigint")


def is_nan_or_null(c) -> Column:
    return col(c).isNull() | F.isnan(col(c))


def aqi_from_pm(pm25="pm25", pm10="pm10", rules: Rules = DEFAULT_RULES) -> Column:
    """AQI from particulates: max(pm25 / 35.4, pm10 / 154) * 100, rounded half up, clamped.

    NULL when either input is NULL or NaN, since the clamp would otherwise invent a value.
    """
    a = col(pm25) / F.lit(rules.aqi_pm25_divisor) * F.lit(100.0)
    b = col(pm10) / F.lit(rules.aqi_pm10_divisor) * F.lit(100.0)
    raw = js_round(F.greatest(a, b))
    clamped = F.least(F.greatest(raw, F.lit(rules.aqi_min)), F.lit(rules.aqi_max)).cast("int")
    return F.when(~is_nan_or_null(pm25) & ~is_nan_or_null(pm10), clamped)


def severity_rank(level) -> Column:
    """Order of alert levels for a "worst level" rollup: CRITICAL > WARNING > anything else."""
    lv = col(level)
    return F.when(lv == "CRITICAL", 2).when(lv == "WARNING", 1).otherwise(0)


def severity_name(rank) -> Column:
    r = col(rank)
    return F.when(r == 2, "CRITICAL").when(r == 1, "WARNING").otherwise("NORMAL")


def place_label(city="city", country="country") -> Column:
    """'city, country' with NULL or empty parts left out; NULL when both are missing."""
    parts = F.concat_ws(", ", F.nullif(col(city), F.lit("")), F.nullif(col(country), F.lit("")))
    return F.nullif(parts, F.lit(""))


def any_of(conds: list) -> Column:
    """OR of many conditions as a balanced tree (shallow expression depth)."""
    conds = list(conds)
    while len(conds) > 1:
        conds = [conds[i] | conds[i + 1] if i + 1 < len(conds) else conds[i] for i in range(0, len(conds), 2)]
    return conds[0]


def all_of(conds: list) -> Column:
    """AND of many conditions as a balanced tree (shallow expression depth)."""
    conds = list(conds)
    while len(conds) > 1:
        conds = [conds[i] & conds[i + 1] if i + 1 < len(conds) else conds[i] for i in range(0, len(conds), 2)]
    return conds[0]
