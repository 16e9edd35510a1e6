"""Compare query results as multisets of canonical rows (order-free, float-tolerant)."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def _canon(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, (float, np.floating)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        return f
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _as_date(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.date().isoformat()
    return _canon(v)


def canonical(df: pd.DataFrame, columns: list[str], dates: frozenset = frozenset()) -> list[tuple]:
    rows = [tuple(_as_date(r[c]) if c in dates else _canon(r[c]) for c in columns) for r in df.to_dict("records")]
    return sorted(rows, key=repr)


def spark_rows(sdf) -> tuple[list[str], frozenset, list[tuple]]:
    """Rows of a Spark DataFrame, with its column names and the names of its date columns."""
    from pyspark.sql.types import DateType

    cols = sdf.columns
    dates = frozenset(f.name for f in sdf.schema.fields if isinstance(f.dataType, DateType))
    rows = [tuple(_canon(r[i]) for i in range(len(cols))) for r in sdf.collect()]
    return cols, dates, sorted(rows, key=repr)


def duck_rows(con, sql: str, columns: list[str], dates: frozenset = frozenset()) -> list[tuple]:
    """Rows of a DuckDB query as Python values (NULL stays None, NaN stays NaN)."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    pos = {n: i for i, n in enumerate(names)}
    missing = [c for c in columns if c not in pos]
    assert not missing, f"reference SQL lacks columns {missing}"
    rows = [
        tuple(_as_date(r[pos[c]]) if c in dates else _canon(r[pos[c]]) for c in columns)
        for r in cur.fetchall()
    ]
    return sorted(rows, key=repr)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark-only {len(list((ca - cb).elements()))}: {only_a}\nsql-only {len(list((cb - ca).elements()))}: {only_b}"


def _split(row):
    key = tuple(None if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return key, floats


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> bool:
    """Multiset equality where float fields match within a relative tolerance."""
    if len(a) != len(b):
        return False
    groups: dict = {}
    for row in a:
        k, f = _split(row)
        groups.setdefault(k, [[], []])[0].append(f)
    for row in b:
        k, f = _split(row)
        if k not in groups:
            return False
        groups[k][1].append(f)
    for left, right in groups.values():
        if len(left) != len(right):
            return False
        for x, y in zip(sorted(left), sorted(right)):
            if not all(math.isclose(u, v, rel_tol=rel, abs_tol=1e-12) for u, v in zip(x, y)):
                return False
    return True
