"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import math
import os

import pytest

from sensorflow.operators import readings as rd
from sensorflow.plans import views
from sensorflow.plans.pipeline import decoded, enriched


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_aqi_quantiles_within_one_percent_of_rank(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    got = {(r.location_id, r.day): r for r in views.aqi_quantiles_approx(spark, path).collect()}
    groups: dict = {}
    for r in rd.readings_by_location_day(enriched(spark, path)).select("location_id", "day", "aqi").collect():
        groups.setdefault((r.location_id, r.day), []).append(r.aqi)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.readings == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (key, q, v)


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_daily_active_devices_within_five_percent(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    exact: dict = {}
    counts: dict = {}
    for r in decoded(spark, path).select("day", "device_id").collect():
        exact.setdefault(r.day, set()).add(r.device_id)
        counts[r.day] = counts.get(r.day, 0) + 1
    got = {r.day: r for r in views.daily_active_devices_approx(spark, path).collect()}
    assert set(got) == set(exact)
    for day, ids in exact.items():
        assert abs(got[day].devices - len(ids)) <= 0.05 * len(ids)
        assert got[day].readings == counts[day]
