"""Service entry point: the ingest and window queries side by side, restartable.

Both queries read the same message source with their own checkpoint folders, so each
resumes its offsets (and the window query its state) after a stop. The service waits on
both and stops as soon as either fails. ``run_once=True`` consumes what is available at
start and returns, for backfills.
"""

from __future__ import annotations

import math
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT_RULES, Rules
from ..sources.messages import read_messages
from .ingest import start_ingest
from .windows import start_rolling_stats


def run_pipeline(spark: SparkSession, source: str, dest: str, checkpoint_root: str, run_once: bool = False,
                 source_options: dict | None = None, fmt: str = "parquet", rules: Rules = DEFAULT_RULES,
                 timeout_s: float | None = None, registry: tuple[DataFrame, DataFrame] | None = None) -> None:
    """Run ingest and windows until either fails (or, with ``run_once``, until both drain).

    ``registry`` holds the device and station tables that the metadata table starts from.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    trigger = {"availableNow": True} if run_once else None
    ingest_src = read_messages(spark, source, source_options, stream=True, fmt=fmt)
    window_src = read_messages(spark, source, source_options, stream=True, fmt=fmt)
    ingest = start_ingest(ingest_src, os.path.join(dest, "ingest"), os.path.join(checkpoint_root, "ingest"),
                          trigger, rules, registry=registry)
    windows = start_rolling_stats(window_src, os.path.join(dest, "windows"),
                                  os.path.join(checkpoint_root, "windows"), trigger, rules)
    queries = [ingest, windows]
    try:
        _wait(queries, run_once, timeout_s)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed") from q.exception()


def _wait(queries: list[StreamingQuery], until_all_end: bool, timeout_s: float | None) -> None:
    """Return once a query has failed, once one (or all) of them ended, or after ``timeout_s``.

    Only the given queries count; others in the session may run or have ended.
    """
    deadline = time.monotonic() + (timeout_s or math.inf)
    while time.monotonic() < deadline:
        active = [q for q in queries if q.isActive]
        failed = any(q.exception() is not None for q in queries if q not in active)
        if failed or not active or (len(active) < len(queries) and not until_all_end):
            return
        time.sleep(0.2)
