"""Session settings the jobs rely on, and the shared folder for job state.

All day buckets and epoch arithmetic are UTC, so every job pins the session time zone.
Streaming checkpoints, keyed tables and lineage cuts go under the shared folder the
cluster names in ``spark.checkpoint.dir``, which must be set.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin UTC and keep adaptive execution (coalescing, skew splitting) on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names; without it jobs could lose state."""
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def written_once(rows: DataFrame) -> DataFrame:
    """``rows`` from a reliable checkpoint, for jobs that read them several times.

    Without it every branch of the plan would scan and parse the whole log again.
    """
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the checkpoint root."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "sensorflow", f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def ship_python_code() -> None:
    """Send this package's Python functions to executors by value.

    Grouped-map and stateful operators run package functions inside tasks; pickling them
    by value means executors need no installed copy of the package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__.rsplit(".", 1)[0]])
