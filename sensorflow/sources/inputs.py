"""Read the service's input tables from a folder of Parquet files, with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schemas import INPUT_SCHEMAS

LOG_PARTITIONS = "spark.sensorflow.logPartitions"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def spread(log: DataFrame) -> DataFrame:
    """Deal a message log out to as many partitions as ``spark.sensorflow.logPartitions`` says.

    Meant for a log stored as a few large row groups, each of which one task would parse
    alone. Unset, the log keeps the partitions of its scan and nothing is shuffled.
    """
    partitions = log.sparkSession.conf.get(LOG_PARTITIONS, None)
    return log.repartition(int(partitions)) if partitions else log


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema.

    Column names and types come from :mod:`sensorflow.schemas`; a column missing from the
    files reads as NULL rather than failing, and nothing is inferred.
    """
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def stream_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table as a stream of its files; it may be one file or a folder of them."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    path = table_path(folder, name)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(folder)
    return reader.parquet(path)
