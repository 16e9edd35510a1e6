"""sensorflow: Spark-native processing of environmental sensor telemetry.

Decodes a keyed message log of air-quality readings, validates and scores them, keeps
stored history and current state as keyed tables, computes sliding-window statistics,
serves per-device and per-station views, and maintains the device and station registry.
The same DataFrame operators run in batch jobs and in Structured Streaming queries.
"""

__version__ = "0.1.0"
