"""Ordered scans within a group that stay parallel when one group is very large.

A plain ``Window.partitionBy(device)`` puts every row of a device into one task, and one
device may send a large share of the log. These helpers split each group by a coarse
*bucket* column that is monotone in the ordering (for example the hour of ``ts``):

1. the scan runs inside each (group, bucket) partition;
2. a small per-(group, bucket) summary carries what earlier buckets contribute
   (a count, a maximum or the last value), combined with a window over buckets only;
3. the summary is joined back on (group, bucket).

The summary has one row per non-empty bucket, so its size follows the time span of a
group rather than its volume. Results equal the unsplit window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def with_position(df: DataFrame, group: Sequence[str], order: Sequence, bucket: str, out: str = "position") -> DataFrame:
    """Add ``out`` = 1-based row number within ``group`` by ``order`` (which must be total)."""
    group = list(group)
    within = Window.partitionBy(*group, bucket).orderBy(*_cols(order))
    counts = df.groupBy(*group, bucket).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        df.withColumn("_local", F.row_number().over(within))
        .join(offsets, [*group, bucket], "inner")
        .withColumn(out, (F.col("_off") + F.col("_local")).cast("int"))
        .drop("_local", "_off")
    )


def with_previous(df: DataFrame, group: Sequence[str], order: str, bucket: str, out: str) -> DataFrame:
    """Add ``out`` = the previous row's ``order`` value within ``group`` (NULL for the first).

    ``order`` is a single sortable column (typically a timestamp); ties keep their order
    arbitrary but their values equal, so the previous value is well defined.
    """
    group = list(group)
    within = Window.partitionBy(*group, bucket).orderBy(order)
    last = df.groupBy(*group, bucket).agg(F.max(order).alias("_last"))
    prev_bucket = Window.partitionBy(*group).orderBy(bucket)
    carry = last.select(*group, bucket, F.lag("_last").over(prev_bucket).alias("_carry"))
    return (
        df.withColumn("__prev", F.lag(order).over(within))
        .join(carry, [*group, bucket], "inner")
        .withColumn(out, F.coalesce("__prev", "_carry"))
        .drop("__prev", "_carry")
    )


def with_running_max_before(df: DataFrame, group: Sequence[str], order: str, value: str, bucket: str, out: str) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows of ``group`` whose integral ``order`` is strictly smaller."""
    group = list(group)
    within = Window.partitionBy(*group, bucket).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    peaks = df.groupBy(*group, bucket).agg(F.max(value).alias("_peak"))
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = peaks.select(*group, bucket, F.max("_peak").over(earlier).alias("_carry"))
    return (
        df.withColumn("_inner", F.max(value).over(within))
        .join(carry, [*group, bucket], "inner")
        .withColumn(out, F.greatest("_inner", "_carry"))
        .drop("_inner", "_carry")
    )


def with_running_sum(df: DataFrame, group: Sequence[str], order: Sequence, value: str, bucket: str, out: str) -> DataFrame:
    """Add ``out`` = inclusive running sum of ``value`` within ``group`` by a total ``order``."""
    group = list(group)
    within = Window.partitionBy(*group, bucket).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    sums = df.groupBy(*group, bucket).agg(F.sum(value).alias("_s"))
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = sums.select(*group, bucket, F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_carry"))
    return (
        df.withColumn("_inner", F.sum(value).over(within))
        .join(carry, [*group, bucket], "inner")
        .withColumn(out, F.col("_inner") + F.col("_carry"))
        .drop("_inner", "_carry")
    )


def lower_median(df: DataFrame, group: Sequence[str], value: str, out: str, coarse: int = 1024) -> DataFrame:
    """Exact lower median of an integral ``value`` per ``group``: the value at rank ceil(n / 2).

    Two passes over counts, never over raw rows in one task: counts per coarse range
    locate the range holding the target rank, then counts of the distinct values inside
    that range alone pick the exact value.
    """
    group = list(group)
    v = df.select(*group, F.col(value).cast("bigint").alias("_v")).filter(F.col("_v").isNotNull())
    v = v.withColumn("_c", F.floor(F.col("_v") / F.lit(coarse)))
    per_range = v.groupBy(*group, "_c").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*group).orderBy("_c").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(*group)
    ranged = per_range.select(
        *group, "_c", "_n",
        F.sum("_n").over(upto).alias("_cum"),
        F.sum("_n").over(total).alias("_total"),
    ).withColumn("_k", F.floor((F.col("_total") + 1) / 2))
    target = ranged.filter((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_n") < F.col("_k"))).select(
        *group, "_c", (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_rank_in")
    )
    values = v.join(target, [*group, "_c"], "left_semi").groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_m"))
    upto_v = Window.partitionBy(*group).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    picked = (
        values.withColumn("_cum", F.sum("_m").over(upto_v))
        .join(target.select(*group, "_rank_in"), group, "inner")
        .filter((F.col("_cum") >= F.col("_rank_in")) & (F.col("_cum") - F.col("_m") < F.col("_rank_in")))
        .select(*group, F.col("_v").alias(out))
    )
    return picked


def global_position(df: DataFrame, order: Sequence, out: str = "position") -> DataFrame:
    """Add ``out`` = 1-based rank of each row over the whole table by a total ``order``.

    The table is range-partitioned on the order and numbered within each partition;
    per-partition row counts (one row per partition) give each partition's offset.
    The numbered table is checkpointed so both uses see the same partitioning.
    """
    ordered = _cols(order)
    spark = df.sparkSession
    from ..session import checkpoint_root

    checkpoint_root(spark)
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    numbered = (
        df.repartitionByRange(n, *ordered)
        .sortWithinPartitions(*ordered)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    starts = numbered.groupBy("_pid").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(out, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("int"))
        .drop("_pid", "_mid", "_first", "_off")
    )
