"""A reproducible shuffle into shards: a Feistel permutation of global row numbers.

Shard and slot of a row follow from its row number alone, so any row can be located, or
a shard's order recomputed, without storing the shuffle. All steps are DataFrame
expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 4
GROUP_ROWS = 20_000
LEAST_GROUPS = 4096


def numbered(rows: DataFrame, order: list[str], ties: list[str] | None = None) -> tuple[DataFrame, int]:
    """Add ``_row``: global numbers 0 .. n-1 without gaps; also return n.

    Rows are numbered inside hash groups of ``order``, which hold ``GROUP_ROWS`` or so at most,
    and shifted by the sizes of the groups before. The numbers depend on the rows only, not on
    files or partitions. Rows that are equal in ``order`` follow ``ties``, and are
    interchangeable if equal there too. Only one row per group is ranked globally.
    """
    total = rows.count()
    grouped = rows.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(max(LEAST_GROUPS, total // GROUP_ROWS))))
    sizes = grouped.groupBy("_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("_group").alias("_g"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_group").orderBy(*order, *(ties or []))
    return (
        grouped.join(offsets, F.col("_group") == F.col("_g"))
        .withColumn("_row", F.row_number().over(inside) - 1 + F.col("_offset"))
        .drop("_group", "_g", "_offset"),
        total,
    )


def grid(n: int) -> tuple[int, int]:
    """Two factors near the square root of n whose product is n or barely more."""
    root = max(1, math.isqrt(n))
    return min(((a, -(-n // a)) for a in range(root, root + 64)), key=lambda sides: sides[0] * sides[1])


def permuted(row: Column, n: int, seed: int) -> Column:
    """The place of ``row`` in a seeded permutation of 0 .. n-1.

    A row number is a cell of an a x b grid with n <= a * b. Each Feistel round shifts one
    coordinate by a keyed hash of the other, which permutes the grid. A cell beyond n walks
    on along its cycle until it is back below n; the walk is at most a * b - n steps long,
    so it always ends inside the sequence given to it.
    """
    a, b = grid(n)

    def once(cell: Column) -> Column:
        left, right = F.floor(cell / b).cast("long") if b > 1 else cell, cell % b
        for k in range(0, ROUNDS, 2):
            left = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(k)), F.lit(a)), F.lit(a))
            right = F.pmod(right + F.pmod(F.xxhash64(left, F.lit(seed), F.lit(k + 1)), F.lit(b)), F.lit(b))
        return left * b + right

    first = once(row)
    if a * b == n:
        return first
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(a * b - n)), first, lambda cell, _: F.when(cell < n, cell).otherwise(once(cell)))
    return F.when(first < n, first).otherwise(walk)


def shard(docs: DataFrame, shards: int = 24, seed: int = 11) -> DataFrame:
    """Deal documents into ``shards`` shards in a seeded random order.

    Returns all columns of ``docs`` with shard and slot, which replace columns of these names.
    Shard sizes differ by one row at most and slots run from 0 without gaps. Repeated rows
    each get a place of their own; an empty table stays empty.
    """
    kept = [name for name in docs.columns if name.lower() not in ("shard", "slot")]
    rest = [F.col(f"`{name}`") for name in kept if name not in ("doc_id", "text")]
    keyed = docs.select(
        *(F.col(f"`{name}`") for name in kept),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("_crc32"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("_size"),
        (F.to_json(F.struct(*rest)) if rest else F.lit("")).alias("_rest"),
    )
    rows, n = numbered(keyed, ["doc_id", "_crc32", "_size"], ties=["_rest"])
    return rows.withColumn("_place", permuted(F.col("_row"), max(n, 1), seed)).select(
        *(F.col(f"`{name}`") for name in kept),
        (F.col("_place") % shards).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).cast("long").alias("slot"),
    )
