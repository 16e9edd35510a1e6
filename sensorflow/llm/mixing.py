"""Mix sources to target weights: equal-token blocks apportioned by highest quotients.

Every step is a DataFrame expression. Only one small row per (source, shard) is ever
ranked globally; documents meet the quotas in a join on (source, shard), and the shards
cut a source that holds a large share of all rows into pieces of similar size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, weights: tuple[float, ...], share: float, repeats: float) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size).

    The sources, in code-point order with null last, get the weights in turn and divide
    ``share`` times all tokens by them. A target stops at ``repeats`` times its source's
    size and the excess goes to the others by weight. The fixed point of that resharing is
    ``min(cap, level * weight)``; the level follows from one pass over the sources ordered
    by the level at which each reaches its cap.
    """
    everything = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1))
    by_fill = Window.orderBy("fills_at", F.col("source").isNull(), "source")
    return (
        weighted.withColumn("cap", F.col("source_size") * float(repeats))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("capped_before", F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("all_tokens", F.sum("source_size").over(everything) * float(share))
        .withColumn("level", (F.col("all_tokens") - F.col("capped_before")) / F.col("weight_left"))
        .withColumn("level", F.max(F.when(F.col("fills_at") > F.col("level"), F.col("level"))).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .select("source", "source_size", "target")
    )


def apportion(parties: DataFrame, votes: str, seats: str, tie: list[str], within: list[str] | None = None) -> DataFrame:
    """Add ``quota``: whole seats by Sainte-Lague's highest quotients votes / (2k + 1).

    ``seats`` (the same for all rows of a group of ``within``) is shared out exactly; equal
    quotients go by ``tie``. With n parties, the divisors votes / (seats - n) and
    votes / (seats + n) bound each party's seats from below and above, so at most about 3n
    quotients are still open, and only those are listed and ranked, however many seats
    there are.
    """
    group = Window.partitionBy(*(within or []))
    one = F.col(votes) / F.col("_votes")
    bounded = (
        parties.withColumn("_votes", F.sum(votes).over(group))
        .withColumn("_parties", F.count(F.lit(1)).over(group))
        .withColumn("_sure", F.when(F.col("_votes") > 0, F.floor(F.greatest(F.col(seats) - F.col("_parties"), F.lit(0)) * one + 0.5)).otherwise(0))
        .withColumn("_sure", F.when(F.col(seats) > F.col("_parties"), F.col("_sure")).otherwise(F.lit(0)).cast("long"))
        .withColumn("_most", F.when(F.col("_votes") > 0, F.floor((F.col(seats) + F.col("_parties")) * one + 0.5) + 1).otherwise(0).cast("long"))
        .withColumn("_open", F.col(seats) - F.sum("_sure").over(group))
    )
    ranked = Window.partitionBy(*(within or [])).orderBy(F.desc("_quotient"), *tie, "_seat")
    seat = F.explode_outer(F.when((F.col("_most") > F.col("_sure")) & (F.col(votes) > 0), F.sequence("_sure", F.col("_most") - 1)))
    won = (
        bounded.withColumn("_seat", seat)
        .withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") + 1))
        .withColumn("_won", (F.col("_quotient").isNotNull() & (F.row_number().over(ranked) <= F.col("_open"))).cast("long"))
    )
    return won.groupBy(*parties.columns).agg((F.first("_sure") + F.sum("_won")).alias("quota"))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    repeats: int = 2,
    block_tokens: int = 8,
    shard_rows: int = 50_000,
    seed: int = 7,
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns doc_id, source, size, source_size, target (its source's), taken: 0 to
    ``repeats`` times the size. A source's documents fall into shards by a seeded hash.
    The source's target is cut into blocks of ``block_tokens`` words, whole blocks are
    apportioned to sources and then to each source's shards, and a shard's blocks run
    through its documents in a seeded order, again from the start when it is used up.
    Reruns agree, in any partitioning.

    A null or empty text has size 0 and gives nothing; null is a source of its own.
    Repeated rows count each time. An empty table gives an empty mix.
    """
    shards = max(1, -(-docs.count() // shard_rows))
    sized = docs.select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("_order"),
    ).withColumn("shard", F.pmod(F.col("_order"), F.lit(shards)))
    by_shard = sized.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    sources = capped_targets(by_shard.groupBy("source").agg(F.sum("shard_size").alias("source_size")), weights, share, repeats)
    blocks = sources.withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_tokens).cast("long"))
    source_quota = apportion(blocks, "target", "blocks", ["source"]).select(
        F.col("source").alias("_source"), "source_size", "target", F.col("quota").alias("source_blocks")
    )
    split = by_shard.join(source_quota, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    quotas = apportion(split, "shard_size", "source_blocks", ["shard"], within=["source"]).select(
        F.col("source").alias("_source"),
        F.col("shard").alias("_shard"),
        "shard_size",
        "source_size",
        "target",
        F.least(F.col("quota") * block_tokens, F.col("shard_size") * repeats).alias("quota"),
    )
    line = Window.partitionBy("source", "shard").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard"))).withColumn(
        "before", F.sum("size").over(line) - F.col("size")
    )
    taken = sum(
        F.least(F.greatest(F.col("quota") - turn * F.col("shard_size") - F.col("before"), F.lit(0)), F.col("size")) for turn in range(repeats)
    )
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
