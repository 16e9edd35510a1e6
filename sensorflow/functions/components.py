"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """From ``links`` (a, b: long ids, either order, repeats allowed) to (node, component).

    ``component`` is the smallest id reachable from ``node``; ids without links are absent.

    Large-star and small-star steps alternate: each node hooks its neighbours to the
    smallest id it sees, until every component is a star around its smallest id. A step is
    a grouped minimum, which is pre-aggregated, and a join that adaptive execution can
    split, so a node with very many links is no bottleneck. Each step is checkpointed to
    shared storage.
    """
    checkpoint_root(links.sparkSession)
    edges = (
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    )
    state = None
    while (now := edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = small.where("a <> b").distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
