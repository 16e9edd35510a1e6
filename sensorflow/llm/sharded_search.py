"""Search a stated set of queries against all rows, shard by shard and block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_python_code

Index = dict[str, np.ndarray]


def search(
    rows: DataFrame,
    queries: DataFrame,
    build: Callable[[np.ndarray, np.ndarray], Index],
    probe: Callable[[Index, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
    k: int,
    shard_rows: int = 16_384,
    block_queries: int = 4_096,
) -> DataFrame:
    """The ``k`` best rows for each query: query_id, rank (from 1), vec_id, score.

    ``rows`` and ``queries`` hold vec_id (long) and point (binary); only points of equal
    length are compared. Rows are dealt by hash into shards that fit in a task, and
    ``build(ids, points)`` indexes each shard once. Every index then meets every block of
    queries in a task of its own, where ``probe(index, ids, points)`` returns positions of
    queries, ids of rows and scores: the shard's best, smaller scores first, ties to the
    smaller id. A final ranking per query merges the shards' answers.
    """
    ship_python_code()
    shards = max(1, -(-rows.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_queries))

    def points(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table.column("vec_id").to_numpy()
        data = np.frombuffer(b"".join(table.column("point").to_pylist()), np.uint8)
        return ids, data.reshape(len(ids), -1)

    def index(table: pa.Table) -> pa.Table:
        parts = {name: (str(a.dtype), a.shape, a.tobytes()) for name, a in build(*points(table)).items()}
        names, kinds, shapes, data = zip(*((name, *part) for name, part in parts.items()))
        columns = [[table.column("length")[0].as_py()], [table.column("shard")[0].as_py()], [names], [kinds], [shapes], [data]]
        return pa.table(columns, schema=pa.schema(index_fields))

    def answer(indexes: pa.Table, block: pa.Table) -> pa.Table:
        if not indexes.num_rows or not block.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        parts = zip(*(indexes.column(c)[0].as_py() for c in ("names", "kinds", "shapes", "data")))
        ids, wanted = points(block)
        query, found, score = probe({n: np.frombuffer(d, t).reshape(s) for n, t, s, d in parts}, ids, wanted)
        return pa.table({"query_id": ids[query], "vec_id": found, "score": score.astype(float)})

    index_fields = [
        ("length", pa.int32()),
        ("shard", pa.int32()),
        ("names", pa.list_(pa.string())),
        ("kinds", pa.list_(pa.string())),
        ("shapes", pa.list_(pa.list_(pa.int64()))),
        ("data", pa.list_(pa.binary())),
    ]
    index_schema = "length int, shard int, names array<string>, kinds array<string>, shapes array<array<bigint>>, data array<binary>"
    spread = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(n)), F.lit(n)).cast("int")
    indexes = (
        rows.select("vec_id", "point", F.length("point").alias("length"), spread(shards).alias("shard"))
        .groupBy("length", "shard")
        .applyInArrow(index, index_schema)
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )
    asked = queries.select("vec_id", "point", F.length("point").alias("length"), spread(blocks).alias("block")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    )
    key = ("length", "shard", "block")
    near = indexes.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(answer, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep each query's ``k`` smallest scores, ties to the smaller id."""
    order = np.lexsort((ids, score, query))
    query, ids, score = query[order], ids[order], score[order]
    start = np.concatenate(([0], np.flatnonzero(np.diff(query)) + 1)) if len(query) else np.zeros(0, np.int64)
    size = np.diff(np.append(start, len(query)))
    kept = np.arange(len(query)) - np.repeat(start, size) < k
    return query[kept], ids[kept], score[kept]
