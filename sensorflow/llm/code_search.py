"""Exact nearest binary codes by incremental multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sharded_search import Index, best, search
from .text import map_arrow
from .vantage_trees import doubles

SEGMENT = 16
PROBES = 1 << 18


@cache
def flips(weight: int) -> np.ndarray:
    """All 16-bit masks with ``weight`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT), weight)], np.uint16)


def build(ids: np.ndarray, codes: np.ndarray) -> Index:
    """Index a shard's distinct codes by each of their 16-bit segments.

    ``first`` and ``members`` list, for every segment position and value, the codes that
    hold it. Rows of equal code are kept together, smaller ids first, so copies are looked
    up once.
    """
    codes = np.pad(codes, ((0, 0), (0, -codes.shape[1] % 2)))
    distinct, of = np.unique(codes, axis=0, return_inverse=True)
    order = np.lexsort((ids, of.ravel()))
    segments = np.ascontiguousarray(distinct).view("<u2")
    first = np.stack([np.concatenate(([0], np.cumsum(np.bincount(s, minlength=1 << SEGMENT)))) for s in segments.T])
    members = np.stack([np.argsort(s, kind="stable") for s in segments.T])
    start = np.concatenate(([0], np.cumsum(np.bincount(of.ravel(), minlength=len(distinct)))))
    return {"segments": segments, "first": first.astype(np.int32), "members": members.astype(np.int32), "ids": ids[order], "start": start}


def probe(index: Index, asked: np.ndarray, wanted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` nearest rows of the shard by Hamming distance, other than its own.

    The segment radius grows from 0. Once all segments were searched to radius r, every
    code within m * (r + 1) - 1 bits has been seen (m segments), because some segment of it
    differs in at most r bits. A query is finished when its kth verified distance is within
    that cover. Each (query, code) pair is verified once, at the first radius that meets it.
    """
    segments, start = index["segments"], index["start"]
    wanted = np.ascontiguousarray(np.pad(wanted, ((0, 0), (0, -wanted.shape[1] % 2)))).view("<u2")
    parts, size = segments.shape[1], np.diff(start)
    found = [np.zeros(0, np.int64)] * 3
    active = np.arange(len(asked))
    for radius in range(SEGMENT + 1):
        masks = flips(radius)
        for part in np.array_split(active, -(-len(active) * len(masks) // PROBES) or 1):
            fresh = [np.zeros((2, 0), np.int64)]
            for s in range(parts):
                value = wanted[part, s][:, None] ^ masks
                low, high = index["first"][s][value], index["first"][s][value.astype(np.int64) + 1]
                count = (high - low).ravel()
                query = np.repeat(np.repeat(part, len(masks)), count)
                place = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low.ravel(), count)
                fresh.append(np.stack([query, index["members"][s][place]]))
            query, code = np.unique(np.concatenate(fresh, axis=1), axis=1)
            apart = np.bitwise_count(segments[code] ^ wanted[query])
            new = apart.min(axis=1) == radius
            query, code, far = query[new], code[new], apart[new].sum(axis=1, dtype=np.int64)
            count = np.minimum(size[code], k + 1)  # ids of equal codes tie, so the smallest ones suffice
            row = np.repeat(start[code], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            query, far = np.repeat(query, count), np.repeat(far, count)
            other = index["ids"][row] != asked[query]
            found = [np.concatenate(x) for x in zip(found, (query[other], index["ids"][row][other], far[other]))]
        found = list(best(*found, k))
        within = np.bincount(found[0][found[2] <= parts * (radius + 1) - 1], minlength=len(asked))
        active = active[within[active] < k]
        if not len(active):
            break
    return tuple(found)


def sign_codes(vectors: DataFrame) -> DataFrame:
    """vec_id and a binary code with one bit per component of ``embedding``: set if positive."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.packbits(np.frombuffer(p, "<f8") > 0).tobytes() for p in batch.column("point").to_pylist()]
            yield pa.record_batch([batch.column("vec_id"), pa.array(codes, pa.binary())], ["vec_id", "point"])

    return map_arrow(doubles(vectors), pack, "vec_id long, point binary")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest ``codes`` by Hamming distance for each of ``queries``; always exact.

    Both hold vec_id and point (a binary code); only codes of equal length are compared.
    Returns query_id, rank, vec_id, distance, nearest first, ties to the smaller vec_id. A
    row is no neighbour of its own id. With fewer than ``k`` candidates all are returned;
    rows with a null id or code take no part.
    """
    usable = [side.select(F.col("vec_id").cast("long"), "point").where("vec_id is not null and point is not null") for side in (codes, queries)]
    found = search(*usable, build, lambda index, ids, points: probe(index, ids, points, k), k)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("int").alias("distance"))
