"""Approximate nearest neighbours with a vantage-point tree per shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sharded_search import Index, search
from .text import map_arrow

LEAF = 128


def distances(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision; the same pair always gives the same bits."""
    gap = points - center
    return np.sqrt(np.einsum("...i,...i->...", gap, gap))


def build(ids: np.ndarray, data: np.ndarray) -> Index:
    """Order a shard's vectors as an implicit tree.

    The first vector of a range is its vantage point. The others are split at their median
    distance to it: the nearer half follows at once, the farther half after that. ``radius``
    holds the largest distance of the nearer half and ``outer`` the smallest of the farther,
    both at the vantage point's position.
    """
    order = np.argsort(ids, kind="stable")
    ids, points = ids[order], np.ascontiguousarray(data[order]).view("<f8")
    place, radius, outer = np.arange(len(ids)), np.zeros(len(ids)), np.zeros(len(ids))
    ranges = [(0, len(ids))]
    while ranges:
        low, high = ranges.pop()
        if high - low <= LEAF:
            continue
        far = distances(points[place[low + 1 : high]], points[place[low]])
        by_distance = np.argsort(far, kind="stable")
        place[low + 1 : high] = place[low + 1 : high][by_distance]
        middle = (low + 1 + high) // 2
        radius[low], outer[low] = far[by_distance[middle - low - 2]], far[by_distance[middle - low - 1]]
        ranges += [(low + 1, middle), (middle, high)]
    return {"ids": ids[place], "points": points[place], "radius": radius, "outer": outer}


def probe(index: Index, asked: np.ndarray, wanted: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` nearest vectors of the shard, other than its own row.

    All queries walk down together. At a node each first takes the side it lies on; the
    other side can hold a nearer vector only if the triangle inequality leaves room, that
    is if the gap to that side's shell is at most the kth distance so far. Dividing that
    distance by ``factor`` prunes more and may miss some; factor 1 is exact.
    """
    ids, points, wanted = index["ids"], index["points"], np.ascontiguousarray(wanted).view("<f8")
    near_ids = np.full((len(asked), k), np.iinfo(np.int64).max)
    near = np.full((len(asked), k), np.inf)

    def offer(active: np.ndarray, low: int, high: int, far: np.ndarray) -> None:
        far = np.where(ids[low:high] == asked[active, None], np.inf, far)
        all_far = np.concatenate([near[active], far], axis=1)
        all_ids = np.concatenate([near_ids[active], np.broadcast_to(ids[low:high], far.shape)], axis=1)
        order = np.lexsort((all_ids, all_far), axis=1)[:, :k]
        near[active], near_ids[active] = np.take_along_axis(all_far, order, 1), np.take_along_axis(all_ids, order, 1)

    def visit(active: np.ndarray, low: int, high: int) -> None:
        if not len(active) or low >= high:
            return
        if high - low <= LEAF:
            for part in np.array_split(active, -(-len(active) // 256)):
                offer(part, low, high, distances(points[None, low:high], wanted[part, None]))
            return
        far = distances(wanted[active], points[low])
        offer(active, low, low + 1, far[:, None])
        middle, inside = (low + 1 + high) // 2, far <= index["radius"][low]
        visit(active[inside], low + 1, middle)
        visit(active[~inside], middle, high)
        room = near[active, -1] / factor
        visit(active[inside & (index["outer"][low] - far <= room)], middle, high)
        visit(active[~inside & (far - index["radius"][low] <= room)], low + 1, middle)

    visit(np.arange(len(asked)), 0, len(ids))
    query, slot = np.nonzero(np.isfinite(near))
    return query, near_ids[query, slot], near[query, slot]


def doubles(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """vec_id and the vector as little-endian doubles; unusable vectors are left out.

    Null and empty vectors, vectors with a null or non-finite component and zero vectors
    are unusable, as are rows with a null id.
    """
    values = F.col(column).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("values")
            flat, ends = lists.flatten().to_numpy(), np.cumsum([0, *lists.value_lengths().to_numpy()])
            points = [flat[a:b].astype("<f8").tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.record_batch([batch.column("vec_id"), pa.array(points, pa.binary())], ["vec_id", "point"])

    usable = vectors.select(F.col("vec_id").cast("long"), values.alias("values")).where(
        F.col("vec_id").isNotNull() & F.col("values").isNotNull() & finite & F.exists("values", lambda x: x != 0)
    )
    return map_arrow(usable, pack, "vec_id long, point binary")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 1.0) -> DataFrame:
    """The ``k`` nearest ``vectors`` by Euclidean distance for each of ``queries``.

    Both hold vec_id and embedding. Returns query_id, rank, vec_id, score (the distance),
    nearest first, ties to the smaller vec_id; a row is no neighbour of its own id. Vectors
    of different lengths are never compared. With fewer than ``k`` candidates all are
    returned; unusable vectors (see :func:`doubles`) neither ask nor answer.
    """
    return search(
        doubles(vectors), doubles(queries), build, lambda index, ids, points: probe(index, ids, points, k, factor), k
    )
