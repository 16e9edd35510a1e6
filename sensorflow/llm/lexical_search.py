"""Rank all documents for a set of query texts by exact integer relevance scores.

Documents become sparse impact vectors over the words that are asked for. Long vectors are
looked at first, in buckets. The Cauchy-Schwarz inequality rules out whole buckets and, with
a few heavy coordinates known, single documents; the rest are scored exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .text import map_arrow, sliced, texts

FOCUS = 8
BUCKET_CELLS = 1 << 22
CHUNK_TERMS = 1 << 22
SLACK = 1 + 1e-9  # room for rounding in bounds, which are computed in floating point
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return text.translate(FOLD).split()


def blocks(items: DataFrame, most: int) -> Iterator[dict[int, Counter]]:
    """The items' terms by item_id, in blocks with about ``most`` different terms.

    Repeated rows count once; different texts of one item_id are read as one text.
    """
    block: dict[int, Counter] = {}
    known: set[bytes] = set()
    for row in items.select(F.col("item_id").cast("long"), "text").distinct().orderBy("item_id", "text").toLocalIterator():
        if len(known) >= most and row.item_id not in block:
            yield block
            block, known = {}, set()
        found = terms((row.text or "").encode())
        block.setdefault(row.item_id, Counter()).update(found)
        known.update(found)
    if known:
        yield block


def vectors(docs: DataFrame, place: dict[bytes, int]) -> DataFrame:
    """Term frequencies of all documents for the terms in ``place``, many documents to a row.

    A row holds arrays as bytes: doc ids, numbers of terms with repeats, numbers of different
    terms asked for, and those terms' places and frequencies. Documents without any term are
    left out.
    """
    names = ["ids", "lengths", "sizes", "terms", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows, found, counts = [], [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
                words = terms(text)
                if words:
                    held = Counter(filter(None, map(place.get, words)))
                    rows.append((doc, len(words), len(held)))
                    found.extend(held)
                    counts.extend(held.values())
            if rows:
                columns = [*np.array(rows, "<i8").T, np.array(found, "<u4"), np.array(counts, "<u4")]
                yield pa.record_batch([pa.array([np.ascontiguousarray(c).tobytes()], pa.binary()) for c in columns], names)

    plain = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return map_arrow(plain, run, ", ".join(f"{name} binary" for name in names))


def arrays(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    kinds = ("<i8", "<i8", "<i8", "<u4", "<u4")
    for row in zip(*(column.to_pylist() for column in batch.columns)):
        yield [np.frombuffer(data, kind) for data, kind in zip(row, kinds)]


def statistics(found: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """Number of documents, of all their terms, and of the documents that hold each term asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        documents = 0
        for batch in batches:
            for ids, lengths, _, held, _ in arrays(batch):
                documents += len(ids)
                total[0] += lengths.sum()
                total += np.bincount(held, minlength=size + 1)
        term = np.append(np.flatnonzero(total), -1)
        yield pa.record_batch([pa.array(term), pa.array(np.append(total[term[:-1]], documents))], ["term", "n"])

    sums = np.zeros(size + 2, np.int64)
    for row in map_arrow(found, run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        sums[row.term] = row.n  # the number of documents comes under -1, the last place
    return int(sums[-1]), int(sums[0]), sums[:-1]


class Bests:
    """The ``k`` best documents of each item so far; ties go to smaller ids."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.ids = [np.zeros(0, np.int64)] * items
        self.scores = [np.zeros(0, np.int64)] * items

    def least(self, item: int) -> int:
        """The score that a document needs at least."""
        return int(self.scores[item][-1]) if len(self.scores[item]) == self.k else 1

    def offer(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least(item)
        if good.any():
            ids, scores = np.append(self.ids[item], ids[good]), np.append(self.scores[item], scores[good])
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids[item], self.scores[item] = ids[order], scores[order]


def search(chunk: list[np.ndarray], weight: np.ndarray, items: list[tuple[np.ndarray, np.ndarray]], documents: int, total: int, best: Bests) -> None:
    """Offer every document of ``chunk`` that can be among an item's best.

    An item has places of terms and how often it repeats them. With r the square root of a
    term's weight, the item's vector holds repeats * r and the document's impact * r, so
    their product is the score.
    """
    ids, lengths, sizes, held, counts = chunk
    size_factor = 25 + (75 * lengths * documents) // total
    doc, counts = np.repeat(np.arange(len(ids)), sizes), counts.astype(np.int64)
    impact = (1_000_000_000 * counts) // (1000 * counts + 8 * size_factor[doc])
    squares = np.bincount(doc, weight[held] * impact.astype(float) ** 2, len(ids))
    order = np.argsort(-squares, kind="stable")
    start = np.cumsum(sizes) - sizes
    asked = []
    for number, (places, repeats) in enumerate(items):
        heavy = np.argsort(-(repeats**2) * weight[places], kind="stable")
        places, repeats = places[heavy], repeats[heavy]
        parts = repeats**2 * weight[places]
        asked.append((number, places, repeats * weight[places], int(parts.sum()), int(parts[FOCUS:].sum())))
    step = max(16, BUCKET_CELLS // len(weight))
    for low in range(0, len(ids), step):
        bucket = order[low : low + step]
        longest = squares[bucket[0]]
        asked = [item for item in asked if math.sqrt(item[3] * longest) * SLACK >= best.least(item[0])]
        if not asked or not longest:
            return
        row = np.repeat(np.arange(len(bucket)), sizes[bucket])
        cell = np.arange(len(row)) + np.repeat(start[bucket] - (np.cumsum(sizes[bucket]) - sizes[bucket]), sizes[bucket])
        table = np.zeros((len(weight), len(bucket)), np.int32)
        table[held[cell], row] = impact[cell]
        for number, places, factor, _, rest in asked:
            focus = table[places[:FOCUS]].astype(np.int64)
            score = factor[:FOCUS] @ focus
            left = np.maximum(squares[bucket] - weight[places[:FOCUS]] @ focus.astype(float) ** 2, 0) + squares[bucket] * 1e-9
            able = np.flatnonzero((score + np.sqrt(rest * left)) * SLACK >= best.least(number))
            if len(able):
                others = table[places[FOCUS:, None], able].astype(np.int64)
                best.offer(number, ids[bucket[able]], score[able] + factor[FOCUS:] @ others)


def rank(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = 50_000) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item.

    ``docs`` has doc_id and text, ``items`` item_id and text. Returns item_id, rank (from 1),
    doc_id and score, ties to the smaller doc_id. A term weighs floor(1000 ln((2N + 2) /
    (2 df + 1))), where df of the N documents with terms hold it. A document that has it tf
    times adds that weight times floor(10^9 tf / (1000 tf + 8 m)) for each time the item has
    it; m is 25 plus 75 times the document's length as a share of the mean, rounded down.

    Items are the stated queries: they are read in blocks of ``block_terms`` different terms,
    and each block meets all documents. A task keeps ``k`` documents per item of the block.
    Documents and items without terms have no rows; neither have documents without an id.
    """
    checkpoint_root(docs.sparkSession)
    parts = [one_block(docs, block, k) for block in blocks(items, block_terms)]
    if not parts:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    order = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def one_block(docs: DataFrame, block: dict[int, Counter], k: int) -> DataFrame:
    """Every task's best documents for each item of ``block``."""
    place = {term: n for n, term in enumerate(sorted(set().union(*block.values())), 1)}
    found = vectors(docs, place).checkpoint()
    documents, total, holders = statistics(found, len(place))
    weight = np.array([0, *(math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holders[1:])])
    item_ids = list(block)
    items = [(np.array([place[t] for t in terms], np.int64), np.array(list(terms.values()), np.int64)) for terms in block.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, held, size = Bests(len(items), k), [], 0
        for batch in batches:
            for part in arrays(batch):
                held.append(part)
                size += len(part[3]) + len(part[0])
                if size >= CHUNK_TERMS:
                    search([np.concatenate(c) for c in zip(*held)], weight, items, documents, total, best)
                    held, size = [], 0
        if held:
            search([np.concatenate(c) for c in zip(*held)], weight, items, documents, total, best)
        for item, ids, scores in zip(item_ids, best.ids, best.scores):
            if len(ids):
                yield pa.record_batch([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return map_arrow(found, run, "item_id long, doc_id long, score long")
