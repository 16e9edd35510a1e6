"""Near-duplicate documents by SimHash, compared bit-sliced."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.components import components
from ..session import checkpoint_root
from .text import map_arrow, sliced, texts, words

BITS = 64
PAIRS = 1 << 16
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of the text's word shingles, repeats included.

    A bit is set if it is set in over half of the shingles' XXH64 (seed 42). Texts with
    fewer words form one shingle; a text without words has fingerprint 0.
    """
    found = words(text)
    if not found:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(found) < shingle_words:
        return digest(b" ".join(found), 42)
    values = [digest(b" ".join(shingle), 42) for shingle in zip(*(found[i:] for i in range(shingle_words)))]
    bits = np.unpackbits(np.array(values, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(values)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a long) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = np.array([fingerprint(text, shingle_words) for text in texts(batch)], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, fingerprint long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Blocks of 64 fingerprints stored vertically: word [b, i] holds bit i of block b's members."""
    padded = np.zeros(-(-len(values) // BITS) * BITS, "<u8")
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, BITS, 8), axis=2, bitorder="little")
    upright = np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(upright).view("<u8")[:, :, 0]


def near_members(planes: np.ndarray, query: np.ndarray, block: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of a fingerprint and a block: which of the block's 64 members lie within ``radius``.

    Each pair holds 64 distances at once in carry-save counters: plane k of the counters
    has bit k of every distance. They start so that a carry out of the top plane means
    "beyond the radius". Pairs whose 64 distances have all passed it are abandoned.
    Returns the positions of the surviving pairs and their member masks.
    """
    width = max(1, radius.bit_length())
    start = (1 << width) - 1 - radius
    counters = [np.full(len(query), FULL if start >> k & 1 else 0, np.uint64) for k in range(width)]
    beyond, alive = np.zeros(len(query), np.uint64), np.arange(len(query))
    for i in range(BITS):
        carry = planes[block, i] ^ ((query >> np.uint64(i) & np.uint64(1)) * FULL)
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        beyond |= carry
        if i % 8 == 7:
            left = beyond != FULL
            alive, query, block, beyond = alive[left], query[left], block[left], beyond[left]
            counters = [c[left] for c in counters]
    return alive, ~beyond


def hook(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i] for all i; ``root`` maps each position to its set's smallest."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up


def linked(group: np.ndarray, values: np.ndarray, radius: int) -> np.ndarray:
    """Root of each fingerprint among those linked within its group; groups are contiguous."""
    n = len(values)
    root, planes = np.arange(n), bit_planes(values)
    change = np.flatnonzero(np.diff(group)) + 1
    ends = np.repeat(np.append(change, n), np.diff(np.concatenate(([0], change, [n]))))
    first = np.arange(n) // BITS
    count = (ends - 1) // BITS - first + 1
    upto = np.cumsum(count)
    start = 0
    while start < n:
        stop = max(start + 1, int(np.searchsorted(upto, (upto[start - 1] if start else 0) + PAIRS, "right")))
        rows = np.repeat(np.arange(start, stop), count[start:stop])
        block = first[rows] + np.arange(len(rows)) - np.repeat(upto[start:stop] - count[start:stop] - (upto[start - 1] if start else 0), count[start:stop])
        alive, mask = near_members(planes, values[rows], block, radius)
        for part in np.array_split(np.arange(len(alive)), -(-len(alive) // 8192) or 1):
            pair, member = np.nonzero(np.unpackbits(mask[part].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            a, b = rows[alive[part][pair]], block[alive[part][pair]] * BITS + member
            real = (b > a) & (b < n)
            hook(root, a[real], b[real])
        start = stop
    return root


def near_links(nodes: DataFrame, radius: int = 3, tile: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits.

    ``nodes``: distinct fingerprints with a node id each. The bits are cut into radius + 2
    segments; two fingerprints within the radius agree in two segments at least, so every
    such pair meets under one of the keys made of two segments. A key with many members is
    dealt into tiles, and every two tiles meet in a group of their own, so a group never
    outgrows a task. Each group returns a spanning star for each of its sets, not all pairs.
    """
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    part = [F.shiftrightunsigned("fingerprint", lo).bitwiseAND(F.lit((1 << hi - lo) - 1)) for lo, hi in zip(edges, edges[1:])]
    keys = F.array(*(F.xxhash64(F.lit(n), part[i], part[j]) for n, (i, j) in enumerate(combinations(range(radius + 2), 2))))
    keyed = nodes.select("node", "fingerprint", F.explode(keys).alias("key"))
    tiles = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key", F.ceil(F.col("n") / tile).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    met = keyed.join(tiles, "key").select(
        "node", "fingerprint", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    )
    grouped = met.select("node", "fingerprint", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)

        def pairs(rows: np.ndarray) -> pa.RecordBatch:
            root = linked(rows[0], rows[1].view(np.uint64), radius)
            hung = np.flatnonzero(root != np.arange(len(root)))
            return pa.record_batch([pa.array(rows[2][hung]), pa.array(rows[2][root[hung]])], ["a", "b"])

        for batch in batches:
            rest = np.concatenate([rest, np.stack([batch.column(c).to_numpy() for c in ("group", "fingerprint", "node")])], axis=1)
            if rest.shape[1] and (whole := int(np.searchsorted(rest[0], rest[0, -1]))):  # the last group may go on
                yield pairs(np.ascontiguousarray(rest[:, :whole]))
                rest = rest[:, whole:]
        if rest.shape[1]:
            yield pairs(np.ascontiguousarray(rest))

    return map_arrow(grouped.repartition("group").sortWithinPartitions("group"), run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id reachable,
    itself included. Equal fingerprints count as one while links are sought. Texts without
    words share fingerprint 0 and are grouped like any other; null texts read as empty. A
    null doc_id takes the component of its fingerprint. Repeated rows are returned each time.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    found = components(near_links(nodes.where("node is not null"), radius)).withColumnRenamed("node", "linked")
    labels = nodes.join(found, nodes.node == found.linked, "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
