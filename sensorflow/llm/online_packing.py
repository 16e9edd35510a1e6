"""Pack token streams into windows as they come, by the sum-of-squares rule."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import id_kind, map_arrow, sliced, worker_state

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_TOKENS = 1 << 20
OPEN_WINDOWS = 4096

Piece = tuple[int | None, int, np.ndarray, int]  # doc_id, start, ids, tokens of the whole document


class Windows:
    """Windows that are partly filled, and an array of how many there are at each fill level.

    A document goes to the level where it makes the sum of squared counts smallest, so that
    no level collects many windows that nothing fits into. Of equal levels the fullest wins.
    """

    def __init__(self, room: int):
        self.room = room
        self.clear()

    def clear(self) -> None:
        """Forget all windows.

        Moving a window from level h to level g changes the sum of squares by 2 (n[g] - n[h])
        + 2. A new window leaves no count behind and a full one joins none, which the halves
        at both ends stand for. Empty levels have no window to offer.
        """
        self.levels: list[list[list[Piece]]] = [[] for _ in range(self.room)]
        self.joined = np.zeros(self.room + 1)
        self.joined[self.room] = -0.5
        self.left = np.full(self.room + 1, -np.inf)
        self.left[0] = 0.5
        self.open = 0

    def level(self, size: int) -> int:
        """The fill level that an item of ``size`` goes to; 0 stands for a new window."""
        last = self.room - size
        return last - int((self.joined[size:] - self.left[: last + 1])[::-1].argmin())

    def count(self, level: int, change: int) -> None:
        if 0 < level < self.room:
            self.joined[level] += change
            self.left[level] = self.joined[level] or -np.inf
            self.open += change

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece into a window; returns the window if that fills it."""
        level = self.level(len(piece[2]))
        window = self.levels[level].pop() if level else []
        window.append(piece)
        full = level + len(piece[2])
        self.count(level, -1)
        self.count(full, 1)
        if full == self.room:
            return window
        self.levels[full].append(window)
        return None

    def add(self, doc: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place a document; yields the windows that are full. Only one longer than a window is cut."""
        for at in range(0, len(ids), self.room):
            part = (doc, at, ids[at : at + self.room], len(ids))
            full = [part] if len(part[2]) == self.room else self.place(part)
            if full:
                yield full
        if self.open > OPEN_WINDOWS:
            yield from self.close(last=False)

    def close(self, last: bool = True) -> Iterator[list[Piece]]:
        """Cut what open windows hold so that it fills windows without padding.

        The rest, less than a window, stays open; if it is the ``last``, it is cut into windows
        whose lengths are powers of two, which need no padding either.
        """
        whole = [level for level in range(1, self.room) if last and level & (level - 1) == 0]
        for level in whole:
            yield from self.levels[level]
        waiting = [p for n in range(self.room - 1, 0, -1) if n not in whole for window in self.levels[n] for p in window]
        self.clear()
        total = sum(len(p[2]) for p in waiting)
        rest = total % self.room
        sizes = [self.room] * (total // self.room)
        sizes += [1 << b for b in range(rest.bit_length())[::-1] if rest >> b & 1] if last else [rest] * (rest > 0)
        waiting.reverse()
        for size in sizes:
            window, gap = [], size
            while gap:
                doc, start, ids, tokens = waiting.pop()
                if len(ids) > gap:
                    waiting.append((doc, start + gap, ids[gap:], tokens))
                window.append((doc, start, ids[:gap], tokens))
                gap -= len(window[-1][2])
            if last or size == self.room:
                yield window
            else:
                self.levels[size].append(window)
                self.count(size, 1)


def byte_encoder(definition: str) -> tiktoken.Encoding:
    """An encoder with the vocabulary of a byte-level tokenizer's JSON ``definition``.

    Such a vocabulary writes each byte as a printable character: those that are printable in
    Latin-1 stand for themselves, the others for the characters from 256 on, in order.
    """
    kept = worker_state()
    if kept.get("bytes of") != definition:
        content = json.loads(definition)
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, t)): n for t, n in content["model"]["vocab"].items() if t not in special}
        encoder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        kept.update({"bytes of": definition, "byte encoder": encoder})
    return kept["byte encoder"]


def pack_online(docs: DataFrame, definition: str, length: int = 1024, end: int = 0) -> DataFrame:
    """Tokenize ``docs`` and pack them in one pass into sequences of at most ``length`` tokens.

    ``definition`` is the JSON definition of a byte-level tokenizer. Every text's ids are
    followed by the id ``end``; null and empty texts consist of it alone. Returns a row per
    piece: doc_id, start (ids of its document before it), length, ids (little-endian numbers of
    16 bits, or of 32 if an id needs them), ids_crc32 (of the ids as 32-bit numbers), doc_tokens,
    sequence_id and offset. Pieces of a sequence follow each other by offset without gaps.

    Each partition fills windows of its own while it reads, so nothing is shuffled, and holds
    no more than a bounded number of them. What is left at its end is cut into full sequences
    and some whose lengths are powers of two: no sequence needs padding. Repeated rows are
    packed each time, and an empty table gives no rows.
    """
    names = ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = "doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

    def table(windows: list[list[Piece]], first: int) -> pa.RecordBatch:
        rows = [(number, piece) for number, window in enumerate(windows, first) for piece in window]
        sizes = np.array([len(piece[2]) for _, piece in rows])
        sequence = np.array([number for number, _ in rows])
        place = np.cumsum(sizes) - sizes
        opens = np.concatenate(([True], sequence[1:] != sequence[:-1]))
        offset = place - np.maximum.accumulate(np.where(opens, place, 0))
        columns = [
            pa.array([piece[0] for _, piece in rows], pa.int64()),
            pa.array([piece[1] for _, piece in rows], pa.int64()),
            pa.array(sizes),
            pa.array([piece[2].tobytes() for _, piece in rows], pa.binary()),
            pa.array([zlib.crc32(piece[2].astype("<u4")) for _, piece in rows], pa.int64()),
            pa.array([piece[3] for _, piece in rows], pa.int64()),
            pa.array(sequence),
            pa.array(offset),
        ]
        return pa.record_batch(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows, number = byte_encoder(definition), Windows(length), 0
        kind = id_kind(encoder.n_vocab, end)

        def full() -> Iterator[list[Piece]]:
            nonlocal number
            for batch in sliced(batches):
                number = number or batch.column("partition")[0].as_py() << 33
                for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    ids = encoder.encode(text or "", allowed_special="all")
                    ids.append(end)
                    yield from windows.add(doc, np.array(ids, kind))
            yield from windows.close()

        held, tokens = [], 0
        for window in full():
            held.append(window)
            tokens += length
            if tokens >= BATCH_TOKENS:
                yield table(held, number)
                number += len(held)
                held, tokens = [], 0
        if held:
            yield table(held, number)

    read = docs.select(F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("partition"))
    return map_arrow(read, run, schema)
