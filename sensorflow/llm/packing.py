"""Pack tokenized documents into training sequences by best-two-fit."""

from __future__ import annotations

import os
import string
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import checkpoint_root, ship_python_code
from .text import id_kind, map_arrow, sliced, texts, worker_state

CACHED_WORDS = 400_000
ALPHABET = string.ascii_lowercase


class Encoder:
    """Token ids of texts, looked up word by word.

    The tokenizer drops white space and never joins characters across it, so the ids of a
    text are those of its words in turn. Each word is encoded once while it stays in a
    bounded cache. If the tokenizer leaves a run of the letters a-z as it is, and parts a
    mark after it, words of that form go straight to its vocabulary.
    """

    def __init__(self, tokenizer: str, kind: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.kind = Tokenizer.from_str(tokenizer), kind
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}
        self.marks = {b"": b""} if self.parts(ALPHABET) == [ALPHABET] else {}
        for mark in ".,!?;:" if self.marks else "":
            if self.parts(ALPHABET + mark) == [ALPHABET, mark]:
                self.marks[mark.encode()] = self.plain(mark)

    def parts(self, text: str) -> list[str]:
        """What the tokenizer looks up for ``text``."""
        normal, before = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normal.normalize_str(text) if normal else text
        return [part for part, _ in before.pre_tokenize_str(text)] if before else [text]

    def plain(self, part: str) -> bytes:
        return np.array([token.id for token in self.model.tokenize(part)], self.kind).tobytes()

    def __call__(self, text: bytes) -> bytes:
        """The ids as little-endian numbers of the type ``kind``."""
        words = text.lower().split()
        fresh = set(words).difference(self.known)
        if len(self.known) + len(fresh) > CACHED_WORDS:
            self.known.clear()
            fresh = set(words)
        other = []
        for word in fresh:
            stem, mark = (word[:-1], word[-1:]) if word[-1:] in self.marks else (word, b"")
            if stem.isalpha() and mark in self.marks:  # for bytes, letters are ASCII letters
                self.known[word] = (self.known.get(stem) or self.plain(stem.decode())) + self.marks[mark]
            else:
                other.append(word)
        for word, found in zip(other, self.tokenizer.encode_batch([w.decode() for w in other], add_special_tokens=False)):
            self.known[word] = np.array(found.ids, self.kind).tobytes()
        return b"".join(map(self.known.__getitem__, words))


def encoder(tokenizer: str, kind: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs in turn, so that they share its words."""
    kept = worker_state()
    if kept.get("tokenizer") != (tokenizer, kind):
        kept.update(tokenizer=(tokenizer, kind), encoder=Encoder(tokenizer, kind))
    return kept["encoder"]


def pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end: int = 0) -> DataFrame:
    """Every whole text as token pieces: doc_id, piece (from 0), start, length, ids, ids_crc32.

    ``tokenizer`` is the JSON definition of a tokenizer that ignores white space. A text's
    ids are followed by the id ``end``; only what is longer than ``length`` is cut, and only
    its last piece may be shorter. Null and empty texts become one piece with ``end`` alone.

    ``ids`` holds little-endian numbers of 16 bits, or of 32 if an id needs them. The CRC-32
    is that of the ids as 32-bit numbers.
    """
    kind = id_kind(Tokenizer.from_str(tokenizer).get_vocab_size(), end)
    width, finish = np.dtype(kind).itemsize, np.array([end], kind).tobytes()
    names = ["doc_id", "piece", "start", "length", "ids", "ids_crc32"]
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, kind)
        for batch in sliced(batches):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
                ids = encode(text) + finish
                for piece, at in enumerate(range(0, len(ids), width * length)):
                    part = ids[at : at + width * length]
                    rows.append((doc, piece, at // width, len(part) // width, part, zlib.crc32(np.frombuffer(part, kind).astype("<u4"))))
            yield pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], names)

    schema = "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long"
    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), run, schema)


def best_two_fit(lengths: np.ndarray, room: int) -> list[list[int]]:
    """Bins of positions in ``lengths`` whose sums stay within ``room``.

    A bin is filled greedily with the longest item that fits. If a gap remains, its smallest
    item is taken out again where two unpacked items fill the widened gap more tightly.
    Waiting items are kept by length, and one integer has a bit for each length in stock.
    """
    stock: dict[int, list[int]] = defaultdict(list)
    for place in np.argsort(lengths, kind="stable")[::-1]:
        stock[int(lengths[place])].append(int(place))
    present = sum(1 << size for size in stock)

    def longest(most: int) -> int:
        return (present & (1 << most + 1) - 1).bit_length() - 1

    def take(size: int) -> int:
        nonlocal present
        place = stock[size].pop()
        if not stock[size]:
            present ^= 1 << size
        return place

    bins = []
    while present:
        inside, gap = [], room
        while gap > 0 and (size := longest(gap)) >= 0:
            inside.append((size, take(size)))
            gap -= size
        if gap and present:
            small, place = inside[-1]
            wide, best = gap + small, (small, 0, 0)
            first = longest(wide)
            while first >= 0 and 2 * first >= best[0] and best[0] < wide:
                second = longest(min(first, wide - first))
                if second == first and len(stock[first]) < 2:
                    second = longest(first - 1) if first else -1
                if second >= 0 and first + second > best[0]:
                    best = (first + second, first, second)
                first = longest(first - 1) if first else -1
            if best[0] > small:
                inside[-1:] = [(size, take(size)) for size in best[1:]]
                stock[small].append(place)
                present |= 1 << small
        bins.append([place for _, place in inside])
    return bins


def pack(parts: DataFrame, room: int = 2048, group_rows: int = 100_000) -> DataFrame:
    """Add sequence_id and offset to ``parts`` (doc_id, piece, length, ...).

    Pieces are dealt by hash into groups of about ``group_rows``, each packed in a task of
    its own; only a group's last sequences can stay underfilled. A piece that fills a
    sequence alone needs no partner. Pieces longer than ``room`` are an error.
    """
    ship_python_code()
    groups = max(1, -(-parts.count() // group_rows))
    fields = [(f.name, f.dataType.simpleString()) for f in parts.schema.fields]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in [*fields, ("sequence_id", "long"), ("offset", "long")])

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table.column("length").to_numpy()
        if lengths.max() > room:
            raise ValueError(f"a piece has {lengths.max()} tokens; a sequence holds {room}")
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        group = table.column("_group")[0].as_py()
        for number, inside in enumerate(best_two_fit(lengths, room)):
            sequence[inside] = number * groups + group
            offset[inside] = np.cumsum(lengths[inside]) - lengths[inside]
        return table.drop(["_group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    dealt = parts.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(fill, schema)


def packed(docs: DataFrame, tokenizer: str, length: int = 2048, end: int = 0) -> DataFrame:
    """Tokenize ``docs`` and pack them: see :func:`pieces` and :func:`pack`.

    Returns the pieces with their ids, sequence_id and offset: a sequence is the ids of its
    pieces by offset. The pieces are checkpointed to shared storage between the two steps, so
    that texts are tokenized once; packing itself reads their lengths only.
    """
    checkpoint_root(docs.sparkSession)
    parts = pieces(docs, tokenizer, length, end).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    places = pack(parts.drop("ids"), length).select("_row", "sequence_id", "offset")
    return parts.join(places, "_row").drop("_row")
