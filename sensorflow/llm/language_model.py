"""Score texts with a bigram model run as a weighted backoff automaton.

The model is never held in one place. Documents are dealt into blocks that fit in a task.
Each block sends its distinct n-grams to tables partitioned by n-gram, gets back their
counts over the whole corpus, builds the part of the automaton that its own texts can
reach, and walks them through it.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_python_code
from .text import hashes, map_arrow, mixed, sliced, texts, words

END = np.uint64(0x9AE16A3B2F90404F)
KEY_BITS = 62


def tokens_of(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, text after text, and each text's number of tokens.

    A text's words are followed by one end token.
    """
    runs = [np.append(hashes(words(text)), END) for text in texts(batch)]
    return np.concatenate(runs), np.array([len(run) for run in runs])


def token_totals(learned: DataFrame) -> tuple[int, int]:
    """Number of tokens and of distinct tokens in all texts of ``learned``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            token, n = np.unique(tokens_of(batch)[0], return_counts=True)
            yield pa.record_batch([pa.array(token.view(np.int64)), pa.array(n)], ["token", "n"])

    found = map_arrow(learned.select("text"), run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    total = found.agg(F.sum("n"), F.count(F.lit(1))).first()
    return total[0] or 0, total[1]


def by_byte(values: np.ndarray) -> bytes:
    """The numbers' lowest bytes, then their second bytes and so on.

    Most high bytes of counts and of gaps between sorted keys are zero; side by side they
    take almost no room in a compressed shuffle.
    """
    return np.ascontiguousarray(values.astype("<i8")).view(np.uint8).reshape(-1, 8).T.tobytes()


def from_bytes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8")[:, 0]


class Block:
    """The n-grams of a block of texts.

    ``keys``: its distinct n-grams, sorted. ``single`` and ``double``: for each token, the
    place in ``keys`` of the token itself and of the token with the one before it; a text's
    first token has no predecessor and repeats ``single``. ``learned``: how often each
    n-gram occurs in the texts to learn from.
    """

    def __init__(self, table: pa.Table):
        tokens, self.sizes = tokens_of(table)
        self.start = np.cumsum(self.sizes) - self.sizes
        shift = np.uint64(64 - KEY_BITS)
        single = mixed(tokens, 1) >> shift
        double = mixed(np.append(np.uint64(0), tokens[:-1]) * np.uint64(3) ^ mixed(tokens, 2), 3) >> shift
        double[self.start] = single[self.start]
        self.keys, place = np.unique(np.concatenate([single, double]).astype(np.int64), return_inverse=True)
        self.single, self.double = place[: len(tokens)], place[len(tokens) :]
        learn = np.repeat(table.column("learn").to_numpy(), self.sizes)
        counts = np.bincount(self.single[learn], minlength=len(self.keys))
        learn[self.start] = False
        self.learned = counts + np.bincount(self.double[learn], minlength=len(self.keys))


class Automaton:
    """A root state and a state for each word, which stands for "the last word was this one".

    An arc carries the log-probability of reading a word in a state, and leads to that
    word's own state. Word states have arcs for the words that followed them in the corpus.
    For any other word a state fails to the root at the price of its backoff weight. The
    root has an arc for every word; all unseen words share one.
    """

    def __init__(self, block: Block, counts: np.ndarray, tokens: int, distinct: int, trust: float):
        chance = (counts + 1.0) / (tokens + distinct + 1.0)
        self.root = array("d", np.log10(chance).tobytes())
        self.backoff = array("d", np.where(counts > 0, math.log10(1 - trust), 0.0).tobytes())
        later = np.ones(len(block.single), bool)
        later[block.start] = False
        now = np.flatnonzero(later & (counts[block.double] > 0))
        arc, at = np.unique(block.double[now], return_index=True)
        word, state = block.single[now[at]], block.single[now[at] - 1]
        weight = np.log10(trust * counts[arc] / counts[state] + (1 - trust) * chance[word])
        self.arcs = dict(zip(arc.tolist(), weight.tolist()))

    def walk(self, read: list[int], arcs: list[int]) -> float:
        """Log10 probability of one text, read from left to right.

        ``read`` has the words and ``arcs`` the arc each would take from the state before it.
        """
        total, state = self.root[read[0]], read[0]
        for word, arc in zip(read[1:], arcs[1:]):
            weight = self.arcs.get(arc)
            total += self.backoff[state] + self.root[word] if weight is None else weight
            state = word
        return total


def score(docs: DataFrame, trust: float = 0.2, block_bytes: int = 8 << 20) -> DataFrame:
    """Log10 probabilities of all whole texts under the model of those to learn from.

    ``docs`` has doc_id, text and learn (boolean). Returns doc_id, n_tokens, n_known,
    train_tokens, base_score and score. Tokens are the lower-cased words and one end token
    per text; null and empty texts have that token only. ``base_score`` adds up add-one
    unigram log-probabilities, unseen words sharing one more type. ``score`` interpolates
    them with the share of a word among the followers of the word before it, which gets the
    weight ``trust``; the probabilities of all next tokens add up to one in every state.

    A block sends each distinct n-gram once, so a frequent one arrives once per block and
    no partition is hot. Repeated rows are scored, and learned from, each time.
    """
    ship_python_code()
    tokens, distinct = token_totals(docs.where("learn"))
    blocks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    dealt = docs.select(
        F.col("doc_id").cast("long"), "text", "learn", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")
    )

    def ask(table: pa.Table) -> pa.Table:
        block = Block(table)
        part = (block.keys >> KEY_BITS - 31) * blocks >> 31
        cuts = np.append(np.unique(part, return_index=True)[1], len(part))
        spans = list(zip(cuts, cuts[1:]))
        data = [by_byte(np.diff(block.keys[a:b], prepend=0)) for a, b in spans], [by_byte(block.learned[a:b]) for a, b in spans]
        number = pa.array([table.column("block")[0].as_py()] * (len(cuts) - 1), pa.int64())
        return pa.table([number, pa.array(part[cuts[:-1]]), *(pa.array(d, pa.binary()) for d in data)], ["block", "part", "keys", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(from_bytes(k)) for k in table.column("keys").to_pylist()]
        counts = np.concatenate([from_bytes(c) for c in table.column("counts").to_pylist()])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, counts, len(distinct))[place]
        ends = np.cumsum([0, *map(len, keys)])
        answers = pa.array([by_byte(total[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())
        return pa.table([table.column("block"), table.column("part"), answers], ["block", "part", "counts"])

    def read(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table)
        counts = np.concatenate([from_bytes(c) for c in answers.sort_by("part").column("counts").to_pylist()])
        automaton = Automaton(block, counts, tokens, distinct, trust)
        known = np.add.reduceat((counts[block.single] > 0).astype(np.int64), block.start)
        base = np.add.reduceat(np.frombuffer(automaton.root)[block.single], block.start)
        total = [
            automaton.walk(block.single[a : a + n].tolist(), block.double[a : a + n].tolist())
            for a, n in zip(block.start, block.sizes)
        ]
        everything = np.full(len(total), tokens)
        return pa.table([table.column("doc_id"), block.sizes, known, everything, base, total], names)

    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    asked = dealt.groupBy("block").applyInArrow(ask, "block long, part long, keys binary, counts binary")
    counted = asked.groupBy("part").applyInArrow(add_up, "block long, part long, counts binary")
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(read, schema)
