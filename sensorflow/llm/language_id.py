"""Languages of a document as a mixture, inferred from character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ngrams import BLANK, has_letters, hashed, spelled
from .text import map_arrow, sliced, texts

GRAM, BITS = 3, 16
SLICE = 1 << 20  # bytes of text at a time: their trigrams' arrays take many times as much
UNKNOWN = "und"


def gram_counts(labelled: DataFrame) -> DataFrame:
    """lang, bucket, n: how often each hashed trigram occurs in the texts of each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, most=SLICE):
            langs, of = np.unique(np.array(batch.column("lang").to_pylist(), object).astype(str), return_inverse=True)
            spelling, start = spelled(batch.column("text"))
            bucket, place = hashed(spelling, GRAM, BITS)
            lang = of[np.searchsorted(start, place, "right") - 1]
            found, n = np.unique(lang << BITS | bucket, return_counts=True)
            yield pa.record_batch([pa.array(langs[found >> BITS]), pa.array(found & (1 << BITS) - 1), pa.array(n)], ["lang", "bucket", "n"])

    counted = map_arrow(labelled.select("lang", "text").where("lang is not null"), run, "lang string, bucket long, n long")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages and, for each, log-probabilities of all trigram buckets.

    Every labelled text counts. The model has 65,536 numbers a language, however many
    texts there are.
    """
    rows = gram_counts(labelled).toArrow()
    langs, lang = np.unique(np.array(rows.column("lang").to_pylist(), str), return_inverse=True)
    counts = np.full((len(langs), 1 << BITS), 0.5)
    counts[lang, rows.column("bucket").to_numpy()] += rows.column("n").to_numpy()
    return [str(name) for name in langs], np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def mixture(likely: np.ndarray, doc: np.ndarray, start: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for many documents at once.

    ``likely`` has a word's log-likelihood under each candidate language of its document;
    ``doc`` is the word's document and ``start`` each document's first word. Returns each
    document's proportions and log-likelihood.
    """
    top = likely.max(axis=1, keepdims=True)
    weight = np.exp(likely - top)
    size = np.diff(np.append(start, len(doc)))[:, None]
    share = np.full((len(start), likely.shape[1]), 1 / likely.shape[1])
    for _ in range(rounds):
        joint = weight * share[doc]
        joint /= joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint, start, axis=0) / size
    return share, np.add.reduceat(np.log((weight * share[doc]).sum(axis=1)) + top[:, 0], start)


def infer(likely: np.ndarray, doc: np.ndarray, start: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """The main language of each document and its share.

    Candidate sets grow from the single most likely language by the languages that claim
    the most words. A set is taken while each further language raises the log-likelihood by
    more than ``penalty`` times the log of the document's word count.
    """
    size = np.diff(np.append(start, len(doc)))
    claims = np.exp(likely - likely.max(axis=1, keepdims=True))
    claims = np.add.reduceat(claims / claims.sum(axis=1, keepdims=True), start, axis=0) / size[:, None]
    alone = np.add.reduceat(likely, start, axis=0)
    main, best, share = alone.argmax(axis=1), alone.max(axis=1), np.ones(len(start))
    claims[np.arange(len(start)), main] = 2
    order = np.argsort(-claims, axis=1, kind="stable")
    active = np.arange(len(start))
    for k in range(2, likely.shape[1] + 1):
        member = np.isin(doc, active)
        words, of = likely[member], np.repeat(np.arange(len(active)), size[active])
        begin = np.cumsum(size[active]) - size[active]
        parts, value = mixture(np.take_along_axis(words, order[active, :k][of], axis=1), of, begin)
        better = value - best[active] > penalty * np.log1p(size[active])
        active, parts = active[better], parts[better]
        if not len(active):
            break
        best[active], share[active] = value[better], parts.max(axis=1)
        main[active] = order[active, parts.argmax(axis=1)]
    return main, share


def main_languages(batch: pa.RecordBatch, langs: list[str], model: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Main language of each text of a batch, and its share of the words."""
    found, score = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
    spelling, begin = spelled(batch.column("text"))
    bucket, place = hashed(spelling, GRAM, BITS)
    if len(place) and langs:
        first = np.flatnonzero(spelling[place - 1] == BLANK)
        words = np.add.reduceat(model.T[bucket], first, axis=0)
        rows, start, doc = np.unique(np.searchsorted(begin, place[first], "right") - 1, return_index=True, return_inverse=True)
        main, share = infer(words, doc, start, penalty)
        found[rows], score[rows] = np.array(langs, object)[main], share
    blank = np.array([not has_letters(text) for text in texts(batch)])
    found[blank], score[blank] = UNKNOWN, 0
    return found, score


def identify(docs: DataFrame, langs: list[str], model: np.ndarray, penalty: float = 3.0) -> DataFrame:
    """doc_id, lang_pred and score (the share of that language, 0 to 1) for every whole text.

    Texts that are null or have no letters get ``und`` and score 0, as does everything if no
    language was learned. Repeated rows are answered each time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, most=SLICE):
            found, score = main_languages(batch, langs, model, penalty)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, lang_pred string, score double")


def accepted(docs: DataFrame, langs: list[str], model: np.ndarray, share: float = 1 / 3, penalty: float = 3.0) -> DataFrame:
    """The documents whose main language has at least ``share`` of their words; all columns stay.

    Texts that are null or have no letters are rejected.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, most=SLICE):
            found, score = main_languages(batch, langs, model, penalty)
            yield batch.filter(pa.array((found != UNKNOWN) & (score >= share)))

    return map_arrow(docs, run, docs.schema)
