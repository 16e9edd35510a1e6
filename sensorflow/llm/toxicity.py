"""Toxicity scores from averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ngrams import LETTERS_AND_DIGITS, hashed, spelled
from .text import map_arrow, sliced

GRAMS, BITS, DIMS = (4, 5), 17, 8


def subwords(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all subwords and the text each belongs to."""
    spelling, start = spelled(column, LETTERS_AND_DIGITS)
    parts = [hashed(spelling, size, BITS) for size in GRAMS]
    bucket, place = (np.concatenate(x) for x in zip(*parts))
    return bucket, np.searchsorted(start, place, "right") - 1


def bags(labelled: DataFrame) -> DataFrame:
    """place (a hash of doc_id), toxic, and each text's distinct subword buckets with their share of all its subwords."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            bucket, doc = subwords(batch.column("text"))
            found, n = np.unique(doc << BITS | bucket, return_counts=True)
            ends = np.searchsorted(found >> BITS, np.arange(batch.num_rows + 1))
            share = n / np.bincount(doc, minlength=batch.num_rows)[found >> BITS]
            found = (found & (1 << BITS) - 1).astype("<i4")
            data = [[values[a:b].tobytes() for a, b in zip(ends, ends[1:])] for values in (found, share.astype("<f4"))]
            columns = [batch.column("place"), batch.column("toxic"), *(pa.array(d, pa.binary()) for d in data)]
            yield pa.record_batch(columns, ["place", "toxic", "buckets", "shares"])

    rows = labelled.select(F.xxhash64("doc_id").alias("place"), F.col("toxic").cast("int"), "text")
    return map_arrow(rows, run, "place long, toxic int, buckets binary, shares binary")


def fit(labels: np.ndarray, buckets: list[np.ndarray], shares: list[np.ndarray], epochs: int, rate: float, seed: int = 1) -> tuple[np.ndarray, float]:
    """Train embeddings and softmax jointly; return each bucket's part in the log-odds, and the bias.

    A text's vector is the average of its subwords' embeddings, and two linear outputs with
    a softmax give the class. Both layers learn by Adagrad on mini-batches. After training
    the two layers are multiplied out, so scoring adds one number per subword.
    """
    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.1, (1 << BITS, DIMS))
    output, bias = random.normal(0, 0.5, (DIMS, 2)), np.zeros(2)
    seen, seen_output, seen_bias = np.full(1 << BITS, 1e-8), np.full((DIMS, 2), 1e-8), np.full(2, 1e-8)
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(labels)), -(-len(labels) // 32)):
            bucket, share = (np.concatenate([x[i] for i in batch]) for x in (buckets, shares))
            of = np.repeat(np.arange(len(batch)), [len(buckets[i]) for i in batch])
            vector = np.stack([np.bincount(of, embedding[bucket, d] * share, len(batch)) for d in range(DIMS)], axis=1)
            logit = vector @ output + bias
            chance = np.exp(logit - logit.max(axis=1, keepdims=True))
            error = chance / chance.sum(axis=1, keepdims=True) - np.eye(2)[labels[batch]]
            used, slot = np.unique(bucket, return_inverse=True)
            back = (error @ output.T)[of] * share[:, None]
            step = np.stack([np.bincount(slot, back[:, d], len(used)) for d in range(DIMS)], axis=1)
            seen[used] += (step**2).mean(axis=1)
            embedding[used] -= rate * step / np.sqrt(seen[used])[:, None]
            for layer, total, change in ((output, seen_output, vector.T @ error), (bias, seen_bias, error.sum(axis=0))):
                total += change**2
                layer -= rate * change / np.sqrt(total)
    return (embedding @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def learn(docs: DataFrame, labels: DataFrame, sample: int = 3_000, epochs: int = 8, rate: float = 0.5) -> tuple[np.ndarray, float]:
    """Fit on at most ``sample`` of ``docs`` (doc_id, text) of each class in ``labels`` (doc_id, toxic 0 or 1).

    The documents are those with the smallest hash of their id. They are chosen by id alone,
    so that only the texts of the chosen are read for training and none is shuffled. Their
    subword bags meet in one task, which trains the model; its work is bounded by
    ``sample``. The bias is then corrected for the classes' true shares among all labelled
    documents. Rows with any other label are left out, of repeated rows of a document one is
    used, and without both classes every text scores one half.
    """
    named = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("toxic in (0, 1)")
    named = named.join(docs.select(F.col("doc_id").cast("long")), "doc_id", "left_semi").distinct()
    counted = dict(named.groupBy("toxic").count().collect())
    known = [counted.get(c, 0) for c in (0, 1)]
    if not all(known):
        return np.zeros(1 << BITS, np.float32), 0.0
    first = [named.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for c in (0, 1)]
    chosen = F.broadcast(first[0].union(first[1]))  # at most 2 * sample ids
    found = bags(docs.select(F.col("doc_id").cast("long"), "text").join(chosen, "doc_id"))
    rows = found.groupBy("place", "toxic").agg(F.min(F.struct("buckets", "shares")).alias("bag")).select("place", "toxic", "bag.*", F.lit(0).alias("part"))

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("toxic", "ascending")])
        buckets, shares = (
            [np.frombuffer(x, t) for x in table.column(c).to_pylist()] for c, t in (("buckets", "<i4"), ("shares", "<f4"))
        )
        weights, bias = fit(table.column("toxic").to_numpy(), buckets, shares, epochs, rate)
        return pa.table({"weights": pa.array([weights.tobytes()], pa.binary()), "bias": [bias]})

    model = rows.groupBy("part").applyInArrow(train, "weights binary, bias double").first()
    used = [min(n, sample) for n in known]
    return np.frombuffer(model.weights, np.float32), model.bias + float(np.log(known[1] / known[0]) - np.log(used[1] / used[0]))


def score(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """doc_id and score, the probability that the whole text is toxic.

    Null and empty texts get the score of a text without any evidence.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            bucket, doc = subwords(batch.column("text"))
            n = np.bincount(doc, minlength=batch.num_rows)
            logit = np.bincount(doc, weights[bucket], batch.num_rows) / np.maximum(n, 1) + bias
            yield pa.record_batch([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-logit)))], ["doc_id", "score"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, score double")
