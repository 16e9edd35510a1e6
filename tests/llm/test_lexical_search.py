"""Ranked search against plain scoring; all texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from sensorflow.llm import lexical_search, queries

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lower)


def plain(docs: list[tuple], items: dict, k: int) -> list[tuple]:
    """Score every document for every item."""
    held = [(doc, Counter(split(text))) for doc, text in docs if doc is not None and split(text)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    found = []
    for item, text in items.items():
        scores = []
        for doc, tf in held:
            m = 100 - 75 + (75 * sum(tf.values()) * n) // total
            score = 0
            for term in split(text):
                df = sum(term in c for _, c in held)
                if tf[term]:
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * ((1000000000 * tf[term]) // (1000 * tf[term] + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(5)
    vocabulary = ["".join(random.choice(list("abcdé9"), int(random.integers(1, 4)))) for _ in range(120)]
    text = lambda n: "".join(str(w) + str(random.choice([" ", ", ", "\n", "_", "-"])) for w in random.choice(vocabulary, n, p=weights))
    weights = 1 / np.arange(1, 121) / np.sum(1 / np.arange(1, 121))
    docs = [(i, text(int(random.integers(0, 60)))) for i in range(300)]
    docs += [(400 + i, docs[7][1]) for i in range(20)]  # ties
    docs += [(500, None), (501, ""), (502, " ,\n"), (503, text(20_000)), (504, "ÀB 12ab"), (505, "Àb")]
    items = {i: text(int(random.integers(1, 40))) for i in range(30)}
    return docs, items | {50: docs[7][1], 51: "àb Àb", 52: "nowhere", 53: "", 54: None, 55: "a " * 300}


def test_ranks_equal_plain_scoring(spark, rows):
    docs, items = rows
    table = spark.createDataFrame([(*row, 1, "x") for row in docs], "doc_id long, text string, score int, rank string")
    asked = spark.createDataFrame([*items.items(), (50, items[50])], "item_id long, text string")
    expected = plain(docs, items, 10)
    for block_terms in (50_000, 20):
        found = lexical_search.rank(table, asked, k=10, block_terms=block_terms)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect())) == expected


def test_small_buckets_prune_no_result(spark, rows, monkeypatch):
    monkeypatch.setattr(lexical_search, "BUCKET_CELLS", 16)
    monkeypatch.setattr(lexical_search, "CHUNK_TERMS", 500)
    docs, items = rows
    found = lexical_search.rank(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string"), k=3)
    assert sorted(map(tuple, found.collect())) == plain(docs, items, 3)


def test_empty_tables(spark, rows):
    docs, items = (spark.createDataFrame([(1, "a b")], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert lexical_search.rank(docs.limit(0), items).count() == 0
    assert lexical_search.rank(docs, items.limit(0)).count() == 0


def test_job_reads_the_tables_of_a_folder(spark, scratch_dir, rows):
    docs, items = rows
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert sorted(map(tuple, queries.ranked_documents(spark, scratch_dir).collect())) == plain(docs, items, 10)
