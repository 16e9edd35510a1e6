"""Online packing: exact round trips and the placing rule; all texts are made up for the tests."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorflow.llm import online_packing, queries


def test_levels_minimize_the_sum_of_squares():
    random = np.random.default_rng(6)
    room, windows = 20, online_packing.Windows(20)
    for size in random.integers(1, 20, 2000):
        counts = np.array([len(level) for level in windows.levels])
        assert (counts[1:] == windows.joined[1:room]).all() and counts.sum() == windows.open
        costs = {}
        for level in range(room - size + 1):
            if level == 0 or counts[level]:
                after = np.append(counts, 0)
                after[level] -= level > 0
                after[level + size] += 1
                costs[level] = int((after[1:room] ** 2).sum())
        best = min(costs.values())
        assert windows.level(size) == max(level for level, cost in costs.items() if cost == best)
        windows.place((0, 0, np.zeros(size, "<u4"), int(size)))


def check(rows: list, ids_of: dict, length: int) -> None:
    """Every document's ids lie in exactly one piece each; sequences have no gaps and need no padding."""
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
        pieces[r.doc_id].append(r)
    assert set(pieces) == set(ids_of)
    for doc, ids in ids_of.items():
        at = 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            part = ids[at : at + r.length]
            assert (r.start, r.length, r.doc_tokens, r.ids_crc32) == (at, len(part), len(ids), zlib.crc32(np.array(part, "<u4").tobytes()))
            assert np.frombuffer(r.ids, "<u2").tolist() == part
            at += r.length
        assert at == len(ids)
    for inside in sequences.values():
        end = 0
        for r in sorted(inside, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end == length or (end < length and end & (end - 1) == 0)


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(9)
    word = lambda: "".join(random.choice(list("abc É中1.'\n"), 7))
    found = {i: " ".join(word() for _ in range(int(random.integers(0, 60)))) for i in range(300)}
    return found | {400: None, 401: "", 402: "x" * 30_000, 403: " \n\t ", 404: "a <|endoftext|> b", 405: "word " * 20_000, None: "no id"}


def encoded(texts: dict) -> dict:
    tokenizer = Tokenizer.from_str(queries.tokenizer("byte_bpe_50k"))
    return {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for i, text in texts.items()}


def test_round_trip(spark, texts, monkeypatch):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, start string")
    definition, expected = queries.tokenizer("byte_bpe_50k"), encoded(texts)
    check(online_packing.pack_online(docs, definition, length=128).collect(), expected, 128)
    monkeypatch.setattr(online_packing, "OPEN_WINDOWS", 3)
    monkeypatch.setattr(online_packing, "BATCH_TOKENS", 500)
    check(online_packing.pack_online(docs.repartition(5), definition, length=64).collect(), expected, 64)
    assert online_packing.pack_online(docs.limit(0), definition).count() == 0


def test_job_packs_a_table(spark, scratch_dir, texts):
    rows = {i: t for i, t in texts.items() if i is not None}
    spark.createDataFrame(list(rows.items()), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    check(queries.online_sequences(spark, scratch_dir).collect(), encoded(rows), 1024)


def test_repeated_rows_are_packed_each_time(spark):
    docs = spark.createDataFrame([(1, "a b c")] * 5, "doc_id long, text string")
    assert sum(r.length for r in online_packing.pack_online(docs, queries.tokenizer("byte_bpe_50k")).collect()) == 20
