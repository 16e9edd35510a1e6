"""Packing; the tokenizer and all texts are made up for the tests."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from sensorflow.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    letters = Tokenizer(models.WordLevel({c: i + 1 for i, c in enumerate("abcdefghijklmnopqrstuvwxyz?é")}, unk_token="?"))
    letters.normalizer = normalizers.Lowercase()
    letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Split("", "isolated")])
    return letters


def test_round_trip(spark, tokenizer):
    random = np.random.default_rng(3)
    texts = {i: " ".join("".join(random.choice(list("abcÉ!"), 5)) for _ in range(int(random.integers(0, 40)))) for i in range(400)}
    texts |= {500: None, 501: "", 502: "x" * 5000, 503: " \n", 504: "ab " * 42 + "a"}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, piece int")
    sequences, pieces = defaultdict(list), defaultdict(list)
    packed = packing.packed(docs, tokenizer.to_str(), length=128)
    for r in packed.collect():
        sequences[r.sequence_id].append(r)
        pieces[r.doc_id].append(r)
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in own] == [(k, k * 128) for k in range(-(-len(ids) // 128))]
        for r in own:
            part = ids[r.start : r.start + 128]
            assert (r.length, np.frombuffer(r.ids, "<u2").tolist()) == (len(part), part)
            assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    for inside in sequences.values():
        end = 0
        for r in sorted(inside, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 128
    total = sum(r.length for inside in sequences.values() for r in inside)
    assert len(sequences) <= 1.02 * total / 128 + 1
    assert packing.packed(docs.limit(0), tokenizer.to_str()).count() == 0


def test_two_items_replace_the_smallest():
    assert sorted(sorted(b) for b in packing.best_two_fit(np.array([6, 3, 2, 2]), 10)) == [[0, 2, 3], [1]]


def test_every_item_is_packed_once():
    random = np.random.default_rng(4)
    for high in (3, 50, 100):
        lengths = random.integers(1, high + 1, 1000)
        bins = packing.best_two_fit(lengths, 100)
        assert sorted(i for b in bins for i in b) == list(range(1000))
        assert all(lengths[b].sum() <= 100 for b in bins)


def test_large_ids_take_32_bits(spark, tokenizer):
    found = packing.pieces(spark.createDataFrame([(None, "ab"), (1, "ab"), (1, "ab")], "doc_id long, text string"), tokenizer.to_str(), end=1 << 20)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found.collect()] == [[1, 2, 1 << 20]] * 3
