"""Language ID, toxicity and language-model scores; all texts are made up for the tests."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from sensorflow.llm import language_id, language_model, toxicity

LANGS = {"aa": "kel mun tor sab", "bb": "schi uwe ozz yff", "cc": "éla ñip vâr dœg"}


def prose(random: np.random.Generator, lang: str, n: int) -> str:
    parts = LANGS[lang].split()
    return " ".join("".join(random.choice(parts, int(random.integers(1, 4)))) for _ in range(n))


def test_mixtures_and_odd_texts(spark):
    random = np.random.default_rng(0)
    rows = [(i, prose(random, lang, int(random.integers(3, 200))), lang) for i in range(300) for lang in [sorted(LANGS)[i % 3]]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "kel", None)], "doc_id long, text string, lang string")
    model = language_id.learn(docs)
    assert model[0] == sorted(LANGS)
    mixed = prose(random, "aa", 60) + " " + prose(random, "bb", 40)
    odd = [(1, mixed), (2, None), (3, ""), (4, "12 34 !? …"), (5, "KEL MUN " * 20_000), (5, "kel"), (None, "éla ñip")]
    asked = spark.createDataFrame([(i + 10, prose(random, "cc", 5), "x") for i in range(30)] + [(*o, "x") for o in odd], "doc_id long, text string, score string")
    found = language_id.identify(asked, *model).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == 37 and all(by_id[i + 10].lang_pred == "cc" for i in range(30)) and by_id[None].lang_pred == "cc"
    assert by_id[1].lang_pred == "aa" and abs(by_id[1].score - 0.6) < 0.05
    assert all(by_id[i][1:] == ("und", 0.0) for i in (2, 3, 4)) and by_id[5].lang_pred == "aa"
    kept = language_id.accepted(asked, *model)
    assert kept.columns == asked.columns and kept.count() == 34
    none = language_id.learn(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(asked, *none).collect()} == {"und"}


def test_toxic_misspellings_are_found_in_held_out_texts(spark):
    random = np.random.default_rng(1)

    def text(toxic: int, words: list[str]) -> str:
        plain = prose(random, "aa", int(random.integers(20, 200))).split()
        for _ in range(max(1, len(plain) // 25) if toxic else 0):
            plain.insert(int(random.integers(0, len(plain))), str(random.choice(words)))
        return " ".join(plain)

    train = [(i, text(i % 5 == 0, ["grobnik", "zwirfel"]), int(i % 5 == 0)) for i in range(800)]
    held_out = [(i, text(i % 2, ["grobnikk", "Zwirfels", "xgrobnik"]), i % 2) for i in range(1000, 1200)]
    schema = "doc_id long, text string, toxic int"
    odd = [(9000, "kel", None), (9001, None, 0), (9002, "", 1), (9003, "kel", 0), (9003, "kel mun", 0)]
    labelled = spark.createDataFrame([*train, *odd], schema)
    model = toxicity.learn(labelled.drop("toxic"), labelled.drop("text"))
    found = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame([*held_out, (1, None, 0), (2, "", 0)], schema), *model).collect()}
    assert np.mean([(found[i] >= 0.3) == toxic for i, _, toxic in held_out]) > 0.95
    assert found[1] == found[2] and 0 <= found[1] <= 1
    one_class = toxicity.learn(labelled, labelled.where("toxic = 0"))
    assert {r.score for r in toxicity.score(spark.createDataFrame(held_out, schema), *one_class).collect()} == {0.5}


def test_scores_equal_a_plain_bigram_model(spark):
    random = np.random.default_rng(2)
    texts = [" ".join(random.choice(list("abcdefg"), int(random.integers(0, 30)))) for _ in range(60)]
    texts += [None, "", "Ünseen wörds only", "a \t\n B"] + ["a b a b"] * 3
    rows = [(i, t, i % 4 != 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score string")
    read = lambda t: ["".join(c.lower() if c.isascii() else c for c in w) for w in (t or "").split()] + ["</end>"]
    single, double = Counter(), Counter()
    for _, t, learn, _ in rows:
        if learn:
            single.update(read(t))
            double.update(zip(read(t), read(t)[1:]))
    n, v = sum(single.values()), len(single)
    for size in (8 << 20, 100):
        found = {r.doc_id: r for r in language_model.score(docs, trust=0.2, block_bytes=size).collect()}
        for i, t, _, _ in rows:
            tokens, before = read(t), [None, *read(t)]
            base = [(single[w] + 1) / (n + v + 1) for w in tokens]
            smooth = [0.2 * double[h, w] / single[h] + 0.8 * p if single[h] else p for h, w, p in zip(before, tokens, base)]
            assert found[i][1:4] == (len(tokens), sum(single[w] > 0 for w in tokens), n)
            assert math.isclose(found[i].base_score, sum(map(math.log10, base)), rel_tol=1e-9)
            assert math.isclose(found[i].score, sum(map(math.log10, smooth)), rel_tol=1e-9)
    assert language_model.score(docs.limit(0)).count() == 0
