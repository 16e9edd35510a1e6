"""The jobs that apply the corpus operators to whole tables; all rows are made up for the tests."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from sensorflow.llm import queries

ALPHABETS = {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "qrstuvwx"}


def fold(doc: int, folds: int) -> int:
    return zlib.crc32(str(doc).encode()) % folds


def words(random: np.random.Generator, letters: str, n: int) -> list[str]:
    return ["".join(random.choice(list(letters), int(random.integers(2, 6)))) for _ in range(n)]


@pytest.fixture(scope="module")
def documents():
    """(doc_id, text, lang, source, toxic) with odd texts at the end."""
    random = np.random.default_rng(20)
    found = []
    for doc in range(400):
        lang = sorted(ALPHABETS)[doc % 3]
        text, toxic = words(random, ALPHABETS[lang], 40), int(random.random() < 0.3)
        if toxic:
            text[5:5] = ["zzgrr", "zzgrrr", "yzgrr"]
        found.append((doc, " ".join(text), lang, f"s{doc % 4}", toxic))
    odd = [(500, None), (501, ""), (502, " \n"), (503, "12 34"), (504, "Abc ABC abc"), (505, "ijk " * 3000)]
    return found + [(doc, text, None, None, None) for doc, text in odd]


def write(spark, folder: str, documents: list[tuple]) -> str:
    rows = [(d, t, lang, s, len(t or ""), "extra") for d, t, lang, s, _ in documents]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string").write.parquet(f"{folder}/documents.parquet")
    labels = [(row[0], 1, row[4]) for row in documents if row[4] is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory) -> str:
    return write(spark, str(tmp_path_factory.mktemp("tables")), documents)


def test_languages_learn_from_their_folds_alone(spark, folder, documents, scratch_dir):
    found = {r.doc_id: r for r in queries.languages(spark, folder).collect()}
    assert len(found) == len(documents) and all(r.held_out == (fold(d, 3) == 1) for d, r in found.items())
    right = [found[d].lang_pred == lang for d, _, lang, *_ in documents if lang]
    assert np.mean(right) > 0.98 and all(found[d].lang_pred == "und" for d in (500, 501, 502, 503))
    other = [(d, t, "zz" if lang and fold(d, 3) == 1 else lang, s, x) for d, t, lang, s, x in documents]
    again = queries.languages(spark, write(spark, scratch_dir, other)).collect()
    assert {r.doc_id: r for r in again} == found


def test_toxicity_learns_from_its_folds_alone(spark, folder, documents, scratch_dir):
    found = {r.doc_id: r for r in queries.toxicity_scores(spark, folder).collect()}
    assert len(found) == len(documents)
    assert all(r.held_out == (fold(d, 4) == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for d, r in found.items())
    held = [(found[d].predicted, toxic) for d, *_, toxic in documents if toxic is not None and fold(d, 4) == 2]
    assert np.mean([a == b for a, b in held]) > 0.95
    other = [(*row, None if toxic is None else 1 - toxic if fold(row[0], 4) == 2 else toxic) for *row, toxic in documents]
    again = {r.doc_id: r for r in queries.toxicity_scores(spark, write(spark, scratch_dir, other)).collect()}
    assert all(abs(again[d].score - r.score) < 1e-6 for d, r in found.items())


def test_language_model_counts_its_folds_alone(spark, folder, documents):
    tokens = {d: [*(t or "").encode().lower().split(), None] for d, t, *_ in documents}
    counts = Counter(t for d, own in tokens.items() if fold(d, 7) != 2 for t in own)
    total = sum(counts.values())
    found = queries.language_model_scores(spark, folder).collect()
    assert len(found) == len(tokens)
    for r in found:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (fold(r.doc_id, 7) == 2, len(own), total)
        assert r.n_known == sum(counts[t] > 0 for t in own) and math.isclose(r.base_score, base, rel_tol=1e-9)


def test_fingerprints_follow_their_definition(spark, folder, documents):
    def fingerprint(text: str | None) -> str:
        own = (text or "").encode().lower().split()
        parts = [b" ".join(own[i : i + 3]) for i in range(len(own) - 2)] or ([b" ".join(own)] if own else [])
        hashed = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed)):016x}"

    found = {r.doc_id: r for r in queries.near_duplicate_documents(spark, folder).collect()}
    prints = {d: fingerprint(t) for d, t, *_ in documents}
    assert {d: r.fingerprint for d, r in found.items()} == prints
    group = {d: d for d in prints}
    near = [(a, b) for a in prints for b in prints if a < b and (int(prints[a], 16) ^ int(prints[b], 16)).bit_count() <= 3]
    for _ in prints:
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    assert {d: r.component_id for d, r in found.items()} == group and near


def test_mix_takes_its_share_of_each_source(spark, folder, documents):
    sizes = Counter()
    for _, text, _, source, _ in documents:
        sizes[source] += len((text or "").encode().split())
    found = queries.source_mix(spark, folder).collect()
    assert len(found) == len(documents) and sum({r.source_size: r.source_size for r in found}.values()) <= sum(sizes.values())
    targets = {source: next(r.target for r in found if r.doc_id == doc) for doc, source in ((0, "s0"), (1, "s1"), (2, "s2"), (3, "s3"), (500, None))}
    assert math.isclose(sum(targets.values()), 1.5 * sum(sizes.values()), rel_tol=1e-6)
    assert all(targets[s] <= 2 * sizes[s] + 1e-6 for s in targets)
    free = [(targets[s] / w) for s, w in (("s0", 3), ("s1", 1), ("s2", 2), ("s3", 3), (None, 1)) if targets[s] < 2 * sizes[s] - 1e-3]
    assert free and max(free) - min(free) < 1e-3


def test_pieces_carry_the_tokenizer_ids(spark, folder, documents):
    tokenizer = Tokenizer.from_str(queries.tokenizer("word_bpe_49k"))
    found = queries.packed_sequences(spark, folder).collect()
    assert {r.doc_id for r in found} == {row[0] for row in documents}
    for doc, text, *_ in documents:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in found if r.doc_id == doc), key=lambda r: r.piece)
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[i : i + 2048]) for i in range(0, len(ids), 2048)]


def test_repeated_passages_of_fifty_words(spark, scratch_dir):
    random = np.random.default_rng(21)
    shared, short = words(random, "abcdefgh", 50), words(random, "abcdefgh", 40)
    rows = [(i, " ".join([*words(random, "ijklmnop", 30), *(shared if i < 3 else short), *words(random, "ijklmnop", 30)]), None, None, None) for i in range(6)]
    found = queries.repeated_passages(spark, write(spark, scratch_dir, rows)).collect()
    assert {(r.doc_id, r.copy_of) for r in found} >= {(0, None), (1, 0)} and {r.doc_id for r in found} == {0, 1, 2}


def test_searches_ask_for_every_hundredth_vector(spark, scratch_dir):
    random = np.random.default_rng(22)
    vectors = {i: random.normal(size=8) for i in range(350)}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(400, None), (500, [0.0] * 8)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    far = lambda a, b: float(np.sqrt(((a - b) ** 2).sum()))
    bits = lambda a, b: int(((a > 0) != (b > 0)).sum())
    for job, measure, score in ((queries.nearest_vectors, far, "score"), (queries.nearest_codes, bits, "distance")):
        found = {(r.query_id, r["rank"]): (r.vec_id, r[score]) for r in job(spark, scratch_dir).collect()}
        assert len(found) == 40
        for query in (0, 100, 200, 300):
            best = sorted((measure(vectors[query], v), i) for i, v in vectors.items() if i != query)[:10]
            for rank, (value, i) in enumerate(best, 1):
                assert found[query, rank][0] == i and math.isclose(found[query, rank][1], value, rel_tol=1e-12)
