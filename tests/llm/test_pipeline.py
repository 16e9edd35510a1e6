"""The stages from documents to training sequences; all documents are made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int"
LETTERS = {"aa": "abcdefgh", "bb": "ijklmnop"}


def words(random: np.random.Generator, letters: str, n: int) -> list[str]:
    return ["".join(random.choice(list(letters), 5)) for _ in range(n)]


@pytest.fixture(scope="module")
def random() -> np.random.Generator:
    return np.random.default_rng(30)


def table(spark, texts: list[tuple]):
    """Documents from (doc_id, text) or (doc_id, text, lang, source), with a column of a clashing name."""
    rows = [(*row, *(None, None)[len(row) - 2 :]) for row in texts]
    return spark.createDataFrame([(*row, len(row[1] or ""), 7) for row in rows], SCHEMA)


def texts(rows) -> Counter:
    return Counter((r.doc_id, r.text) for r in rows.collect())


@pytest.mark.parametrize("name, stage", pipeline.STAGES[:-1])
def test_stages_keep_columns_and_take_empty_tables(spark, name, stage):
    empty = stage(spark, table(spark, []), "")
    assert empty.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ") and empty.count() == 0


def test_language_stage_drops_what_has_no_main_language(spark, random):
    clean = [(i, " ".join(words(random, LETTERS[lang], 30)), lang, "s") for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    junk = [(100, None), (101, ""), (102, "12 34 56"), (None, "12")]
    repeated = [clean[0], (1, clean[2][1], "aa", None)]
    docs = table(spark, clean + junk + repeated)
    assert texts(pipeline.known_language(spark, docs, "")) == Counter(row[:2] for row in clean + repeated)


def test_one_document_of_each_group_stays(spark, random):
    one, two, three = (words(random, "abcdefghijklmnop", 300) for _ in range(3))
    rows = [(5, one), (3, one), (9, [*one, "tail"]), (4, two), (4, two), (7, three)]
    docs = table(spark, [(i, " ".join(t)) for i, t in rows] + [(8, None), (10, ""), (None, "a b c")])
    assert texts(pipeline.one_of_each_group(spark, docs, "")) == Counter({(3, " ".join(one)): 1, (4, " ".join(two)): 1, (7, " ".join(three)): 1, (8, None): 1})
    clash = table(spark, [(1, " ".join(one)), (1, " ".join(two))])
    kept = texts(pipeline.one_of_each_group(spark, clash, ""))
    assert len(kept) == 1 and kept == texts(pipeline.one_of_each_group(spark, clash.repartition(3), ""))


def test_passages_are_cut_from_later_documents(spark, random):
    shared, other = words(random, "abcdefgh", 60), words(random, "abcdefgh", 40)
    own = [words(random, "ijklmnop", 40) for _ in range(4)]
    rows = [(i, " ".join([*own[i], *(shared if i < 2 else other)])) for i in range(4)] + [(8, None), (9, "short"), (None, "a")]
    left = texts(pipeline.without_repeated_passages(spark, table(spark, rows), ""))
    cut = next(text for doc, text in left if doc == 1)
    assert cut.split()[:36] == own[1][:36] and len(cut.split()) <= 44
    assert left - Counter({(1, cut): 1}) == Counter(row for row in rows if row[0] != 1)


def test_mix_repeats_and_leaves_out_documents(spark, random):
    rows = [(i, " ".join(words(random, "abcd", 20)), None, ("a", "b")[i % 10 == 0]) for i in range(200)]
    kept = texts(pipeline.mixed_sources(spark, table(spark, [*rows, (900, None), (901, "")]), ""))
    used = Counter(("a", "b")[doc % 10 == 0] for (doc, _), n in kept.items() for _ in range(n))
    assert set(kept) <= {row[:2] for row in rows} and set(kept.values()) <= {1, 2}
    assert 0.95 * 1.5 * 200 - 40 <= sum(used.values()) <= 1.05 * 1.5 * 200 + 40 and used["b"] == 40


def test_all_stages_in_a_row(spark, random, scratch_dir):
    rows = [(i, " ".join(words(random, LETTERS[lang], 40)), lang, f"s{i % 3}") for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    rows += [(100, rows[0][1], "aa", "s0"), (101, None, None, None), (102, "1 2 3", None, None)]
    table(spark, rows).write.parquet(f"{scratch_dir}/documents.parquet")
    found = pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in found} <= set(range(60)) and len(found) >= 60
    ends = Counter()
    for r in found:
        ends[r.sequence_id] += r.length
        assert np.frombuffer(r.ids, "<u2").size == r.length
    assert max(ends.values()) <= 2048
