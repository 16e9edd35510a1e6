"""Repeated passages; all texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from sensorflow.llm import passages


def test_minima_equal_their_definition():
    random = np.random.default_rng(0)
    size = np.array([9, 30, 12, 70])
    start = np.cumsum(size) - size
    values = random.integers(0, 1 << 62, size.sum()).astype(np.uint64)
    for width in (1, 2, 5, 9):
        expected = {i + int(values[i : i + width].argmin()) for a, n in zip(start, size) for i in range(a, a + n - width + 1)}
        assert passages.minima(values, start, size, width).tolist() == sorted(expected)


def test_every_passage_lies_in_one_window_under_its_smallest_value():
    random = np.random.default_rng(1)
    size, width = np.array([9, 30, 12, 70]), 9
    start = np.cumsum(size) - size
    values = random.integers(0, 1 << 62, size.sum()).astype(np.uint64)
    first, at, last = passages.compact_windows(values, start, size, width)
    for begin, n in zip(start, size):
        for i in range(begin, begin + n):
            for j in range(i + width - 1, begin + n):
                held = (first <= i) & (i <= at) & (at <= j) & (j <= last)
                assert at[held].tolist() == [i + int(values[i : j + 1].argmin())]


@pytest.fixture(scope="module")
def corpus(spark):
    random = np.random.default_rng(7)
    text = lambda n: " ".join("".join(random.choice(list("abcdefghij"), 6)) for _ in range(n))
    common, phrase = [text(n) for n in (50, 55, 80, 200, 400)], text(12)
    rows = {}
    for i in range(300):  # a widespread short phrase is no passage
        rows[i] = f"{text(int(random.integers(0, 80)))} {phrase} {text(int(random.integers(10, 120)))}"
    planted = {}
    for i, passage in enumerate(common):
        for j in range(2 + 6 * i):
            doc = 1000 + 100 * i + j
            before = text(int(random.integers(0, 60)))
            rows[doc] = f"{before}\n{passage.upper() if j % 2 else passage}  {text(int(random.integers(0, 60)))}"
            planted[doc] = (len(before.split()), len(passage.split()))
    near = common[4].split()
    near[100] = near[250] = "changed"
    rows[5000] = " ".join([text(30), *near, text(30)])
    planted[5000] = (30, 400)
    odd = [(6000, None), (6001, ""), (6002, "short"), (None, common[4]), (6003, rows[7]), (6003, rows[7]), (6004, " \n")]
    docs = spark.createDataFrame([*((i, t, "x", i) for i, t in rows.items()), *((i, t, None, 0) for i, t in odd)], "doc_id long, text string, source string, start int")
    return docs, planted, rows


def test_planted_passages_and_no_others(corpus):
    docs, planted, rows = corpus
    found = passages.repeated(docs).collect()
    assert {r.doc_id for r in found} == {*planted, 7, 6003}
    for doc, (start, size) in planted.items():
        covered = set().union(*(range(r.start, r.stop) for r in found if r.doc_id == doc))
        assert len(covered & set(range(start, start + size))) >= size - 6, doc
        assert len(covered - set(range(start, start + size))) <= 12, doc
    originals = {r.doc_id for r in found if r.copy_of is None}
    assert originals >= {7, 1000, 1100, 1200, 1300, 1400}
    assert all(r.copy_of is None or r.copy_of < r.doc_id for r in found)


def test_cutting_leaves_one_copy(corpus):
    docs, planted, rows = corpus
    left = {r.doc_id: r for r in passages.without_copies(docs, passages.repeated(docs)).collect() if r.doc_id is not None}
    assert 6003 not in left and left[6000].text is None and left[6001].text == "" and left[6004].text == " \n"
    assert all(left[i].text == rows[i] for i in range(300))
    assert left[1400].text == rows[1400] and len(left[1401].text.split()) <= len(rows[1401].split()) - 390
    assert passages.without_copies(docs, passages.repeated(docs)).columns == docs.columns
    assert passages.repeated(passages.without_copies(docs, passages.repeated(docs))).where("copy_of is not null").count() == 0


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert passages.repeated(empty).count() == 0
    assert passages.without_copies(empty, passages.repeated(empty)).count() == 0


def covered(found: list, doc: int) -> set[int]:
    return set().union(*(range(r.start, r.stop) for r in found if r.doc_id == doc))


def invented(random: np.random.Generator, n: int) -> list[str]:
    return ["".join(random.choice(list("abcdefghij"), 6)) for _ in range(n)]


def test_a_first_holder_of_a_part_hides_no_passage(spark):
    random = np.random.default_rng(11)
    rows, copies = [], {}
    for i in range(40):
        passage = invented(random, 50)
        rows.append((10 * i, " ".join([*invented(random, 30), *passage[:40], *invented(random, 30)])))
        for doc in range(10 * i + 1, 10 * i + 5):
            rows.append((doc, " ".join([*invented(random, 30), *passage, *invented(random, 30)])))
            copies[doc] = 10 * i + 1
    found = passages.repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(copies)
    for doc, first in copies.items():
        assert covered(found, doc) == set(range(30, 80))
        assert {r.copy_of for r in found if r.doc_id == doc} == {None if doc == first else first}


def near_copies(spark, change) -> tuple[int, int]:
    """How many changed copies of 50 to 100 words are found in other surroundings, and how many there are."""
    random = np.random.default_rng(12)
    rows = []
    for i in range(600):
        passage = invented(random, 50 + i % 51)
        for doc, words in ((2 * i, passage), (2 * i + 1, change(passage))):
            rows.append((doc, " ".join([*invented(random, 50), *words, *invented(random, 50)])))
    found = passages.repeated(spark.createDataFrame(rows, "doc_id long, text string")).where("copy_of = doc_id - 1")
    return found.select("doc_id").distinct().count(), 600


def test_every_copy_with_a_changed_word_is_found(spark):
    found, planted = near_copies(spark, lambda words: [*words[: len(words) // 2], "changed", *words[len(words) // 2 + 1 :]])
    assert found == planted


def test_every_copy_with_two_inserted_words_is_found(spark):
    found, planted = near_copies(spark, lambda words: [*words[: len(words) // 2], "two", "more", *words[len(words) // 2 :]])
    assert found == planted


def test_neighbouring_copies_keep_both_links(spark):
    random = np.random.default_rng(13)
    one, two = invented(random, 60), invented(random, 60)
    texts = {1: [*invented(random, 30), *one], 2: [*two, *invented(random, 30)], 3: [*invented(random, 20), *one, *two]}
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id long, text string")
    found = passages.repeated(docs).collect()
    assert {r.copy_of for r in found if r.doc_id == 3} == {1, 2} and covered(found, 3) == set(range(20, 140))


def test_equal_texts_and_two_texts_of_one_id(spark):
    random = np.random.default_rng(14)
    one, two, alone = (" ".join(invented(random, 80)) for _ in range(3))
    rows = [(1, one), (2, one), (2, two), (3, two.upper()), (4, one), (4, one), (5, alone), (5, alone), (6, "a b"), (7, "a b")]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, start int")
    found = passages.repeated(docs)
    assert {(r.doc_id, r.start, r.stop, r.copy_of) for r in found.collect()} == {
        (1, 0, 80, None), (2, 0, 80, 1), (2, 0, 80, None), (3, 0, 80, 2), (4, 0, 80, 1)
    }
    left = passages.without_copies(docs, found).select("doc_id", "text").collect()
    assert sorted(map(tuple, left)) == sorted([(1, one), (2, two), (5, alone), (5, alone), (6, "a b"), (7, "a b")])


def test_phrases_repeated_over_and_over_are_no_passages(spark):
    random = np.random.default_rng(15)
    rows = [(i, " ".join([*invented(random, 30), *["buy"] * 90, *["it", "now"] * 50, *invented(random, 30)])) for i in range(50)]
    assert passages.repeated(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0


def similar(a: list[str], b: list[str]) -> bool:
    """Whether two runs of words have a Jaccard similarity of 0.8 or more by their five-word shingles."""
    a, b = ({tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in (a, b))
    return len(a & b) >= 0.8 * len(a | b)


def test_links_equal_those_of_all_pairs_of_passages(spark):
    random = np.random.default_rng(16)
    stock = [invented(random, 70) for _ in range(4)]
    texts = {}
    for doc in range(40):
        words = list(stock[doc % 4][int(random.integers(0, 15)) : int(random.integers(45, 71))])
        for _ in range(int(random.integers(0, 3))):
            words[int(random.integers(len(words)))] = "changed"
        texts[doc] = [*invented(random, 10), *words, *invented(random, 10)]
    expected = set()
    for doc, mine in texts.items():
        runs = [mine[i : i + 50] for i in range(len(mine) - 49)]
        if any(similar(run, theirs[j : j + n]) for other, theirs in texts.items() if other < doc and other % 4 == doc % 4 for run in runs for n in (50, 54) for j in range(len(theirs) - n + 1)):
            expected.add(doc)
    found = passages.repeated(spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string"))
    rows = found.where("copy_of is not null").collect()
    assert {r.doc_id for r in rows} == expected and 5 < len(expected) < 38
    assert all(r.copy_of % 4 == r.doc_id % 4 and r.copy_of < r.doc_id for r in rows)
