"""Vector and code search against brute force, on small tables made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from sensorflow.llm import code_search, sharded_search, vantage_trees


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(5)
    points = random.normal(size=(1200, 24)).astype(np.float32)
    points[300:420] = points[7]  # a large group of copies
    rows = [(i, [float(x) for x in p], "x") for i, p in enumerate(points)]
    odd = [(2000, None, "x"), (2100, [], "x"), (2200, [0.0] * 24, "x"), (2300, [float("nan")] * 24, "x"), (2400, [None] * 24, "x"), (2500, [1.0, 2.0], "x")]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank string"), points.astype(float)


def expected(far: np.ndarray, query: int, k: int) -> list[int]:
    return [int(i) for i in np.lexsort((np.arange(len(far)), far)) if i != query][:k]


def test_nearest_equals_brute_force(vectors):
    table, points = vectors
    found = vantage_trees.nearest(table, table.where("vec_id % 100 = 0"), k=10, factor=1.0).collect()
    assert {r.query_id for r in found} == set(range(0, 1200, 100))
    for query in range(0, 1200, 100):
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        far = np.sqrt(((points - points[query]) ** 2).sum(1))
        assert [r.vec_id for r in mine] == expected(far, query, 10)
        assert np.allclose([r.score for r in mine], far[[r.vec_id for r in mine]], rtol=1e-12, atol=0)


def test_pruning_factor_trades_recall_within_one_tree():
    random = np.random.default_rng(1)
    points = random.normal(size=(4000, 4))
    index = vantage_trees.build(np.arange(4000), points.astype("<f8").view(np.uint8).reshape(4000, -1))
    asked = np.arange(0, 4000, 100)
    data = points[asked].astype("<f8").view(np.uint8).reshape(len(asked), -1)
    exact, loose = (set(zip(*vantage_trees.probe(index, asked, data, 10, f)[:2])) for f in (1.0, 3.0))
    truth = {(q, i) for q, a in enumerate(asked) for i in expected(np.sqrt(((points - points[a]) ** 2).sum(1)), a, 10)}
    assert exact == truth
    assert 0.5 < len(loose & truth) / len(truth) < 1


def test_codes_equal_brute_force(spark, vectors, monkeypatch):
    table, points = vectors
    codes = code_search.sign_codes(table)
    found = code_search.nearest_codes(codes, codes.where("vec_id % 100 = 0"), k=10).collect()
    bits = points > 0
    for query in range(0, 1200, 100):
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        far = (bits != bits[query]).sum(1)
        assert [(r.vec_id, r.distance) for r in mine] == [(i, far[i]) for i in expected(far, query, 10)]


def test_several_shards_and_blocks_give_the_same_answer(vectors):
    table, _ = vectors
    points = vantage_trees.doubles(table)
    asked = points.where("vec_id % 100 = 0")
    probe = lambda index, ids, wanted: vantage_trees.probe(index, ids, wanted, 5, 1.0)
    one, many = (
        sorted(map(tuple, sharded_search.search(points, asked, vantage_trees.build, probe, 5, *sizes).collect())) for sizes in ((10_000, 100), (200, 5))
    )
    assert one == many


def test_fewer_candidates_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.0])], schema)
    assert [tuple(r)[:3] for r in vantage_trees.nearest(few, few.where("vec_id = 0")).orderBy("rank").collect()] == [(0, 1, 2), (0, 2, 1)]
    empty = spark.createDataFrame([], schema)
    assert vantage_trees.nearest(empty, empty).count() == 0
    assert code_search.nearest_codes(code_search.sign_codes(empty), code_search.sign_codes(few)).count() == 0
