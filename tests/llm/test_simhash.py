"""SimHash groups against all pairs; the texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import xxhash

from sensorflow.functions.components import components
from sensorflow.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    values = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def plain_groups(ids: list[int], prints: list[int], radius: int) -> dict[int, int]:
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, prints):
            for j, b in zip(ids, prints):
                if (a ^ b).bit_count() <= radius and group[i] > group[j]:
                    group[i], changed = group[j], True
    return group


def test_groups_equal_all_pairs(spark):
    random = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [" ".join(random.choice(vocabulary, 300)) for _ in range(12)]
    texts = [*base, *(b.replace("w7 ", "W7 \t") for b in base), *(b + " tail" for b in base), *(b[:-40] for b in base)]
    texts += [None, "", " \t\n", "one", "ONE", "one two", "Ünï Ünï", base[0], base[0], "x " * 30_000]
    rows = [(i * 3 + 1, t, i) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, component int")
    found = {r.doc_id: r for r in simhash.near_duplicates(table).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert {i: r.fingerprint & (1 << 64) - 1 for i, r in found.items()} == {r[0]: p for r, p in zip(rows, prints)}
    assert {i: r.component_id for i, r in found.items()} == plain_groups([r[0] for r in rows], prints, 3)


def test_links_connect_dense_groups_across_tiles(spark):
    random = np.random.default_rng(4)
    centers = random.integers(0, 1 << 63, 5)
    values = sorted({int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centers for a, b in random.integers(0, 62, (60, 2))})
    nodes = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    expected = plain_groups(list(range(len(values))), values, 3)
    for tile in (20_000, 7):
        found = dict(map(tuple, components(simhash.near_links(nodes, 3, tile)).collect()))
        assert {i: found.get(i, i) for i in expected} == expected


def test_bit_sliced_distances_for_every_radius():
    random = np.random.default_rng(6)
    values = random.integers(0, 1 << 63, 130).astype(np.uint64)
    values[64:] = values[:66] ^ np.uint64(0b1011) << random.integers(0, 50, 66).astype(np.uint64)
    planes = simhash.bit_planes(values)
    for radius in (0, 1, 2, 3, 5, 30):
        query, block = np.repeat(np.arange(130), 3), np.tile(np.arange(3), 130)
        alive, mask = simhash.near_members(planes, values[query], block, radius)
        near = {(int(query[p]), int(block[p]) * 64 + m) for p, x in zip(alive, mask) for m in range(64) if int(x) >> m & 1}
        assert {p for p in near if p[1] < 130} == {
            (i, j) for i in range(130) for j in range(130) if int(values[i] ^ values[j]).bit_count() <= radius
        }


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 90)] + [(500, 500), (600, 601), (601, 600)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 90)}, 600: 600, 601: 600}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
