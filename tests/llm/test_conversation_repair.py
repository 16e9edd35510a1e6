"""Conversation repair against exhaustive search; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import defaultdict

import numpy as np
import pytest

from sensorflow.llm import conversation_repair as repair

SPACE = " \t\n\v\f\r"


def cheapest(turns: list[tuple[str, str]], faults: list[str]) -> tuple[int, str, list[tuple[str, str]]]:
    """Try edits in order of cost, then of their initials, until the roles are right."""
    heap = [(0, "", 0, ())]
    while heap:
        cost, audit, at, left = heapq.heappop(heap)
        roles = "".join(role[:1] or "-" for role, _ in left)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(left)
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", at, (*left, (role, ""))))
        if at < len(turns):
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, left))
            if faults[at] not in ("blank", "duplicate"):
                more = 5 * (faults[at] == "truncated")
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, (*left, turns[at])))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 1 + more, audit + "R", at + 1, (*left, (role, turns[at][1]))))


def plain(rows: list[tuple]) -> dict:
    """Expected report of each conversation whose turns are listed in order."""
    found, by_id = {}, defaultdict(list)
    for conv, turn, role, text in rows:
        by_id[conv].append((turn, role or "", text or ""))
    for conv, own in by_id.items():
        faults, said = [], [(role, text) for _, role, text in own]
        for at, (_, text) in enumerate(said):
            shown = text.strip(SPACE)
            faults.append("blank" if not shown else "duplicate" if said[at] in said[:at] else "truncated" if shown[-1] not in ".!?" else "")
        numbers = {turn for turn, *_ in own if turn is not None}
        illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(said, said[1:]))
        cost, audit, left = cheapest(said, faults)
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in left).encode()).hexdigest()
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        found[conv] = (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest), left
    return found


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(10)
    texts = ["Yes.", "No! ", "open", "", " \n", "Ends\u0085", "é?", "Yes", None]
    roles = ["user", "assistant", "system", "tool", "", "User", None]
    found = []
    for conv in range(250):
        turn = None if conv % 9 == 0 else 0
        for _ in range(int(random.integers(1, 7))):
            own = (roles[int(random.choice(7, p=[0.4, 0.35, 0.1, 0.05, 0.03, 0.04, 0.03]))], texts[int(random.choice(9, p=[0.5, 0.1, 0.1, 0.05, 0.05, 0.05, 0.05, 0.05, 0.05]))])
            found.append((conv, turn, *own))
            turn = int(random.integers(1, 4)) + (turn or 0)
    return found


SCHEMA = "conv_id long, turn long, role string, text string"


def test_reports_equal_exhaustive_search(spark, rows, monkeypatch):
    expected = plain(rows)
    turns = spark.createDataFrame([(*row, "x") for row in rows], f"{SCHEMA}, cost string").repartition(5)
    for window, block in ((16, 4096), (2, 3)):  # small blocks cut conversations into parts
        monkeypatch.setattr(repair, "WINDOW", window)
        monkeypatch.setattr(repair, "BLOCK_TURNS", block)
        assert {r[0]: tuple(r[1:]) for r in repair.reports(turns).collect()} == {conv: report for conv, (report, _) in expected.items()}
    left = defaultdict(list)
    for r in repair.repaired(turns).orderBy("conv_id", "turn").collect():
        left[r.conv_id].append((r.role, r.text))
    assert left == {conv: own for conv, (_, own) in expected.items() if own}


def test_conversations_without_turns_and_without_ids(spark):
    turns = spark.createDataFrame([(None, 1, "user", "Hm."), (None, 2, "assistant", "Oh.")], SCHEMA)
    ids = spark.createDataFrame([(5,), (5,), (None,)], "conv_id long")
    nothing = hashlib.sha256(b"").hexdigest()
    found = {r[0]: tuple(r[1:]) for r in repair.reports(turns, ids).collect()}
    assert found[5] == (0, 0, 0, 0, 0, 0, "", nothing)
    assert found[None][6] == "KK" and len(found) == 2
    assert repair.reports(turns.limit(0)).count() == 0


def test_a_very_long_conversation_with_long_texts(spark):
    said = [(1, n, ("user", "assistant")[n % 2], f"{n} " + "word " * (100_000 if n == 50 else 1) + ".") for n in range(20_000)]
    report = repair.reports(spark.createDataFrame(said, SCHEMA)).first()
    assert (report.cost, report.audit) == (0, "K" * 20_000)
    assert report.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for _, _, role, text in said).encode()).hexdigest()
