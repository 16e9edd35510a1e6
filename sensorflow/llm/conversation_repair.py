"""Find faults in conversations and repair their order of speakers with the cheapest edits.

A repaired conversation may open with a system turn; after that user and assistant take
turns, and the assistant has the last word. A turn can be kept (K), given the role of user or
assistant (R, costs 1) or deleted (D, 2); an empty turn can be inserted (I, 5). Blank and
repeated turns must go, and a truncated turn that stays costs 5 more.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .text import map_arrow, sliced

VISIBLE = r"[^\x20\x09-\x0D]"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"
WINDOW = 16
BLOCK_TURNS = 4096

# What was said last in the repaired conversation: nothing, system, user or assistant.
STATES = "-sua"
NEXT = {"-": "u", "s": "u", "a": "u", "u": "a"}
ROLES = {"u": "user", "a": "assistant"}
CLOSING = {"-": "", "a": "", "u": "I", "s": "II"}
COST = {"K": 0, "R": 1, "D": 2, "I": 5}

Edits = tuple[int, str]
Table = dict[tuple[str, str], Edits]


def choices(turn: str, state: str) -> Iterator[tuple[int, str, str]]:
    """Cost, edit and next state of everything that can be done with a turn.

    A turn is written as its role's initial, in upper case if truncated, or x if it must go.
    """
    yield COST["D"], "D", state
    if turn != "x":
        extra = 5 * turn.isupper()
        if turn.lower() == NEXT[state] or (turn.lower() == "s" and state == "-"):
            yield COST["K"] + extra, "K", turn.lower()
        yield COST["R"] + extra, "R", NEXT[state]


@lru_cache(maxsize=1 << 16)
def solve(turns: str) -> Table:
    """The cheapest edits of a short run of turns, from each state to each state.

    Of equal costs the first by ASCII wins. Depth-first branch and bound: a node is a place in
    the run and a state. A prefix is dropped if another one reached its node at less cost, or
    if its cost and the least that the other turns can cost exceed the best known solution
    for every final state.
    """
    least = [0] * (len(turns) + 1)
    for at in reversed(range(len(turns))):
        least[at] = least[at + 1] + (COST["D"] if turns[at] == "x" or turns[at].isupper() else 0)
    table: Table = {}
    for first in STATES:
        ends = {"-": 3 + ("s" in turns.lower()), "s": 3}.get(first, 2)  # final states within reach
        incumbent: dict[str, Edits] = {}
        reached: dict[tuple[int, str], Edits] = {}
        stack = [(0, first, 0, "")]
        while stack:
            at, state, cost, edits = stack.pop()
            known = reached.get((at, state))
            if known and known <= (cost, edits):
                continue
            if len(incumbent) == ends and cost + least[at] > max(incumbent.values())[0]:
                continue
            reached[at, state] = (cost, edits)
            if at == len(turns):
                incumbent[state] = (cost, edits)
                continue
            after = [(at + 1, then, cost + price, edits + edit) for price, edit, then in choices(turns[at], state)]
            after.append((at, NEXT[state], cost + COST["I"], edits + "I"))
            stack.extend(sorted(after, key=lambda node: node[2], reverse=True))
        table |= {(first, last): edits for last, edits in incumbent.items()}
    return table


def joined(tables: Iterable[Table]) -> Table:
    """The cheapest edits of runs that follow each other, from each state to each state."""
    total: Table = {(state, state): (0, "") for state in STATES}
    for table in tables:
        longer: Table = {}
        for (first, middle), (cost, edits) in total.items():
            for last in STATES:
                if (middle, last) in table:
                    more = table[middle, last]
                    found = (cost + more[0], edits + more[1])
                    longer[first, last] = min(longer.get((first, last), found), found)
        total = longer
    return total


def plain(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text, nulls of the last two read as empty, with 128 bits that stand for both."""
    said = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    )
    return said.select("*", F.xxhash64("role", "text").alias("key"), F.xxhash64("text", F.lit(1), "role").alias("check"))


def alike(names: list[str]) -> Column:
    """Whether two sides agree in ``names``, which the right side writes with a leading underscore; nulls are equal."""
    same = F.lit(True)
    for name in names:
        same &= F.col(name).eqNullSafe(F.col(f"_{name}"))
    return same


def flagged(said: DataFrame) -> DataFrame:
    """Every turn without its text: conv_id, turn, role initial, first fault and its place ``at`` among all turns."""
    visible = F.col("text").rlike(VISIBLE)
    fault = F.when(~visible, "blank").when(~F.col("text").rlike(FINISHED), "truncated")
    light = said.select("conv_id", "turn", "key", "check", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    order = ["conv_id", "turn", "key", "check"]
    # Range partitions split a conversation of any length; once written, places stay as they are.
    placed = light.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    same = ["conv_id", "key", "check"]
    repeats = placed.groupBy(*same).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeats = repeats.select(*(F.col(name).alias(f"_{name}") for name in same), "first")
    again = (F.col("at") > F.col("first")) & ~F.col("fault").eqNullSafe("blank")
    return placed.join(repeats, alike(same), "left").select("conv_id", "turn", "initial", F.when(again, "duplicate").otherwise(F.col("fault")).alias("fault"), "at")


def summary(rows: list[dict]) -> dict:
    """Counts and cheapest edits of turns that follow each other in one conversation."""
    faults, initials = [row["fault"] for row in rows], [row["initial"] for row in rows]
    numbers = [row["turn"] for row in rows if row["turn"] is not None]
    code = ""
    for fault, initial in zip(faults, initials):
        role = initial if initial in ("s", "u", "a") else "o"
        code += "x" if fault in ("blank", "duplicate") else role.upper() if fault else role
    table = joined(solve(code[at : at + WINDOW]) for at in range(0, len(code), WINDOW))
    return {
        "counts": [faults.count("blank"), faults.count("duplicate"), faults.count("truncated")],
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "initials": [initials[0], initials[-1]],
        "numbers": [numbers[0], numbers[-1], len(set(numbers))] if numbers else None,
        "edits": [[*states, *edits] for states, edits in table.items()],
    }


def merged(parts: list[dict]) -> dict:
    """The report on a whole conversation from the summaries of its parts, in order."""
    if not parts:
        return {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": ""}
    table = joined({(first, last): (cost, edits) for first, last, cost, edits in part["edits"]} for part in parts)
    ways = [(cost + len(CLOSING[last]) * COST["I"], edits + CLOSING[last]) for (first, last), (cost, edits) in table.items() if first == "-"]
    cost, audit = min(ways)
    blank, duplicate, truncated = (sum(column) for column in zip(*(part["counts"] for part in parts)))
    borders = [a["initials"][1] + b["initials"][0] for a, b in zip(parts, parts[1:])]
    illegal = sum(part["illegal"] for part in parts) + sum(border not in ("su", "ua", "au") for border in borders)
    numbers = [part["numbers"] for part in parts if part["numbers"]]
    gaps = 0
    if numbers:
        distinct = sum(n[2] for n in numbers) - sum(a[1] == b[0] for a, b in zip(numbers, numbers[1:]))
        gaps = numbers[-1][1] - numbers[0][0] + 1 - distinct
    return {"gaps": gaps, "blank": blank, "duplicate": duplicate, "truncated": truncated, "illegal": illegal, "cost": cost, "audit": audit}


def edited(turns: Iterable[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that the edits in ``audit`` leave."""
    turns, state = iter(turns), "-"
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit != "D":
            state = role[0] if edit == "K" else NEXT[state]
            yield role if edit == "K" else ROLES[state], text


def tables(rows: Iterable[tuple], names: list[str], kinds: Iterable[pa.DataType], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of at most a thousand rows and about ``most`` characters of text."""
    kinds, held, size = tuple(kinds), [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == 1000 or size > most:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)


def in_order(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each conversation one row, then summaries of its parts, then its turns, all in order.

    Turns are summarized in blocks of ``BLOCK_TURNS``, so that a very long conversation is
    worked on by many tasks.
    """
    checkpoint_root(turns.sparkSession)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        parts = (list(part) for _, part in groupby(rows, itemgetter("conv_id", "block")))
        found = ((part[0]["conv_id"], part[0]["at"], json.dumps(summary(part))) for part in parts)
        yield from tables(found, ["conv_id", "at", "part"], (pa.int64(), pa.int64(), pa.string()))

    said = plain(turns)
    dealt = flagged(said).withColumn("block", F.expr(f"at div {BLOCK_TURNS}")).repartition("block").sortWithinPartitions("at")
    parts = map_arrow(dealt, summarize, "conv_id long, at long, part string")
    ids = conversations.select(F.col("conv_id").cast("long")).distinct().withColumn("kind", F.lit(0))
    rows = ids.unionByName(parts.withColumn("kind", F.lit(1)), True).unionByName(said.withColumn("kind", F.lit(2)), True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "at", "turn", "key", "check").select("conv_id", "kind", "part", "role", "text")


def conversations_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, dict, Iterator[tuple[str, str]]]]:
    """Each conversation's id, report and repaired turns; the turns must be read before the next one."""
    rows = (row for batch in sliced(batches) for row in batch.to_pylist())
    for conv, own in groupby(rows, itemgetter("conv_id")):
        parts, turns = [], iter(())
        for kind, same in groupby(own, itemgetter("kind")):
            if kind == 2:
                turns = ((row["role"], row["text"]) for row in same)
                break
            parts += [json.loads(row["part"]) for row in same if kind == 1]
        report = merged(parts)
        yield conv, report, edited(turns, report["audit"])


def digest(turns: Iterable[tuple[str, str]]) -> str:
    """SHA-256 of the turns as ``role:text``, joined by newlines."""
    total, joint = hashlib.sha256(), ""
    for role, text in turns:
        total.update(f"{joint}{role}:{text}".encode())
        joint = "\n"
    return total.hexdigest()


def reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    ``turns`` has conv_id, turn, role and text. Turns are taken by number, nulls first; those
    of equal number come in a fixed order in which equal ones are neighbours. Returns conv_id,
    gaps (numbers missing between the first and the last turn), blank, duplicate and truncated
    (turns by their first fault), illegal (neighbours whose roles cannot follow each other),
    cost, audit (the edits' initials; of equal costs the first by ASCII) and repaired_sha256
    (of the repaired ``role:text``, joined by newlines).

    Ids that occur only in ``conversations`` are reported without faults. Null roles and texts
    read as empty; rows without conv_id form one conversation. A hash over a whole text must
    read it in order, so one task streams a conversation's texts, whatever its length; it
    holds a few bytes per turn.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    kinds = (*(pa.int64(),) * 7, pa.string(), pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv, *map(report.get, names), digest(left)) for conv, report, left in conversations_of(batches))
        yield from tables(found, ["conv_id", *names, "repaired_sha256"], kinds)

    return map_arrow(in_order(turns, turns if conversations is None else conversations), run, schema)


def repaired(turns: DataFrame) -> DataFrame:
    """The turns that the cheapest edits leave: conv_id, turn (from 0), role, text. See :func:`reports`."""
    names, kinds = ["conv_id", "turn", "role", "text"], (pa.int64(), pa.int64(), pa.string(), pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv, turn, *said) for conv, _, left in conversations_of(batches) for turn, said in enumerate(left))
        yield from tables(found, names, kinds)

    return map_arrow(in_order(turns, turns), run, "conv_id long, turn long, role string, text string")
