"""Find passages that repeat, exactly or nearly, across documents, and cut the copies.

Similar passages tend to have the same smallest shingle hash. Under each of several hash
functions, compact windows group all passages of a text by that signature. Only windows
whose signature several documents have are compared, shingle by shingle; what is found
under the different hash functions is joined per pair of documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from .text import SLICE_BYTES, hashes, map_arrow, mixed, sliced, texts, words

SHINGLE = 5
HASHES = 5
LONGER = 8
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SHORT_PRINT = (1 << 40) - 1  # equal short prints of different texts cost a little time and change no result
CELLS_AT_ONCE = 1 << 20
PAIRS_AT_ONCE = 256


def minima(values: np.ndarray, start: np.ndarray, size: np.ndarray, width: int) -> np.ndarray:
    """Places of the smallest value, the leftmost of equals, of every range of ``width`` values.

    ``values`` holds several documents one after another, given by ``start`` and ``size`` (at
    least ``width`` each).
    """
    bits = max(1, int(len(values)).bit_length())
    mask = np.uint64((1 << bits) - 1)
    ranked = values & ~mask | np.arange(len(values), dtype=np.uint64)
    least, reach = ranked, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: len(values) - width + 1], least[width - reach :])
    inside = size - width + 1
    ranges = np.repeat(start - (np.cumsum(inside) - inside), inside) + np.arange(inside.sum())
    least = (least[ranges] & mask).astype(np.int64)  # places never go back, so equal ones are neighbours
    return least[np.append(True, least[1:] != least[:-1])]


def compact_windows(values: np.ndarray, start: np.ndarray, size: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First, smallest and last place of every compact window.

    All ranges that lie in a window and hold its smallest value have that value as their
    minimum, and each range of ``width`` values or more belongs to one window. Windows are the
    nodes of the Cartesian tree of a document's values that span ``width`` values or more. A
    node's ancestors are such nodes too, so the tree is built from their smallest values alone.
    """
    at = minima(values, start, size, width)
    owner = np.searchsorted(start, at, "right") - 1
    first, last = start[owner].copy(), (start + size - 1)[owner]
    rank = np.empty(len(at), np.int64)
    rank[np.lexsort((at, values[at]))] = np.arange(len(at))
    stack: list[int] = []
    places, document = at.tolist(), owner.tolist()
    for node, low in enumerate(rank.tolist()):
        while stack and (document[stack[-1]] != document[node] or rank[stack[-1]] > low):
            above = stack.pop()
            if document[above] == document[node]:
                last[above] = places[node] - 1
        if stack:
            first[node] = places[stack[-1]] + 1
        stack.append(node)
    return first, at, last


def running(flags: np.ndarray) -> np.ndarray:
    """How many flags of each row are set before each place, with a last column for all."""
    total = np.zeros((len(flags), flags.shape[1] + 1), np.int16)
    np.cumsum(flags, axis=1, out=total[:, 1:])
    return total


def overlaps(mine: np.ndarray, theirs: np.ndarray, distinct: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Verify pairs of surroundings: which hold a common passage, and its first and last shingle in both.

    Shingles are given as numbers below ``distinct``, or as that number where a place has none
    that both could have. All passages around the middle of ``mine`` with up to ``LONGER``
    shingles more than needed are tried, each against the part of ``theirs`` that its shingles
    span, by the Jaccard similarity of the two; the order of shingles does not matter.
    """
    width = (mine.shape[1] + 1) // 2
    middle, place = width - 1, np.arange(mine.shape[1], dtype=np.int16)
    good, spans = np.zeros(len(mine), bool), np.zeros((len(mine), 4), np.int64)
    sizes = np.arange(width, width + LONGER + 1)[:, None] + np.maximum(np.arange(2 * width), width)
    needed = np.ceil(similarity / (1 + similarity) * sizes - 1e-6).astype(np.int16)  # by size, then by span
    step = max(1, min(512, CELLS_AT_ONCE // (distinct + 1)))
    for at in range(0, len(mine), step):
        a, b = mine[at : at + step], theirs[at : at + step]
        each = np.arange(len(a))[:, None]
        where = np.full((len(a), distinct + 1), -1, np.int16)
        where[each, b] = place
        where[:, distinct] = -1
        high = where[each, a]
        held = high >= 0
        low = np.where(held, high, np.int16(2 * width))
        reach = [(f.accumulate(x[:, middle::-1], axis=1)[:, ::-1], f.accumulate(x[:, middle:], axis=1)) for f, x in ((np.minimum, low), (np.maximum, high))]
        (low_left, low_right), (high_left, high_right) = reach
        total = running(held)
        left, right = np.full(len(a), 2 * width), np.full(len(a), -1)
        for size in range(width, width + LONGER + 1):
            first, count = max(0, middle - size + 1), middle + 1 - max(0, middle - size + 1) - max(0, size - width)
            starts, ends = slice(first, first + count), slice(first + size - 1 - middle, first + size - 1 - middle + count)
            span = np.maximum(high_left[:, starts], high_right[:, ends]) - np.minimum(low_left[:, starts], low_right[:, ends]) + 1
            common = np.minimum(total[:, first + size : first + size + count] - total[:, starts], span)
            enough = common >= needed[size - width].take(span, mode="clip")
            some = enough.any(axis=1)
            left = np.where(some, np.minimum(left, first + enough.argmax(axis=1)), left)
            right = np.where(some, np.maximum(right, first + count - 1 - enough[:, ::-1].argmax(axis=1) + size - 1), right)
        inside = held & (place >= left[:, None]) & (place <= right[:, None])
        part = slice(at, at + len(a))
        good[part] = right >= 0
        spans[part, 0], spans[part, 1] = inside.argmax(axis=1), 2 * middle - inside[:, ::-1].argmax(axis=1)
        spans[part, 2], spans[part, 3] = np.where(inside, low, 2 * width).min(axis=1), np.where(inside, high, -1).max(axis=1)
    return good, spans


def copies(key: np.ndarray, doc: np.ndarray, around: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each row's passages in earlier documents; rows are sorted by key and doc.

    Returns the rows, the earlier rows that hold their passage, and its places in both. A row
    is compared with the first one of its key, then with the earlier holders of its rarest
    shingle, and so on, until too few shingles are left for a passage. Once it has a match,
    only holders of the shingles next to the passage can make that longer.
    """
    width = (around.shape[1] + 1) // 2
    need = 2 * similarity / (1 + similarity) * width - 1e-9

    def enough(waiting: np.ndarray) -> np.ndarray:
        """Whether a passage has the shingles it needs among those that other documents may still have."""
        total = running(waiting > 0)
        reach = min(width + LONGER, around.shape[1])
        return (total[:, reach:] - total[:, :-reach]).max(axis=1) >= need

    new = np.concatenate(([True], key[1:] != key[:-1]))
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    row, column = np.nonzero(around)
    value = head[row].astype(np.uint64) << np.uint64(32) | around[row, column]
    order = np.argsort(value, kind="stable")
    value, holder, column = value[order], row[order], column[order]
    new = np.concatenate(([True], value[1:] != value[:-1]))
    own = new | np.concatenate(([True], doc[holder[1:]] != doc[holder[:-1]]))
    begin = np.flatnonzero(new)[np.cumsum(new) - 1]
    several = np.add.reduceat(own, np.flatnonzero(new)) > 1  # shingles that more than one document has
    opens = head[holder[new]]
    number = np.cumsum(several) - several
    number -= number[np.searchsorted(opens, opens)]
    distinct = int(number[several].max()) + 1 if several.any() else 0
    codes = np.full(around.shape, distinct, np.int32)
    codes[holder, column] = np.where(several, number, distinct)[np.cumsum(new) - 1]
    upcoming, left = np.zeros((2, len(key), around.shape[1] + 2), np.int32)  # a column more on each side
    upcoming[holder, column + 1] = begin
    left[holder, column + 1] = np.flatnonzero(own)[np.cumsum(own) - 1] - begin
    first, last = np.full(len(key), width), np.full(len(key), width)
    matched = np.zeros(len(key), bool)
    rows = np.flatnonzero(enough(left[:, 1:-1]))
    pair, other, found = rows, head[rows], []
    while len(rows):
        good, spans = overlaps(codes[pair], codes[other], distinct, similarity)
        hit, at = np.unique(pair[good], return_index=True)
        spans, origin = spans[good][at], other[good][at]
        found.append((hit, origin, spans))
        first[hit], last[hit] = np.minimum(first[hit], spans[:, 0] + 1), np.maximum(last[hit], spans[:, 1] + 1)
        matched[hit] = True
        waiting = left[rows]
        beside = np.zeros(waiting.shape, bool)
        each = np.arange(len(rows))
        beside[each, first[rows] - 1] = beside[each, last[rows] + 1] = True
        usable = (waiting > 0) & (beside | ~matched[rows, None])
        more = usable.any(axis=1) & enough(waiting[:, 1:-1])
        rows = rows[more]
        rarest = np.where(usable[more], waiting[more], np.iinfo(np.int32).max).argmin(axis=1)
        taken = np.minimum(left[rows, rarest], PAIRS_AT_ONCE // max(1, len(rows)) + 1)
        pair = np.repeat(rows, taken)
        other = holder[np.repeat(upcoming[rows, rarest] - np.cumsum(taken) + taken, taken) + np.arange(len(pair))]
        upcoming[rows, rarest] += taken
        left[rows, rarest] -= taken
    if not found:
        return rows, rows, np.zeros((0, 4), np.int64)
    return tuple(np.concatenate(part) for part in zip(*found))


def shingles(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, word places and documents of all five-word shingles of several documents.

    A shingle that occurred less than fifty words before is left out, so that a phrase repeated
    over and over is no passage, and a Jaccard similarity counts it once.
    """
    value, place, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for number, word in enumerate(found):
        n = len(word) - SHINGLE + 1
        if n > 0:
            joint = np.zeros(n, np.uint64)
            for j in range(SHINGLE):
                joint = mixed(joint + word[j : n + j], j + 1)
            value.append(joint)
            place.append(np.arange(n))
            owner.append(np.full(n, number))
    value, place, owner = np.concatenate(value), np.concatenate(place), np.concatenate(owner)
    order = np.argsort(value, kind="stable")
    near = (np.diff(value[order]) == 0) & (np.diff(owner[order]) == 0) & (np.diff(place[order]) < 50 - SHINGLE + 1)
    fresh = np.ones(len(value), bool)
    fresh[order[1:][near]] = False
    return value[fresh], place[fresh], owner[fresh]


def signed(docs: DataFrame, width: int, around: bool) -> DataFrame:
    """Signatures of ``docs``: key and short print, each pair once for a slice of documents.

    With ``around``, only those listed in the column ``keys`` are returned, each with the whole
    print, doc_id, its word place, the 24-bit hashes of the shingles that a passage around it
    can have, and their places unless these follow each other without gaps.
    """
    fields = "key long, print long" + (", doc_id long, place long, around binary, places binary" if around else "")
    names = [field.split()[0] for field in fields.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            value, place, owner = shingles([hashes(words(text)) for text in texts(batch)])
            size = np.bincount(owner, minlength=batch.num_rows)
            long = size >= width
            kept = long[owner]
            value, place, owner = value[kept], place[kept], owner[kept]
            if not len(value):
                continue
            size, prints = size[long], batch.column("print").to_numpy()
            start = np.cumsum(size) - size
            wanted = batch.column("keys").flatten().to_numpy() if around else None
            small = (value >> np.uint64(40)).astype("<u4") | np.uint32(1)
            for function in range(1, HASHES + 1):
                ranked = mixed(value, function)
                first, at, last = compact_windows(ranked, start, size, width)
                key = ranked[at].view(np.int64)
                if not around:
                    pairs = np.unique(np.stack([key, prints[owner[at]] & SHORT_PRINT]), axis=1)
                    yield pa.record_batch([pa.array(column) for column in pairs], names)
                    continue
                shared = np.flatnonzero(np.isin(key, wanted))
                for part in np.array_split(shared, len(shared) // 5000 + 1):
                    middle, spread = at[part], at[part, None] + np.arange(1 - width, width)
                    inside = (spread >= first[part, None]) & (spread <= last[part, None])
                    spread = np.clip(spread, 0, len(small) - 1)
                    near = np.where(inside, small[spread], np.uint32(0)).view(np.uint8).reshape(len(part), 2 * width - 1, 4)[:, :, :3]
                    usual = place[middle, None] + np.arange(1 - width, width)
                    places = np.where(inside, place[spread], usual).astype("<i4")
                    gaps = (places != usual).any(axis=1)
                    ids = batch.column("doc_id").to_numpy()[owner[middle]]
                    columns = [key[part], prints[owner[middle]], ids, place[middle], [r.tobytes() for r in near], [r.tobytes() if g else b"" for r, g in zip(places, gaps)]]
                    kinds = [pa.int64()] * 4 + [pa.binary()] * 2
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return map_arrow(docs, run, fields)


def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by key so that no key is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("key").to_numpy()
        if held and held[-1].column("key")[-1].as_py() != key[0]:
            yield pa.Table.from_batches(held)
            held = []
        cut = int(np.searchsorted(key, key[-1]))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def printed(docs: DataFrame) -> DataFrame:
    """doc_id and text of documents that have both, with ``print``, which stands for the text."""
    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("print")).where("doc_id is not null and text is not null")


def repeated(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that occur in several documents.

    Returns doc_id, print (the XXH64 of the text, as one id may have several), start and stop
    (word places, stop exclusive) and copy_of: an earlier document, by doc_id, that holds the
    passage, or null if none does. Near copies count from a Jaccard ``similarity`` of their
    five-word shingles on; with five hash functions, at most one in 3,000 such pairs goes
    unseen. Overlapping finds are merged if they come from the same document, and left out if
    they lie inside a longer copy. Words are compared with A-Z in lower case.

    Equal texts are one class: its first document stands for all, and the others are copies of
    it as a whole. Shorter texts, null texts and rows without a doc_id have no passages; repeats
    within one document, and repeated rows of one doc_id, do not count. An empty table gives none.

    The different texts that share one signature are compared in one task, which holds about
    750 bytes for each.
    """
    width = min_words - SHINGLE + 1
    fields = "doc_id long, print long, start long, stop long, other long"
    names = [field.split()[0] for field in fields.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches):
            key, doc, text, place = (table.column(c).to_numpy() for c in ("key", "doc_id", "print", "place"))
            near = np.frombuffer(b"".join(table.column("around").to_pylist()), np.uint8).reshape(len(key), -1, 3)
            around = np.zeros((*near.shape[:2], 4), np.uint8)
            around[:, :, :3] = near
            places = (place[:, None] + np.arange(1 - width, width)).astype("<i4")
            listed = table.column("places").to_pylist()
            gaps = [i for i, data in enumerate(listed) if data]
            places[gaps] = np.frombuffer(b"".join(listed), "<i4").reshape(len(gaps), -1) if gaps else 0
            row, origin, spans = copies(key, doc, around.view("<u4")[:, :, 0], similarity)
            both = np.concatenate([row, origin])
            begin, end = (np.take_along_axis(places[both].astype(np.int64), np.concatenate([spans[:, i], spans[:, i + 2]])[:, None], 1)[:, 0] for i in (0, 1))
            columns = [doc[both], text[both], begin, end + SHINGLE, np.tile(doc[origin], 2)]
            yield from pa.table(columns, names).group_by(names).aggregate([]).select(names).to_batches()

    plain = printed(docs)
    every = Window.partitionBy("key")
    classes = plain.groupBy("print", F.xxhash64(F.lit(1), "text").alias("check")).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.max(F.regexp_count("text", F.lit(WORD.pattern.decode()))).alias("words")
    )
    shared = (
        signed(plain, width, around=False)
        .withColumn("several", F.min("print").over(every) != F.max("print").over(every))
        .where("several")
        .groupBy("print")
        .agg(F.collect_set("key").alias("keys"))
        .withColumnRenamed("print", "_short")
        .join(classes.select(F.col("print").alias("_print"), "first"), F.expr(f"_short = _print & {SHORT_PRINT}"))
    )
    listed = plain.join(shared, F.expr("doc_id = first and print = _print")).select("doc_id", "text", "print", "keys")
    keyed = signed(listed, width, around=True).repartition("key").sortWithinPartitions("key", "doc_id", "place")
    near = map_arrow(keyed, run, fields)
    alike = classes.where(f"first < last and words >= {min_words}").withColumnRenamed("print", "_print")
    equal = (
        plain.select("doc_id", "print", F.xxhash64(F.lit(1), "text").alias("_check"))
        .join(alike, F.expr("print = _print and _check = check"))
        .select("doc_id", "print", F.lit(0).cast("long").alias("start"), F.col("words").cast("long").alias("stop"), F.col("first").alias("other"))
    )
    found = near.union(equal).select("doc_id", "print", "start", "stop", F.when(F.col("other") != F.col("doc_id"), F.col("other")).alias("copy_of"))
    order = Window.partitionBy("doc_id", "print", "copy_of").orderBy("start", "stop")
    before = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    merged = (
        found.withColumn("opens", F.coalesce((F.col("start") > before).cast("int"), F.lit(1)))
        .withColumn("passage", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "print", "copy_of", "passage")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .select("doc_id", "print", "start", "stop", "copy_of")
    )
    longer = Window.partitionBy("doc_id", "print").orderBy("start", F.desc("stop"), F.asc_nulls_last("copy_of"))
    copied = F.max(F.when(F.col("copy_of").isNotNull(), F.col("stop"))).over(longer.rowsBetween(Window.unboundedPreceding, -1))
    return merged.withColumn("copied", copied).where("copied is null or copied < stop").drop("copied")


def without_copies(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with every passage cut out that ``passages`` marks as a copy.

    The first document with a passage keeps it. White space around a cut stays as it is. A
    document that consists of copies alone is dropped; one that had no words stays. All
    columns of ``docs`` are kept.
    """
    spans = F.collect_set(F.struct("start", "stop")).alias("_cuts")
    cuts = passages.where("copy_of is not null").groupBy(F.col("doc_id").alias("_doc"), F.col("print").alias("_print")).agg(spans)
    names = docs.columns

    def cut(text: bytes, spans: list[dict]) -> bytes | None:
        places = [m.span() for m in WORD.finditer(text)]
        kept, at = [], 0
        for span in sorted(spans, key=lambda s: s["start"]):
            start, stop = places[span["start"]][0], places[min(span["stop"], len(places)) - 1][1]
            kept.append(text[at:start])
            at = max(at, stop)
        kept.append(text[at:])
        left = b"".join(kept)
        return left if left.strip() else None

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor()
        for batch in sliced(batches):
            text = [None if t is None else press.compress(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            columns = [pa.array(text, pa.binary()) if n == "text" else batch.column(n) for n in batch.schema.names]
            yield pa.record_batch(columns, batch.schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpress = zstandard.ZstdDecompressor()
        for batch in sliced(batches, most=SLICE_BYTES // 4):
            spans = batch.column("_cuts").to_pylist()
            whole = [None if t is None else unpress.decompress(t) for t in batch.column("text").to_pylist()]
            new = [cut(text, s) if s else text for text, s in zip(whole, spans)]
            kept = pa.array([not s or text is not None for text, s in zip(new, spans)])
            text = pa.array(new, pa.binary()).cast(pa.string())
            yield pa.record_batch([text if n == "text" else batch.column(n) for n in names], names).filter(kept)

    # All texts move to meet their cuts, so they are compressed on the way.
    marked = docs.withColumn("_mine", F.xxhash64("text"))
    schema = StructType([StructField(f.name, BinaryType() if f.name == "text" else f.dataType) for f in marked.schema.fields])
    met = map_arrow(marked, pack, schema).join(cuts, (F.col("doc_id") == F.col("_doc")) & (F.col("_mine") == F.col("_print")), "left")
    return map_arrow(met.select(*(F.col(f"`{name}`") for name in names), "_cuts"), run, docs.schema)
