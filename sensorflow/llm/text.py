"""Reading whole texts inside Arrow tasks: bounded slices, words and their hashes."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ..session import ship_python_code

SLICE_BYTES = 4 << 20


def map_arrow(
    rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``rows.mapInArrow`` for functions of this package, which need not be installed on executors."""
    ship_python_code()
    return rows.mapInArrow(run, schema)


def worker_state() -> dict:
    """A dictionary that lasts as long as the Python worker, which runs many tasks in turn.

    Each task receives this package's functions by value, with fresh module globals, so
    what tasks share must hang on something the worker keeps: its table of modules.
    """
    name = "sensorflow_worker_state"
    return vars(sys.modules.setdefault(name, ModuleType(name)))


def sliced(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices whose texts hold about ``most`` bytes.

    A batch is bounded by rows, not by bytes, so a run of very long documents could fill a
    worker's memory. A single text longer than ``most`` forms a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        starts = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [batch.num_rows]))
        for start, stop in zip(starts, starts[1:]):
            yield batch.slice(start, stop - start)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of each text; a null text reads as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def id_kind(vocabulary: int, end: int) -> str:
    """The smallest of two NumPy types that holds every token id of a vocabulary and the id ``end``."""
    return "<u2" if max(vocabulary, end + 1) <= 1 << 16 else "<u4"


def words(text: bytes) -> list[bytes]:
    """Words between ASCII white space (blank, tab to carriage return), with A-Z lower-cased."""
    return text.lower().split()


def hashes(items: list[bytes]) -> np.ndarray:
    """XXH64 of each item."""
    return np.fromiter(map(xxhash.xxh64_intdigest, items), np.uint64, len(items))


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """An invertible scramble of 64-bit values; each seed gives another hash function."""
    x = values ^ np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
