"""Character n-grams of whole texts, computed for many texts at once."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = 32
LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else BLANK for c in range(256))
LETTERS_AND_DIGITS = bytes(c if 97 <= c <= 122 or 48 <= c <= 57 or c >= 128 else BLANK for c in range(256))


def spelled(column: pa.Array, kept: bytes = LETTERS) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of lower-case UTF-8 bytes, and where each text starts.

    Bytes outside ``kept`` become blanks, and at least two blanks stand between texts, so
    that n-grams of different texts never mix. Null reads as empty.
    """
    lower = pc.fill_null(pc.utf8_lower(column.cast(pa.string())), "")
    sizes = pc.binary_length(lower).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = b"  " + b"  ".join(lower.cast(pa.binary()).to_pylist()) + b"  "
    return np.frombuffer(joined.translate(kept), np.uint8), np.cumsum(sizes + 2) - sizes


def has_letters(text: bytes) -> bool:
    return bool(re.search(rb"[A-Za-z]", text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def hashed(spelling: np.ndarray, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the ``size``-grams that lie in one word, and the position of each one's second byte.

    A word's first and last gram include the blank before and after it.
    """
    code = np.zeros(len(spelling) - size + 1, np.uint64)
    inside = np.ones(len(code), bool)
    for i in range(size):
        part = spelling[i : len(code) + i]
        code = code * np.uint64(257) + part
        if 0 < i < size - 1:
            inside &= part != BLANK
    place = np.flatnonzero(inside)
    code = code[place] + np.uint64(size << 56)
    return (code * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - bits)).astype(np.int64), place + 1
