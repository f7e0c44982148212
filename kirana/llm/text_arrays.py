"""Whole batches of texts as numpy arrays.

The text operators read documents as Arrow batches inside Spark tasks.  These
helpers cut a batch into blocks of a few megabytes, find the words of all its
texts at once and give every word (or line) a 64-bit hash, so that no Python
loop runs over single words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
_PIECE = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
#: The byte table with A-Z valued as a-z.
_BYTE_VALUE_LOWER = _BYTE_VALUE.copy()
_BYTE_VALUE_LOWER[65:91] = _BYTE_VALUE[97:123]
_POSITION = np.multiply.accumulate(np.full(64, mix(np.uint64([7]))[0] | np.uint64(1)))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base & (2**64 - 1)))
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_POWERS: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > len(_POWERS.get("up", ())):
        size = max(n, _PIECE + 65536)
        up, down = _powers(_BASE, size), _powers(_INVERSE, size)
        if n > _PIECE + 65536:  # a single huge word: use the tables once, do not keep them
            return up, down
        _POWERS.update(up=up, down=down)
    return _POWERS["up"], _POWERS["down"]


#: True for the bytes that separate words in the plain white-space rule.
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class TextBlock:
    """Consecutive texts: ``data`` holds their UTF-8 bytes, ``at`` the n+1 borders."""

    first: int
    data: np.ndarray
    at: np.ndarray

    def __len__(self) -> int:
        return len(self.at) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of about ``block_bytes``; null counts as empty.

    A text longer than that is a block of its own, never cut.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    n = len(column)
    if n == 0:
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, borders, data = column.buffers()
    at = np.frombuffer(borders, width)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + block_bytes, side="right")) - 1)
        j = min(j, n)
        yield TextBlock(i, data[at[i] : at[j]], at[i : j + 1] - at[i])
        i = j


@dataclass
class Words:
    """Words of a block in order; ``of`` has the n+1 borders of each text's words."""

    start: np.ndarray
    end: np.ndarray
    of: np.ndarray

    def __len__(self) -> int:
        return len(self.start)


def find_words(block: TextBlock, separator: np.ndarray = WHITE) -> Words:
    """Maximal runs of bytes that are no separators; a run ends with its text."""
    inside = ~separator[block.data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    edges = block.at[1:-1]
    edges = edges[edges < len(inside)]
    before[edges] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(start, end, np.searchsorted(start, block.at))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hash of each span's bytes; equal bytes give equal hashes in every block.

    Spans come in ascending order and do not overlap.  With ``lower``, A-Z
    count as a-z.  Memory stays near one piece of 1 MB, or the longest span.
    """
    out = np.empty(len(start), np.uint64)
    values = _BYTE_VALUE_LOWER if lower else _BYTE_VALUE
    i = 0
    while i < len(start):
        base = int(start[i])
        j = max(i + 1, int(np.searchsorted(end, base + _PIECE, side="right")))
        size = int(end[j - 1]) - base
        up, down = _power_tables(size + 1)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[base : base + size]] * up[:size], out=total[1:])
        s, e = start[i:j] - base, end[i:j] - base
        out[i:j] = (total[e] - total[s]) * down[s] + (e - s).astype(np.uint64)
        i = j
    return mix(out)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` word hashes; shorter input counts as one run."""
    k = min(n, len(words))
    if k == 0:
        return np.empty(0, np.uint64)
    m = len(words) - k + 1
    out = np.zeros(m, np.uint64)
    for j in range(k):
        out += words[j : j + m] * _POSITION[j]
    return mix(out)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    if len(values) < 2:
        return values
    keep = np.empty(len(values), bool)
    keep[0] = True
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def sorted_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in ascending order and how often each occurs."""
    values = np.sort(values)
    if not len(values):
        return values, np.empty(0, np.int64)
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    return values[first], np.diff(np.r_[first, len(values)])
