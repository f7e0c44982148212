"""Broadcast filters and counts of fixed size for joins with few matches.

A bitmap marks the hashes of all values of a column.  Rows whose value is not
marked cannot match and need no shuffle; the exact join follows on the rest.
The size never changes: over very many values the filter lets more rows pass,
and the join stays right.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from kirana.llm.text_arrays import mix

#: 8 MB of bits.
BITS = 26
#: 16 MB of counts.
COUNT_BITS = 21
_PART = 1 << 16


def _places(values: np.ndarray, bits: int = BITS) -> np.ndarray:
    return (mix(values.view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)


def mark_values(column: DataFrame) -> Broadcast:
    """Bitmap of the one long column of ``column``."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros((1 << BITS) // 8, np.uint8)
        for batch in batches:
            at = _places(batch.column(0).to_numpy())
            np.bitwise_or.at(bits, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))
        yield from _parts(bits)

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros((1 << BITS) // 8, np.uint8)
        for batch in batches:
            for part, values in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                bits[part * _PART : (part + 1) * _PART] |= np.frombuffer(values.as_buffer(), np.uint8)
        yield from _parts(bits)

    schema = "part int, bits binary"
    out = np.zeros((1 << BITS) // 8, np.uint8)
    for row in column.mapInArrow(mark, schema).repartition("part").mapInArrow(unite, schema).collect():
        out[row.part * _PART : (row.part + 1) * _PART] |= np.frombuffer(row.bits, np.uint8)
    return column.sparkSession.sparkContext.broadcast(out)


def _parts(bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    parts = bits.reshape(-1, _PART)
    full = np.flatnonzero(parts.any(axis=1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(full, pa.int32()), pa.array([parts[i].tobytes() for i in full], pa.binary())], ["part", "bits"]
    )


def is_marked(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False where a value is certainly not among the marked ones."""
    at = _places(values)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def count_values(rows: DataFrame, values: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]) -> Broadcast:
    """How many of the long values that ``values`` finds in ``rows`` fall in each bucket."""
    size = 1 << COUNT_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, n = np.zeros(size, np.int64), [], 0
        for found in values(batches):
            waiting.append(found)
            n += len(found)
            if n >= size:
                total += np.bincount(_places(np.concatenate(waiting), COUNT_BITS), minlength=size)
                waiting, n = [], 0
        if n:
            total += np.bincount(_places(np.concatenate(waiting), COUNT_BITS), minlength=size)
        yield _counts({i: total[i * _PART : (i + 1) * _PART] for i in range(size // _PART)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in _read_counts(batch):
                sums[i] = sums[i] + part if i in sums else part
        yield _counts(sums)

    schema = "part int, width int, counts binary"
    out = np.zeros(size, np.int64)
    for row in rows.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        out[row.part * _PART : (row.part + 1) * _PART] += np.frombuffer(row.counts, f"u{row.width}").astype(np.int64)
    return rows.sparkSession.sparkContext.broadcast(out)


def _counts(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Rows of the parts that are not all zero, each in the narrowest type that holds it."""
    full = {i: x.astype(np.min_scalar_type(int(x.max()))) for i, x in parts.items() if x.any()}
    return pa.RecordBatch.from_arrays(
        [
            pa.array(list(full), pa.int32()), pa.array([x.itemsize for x in full.values()], pa.int32()),
            pa.array([x.tobytes() for x in full.values()], pa.binary()),
        ],
        ["part", "width", "counts"],
    )


def _read_counts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for part, width, counts in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
        yield part, np.frombuffer(counts, f"u{width}").astype(np.int64)


def counted(counts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The count of each value's bucket."""
    return counts[_places(values, COUNT_BITS)]
