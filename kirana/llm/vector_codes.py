"""Compress vectors to a few bytes with one small codebook per part.

Vectors are cut into equal parts, and each part is replaced by the number of
its nearest codebook entry.  The codebooks are learned with Lloyd's rounds on
integers, so results are exact on every cluster: assign each part to its
nearest entry, then move each entry to the mean of its parts.

The distance of every part to its entry is stored between rounds.  A part
whose entry did not move still has that exact distance, and of the other
entries only those that moved can have come closer, so it compares those
alone; only parts whose own entry moved compare all entries again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.llm.steps import written

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: A component x counts as the integer floor(SCALE * x).
SCALE = 1024
#: Below this magnitude all squared distances are exact.
LARGEST = 4096


def _nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) of each row; ties go to the lower entry.

    All values are integers below 2**53, so floating point is exact here.
    """
    rest = (entries**2).sum(1) - 2 * (x @ entries.T)
    entry = rest.argmin(1)
    return entry, rest[np.arange(len(x)), entry] + (x**2).sum(1)


def reassign(
    x: np.ndarray, entries: np.ndarray, moved: np.ndarray, entry: np.ndarray, distance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entries after those in ``moved`` changed, from the assignment before."""
    entry, distance = entry.copy(), distance.copy()
    again = moved[entry]
    fixed, active = np.flatnonzero(~again), np.flatnonzero(moved)
    if len(active) and len(fixed):
        near, far = _nearest(x[fixed], entries[active])
        near = active[near]
        closer = (far < distance[fixed]) | ((far == distance[fixed]) & (near < entry[fixed]))
        entry[fixed[closer]], distance[fixed[closer]] = near[closer], far[closer]
    if again.any():
        entry[again], distance[again] = _nearest(x[again], entries)
    return entry, distance


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """Array (part, row, position) of a column of equally long lists."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), parts, -1).transpose(1, 0, 2)


def _assigned(table: DataFrame, books: np.ndarray, moved: np.ndarray | None, last: bool) -> DataFrame:
    """``table`` with the entries and distances of its vectors; the first time ``moved`` is None."""
    kept = [f for f in table.schema.fields if f.name not in ("vector", "codes", "distances")]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _parts(batch.column("vector"), len(books))
            if moved is None:
                found = [_nearest(part, book) for part, book in zip(x, books, strict=True)]
            else:
                codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, len(books))
                stored = _parts(batch.column("distances"), len(books))[:, :, 0]
                found = [
                    reassign(*given) for given in zip(x, books, moved, codes.T.astype(np.int64), stored, strict=True)
                ]
            entries = np.stack([e for e, _ in found], 1).astype(np.uint8)
            distances = np.stack([d for _, d in found], 1).astype(np.int64)
            columns = [batch.column(n) for n in names] + [
                pa.array([e.tobytes() for e in entries], pa.binary()),
                pa.array(distances.sum(1)) if last else pa.array(list(distances), pa.list_(pa.int64())),
            ]
            if not last:
                columns.append(batch.column("vector"))
            yield pa.RecordBatch.from_arrays(columns, [*names, "codes", *(["error"] if last else ["distances", "vector"])])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return table.mapInArrow(
        run, f"{schema}, codes binary, " + ("error long" if last else "distances array<long>, vector array<int>")
    )


def _means(table: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with every used entry at the rounded-down mean of its parts."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            x = _parts(batch.column("vector"), parts).astype(np.int64)
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, parts)
            for part in range(parts):
                np.add.at(total[part, :, :width], codes[:, part], x[part])
                total[part, :, width] += np.bincount(codes[:, part], minlength=entries)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel()[cell])], ["cell", "value"])

    # One number per component of the codebooks, whatever the number of vectors.
    sums = table.select("codes", "vector").mapInArrow(run, "cell long, value long").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(parts * entries * (width + 1), np.int64)
    for cell, value in sums.collect():
        total[cell] = value
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books.astype(np.int64)).astype(np.float64)


def _usable(vector: Column) -> Column:
    """True for non-empty vectors whose components are all numbers of a bounded size."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False)))


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: Sequence[str] = (),
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array (part, entry, position).

    The table has ``id_col``, the ``keep`` columns, ``codes`` (one byte per
    part) and ``error`` (squared distance to the entries).  Each codebook
    starts as the parts of the vectors with the smallest ids.  Left out are
    vectors that are null or empty, hold null, non-finite or huge components
    (4,096 or more), or whose length differs from the first vector's or cannot be
    cut evenly.  Rows that repeat an id or a vector each count.  No usable
    vector gives an empty table and codebooks without entries.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook holds 1 to 256 entries, since a code is one byte")
    value = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    usable = vectors.where(_usable(F.col(vector_col)) & (F.size(vector_col) % parts == 0))
    order = F.col(id_col).asc_nulls_last(), "vector"
    whole = usable.select(id_col, *keep, value.alias("vector"))
    leading = whole.orderBy(*order).first()
    if leading is None:
        return whole.select(id_col, *keep, F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error")), np.empty((parts, 0, 0))
    whole = whole.where(F.size("vector") == len(leading.vector))
    first = [r.vector for r in whole.orderBy(*order).limit(entries).select("vector").collect()]
    books = np.array(first, np.float64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    table, moved = whole, None
    for _ in range(rounds):
        table = written(_assigned(table, books, moved, last=False))
        newer = _means(table, books)
        moved = (newer != books).any(2)
        books = newer
    return _assigned(table, books, moved, last=True), books
