"""Stretches of a text that repeat the same words over and over.

A *run* is a longest stretch of words with a period ``p`` (words ``p`` apart
are equal, no smaller ``p`` fits) that holds at least four periods and six
words.  Runs are found with string synchronising sets:

* For every scale ``t`` = 4, 8, 16, ... a hash of the next words selects
  positions, about two in every ``t``.  Whether a position is selected depends
  on its next ``2 t`` words alone (its context), so a run selects the same
  places in each of its periods.
* The next selected position with an equal context is then exactly one period
  away.  Each such pair proposes its distance as a period between ``t`` and
  ``2 t``, and comparing words in both directions gives the whole run.
* Regions with a period of at most a quarter of the scale would select every
  word or none.  They are known from smaller scales and leave the selection;
  periods up to four are read from direct comparisons.

Texts are joined into blocks and handled as arrays.  The words between two
texts' ends are unique, so no run crosses them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.text_arrays import mix, text_blocks

LEAST_PERIODS = 4
LEAST_WORDS = 6
#: Periods found by direct comparison; also the first scale.
SMALL = 4

_NEVER = np.uint64(2**64 - 1)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _small_periods(words: np.ndarray, p: int) -> np.ndarray:
    """Rows (start, end, p) of the stretches with smallest period ``p``."""
    equal = np.zeros(len(words) - p + 2, np.int8)
    equal[1:-1] = words[:-p] == words[p:]
    edge = np.diff(equal)
    start, end = np.flatnonzero(edge > 0), np.flatnonzero(edge < 0) + p
    long = end - start >= LEAST_PERIODS * p
    start, end = start[long], end[long]
    smaller = np.zeros(len(start), bool)
    for q in range(1, p):
        if p % q == 0:
            smaller |= np.all([words[start + k] == words[start + (k + q) % p] for k in range(p)], axis=0)
    return np.stack([start[~smaller], end[~smaller], np.full((~smaller).sum(), p)], axis=1)


def _joined(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of twice the width from those of ``width`` words."""
    return mix(hashes[:-width] * _FACTOR + hashes[width:])


def _selected(hashes: np.ndarray, scale: int, known: np.ndarray) -> np.ndarray:
    """Positions of the synchronising set: a smallest hash at either end of ``scale`` + 1 places."""
    rank = hashes >> np.uint64(1)
    periodic = known[(known[:, 2] <= scale // LEAST_PERIODS) & (known[:, 1] - known[:, 0] >= scale)]
    if len(periodic):
        border = np.zeros(len(rank) + 1, np.int64)
        np.add.at(border, periodic[:, 0], 1)
        np.add.at(border, periodic[:, 1] - scale + 1, -1)
        rank[np.cumsum(border[:-1]) > 0] = _NEVER
    n, least, width = len(rank) - scale, rank, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    first, last = rank[:n], rank[scale:]
    least = np.minimum(least[:n], last)
    return np.flatnonzero(((least == first) | (least == last)) & (least != _NEVER))


def _extent(words: np.ndarray, at: int, p: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``p`` apart are equal."""
    end, width = at, 64
    while True:
        differs = np.flatnonzero(words[end : end + width][: len(words) - p - end] != words[end + p : end + p + width])
        if len(differs) or end + width >= len(words) - p:
            end = end + int(differs[0]) if len(differs) else len(words) - p
            break
        end, width = end + width, 2 * width
    start, width = at, 64
    while start:
        low = max(0, start - width)
        differs = np.flatnonzero(words[low:start] != words[low + p : start + p])
        if len(differs):
            start = low + int(differs[-1]) + 1
            break
        start, width = low, 2 * width
    return start, end + p


def _pairs_at(words: np.ndarray, hashes: np.ndarray, contexts: np.ndarray, scale: int, known: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of the runs with periods from ``scale`` + 1 to twice ``scale``."""
    chosen = _selected(hashes, scale, known)
    context = contexts[chosen]
    order = np.argsort(context, kind="stable")
    at, following = chosen[order[:-1]], chosen[order[1:]]
    period = following - at
    near = (context[order[:-1]] == context[order[1:]]) & (period > scale) & (period <= 2 * scale)
    at, period = at[near], period[near]
    # The first pair of a run has four periods, less one scale, ahead of it.
    ahead = at + 3 * period - 2 * scale
    inside = ahead + period < len(hashes)
    at, period, ahead = at[inside], period[inside], ahead[inside]
    same = hashes[ahead] == hashes[ahead + period]
    at, period = at[same], period[same]
    found, last = [], (0, 0)
    for i in np.lexsort((at, period)):
        a, p = int(at[i]), int(period[i])
        if p == last[1] and a < last[0] - p:
            continue
        start, end = _extent(words, a, p)
        last = end, p
        if end - start >= LEAST_PERIODS * p:
            found.append((start, end, p))
    return np.array(found, np.int64).reshape(-1, 3)


def runs_in(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    ``words`` holds the word numbers (0 or more) of texts with ``sizes`` words
    one after another; starts count from the first word of the first text.
    """
    place = np.arange(len(words)) + np.repeat(np.arange(len(sizes)), sizes)
    line = np.empty(len(words) + len(sizes), np.int64)
    line[np.cumsum(sizes + 1) - 1] = -1 - np.arange(len(sizes))
    line[place] = words
    origin = np.full(len(line), -1)
    origin[place] = np.arange(len(words))
    known = np.concatenate([np.empty((0, 3), np.int64), *(_small_periods(line, p) for p in range(1, SMALL + 1) if p < len(line))])
    all_runs = [np.stack([origin[known[:, 0]], known[:, 1] - known[:, 0], known[:, 2]], axis=1)]
    hashes, width = mix(line.astype(np.uint64) * _FACTOR), 1
    scale = SMALL
    while True:
        long = sizes >= LEAST_PERIODS * (scale + 1)
        if not long.any():
            break
        while width < scale:
            hashes, width = _joined(hashes, width), 2 * width
        if not long.all():  # go on with the texts that can hold a longer period
            stay = np.repeat(long, sizes + 1)
            moved = np.cumsum(stay) - 1
            known = known[stay[known[:, 0]]]
            known[:, :2] = np.stack([moved[known[:, 0]], moved[known[:, 1] - 1] + 1], axis=1)
            line, origin, sizes = line[stay], origin[stay], sizes[long]
            hashes = hashes[stay[: len(hashes)]]
            # Windows over the end of a text hold its unique mark; the last ones are cut.
            hashes = hashes[: len(line) - width + 1]
        contexts = _joined(hashes, width)
        new = _pairs_at(line, hashes, contexts, scale, known)
        known = np.concatenate([known, new])
        all_runs.append(np.stack([origin[new[:, 0]], new[:, 1] - new[:, 0], new[:, 2]], axis=1))
        hashes, width, scale = contexts, 2 * width, 2 * scale
    runs = np.concatenate(all_runs)
    runs = runs[runs[:, 1] >= LEAST_WORDS]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_word_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every document.

    Words are separated by ASCII white space.  ``runs`` has one (start, length,
    period) per run, counted in words from 0, by start and period.
    ``collapsed`` is the text with each run cut to its first period and one
    space between words.  A null text counts as empty: no words, no runs and an
    empty ``collapsed``.  Repeated rows stay apart, and other columns are left
    out whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                data = block.data.tobytes()
                split = [data[a:b].split() for a, b in zip(block.at[:-1], block.at[1:], strict=True)]
                sizes = np.array([len(s) for s in split], np.int64)
                words = [w for s in split for w in s]
                numbers = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
                runs = runs_in(numbers, sizes)
                border = np.concatenate([[0], np.cumsum(sizes)])
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(change[:-1]) == 0
                of = np.searchsorted(border, runs[:, 0], side="right") - 1
                first = np.searchsorted(of, np.arange(len(sizes) + 1))
                collapsed = [
                    b" ".join(s if i == j else compress(s, kept[border[d] : border[d + 1]]))
                    for d, (s, i, j) in enumerate(zip(split, first[:-1], first[1:], strict=True))
                ]
                values = pa.StructArray.from_arrays(
                    [pa.array(c) for c in (runs[:, 0] - border[of], runs[:, 1], runs[:, 2])], fields=list(_RUNS.value_type)
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, len(block)), pa.array(sizes),
                        pa.ListArray.from_arrays(pa.array(first, pa.int32()), values, type=_RUNS),
                        pa.array(collapsed, pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    given = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return given.mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
