"""Find benchmark questions and answers inside training documents.

All windows of ``window`` consecutive words of the benchmark items form one
Aho-Corasick automaton.  Every document is normalised the same way and scanned
once; the ends of the matches are mapped back to word numbers and to the
positions in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.llm.text_arrays import find_words, text_blocks
from kirana.session import materialize

WINDOW = 13
#: A document is contaminated from one hit word in this many words on.
MAX_WORDS_PER_HIT = 20
#: Benchmark text per automaton; a larger benchmark is scanned for in turns.
AUTOMATON_BYTES = 4 << 20

#: Separators: all ASCII characters but digits and letters.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[:128] = True
SEPARATOR[48:58] = SEPARATOR[65:91] = SEPARATOR[97:123] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_RESULT = (
    "doc_id long, n_words long, hits array<struct<first:long,last:long,from_byte:long,to_byte:long>>,"
    " items array<string>"
)


def _normalised(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> str:
    """The words in lower case with one space before each and one at the end."""
    if not len(start):
        return " "
    size = end - start + 1
    out = np.full(int(size.sum()) + 1, 32, np.uint8)
    inside = np.ones(len(out), bool)
    inside[np.cumsum(size) - size] = False
    inside[-1] = False
    base = int(start[0])
    keep = np.zeros(int(end[-1]) - base + 1, np.int8)
    keep[start - base] += 1
    keep[end - base] -= 1
    mask = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
    # Adjacent words cannot touch within one text, so the mask keeps them apart.
    out[inside] = _LOWER[data[base : base + len(mask)][mask]]
    return out.tobytes().decode("latin-1")


@lru_cache(maxsize=1)
def build_automaton(items: tuple[tuple[str | None, str | None], ...], window: int = WINDOW) -> ahocorasick.Automaton | None:
    """Automaton over all windows of the items; each window knows its item ids.

    An item with fewer words is one window; one without words has none.  A
    Python worker keeps the last automaton for its next task.
    """
    owners: dict[str, tuple[int, set[str]]] = {}
    texts = pa.array([text for _, text in items], pa.string())
    for block in text_blocks(texts):
        words = find_words(block, SEPARATOR)
        for i in range(len(block)):
            span = slice(words.of[i], words.of[i + 1])
            text = _normalised(block.data, words.start[span], words.end[span])
            space = [at for at, letter in enumerate(text) if letter == " "]
            n = len(space) - 1
            for j in range(max(1, n - window + 1) if n else 0):
                k = min(n, j + window)
                owner = owners.setdefault(text[space[j] : space[k] + 1], (k - j, set()))
                name = items[block.first + i][0]
                if name is not None:
                    owner[1].add(name)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for key, (n, names) in owners.items():
        automaton.add_word(key, (n, tuple(sorted(names))))
    automaton.make_automaton()
    return automaton


def _scan(documents: DataFrame, items: tuple[tuple[str | None, str | None], ...], window: int) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(shared.value, window)
        for batch in batches:
            n_words, all_hits, all_items = [], [], []
            for block in text_blocks(batch.column(1)):
                words = find_words(block, SEPARATOR)
                for i in range(len(block)):
                    a, b = int(words.of[i]), int(words.of[i + 1])
                    n_words.append(b - a)
                    hits: list[dict] = []
                    names: set[str] = set()
                    if automaton is not None and b > a:
                        base = int(block.at[i])
                        start, end = words.start[a:b] - base, words.end[a:b] - base
                        text = _normalised(block.data[base : int(block.at[i + 1])], start, end)
                        found = list(automaton.iter(text))
                        if found:
                            # A match ends on the space after its last word.
                            space = np.cumsum(end - start + 1)
                            last = np.searchsorted(space, [e for e, _ in found])
                            for stop, (_, (n, ids)) in zip(last.tolist(), found, strict=True):
                                names.update(ids)
                                first = stop - n + 1
                                if hits and first <= hits[-1]["last"] + 1:
                                    # Longer windows may end later yet begin earlier.
                                    while len(hits) > 1 and first <= hits[-2]["last"] + 1:
                                        hits[-2]["last"] = hits[-1]["last"]
                                        hits.pop()
                                    hits[-1]["first"] = min(first, hits[-1]["first"])
                                    hits[-1]["last"] = max(stop, hits[-1]["last"])
                                else:
                                    hits.append({"first": first, "last": stop})
                            for h in hits:
                                h["from_byte"], h["to_byte"] = int(start[h["first"]]), int(end[h["last"]])
                    all_hits.append(hits)
                    all_items.append(sorted(names))
            kind = pa.list_(pa.struct([(f, pa.int64()) for f in ("first", "last", "from_byte", "to_byte")]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(all_hits, kind), pa.array(all_items, pa.list_(pa.string()))],
                ["doc_id", "n_words", "hits", "items"],
            )

    return documents.mapInArrow(run, _RESULT)


def _benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[tuple[str | None, str | None], ...]]:
    """The stated benchmark in lists of about ``AUTOMATON_BYTES`` of text."""
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("string")).where(F.col(text_col).isNotNull())
    block, size = [], 0
    for name, text in rows.toLocalIterator():
        block.append((name, text))
        size += len(text)
        if size >= AUTOMATON_BYTES:
            yield tuple(block)
            block, size = [], 0
    yield tuple(block)


def benchmark_hits(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Per document (doc_id, n_words, n_hit, hits, items).

    ``hits`` are maximal runs of hit words as word numbers and byte positions
    in the original text; ``items`` the sorted ids found.  Null and wordless
    texts have no words and no hits.  Items without an id hit but are not
    listed.  Every row of ``documents`` gives one row.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    blocks = list(_benchmark_blocks(benchmark, item_col, item_text_col))
    found = _scan(docs, blocks[0], window)
    if len(blocks) > 1:
        # Several automata: one row per document and block, merged by row.
        keyed = docs.withColumn("doc_id", F.monotonically_increasing_id())
        names = docs.select("doc_id", F.monotonically_increasing_id().alias("row"))
        parts = None
        for block in blocks:
            part = _scan(keyed, block, window)
            parts = part if parts is None else parts.unionByName(part)
        merged = parts.groupBy(F.col("doc_id").alias("row")).agg(
            F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        found = names.join(merged, "row").drop("row")
    reach = F.aggregate(
        "hits", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("last")),
        lambda s, h: F.struct(
            (s["n"] + F.greatest(F.lit(0), h["last"] - F.greatest(s["last"], h["first"] - 1))).cast("long").alias("n"),
            F.greatest(s["last"], h["last"]).alias("last"),
        ),
        lambda s: s["n"],
    )
    return found.select("doc_id", "n_words", reach.alias("n_hit"), "hits", "items")


def contaminated() -> Column:
    """True where a result row of :func:`benchmark_hits` counts as contaminated."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * MAX_WORDS_PER_HIT >= F.col("n_words"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that are not contaminated; rows without id are kept."""
    bad = benchmark_hits(documents, benchmark, id_col=id_col, text_col=text_col).where(contaminated())
    return documents.join(materialize(bad.select(F.col("doc_id").alias(id_col)).distinct()), id_col, "left_anti")
