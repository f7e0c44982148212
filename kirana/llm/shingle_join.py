"""Similarity join of documents on the Jaccard index of their word shingles.

Two documents link when they share at least ``threshold`` of all shingles that
either holds.  The join is exact and never forms all pairs of a group:

1. Every text becomes a set of 64-bit shingle hashes.  Texts with equal sets
   are one class, and only classes go on.
2. *First order*: shingles by how common they are, rarest first, as counted in
   a table of fixed size.  A set of n shingles has at least
   o = ceil(threshold * n) in common with any linked set, so under any order
   that all sets follow the first shared one lies among its first n - o + 1.
   Only this prefix is compared, and a widespread passage is hardly ever in it.
3. Classes that share a prefix shingle are compared with a few pivots per shingle
   first.  Most groups of near copies become one component this way; then only
   pairs that lie in different components remain, and all of them are checked
   for which enough shingles follow the shared one in both sets.
4. Before two whole sets are intersected, the pair must also share shingles in
   the prefixes under the *second and third order*: by ascending and by
   descending hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.bitmaps import count_values, counted, is_marked, mark_values
from kirana.llm.links import component_labels
from kirana.llm.steps import written
from kirana.llm.text_arrays import find_words, hash_spans, mix, ngram_hashes, sorted_distinct, text_blocks

WORDS = 5
THRESHOLD_PERCENT = 75
#: Pivots per shingle; every class is first compared with the closest of them.
PIVOTS = 4


def _needed(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` has in common with any linked set, at least."""
    return -(-n * percent // 100)


def _prefix(n: int, percent: int) -> int:
    """Length of the part that holds the first common shingle of any linked set."""
    return min(n, n - _needed(n, percent) + 1)


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """For each text, its distinct shingle hashes in ascending (signed) order."""
    for block in text_blocks(texts):
        found = find_words(block)
        hashes = hash_spans(block.data, found.start, found.end, lower=True)
        for i in range(len(block)):
            grams = ngram_hashes(hashes[found.of[i] : found.of[i + 1]], words)
            yield sorted_distinct(grams.view(np.int64))


def _set_key(shingles: np.ndarray) -> int:
    return int(mix(np.array([shingles.view(np.uint64).sum() + np.uint64(len(shingles))]))[0].view(np.int64))


def _popularity(documents: DataFrame, words: int) -> Broadcast:
    """How often the shingles of each hash bucket occur, over all texts."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield from shingle_sets(batch.column(0), words)

    return count_values(documents.select("text"), hashes)


def _prefixes(documents: DataFrame, popularity: Broadcast, words: int, percent: int) -> DataFrame:
    """(doc_id, n, key, prefix): set size, hash of the set, its rarest shingles in order.

    Within a task only the first of equal sets carries its prefix.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, keys, heads = [], [], []
            for s in shingle_sets(batch.column(1), words):
                sizes.append(len(s))
                key = _set_key(s) if len(s) else None
                keys.append(key)
                if key is None or key in seen:
                    heads.append(s[:0])
                else:
                    seen.add(key)
                    # The sort is stable, so ties stay in the order of their hashes.
                    rarest = np.argsort(counted(popularity.value, s), kind="stable")
                    heads.append(s[rarest[: _prefix(len(s), percent)]])
            ends = np.cumsum([0, *map(len, heads)]).astype(np.int32)
            values = np.concatenate(heads) if heads else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                ],
                ["doc_id", "n", "key", "prefix"],
            )

    return documents.mapInArrow(run, "doc_id long, n long, key long, prefix array<long>")


def _shared_tokens(prefixes: DataFrame) -> DataFrame:
    """(key, n, rest, token): prefix shingles that several classes hold.

    ``rest`` counts the shingles of the set from this one on, in the order of
    the prefix: no more can be shared if this is the first shared one.
    """
    full = prefixes.where(F.size("prefix") > 0)
    shared = written(
        full.select(F.explode("prefix").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("df"))
        .where("df > 1").select("token")
    )
    marked = mark_values(shared)

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            values, at = lists.flatten().to_numpy(), lists.offsets.to_numpy()
            at = at - at[0]
            row = np.repeat(np.arange(len(batch)), np.diff(at))
            rest = batch.column(1).to_numpy()[row] - (np.arange(len(values)) - at[row])
            keep = is_marked(marked.value, values)
            out = batch.select([0, 1]).take(pa.array(row[keep]))
            yield pa.RecordBatch.from_arrays(
                [*out.columns, pa.array(rest[keep], pa.int64()), pa.array(values[keep])], ["key", "n", "rest", "token"]
            )

    # Most shingles are in one set only; they drop out before the shuffle.
    few = full.select("key", "n", "prefix").mapInArrow(possible, "key long, n long, rest long, token long")
    tokens = written(few.join(shared, "token", "left_semi").distinct())
    # Equal sets of different tasks are one class.
    several = tokens.groupBy("token").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first <> last")
    return written(tokens.join(written(several.select("token")), "token"))


def _texts_of(documents: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """(key, text): a whole compressed text of each class in ``members`` (key).

    Packed texts take a third of the room that their shingle hashes would.
    """
    marked = mark_values(members)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, seen = zstandard.ZstdCompressor(level=3), set()
        for batch in batches:
            texts = batch.column(0)
            rows = {_set_key(s): i for i, s in enumerate(shingle_sets(texts, words)) if len(s)}
            keys = np.array([k for k in rows if k not in seen], np.int64)
            keys = keys[is_marked(marked.value, keys)]
            seen.update(keys.tolist())
            packed = [pack.compress(texts[rows[k]].as_buffer()) for k in keys.tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(packed, pa.binary())], ["key", "text"])

    texts = documents.select("text").mapInArrow(run, "key long, text binary")
    return texts.join(members, "key", "left_semi").dropDuplicates(["key"])


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ``pairs`` whose sets reach the threshold."""
    pairs = written(pairs.select("a", "b"))

    def side(name: str) -> DataFrame:
        """The texts that occur on one side of a pair; the others need no shuffle."""
        marked = mark_values(pairs.select(name))

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(is_marked(marked.value, batch.column(0).to_numpy())))

        return texts.mapInArrow(keep, texts.schema).toDF(name, f"text_{name}")

    def links(x: np.ndarray, y: np.ndarray) -> bool:
        small, large = sorted((len(x), len(y)))
        if 100 * small < percent * large:
            return False
        first, last = [[part[: _prefix(len(s), percent)] for s, part in ((x, x[::k]), (y, y[::k]))] for k in (1, -1)]
        if not (_common(*first) and _common(*last)):
            return False
        both = _common(x, y)
        return 100 * both >= percent * (len(x) + len(y) - both)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()

        def shingles(packed: pa.BinaryScalar) -> np.ndarray:
            return next(shingle_sets(pa.array([unpack.decompress(packed.as_buffer())], pa.string()), words))

        last, other = None, None
        for batch in batches:
            good = []
            for i, b in enumerate(batch.column(1).to_pylist()):
                # Pairs come ordered by b, so its set serves several in a row.
                if b != last:
                    last, other = b, shingles(batch.column(3)[i])
                good.append(links(shingles(batch.column(2)[i]), other))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    full = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return full.mapInArrow(run, "a long, b long")


def _common(x: np.ndarray, y: np.ndarray) -> int:
    both = np.sort(np.concatenate([x, y]), kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))


def _pairs_with_pivots(tokens: DataFrame) -> DataFrame:
    """Each class with the pivot it shares most tokens with.

    A token's pivots are the classes that come first under a few hashes of
    their keys, so a token of any popularity adds a few pairs per class.
    """
    first = [F.min_by("key", F.xxhash64("key", F.lit(i))) for i in range(PIVOTS)]
    pivots = written(tokens.groupBy("token").agg(F.array_distinct(F.array(*first)).alias("pivots")))
    hits = (
        tokens.join(pivots, "token").select(F.col("key").alias("a"), F.explode("pivots").alias("b")).where("a <> b")
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("hits"))
    )
    return hits.groupBy("a").agg(F.max_by("b", F.struct("hits", "b")).alias("b"))


def _pairs_across(tokens: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a token but lie in different components, each once.

    Linked sets share p / (1 + p) of their summed sizes at least, so as many
    shingles must follow their first common one.
    One side leaves out the token's largest component, so a big group of near
    copies is never paired with itself.
    """
    placed = written(
        tokens.join(labels, "key", "left").select("token", "key", "n", "rest", F.coalesce("label", "key").alias("part"))
    )
    parts = placed.groupBy("token", "part").agg(F.count(F.lit(1)).alias("size"))
    largest = written(
        parts.groupBy("token")
        .agg(F.max_by("part", F.struct("size", "part")).alias("largest"), F.count(F.lit(1)).alias("parts"))
        .where("parts > 1").select("token", "largest")
    )
    rest = written(placed.join(largest, "token").where("part <> largest").drop("largest"))
    x, y = rest.alias("x"), placed.alias("y")
    return (
        x.join(y, F.expr(
            "x.token = y.token and x.part <> y.part"
            f" and 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)"
            f" and {100 + percent} * least(x.rest, y.rest) >= {percent} * (x.n + y.n)"
        ))
        .select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b"))
        .distinct()
    )


def near_copies(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    words: int = WORDS, percent: int = THRESHOLD_PERCENT,
) -> DataFrame:
    """Group documents connected by links; returns (doc_id, n_shingles, component_id).

    ``component_id`` is the smallest id reachable by links, the document's own
    included.  A text of fewer than ``words`` words is one shingle; null texts
    and texts without words have none and link with nothing.  Repeated rows
    each get a row.  A row without id is returned with its set size and the
    component of equal or linked texts that do have ids, else null.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    prefixes = written(_prefixes(docs, _popularity(docs, words), words, percent))
    info = prefixes.select("doc_id", "n", "key")

    tokens = _shared_tokens(prefixes)
    members = written(tokens.select("key").distinct())
    texts = written(_texts_of(docs, members, words))

    links = written(_verified(_pairs_with_pivots(tokens), texts, words, percent))
    labels = component_labels(links)
    more = written(_verified(_pairs_across(tokens, labels, percent), texts, words, percent))
    if not more.isEmpty():
        known = labels.select(F.col("key").alias("a"), F.col("label").alias("b"))
        labels = component_labels(known.unionByName(more))

    # Classes of one document that link with nothing need no lookup.
    classes = info.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies")
    )
    placed = written(
        classes.join(labels, "key", "left").where("copies > 1 or label is not null")
        .select("key", "least", F.coalesce("label", "key").alias("label"))
    )
    component = written(
        placed.join(placed.groupBy("label").agg(F.min("least").alias("component_id")), "label")
        .select("key", "component_id")
    )
    return info.join(component, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_per_group(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near copies: of each component the smallest id stays.

    Rows whose id is null are kept.  Rows that repeat an id are kept or
    dropped together.
    """
    groups = near_copies(documents, id_col, text_col)
    dropped = written(groups.where("component_id <> doc_id").select(F.col("doc_id").alias(id_col)))
    return documents.join(dropped, id_col, "left_anti")
