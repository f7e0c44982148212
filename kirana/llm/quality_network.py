"""Document quality from random-indexing word vectors and a small network.

Every word belongs to one of ``BUCKETS`` hash buckets and one of 256 shapes
(which kinds of characters it has, and whether it repeats the word before).
Each bucket and shape has a fixed random sparse vector; its word vector is the
sum of the random vectors of its neighbours over the whole corpus, summed by
Spark.  A document is the mean of its words' vectors.  A two-layer network
trained on labelled documents scores it, and a temperature fitted on rows that
training did not see makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.llm.text_arrays import TextBlock, find_words, hash_spans, text_blocks

BUCKETS = 4096
SHAPES = 256
DIMENSIONS = 32
REACH = 2
#: Labelled rows that the network is trained on, at most; those first by hash.
TRAINING_ROWS = 8000
HIDDEN = 24
STEPS = 400
GOOD_FROM = 0.7

_UNITS = BUCKETS + SHAPES
_ROWS_PER_BLOCK = 256


def _index_vectors() -> np.ndarray:
    """Sparse random vectors: four entries of +1 or -1 each."""
    rng = np.random.default_rng(20)
    out = np.zeros((_UNITS, DIMENSIONS), np.float32)
    for row in out:
        row[rng.choice(DIMENSIONS, 4, replace=False)] = rng.choice([-1, 1], 4)
    return out


_INDEX = _index_vectors()

#: Kinds of bytes as bits: lower case or beyond ASCII, upper case, digits,
#: sentence marks, exclamation marks, symbols, other.
_KIND = np.full(256, 1, np.uint8)
_KIND[:128] = 64
_KIND[97:123] = 1
_KIND[65:91] = 2
_KIND[48:58] = 4
_KIND[list(b".,;:'\"?-")] = 8
_KIND[ord("!")] = 16
_KIND[list(b"#*$%&|<>")] = 32
_KIND[[9, 10, 11, 12, 13, 32]] = 0


def _units(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and shape of every word, and the borders of each text's words."""
    words = find_words(block)
    if not len(words):
        return np.empty(0, np.int64), np.empty(0, np.int64), words.of
    hashes = hash_spans(block.data, words.start, words.end, lower=True)
    shape = np.bitwise_or.reduceat(_KIND[block.data], words.start).astype(np.int64)
    shape[1:][hashes[1:] == hashes[:-1]] |= 128
    return (hashes >> np.uint64(52)).astype(np.int64), shape + BUCKETS, words.of


def word_vectors(documents: DataFrame, text_col: str = "text") -> np.ndarray:
    """Unit-length vector of every bucket and shape, from all texts.

    Each task sums its own matrix of fixed size; Spark adds them up in blocks
    of rows, as a stream.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((_UNITS, DIMENSIONS))
        for batch in batches:
            for block in text_blocks(batch.column(0), 1 << 19):
                bucket, shape, of = _units(block)
                if not len(bucket):
                    continue
                text = np.repeat(np.arange(len(block)), np.diff(of))
                own = _INDEX[bucket] + _INDEX[shape]
                near = np.zeros_like(own)
                for k in range(1, REACH + 1):
                    same = (text[k:] == text[:-k])[:, None]
                    near[k:] += own[:-k] * same
                    near[:-k] += own[k:] * same
                for units in (bucket, shape):
                    for d in range(DIMENSIONS):
                        total[:, d] += np.bincount(units, near[:, d], _UNITS)
        yield _blocks({i: total[i * _ROWS_PER_BLOCK : (i + 1) * _ROWS_PER_BLOCK] for i in range(_UNITS // _ROWS_PER_BLOCK)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, values in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                part = np.frombuffer(values.as_buffer()).reshape(-1, DIMENSIONS)
                sums[i] = sums[i] + part if i in sums else part
        yield _blocks(sums)

    schema = "block int, total binary"
    each = documents.select(F.col(text_col).cast("string").alias("text")).mapInArrow(collect, schema)
    summed = each.repartition("block").mapInArrow(add, schema)
    out = np.zeros((_UNITS, DIMENSIONS))
    for row in summed.collect():
        out[row.block * _ROWS_PER_BLOCK : (row.block + 1) * _ROWS_PER_BLOCK] += np.frombuffer(row.total).reshape(-1, DIMENSIONS)
    return (out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _blocks(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(parts), pa.int32()), pa.array([x.tobytes() for x in parts.values()], pa.binary())], ["block", "total"]
    )


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of the buckets, and of the shapes, of each text; zeros without words."""
    out = [np.empty((0, 2 * DIMENSIONS), np.float32)]
    for block in text_blocks(texts, 1 << 19):
        bucket, shape, of = _units(block)
        found = np.zeros((len(block), 2 * DIMENSIONS), np.float32)
        full = np.flatnonzero(np.diff(of))
        if len(full):
            sums = np.add.reduceat(np.hstack([vectors[bucket], vectors[shape]]), of[full], axis=0)
            found[full] = sums / np.diff(of)[full, None]
        out.append(found)
    return np.concatenate(out)


@dataclass
class Network:
    """Two layers over standardised inputs; ``temperature`` divides the output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return (np.tanh(((x - self.mean) / self.scale) @ a + b) @ c + d)[:, 0]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -60, 60)))


def train(x: np.ndarray, y: np.ndarray) -> Network:
    """Adam on the cross-entropy of four fifths of the rows; the rest sets the temperature."""
    rng = np.random.default_rng(7)
    x, y = x.astype(float), y.astype(float)
    held = np.arange(len(y)) % 5 == 4
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, (HIDDEN, 1)), np.zeros(1)]
    if not len(y):
        return Network(np.zeros(x.shape[1]), np.ones(x.shape[1]), [w * 0 for w in weights])
    net = Network(x.mean(0), x.std(0) + 1e-3, weights)
    z, t = (x[~held] - net.mean) / net.scale, y[~held]
    slow, fast = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        a, b, c, d = weights
        h = np.tanh(z @ a + b)
        gap = (1 / (1 + np.exp(-np.clip(h @ c + d, -60, 60))) - t[:, None]) / len(t)
        back = gap @ c.T * (1 - h * h)
        for w, g, m, v in zip(weights, (z.T @ back, back.sum(0), h.T @ gap, gap.sum(0)), slow, fast, strict=True):
            g = g + 1e-4 * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if held.any():
        raw, t = net.logits(x[held]), y[held]
        loss = {k: np.logaddexp(0, np.where(t > 0.5, -raw, raw) / k).mean() for k in (0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0)}
        net.temperature = min(loss, key=loss.get)
    return net


def fit_network(documents: DataFrame, labels: DataFrame, vectors: np.ndarray, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Network:
    """Train on at most ``TRAINING_ROWS`` of the given ``labels`` (id, 0 or 1)."""
    sample = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_label").limit(TRAINING_ROWS)
    )
    shared = documents.sparkSession.sparkContext.broadcast(vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pool(batch.column(2), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([r.tobytes() for r in x], pa.binary())], ["i", "y", "x"])

    # The sample is bounded by TRAINING_ROWS.
    texts = documents.select(F.col(id_col).alias("_own"), F.col(text_col).cast("string").alias("_text"))
    rows = texts.join(F.broadcast(sample), F.col("_own") == F.col("_id")).select(
        F.col("_id").cast("long"), "_label", "_text"
    ).mapInArrow(run, "i long, y double, x binary").toArrow().sort_by("i")
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, 2 * DIMENSIONS)
    return train(x, rows["y"].to_numpy())


def score_quality(
    documents: DataFrame, vectors: np.ndarray, network: Network, id_col: str = "doc_id", text_col: str = "text",
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """(doc_id, any ``extra`` columns, score) for every row; null texts count as empty."""
    extra = extra or {}
    shared = documents.sparkSession.sparkContext.broadcast((vectors, network))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, texts = batch.columns
            scores = shared.value[1].scores(pool(texts, shared.value[0]))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores)], [*batch.schema.names[:-1], "score"])

    given = documents.select(
        F.col(id_col).cast("long").alias("doc_id"), *(c.alias(k) for k, c in extra.items()), F.col(text_col).cast("string").alias("text")
    )
    return given.mapInArrow(run, given.drop("text").schema.add("score", "double"))


def keep_good(documents: DataFrame, vectors: np.ndarray, network: Network, text_col: str = "text") -> DataFrame:
    """The rows that score at least ``GOOD_FROM``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast((vectors, network))
    at = documents.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value[1].scores(pool(batch.column(at), shared.value[0])) >= GOOD_FROM))

    return documents.mapInArrow(run, documents.schema)
