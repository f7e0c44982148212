"""Token ids of a corpus in a compact, byte-aligned file format.

A store is a folder of Parquet files whose rows are *blocks* of consecutive
documents in ascending id order.  Within a block, ids are replaced by their
frequency rank, so common tokens take one byte and rare ones two to four:

* ``ranks``: the block's distinct ids, most frequent first (unsigned 32 bit);
* ``control``: two bits per token, its number of bytes less one, four to a byte;
* ``data``: the ranks in little-endian order with just these bytes;
* ``doc_ids`` and ``lengths``: the documents and their numbers of tokens;
* ``part``, ``block``: place of the block in the whole order.

Control bytes are apart from the data, so a reader finds all token borders
with one table lookup per control byte and one running sum.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.text_arrays import text_blocks

END_ID = 2
#: Tokens per block; a longer document is a block of its own.
BLOCK_TOKENS = 2_000_000
#: Text chunks whose tokens a Python worker remembers.
REMEMBERED = 800_000

_LENGTHS = np.array([[(c >> (2 * k)) % 4 + 1 for k in range(4)] for c in range(256)], np.uint8)

_BLOCK = (
    "part int, block int, doc_ids array<long>, lengths array<long>, ranks binary, control binary, data binary"
)


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ranks, control, data) of the ids; ties in frequency go to the smaller id."""
    counts = np.bincount(ids)
    distinct = np.flatnonzero(counts)
    order = np.argsort(-counts[distinct], kind="stable")
    rank = np.empty(len(counts), np.uint32)
    rank[distinct[order]] = np.arange(len(order), dtype=np.uint32)
    values = rank[ids]
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    quads = np.zeros(-(-len(extra) // 4) * 4, np.uint8)
    quads[: len(extra)] = extra
    control = (quads.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[used]
    return distinct[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack(ranks: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`pack` was given."""
    size = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n].astype(np.int64)
    end = np.cumsum(size)
    start = end - size
    octets = np.frombuffer(data, np.uint8)
    values = octets[start].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(size > k)
        values[longer] |= octets[start[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(ranks, "<u4")[values]


class _Encoder:
    """Encodes texts with the tokenizers library, each distinct chunk once.

    Texts are cut at single spaces between other characters.  The tokenizer's
    own pre-tokenizer always splits there, so the chunks give the same ids as
    the whole text.  For the same reason new chunks are joined and encoded
    together; the numbers of bytes of the tokens tell where each chunk ends.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        # A byte-level vocabulary writes every byte as one character.
        self.size = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.size[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(f.ids, "<u4") for f in found]

    def _learn(self, chunks: list[str]) -> None:
        """Remember the ids of chunks that each begin with a single space and end with another character."""
        ids = self._ids(["".join(chunks)])[0]
        ends = np.cumsum(self.size[ids])
        border = np.cumsum([len(c.encode()) for c in chunks])
        last = np.searchsorted(ends, border)
        if not len(ids) or ends[-1] != border[-1] or (ends[last] != border).any():
            raise ValueError("the tokenizer must be byte-level and split words at spaces")
        data, stop = ids.tobytes(), (4 * (last + 1)).tolist()
        self.known.update(zip(chunks, map(data.__getitem__, map(slice, [0, *stop[:-1]], stop)), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        cut = [_chunks(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set().union(*cut).difference(self.known)
        joined = [c for c in new if c[0] == " " and not c[1:2].isspace() and not c[-1].isspace()]
        for i in range(0, len(joined), 4096):
            self._learn(joined[i : i + 4096])
        other = list(new.difference(joined))
        for i in range(0, len(other), 4096):
            part = other[i : i + 4096]
            self.known.update(zip(part, (ids.tobytes() for ids in self._ids(part)), strict=True))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), "<u4") for chunks in cut]


#: White space that can stand next to a space, apart from line breaks.
_RARE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]


def _chunks(text: str) -> list[str]:
    parts = text.split(" ")
    if parts[0] and parts[-1] and not any(map(text.__contains__, ("  ", " \n", "\n ", *_RARE))):
        return [parts[0], *(" " + p for p in parts[1:])]
    out = [parts[0]] if parts[0] else []
    whole = bool(parts[0]) and not parts[0][-1].isspace()
    for part in parts[1:]:
        # Next to other white space, a space is left inside its chunk.
        if part and not part[0].isspace() and (whole or not out):
            out.append(" " + part)
        elif out:
            out[-1] += " " + part
        else:
            out.append(" " + part)
        whole = bool(part) and not part[-1].isspace()
    return out


@lru_cache(maxsize=1)
def _encoder(definition: str) -> _Encoder:
    """Kept by the Python worker for its next task."""
    return _Encoder(definition)


def write_tokens(
    documents: DataFrame, tokenizer_file: str, path: str, id_col: str = "doc_id", text_col: str = "text",
    end_id: int = END_ID,
) -> None:
    """Encode every text, end it with ``end_id`` and write the store to ``path``.

    Null texts count as empty.  Rows without id come first; rows that repeat
    an id stay apart, in no fixed order.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        encoder = _encoder(definition.value)
        names: list[int | None] = []
        waiting: list[np.ndarray] = []
        size = 0

        def block() -> pa.RecordBatch:
            columns = [part], [number], [names], [[len(x) for x in waiting]], *([x] for x in pack(np.concatenate(waiting)))
            kinds = pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["part", "block", "doc_ids", "lengths", "ranks", "control", "data"],
            )

        for batch in batches:
            ids = batch.column(0).to_pylist()
            for texts in text_blocks(batch.column(1)):
                data = texts.data.tobytes()
                found = encoder.encode([data[a:b].decode() for a, b in zip(texts.at[:-1], texts.at[1:], strict=True)])
                for i, tokens in enumerate(found, texts.first):
                    if size and size + len(tokens) >= BLOCK_TOKENS:
                        yield block()
                        names, waiting, size, number = [], [], 0, number + 1
                    names.append(ids[i])
                    waiting.append(np.append(tokens, np.uint32(end_id)))
                    size += len(tokens) + 1
        if names:
            yield block()

    given = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = given.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # The blocks are packed already.
    ordered.mapInArrow(run, _BLOCK).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) from a store.

    ``start`` counts the ids of all documents before; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    stored = spark.read.schema(_BLOCK).parquet(path)
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    sizes = stored.select("part", "block", total.alias("n"))
    # One row per part of the store, a number that Spark's partitions bound.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier")
    )
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("within", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(parts, "part").select(
        "part", "block", (F.col("earlier") + F.col("within")).alias("start")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, names, lengths, ranks, control, data = (batch.column(i)[row].as_py() for i in range(6))
                end = np.cumsum(lengths)
                ids = unpack(ranks, control, data, int(end[-1])).astype("<u4")
                each = [x.tobytes() for x in np.split(ids, end[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names, pa.int64()), pa.array(start + end - lengths, pa.int64()), pa.array(lengths, pa.int64()),
                        pa.array([zlib.crc32(x) for x in each], pa.int64()), pa.array(each, pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                )

    blocks = stored.join(F.broadcast(offsets), ["part", "block"]).select("start", "doc_ids", "lengths", "ranks", "control", "data")
    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
