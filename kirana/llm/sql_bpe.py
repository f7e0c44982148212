"""Byte-level BPE encoding and decoding with recursive DuckDB queries.

Inside each Spark task the distinct words of the texts become token-position
rows.  A recursive query joins neighbouring tokens with the merge table and
contracts every word's leftmost pair of lowest rank, until no pair is left.
Decoding joins ids with the vocabulary and aggregates the pieces in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.text_arrays import text_blocks

#: Words are split off before merging; merges never cross a word.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: New words per recursive query, in bytes, and remembered words per task.
QUERY_BYTES = 1 << 20
REMEMBERED = 300_000

_POSITIONS = 1 << 32

ENCODE = f"""
with recursive step(word, spot, token, done) as (
    select word, spot, token, false from letters
    union all (
        with pair as (
            select word, spot, token, lead(token) over w as follower, lag(spot) over w as before
            from step where not done window w as (partition by word order by spot)
        ),
        ranked as (
            select pair.*, merged from pair left join merges
            on merges.pair = pair.token::bigint * 16777216 + pair.follower
        ),
        best as (select word, min(merged::bigint * {_POSITIONS} + spot) as first from ranked group by word)
        select word, spot,
            case when spot = first % {_POSITIONS} then (first // {_POSITIONS})::int else token end,
            first is null
        from ranked join best using (word)
        where first is null or before is null or before <> first % {_POSITIONS}
    )
)
select word, token from step where done order by word, spot
"""

DECODE = """
select text, string_agg(piece, '' order by spot) as bytes
from ids join vocabulary using (token) group by text order by text
"""


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Ranks from lines of base64 token and number."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class SqlBpe:
    """The merge table and vocabulary of one rank file in an in-process DuckDB."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        halves = [
            (ranks[t[:i]] * 16777216 + ranks[t[i:]], rank)
            for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        ]
        pairs = np.array(halves, np.int64).reshape(-1, 2)
        self._table("merges", pair=pairs[:, 0], merged=pairs[:, 1].astype(np.int32))
        # One character per byte, so that pieces of broken UTF-8 can be joined.
        self._table("vocabulary", token=np.array(list(ranks.values()), np.int32), piece=[t.decode("latin-1") for t in ranks])
        self.letters = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}
        self.decoded: dict[bytes, bytes] = {}

    def _table(self, name: str, **columns: object) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"create or replace table {name} as select * from given")
        self.db.unregister("given")

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        data = [w.encode() for w in words]
        size = np.array([len(w) for w in data])
        word = np.repeat(np.arange(len(data), dtype=np.int32), size)
        at = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
        self._table("letters", word=word, spot=at, token=self.letters[np.frombuffer(b"".join(data), np.uint8)])
        out = self.db.sql(ENCODE).to_arrow_table()
        counts = np.bincount(out["word"].to_numpy(), minlength=len(words))
        return np.split(out["token"].to_numpy().astype(np.uint32), np.cumsum(counts)[:-1])

    def decode(self, texts: list[np.ndarray]) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        size = np.array([len(t) for t in texts], np.int64)
        text = np.repeat(np.arange(len(texts)), size)
        token = np.concatenate([np.empty(0, np.uint32), *texts]).astype(np.int32)
        self._table("ids", text=text, spot=np.arange(len(text)), token=token)
        found = dict(self.db.sql(DECODE).fetchall())
        return [found.get(i, "").encode("latin-1") for i in range(len(texts))]

    def learn(self, words: set[str]) -> None:
        """Encode the words not seen yet and decode their ids again."""
        if len(self.known) > REMEMBERED:
            # Words in use are likely to come again.
            self.known = {w: self.known[w] for w in words if w in self.known}
            self.decoded = {ids: self.decoded[ids] for ids in self.known.values()}
        new = [w for w in words if w not in self.known]
        i = 0
        while i < len(new):
            size, j = 0, i
            while j < len(new) and (j == i or size + len(new[j]) <= QUERY_BYTES):
                size += len(new[j])
                j += 1
            tokens = self._encode_words(new[i:j])
            for word, ids, back in zip(new[i:j], tokens, self.decode(tokens), strict=True):
                self.known[word] = key = ids.astype("<u4").tobytes()
                self.decoded[key] = back
            i = j


@lru_cache(maxsize=1)
def _words_in_use(lines: bytes) -> dict[str, tuple[bytes, bytes]]:
    """Latest words with their ids and decoded bytes, kept by the Python worker for its next task."""
    return {}


def encode_documents(
    documents: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = PATTERN,
) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) for every row.

    ``ids`` are the tokens as little-endian unsigned 32-bit integers and
    ``decoded`` the bytes they stand for.  Null texts count as empty and have
    no tokens.  ``rank_file`` is read by the driver and broadcast.
    """
    with open(rank_file, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, split = SqlBpe(read_ranks(ranks.value.splitlines())), regex.compile(pattern)
        in_use, latest = _words_in_use(ranks.value), set()
        for word, (key, back) in in_use.items():
            bpe.known[word], bpe.decoded[key] = key, back
        for batch in batches:
            row = 0
            for block in text_blocks(batch.column(1)):
                data = block.data.tobytes()
                texts = [split.findall(data[a:b].decode()) for a, b in zip(block.at[:-1], block.at[1:], strict=True)]
                latest = set().union(*texts)
                bpe.learn(latest)
                ids = [list(map(bpe.known.__getitem__, words)) for words in texts]
                whole = [b"".join(x) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(block)), pa.array([len(x) // 4 for x in whole], pa.int64()),
                        pa.array(whole, pa.binary()),
                        pa.array([b"".join(map(bpe.decoded.__getitem__, x)) for x in ids], pa.binary()),
                    ],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )
                row += len(block)
        # The Python worker lives on for other work: leave it only the words of the last
        # block, no tables and no reserved memory.
        if latest:
            in_use.clear()
            in_use.update((w, (bpe.known[w], bpe.decoded[bpe.known[w]])) for w in latest)
        bpe.db.close()
        del bpe
        pa.default_memory_pool().release_unused()

    given = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return given.mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded binary")
