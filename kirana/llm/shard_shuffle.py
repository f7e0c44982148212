"""Shuffled shards of a stored table, with every row's place computable.

Rows are numbered by their position in the table: files in path order, rows in
file order.  A Feistel network permutes these numbers (cycle walking keeps
them below the number of rows), so row ``r`` goes to place ``p = permute(r)``,
which is shard ``p % shards`` and slot ``p // shards``.  The same table, seed
and number of shards always give the same shuffle, whatever the cluster does,
and :func:`rows_at` tells which row stands at a place without reading anything.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.llm.text_arrays import mix

FEISTEL_ROUNDS = 6
#: Rows per output file; a shard is a folder of files in slot order.
ROWS_PER_FILE = 100_000
#: A table of more files joins their offsets by a shuffle instead of a broadcast.
BROADCAST_FILES = 500_000


def _network(n: int, seed: int) -> tuple[np.uint64, np.ndarray]:
    """Bits of half a number and the round keys; the network covers 0 to 4**bits - 1 >= n - 1."""
    bits = max(1, ((n - 1).bit_length() + 1) // 2)
    keys = mix(np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64) + mix(np.array([seed % 2**64], np.uint64)))
    return np.uint64(bits), keys


def _walk(numbers: np.ndarray, n: int, step) -> np.ndarray:
    """Apply ``step`` to each number until it is below ``n`` again."""
    out = step(numbers.astype(np.uint64))
    outside = np.flatnonzero(out >= n)
    while len(outside):
        out[outside] = step(out[outside])
        outside = outside[out[outside] >= n]
    return out.astype(np.int64)


def permute(rows: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Place of each row number in a seeded permutation of 0 to n - 1."""
    bits, keys = _network(n, seed)
    mask = (np.uint64(1) << bits) - np.uint64(1)

    def step(x: np.ndarray) -> np.ndarray:
        left, right = x >> bits, x & mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & mask)
        return left << bits | right

    return _walk(rows, n, step)


def rows_at(places: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Row number at each place: the inverse of :func:`permute`."""
    bits, keys = _network(n, seed)
    mask = (np.uint64(1) << bits) - np.uint64(1)

    def step(x: np.ndarray) -> np.ndarray:
        left, right = x >> bits, x & mask
        for key in keys[::-1]:
            left, right = right ^ (mix(left + key) & mask), left
        return left << bits | right

    return _walk(places, n, step)


def write_shards(
    spark: SparkSession, source: str, target: str, shards: int = 8, seed: int = 0, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write the Parquet table at ``source`` to ``target`` as shuffled shards.

    Shard sizes differ by one row at most and slots have no gaps.  Every row is
    kept as it is, nulls and repeated rows included; rows with equal content
    may part.  A column named ``shard`` or ``slot`` is replaced.  An empty
    table gives empty shards.  The texts are shuffled once.
    """
    table = spark.read.parquet(source)
    # One row per file, like the file list from which Spark plans the scan.
    counts = table.groupBy(F.col("_metadata.file_path").alias("path")).count().orderBy("path").collect()
    ends = [0, *accumulate(r["count"] for r in counts)]
    n = ends[-1]
    first_rows = spark.createDataFrame(
        [(r["path"], before) for r, before in zip(counts, ends, strict=False)], "_path string, _first long"
    )
    if len(counts) <= BROADCAST_FILES:
        first_rows = F.broadcast(first_rows)

    @F.pandas_udf("long")
    def place(rows: pd.Series) -> pd.Series:
        return pd.Series(permute(rows.to_numpy(), n, seed))

    columns = [c for c in table.columns if c.lower() not in ("shard", "slot")]
    row = F.struct(*(F.col(f"`{c}`") for c in columns)).alias("_row")
    numbered = table.select(row, F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_index"))
    placed = numbered.join(first_rows, "_path").select("_row", place(F.col("_first") + F.col("_index")).alias("_place"))
    files = max(1, -(-n // (shards * rows_per_file)))
    sorted_rows = (
        placed.select("_row", (F.col("_place") % shards).cast("int").alias("shard"), F.floor(F.col("_place") / shards).alias("slot"))
        .repartitionById(shards * files, (F.col("shard") * files + F.floor(F.col("slot") / rows_per_file)).cast("int"))
        .sortWithinPartitions("shard", "slot")
    )
    sorted_rows.select("_row.*", "slot", "shard").write.partitionBy("shard").parquet(target)


def read_shards(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rows of the shards that were written from ``source``, with ``shard`` and ``slot``."""
    given = [f for f in spark.read.parquet(source).schema.fields if f.name.lower() not in ("shard", "slot")]
    place = [T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())]
    return spark.read.schema(T.StructType(given + place)).parquet(target)
