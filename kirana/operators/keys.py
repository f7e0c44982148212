"""Dense, ordered surrogate keys and source positions without a global window.

``row_number()`` over an unpartitioned window moves the whole table into one
task.  Instead the rows are range-partitioned on the order columns (so a hot
value of a leading column is split across partitions), sorted within each
partition and numbered locally with ``monotonically_increasing_id``, whose
upper bits hold the partition index and lower bits the position inside it.
The numbered table is checkpointed, so sampled range bounds cannot move if a
stage is recomputed.  Partition sizes form a tiny table (one row per
partition) whose running sum gives each partition's offset; it is broadcast,
its size being bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.session import materialize

_LOW_BITS = (1 << 33) - 1


def _order_exprs(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _prefix_sums(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str,
    weight: str | None,
    num_partitions: int | None,
) -> DataFrame:
    """Add ``name`` = total weight of the rows before each row in ``order``."""
    cols = _order_exprs(order)
    # Without an explicit count, adaptive execution may merge neighbouring
    # range partitions; merged partitions stay in order, so numbering holds.
    spread = df.repartitionByRange(num_partitions, *cols) if num_partitions else df.repartitionByRange(*cols)
    ranged = (
        spread
        .sortWithinPartitions(*cols)
        .withColumn("_kid", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged).withColumn("_kpart", F.shiftright("_kid", 33))
    if weight is None:
        local = ranged.withColumn("_klocal", F.col("_kid").bitwiseAND(F.lit(_LOW_BITS)))
        sizes = ranged.groupBy("_kpart").agg(F.count(F.lit(1)).alias("_kn"))
    else:
        in_part = Window.partitionBy("_kpart").orderBy("_kid").rowsBetween(Window.unboundedPreceding, -1)
        local = ranged.withColumn("_klocal", F.coalesce(F.sum(weight).over(in_part), F.lit(0)))
        sizes = ranged.groupBy("_kpart").agg(F.sum(weight).alias("_kn"))
    offsets = sizes.select(
        F.col("_kpart").alias("_opart"),
        F.coalesce(
            F.sum("_kn").over(Window.orderBy("_kpart").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_koff"),
    )
    keyed = local.join(F.broadcast(offsets), local["_kpart"] == offsets["_opart"])
    return keyed.withColumn(name, (F.col("_koff") + F.col("_klocal")).cast("bigint")).drop(
        "_kid", "_kpart", "_opart", "_koff", "_klocal"
    )


def assign_dense_keys(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str,
    start: int | Column = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order``.

    Rows that tie on ``order`` get distinct keys in an unspecified order; pass
    a unique order when the numbering must be reproducible.  ``start`` may be
    a column holding one value (for example the current maximum key plus one).
    """
    out = _prefix_sums(df, order, "_kbefore", None, num_partitions)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return out.withColumn(name, (start_col + F.col("_kbefore")).cast("bigint")).drop("_kbefore")


def rows_before(df: DataFrame, order: Sequence[str], name: str = "rows_before") -> DataFrame:
    """Distinct ``order`` values of ``df`` with the number of rows strictly before.

    Copies (rows equal in ``order``) share one position; they are collapsed by
    a partial aggregation first, so even a huge group of copies stays one row.
    """
    weights = df.groupBy(*order).agg(F.count(F.lit(1)).alias("_w"))
    return _prefix_sums(weights, order, name, "_w", None).drop("_w")


def rows_before_in_files(
    df: DataFrame, targets: DataFrame, file_col: str = "file_name", line_col: str = "line_no",
    name: str = "rows_before", block: int = 10_000,
) -> DataFrame:
    """:func:`rows_before` for the positions in ``targets`` only.

    Rows are counted per block of ``block`` lines.  Before a position lie all
    earlier files, the earlier blocks of its file, and the smaller lines of its
    own block, the only ones that are ranked.
    """
    at = F.floor(F.col(line_col) / block).alias("_block")
    counted = df.groupBy(file_col, at).agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.unboundedPreceding, -1)
    in_file = Window.partitionBy(file_col).orderBy("_block").rowsBetween(*earlier)
    files = counted.groupBy(file_col).agg(F.sum("_n").alias("_n")).select(
        file_col, F.coalesce(F.sum("_n").over(Window.orderBy(file_col).rowsBetween(*earlier)), F.lit(0)).alias("_files")
    )
    blocks = counted.select(file_col, "_block", F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_blocks"))
    wanted = targets.select(file_col, line_col, at).distinct()
    lines = (
        df.select(file_col, line_col, at).join(wanted.select(file_col, "_block").distinct(), [file_col, "_block"], "left_semi")
        .groupBy(file_col, "_block", line_col).agg(F.count(F.lit(1)).alias("_n"))
    )
    in_block = Window.partitionBy(file_col, "_block").orderBy(line_col).rowsBetween(*earlier)
    ranked = lines.select(file_col, line_col, F.coalesce(F.sum("_n").over(in_block), F.lit(0)).alias("_lines"))
    return (
        wanted.join(ranked, [file_col, line_col]).join(blocks, [file_col, "_block"]).join(files, file_col)
        .select(file_col, line_col, (F.col("_files") + F.col("_blocks") + F.col("_lines")).alias(name))
    )


def next_key(df: DataFrame, key: str) -> int:
    """One more than the largest key of ``df`` (1 for an empty table)."""
    current = df.agg(F.max(key)).first()[0]
    return int(current or 0) + 1
