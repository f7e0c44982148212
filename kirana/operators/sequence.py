"""Neighbouring rows of the same key in a given order, safe for hot keys.

``lag`` over ``Window.partitionBy(key)`` sorts each key in one task, so a key
holding a large share of all rows becomes one huge task.  Instead the rows are
range-partitioned on (key, order): a hot key is cut into pieces that land in
different partitions.  Within a piece ``lag`` works as usual; the first row of
a piece takes its previous value from the last row of the piece before it.
Those boundary rows form a table with at most one row per (key, partition),
which is small however the rows are spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.session import materialize


def previous_value(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    name: str = "previous",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = ``value`` of the previous row with the same ``key``.

    ``order`` must be unique within a key.  The first row of a key gets null.
    """
    spread = (
        df.repartitionByRange(num_partitions, key, *order) if num_partitions else df.repartitionByRange(key, *order)
    )
    ranged = materialize(spread.withColumn("_piece", F.spark_partition_id()))
    in_piece = Window.partitionBy(key, "_piece").orderBy(*order)
    local = ranged.withColumn("_lag", F.lag(value).over(in_piece)).withColumn(
        "_is_first", F.row_number().over(in_piece) == 1
    )
    last = ranged.groupBy(key, "_piece").agg(F.max_by(F.col(value), F.struct(*order)).alias("_last"))
    before = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_piece")))
    joined = local.join(before.select(key, "_piece", "_carry"), [key, "_piece"], "left")
    return joined.withColumn(
        name, F.when(F.col("_is_first"), F.col("_carry")).otherwise(F.col("_lag"))
    ).drop("_piece", "_lag", "_is_first", "_carry")


def latest_value(df: DataFrame, key: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name`` = the last non-null ``value`` up to and including each row of the same ``key``.

    This is an as-of join when events and the rows that look for them are put
    into one table: ``value`` is null in the latter.  The last value of each
    piece is carried into the pieces after it.
    """
    ranged = materialize(df.repartitionByRange(key, *order).withColumn("_piece", F.spark_partition_id()))
    so_far = Window.partitionBy(key, "_piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    present = F.when(F.col(value).isNotNull(), F.struct(*order))
    ends = ranged.groupBy(key, "_piece").agg(F.max_by(F.col(value), present).alias("_end"))
    earlier = Window.partitionBy(key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "_piece", F.last("_end", ignorenulls=True).over(earlier).alias("_carry"))
    return (
        ranged.withColumn(name, F.last(value, ignorenulls=True).over(so_far))
        .join(carried, [key, "_piece"]).withColumn(name, F.coalesce(name, "_carry")).drop("_piece", "_carry")
    )


def next_time(df: DataFrame, key: str, time: str, name: str) -> DataFrame:
    """Add ``name`` = the following ``time`` (a timestamp without zone) of the same ``key``, null for the last."""
    backwards = df.withColumn("_back", F.lit("1970-01-01").cast("timestamp_ntz") - F.col(time))
    return previous_value(backwards, key, ["_back"], time, name).drop("_back")
