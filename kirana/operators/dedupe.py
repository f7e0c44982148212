"""Deduplication operators that keep the first (or latest) row per key.

"Keep first" needs a source order that Spark tables do not have, so every
operator takes the order column(s) explicitly.  They are written as
aggregations with ``min_by`` / ``max_by`` over a struct of the row: partial
aggregation runs before the shuffle, so a hot key (one customer, one id, one
group of copies holding a large share of all rows) is reduced inside each
map task instead of landing whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_value(order: Sequence[str] | str) -> Column:
    if isinstance(order, str):
        return F.col(order)
    return F.struct(*[F.col(c) for c in order])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | str) -> DataFrame:
    """One row per ``keys`` (nulls equal): the row that comes first in ``order``."""
    others = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*[F.col(c) for c in others]), _order_value(order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*").select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """One row per ``keys``: a row with the largest ``by`` (ties: any one)."""
    others = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(by)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*").select(*df.columns)


def drop_exact_duplicates(df: DataFrame, columns: Sequence[str], order: Sequence[str], last: str | None = None) -> DataFrame:
    """Rows unique in ``columns`` (nulls equal), keeping the first position.

    Returns ``columns`` plus the ``order`` columns of the kept row and
    ``copies``, the number of input rows the kept row stands for.  With
    ``last``, a column of that name holds the position of the last copy.
    """
    position = F.struct(*[F.col(c) for c in order])
    extra = [F.max(position).alias(last)] if last else []
    return (
        df.groupBy(*columns)
        .agg(F.min(position).alias("_first"), F.count(F.lit(1)).alias("copies"), *extra)
        .select(*columns, *[F.col(f"_first.{c}").alias(c) for c in order], "copies", *([last] if last else []))
    )
