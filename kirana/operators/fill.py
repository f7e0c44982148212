"""Filling, requiring and validating values across whole tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls in the given columns with constants, keeping column types."""
    types = dict(df.dtypes)
    cols = []
    for c in df.columns:
        if c in defaults:
            cols.append(F.coalesce(F.col(c), F.lit(defaults[c]).cast(types[c])).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def require(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a value in every listed column."""
    return df.dropna(subset=list(columns))


def impute_median(
    df: DataFrame, column: str, by: str, output_type: str | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls of ``column`` with the median of its ``by`` group.

    A group without any value takes the median of the whole column.  Medians
    are exact (the middle pair is averaged) and computed once per group by a
    hash aggregation; the per-group table joins back without a forced
    broadcast, and the overall median is a single value.  With ``within``,
    every combination of those columns takes medians of its own rows only.
    """
    out_type = output_type or dict(df.dtypes)[column]
    value = F.col(column).cast("double")
    own = [F.col(c).alias(f"_{c}") for c in within]
    medians = df.groupBy(*own, F.col(by).alias("_group")).agg(F.median(value).alias("_group_median"))
    same = df[by].eqNullSafe(medians["_group"])
    for c in within:
        same &= df[c].eqNullSafe(medians[f"_{c}"])
    filled = df.join(medians, same, "left").drop("_group", *(f"_{c}" for c in within))
    if within:
        whole = df.groupBy(*own).agg(F.median(value).alias("_whole_median"))
        same = F.lit(True)
        for c in within:
            same &= filled[c].eqNullSafe(whole[f"_{c}"])
        filled = filled.join(whole, same, "left").drop(*(f"_{c}" for c in within))
        overall = F.col("_whole_median")
    else:
        overall = F.lit(df.agg(F.median(value)).first()[0])
    return filled.withColumn(
        column,
        F.coalesce(F.col(column), F.col("_group_median").cast(out_type), overall.cast(out_type)),
    ).drop("_group_median", "_whole_median")


def split_by_references(
    df: DataFrame, references: Sequence[tuple[str, DataFrame, str]]
) -> tuple[DataFrame, DataFrame]:
    """(rows whose every reference resolves, rows with at least one that does not).

    ``references`` lists (column, parent table, parent column).  Matching
    uses semi and anti joins against the parents' distinct keys, so parent
    duplicates never multiply rows.
    """
    kept, rejected = df, None
    for col, parent, parent_col in references:
        keys = parent.select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull()).distinct()
        missing = kept.join(keys, col, "left_anti")
        kept = kept.join(keys, col, "left_semi")
        rejected = missing if rejected is None else rejected.unionByName(missing)
    if rejected is None:
        rejected = df.limit(0)
    return kept.select(*df.columns), rejected.select(*df.columns)


def running_total(
    df: DataFrame, column: str, order: Sequence[str], by: Sequence[str] = (), name: str | None = None
) -> DataFrame:
    """Add a running sum of ``column`` in ``order``, restarting per ``by`` group.

    Meant for aggregated tables (one row per month or day): without ``by``
    the window runs in a single task.
    """
    w = Window.orderBy(*order) if not by else Window.partitionBy(*by).orderBy(*order)
    w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name or f"cumulative_{column}", F.sum(column).over(w))
