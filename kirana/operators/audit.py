"""Table rules checked as data: required columns, unique keys, references, lengths.

Parquet tables do not enforce constraints, so rules are audited instead.  The
result is one row per rule with the number of rows breaking it; rules with
no violation are listed with 0.  Not-null and length rules of a table are
computed in one aggregation; a unique rule is a grouped count (partial
aggregation keeps a hot value cheap); a reference rule is an anti join
against the parent's keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class TableRules:
    not_null: Sequence[str] = ()
    unique: Sequence[Sequence[str]] = ()
    references: Sequence[tuple[str, DataFrame, str, str]] = ()  # (column, parent, parent column, parent name)
    max_length: dict[str, int] = field(default_factory=dict)


def check_constraints(table: str, df: DataFrame, rules: TableRules) -> list[DataFrame]:
    """Violation counts for every rule of one table.

    Each frame has table_name, rule, columns and violations.
    """
    out: list[DataFrame] = []

    def row(rule: str, columns: str, value) -> DataFrame:
        return value.select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(columns).alias("columns"),
            F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations"),
        )

    checks = [("not_null", c, F.count_if(F.col(c).isNull())) for c in rules.not_null]
    checks += [("max_length", c, F.count_if(F.length(c) > n)) for c, n in rules.max_length.items()]
    if checks:
        # All counts come from one scan, as one row that is turned into one row per rule.
        found = [
            F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(c).alias("columns"), n.alias("violations"))
            for rule, c, n in checks
        ]
        out.append(df.agg(F.array(*found).alias("found")).select(F.inline("found")))
    for cols in rules.unique:
        present = df
        if len(cols) == 1:
            present = df.where(F.col(cols[0]).isNotNull())
        counts = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        out.append(row("unique", ",".join(cols), counts.agg(F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("v"))))
    for col, parent, parent_col, _name in rules.references:
        keys = parent.select(F.col(parent_col).alias(col))
        orphans = df.join(keys, col, "left_anti")
        out.append(row("references", col, orphans.agg(F.count(F.lit(1)).alias("v"))))
    return out


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result
