"""Connected components of a graph given as links between long keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.steps import written


def _roots(parents: DataFrame) -> DataFrame:
    """(key, label) from (key, parent): follow parents up to a key without one.

    Every key takes its parent's parent at once, so chains halve per step.
    """
    current = parents.select("key", F.col("parent").alias("label"))
    while True:
        up = current.select(F.col("key").alias("label"), F.col("label").alias("upper"))
        current = written(
            current.join(up, "label", "left").select(
                "key", F.coalesce("upper", "label").alias("label"), F.col("upper").isNotNull().alias("moved")
            )
        )
        done = current.where("moved").isEmpty()
        current = current.drop("moved")
        if done:
            return current


def component_labels(links: DataFrame) -> DataFrame:
    """(key, label) for every key in ``links`` (a, b): one common label per component.

    The label is a key of the component.  Each round hangs every key on its
    smallest neighbour if that is smaller, replaces the ends of all links by
    their roots and goes on with the links that still join different roots.
    """
    edges = written(links.where("a <> b").select("a", "b"))
    placed = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("key")).agg(F.min("b").alias("least"))
        parents = written(least.select("key", F.least("key", "least").alias("parent")))
        roots = _roots(parents.where("parent < key"))
        top = parents.where("parent = key").select("key", F.col("key").alias("label"))
        labels = roots.unionByName(top)
        if placed is None:
            placed = labels
        else:
            newer = labels.select(F.col("key").alias("label"), F.col("label").alias("newer"))
            placed = placed.join(newer, "label", "left").select("key", F.coalesce("newer", "label").alias("label"))
        placed = written(placed)
        ends = labels.select(F.col("key").alias("a"), F.col("label").alias("to_a")), labels.select(
            F.col("key").alias("b"), F.col("label").alias("to_b")
        )
        edges = written(
            edges.join(ends[0], "a").join(ends[1], "b").where("to_a <> to_b")
            .select(F.greatest("to_a", "to_b").alias("a"), F.least("to_a", "to_b").alias("b")).distinct()
        )
    return edges.select(F.col("a").alias("key"), F.col("b").alias("label")) if placed is None else placed
