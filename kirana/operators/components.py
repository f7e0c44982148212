"""Connected components of a bipartite entity-attribute graph.

Entities (customer ids) are linked through shared attributes (an email, a
phone).  Rather than emitting every pair of entities that share an attribute
- quadratic for a popular attribute - the graph keeps one edge per
(entity, attribute) and propagates the smallest entity id:

    attribute label = min label of its entities      (group by attribute)
    entity label    = min label of its attributes    (group by entity)

Both steps are hash aggregations with partial aggregation, so a hot
attribute shared by a large share of all entities is reduced inside each
map task.  Each round also jumps pointers (a node takes its label's label),
so a long chain of links needs about log2 of its length in rounds rather
than its length.  Iteration stops when no label changes; every round is
checkpointed to keep the lineage short and the plan small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.session import materialize


def connected_components(
    nodes: DataFrame, edges: DataFrame, node: str = "node", attribute: str = "attribute"
) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``node`` and
    ``attribute``.  Returns (node, component).
    """
    e = edges.select(F.col(node).alias("n"), F.col(attribute).alias("a")).distinct()
    e = materialize(e)
    labels = materialize(nodes.select(F.col(node).alias("n")).distinct().withColumn("label", F.col("n")))
    while True:
        # Written out, so that the join below sees two plain shuffles and Spark
        # can split the partition of an attribute that many nodes share.
        attr_label = materialize(e.join(labels, "n").groupBy("a").agg(F.min("label").alias("alabel")))
        via_attr = e.join(attr_label, "a").groupBy("n").agg(F.min("alabel").alias("nlabel"))
        new = F.least("label", F.coalesce("nlabel", "label"))
        stepped = labels.join(via_attr, "n", "left").select("n", new.alias("label"), F.col("label").alias("_old"))
        # Pointer jumping: a node also takes its label's own label, which
        # roughly halves the distance to the component minimum every round.
        hop = stepped.select(F.col("n").alias("_hop"), F.col("label").alias("_hop_label"))
        jumped = stepped.join(hop, stepped["label"] == hop["_hop"], "left").select(
            "n", F.least("label", F.coalesce("_hop_label", "label")).alias("label"), "_old"
        )
        updated = materialize(jumped.select("n", "label", (F.col("label") != F.col("_old")).alias("_changed")))
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
