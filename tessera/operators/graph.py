"""Connected components of a graph that is spread over many machines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node that each one is connected with.

    ``nodes`` has a column node, ``edges`` columns a and b of the same type, in
    any direction and repeated or not. Nodes pass on the smallest label they
    hear of and then take over their label's own label, so the rounds needed
    grow with the logarithm of a path's length rather than with the length.
    Lineage is cut every round by checkpoint().
    """
    edges = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    while True:
        heard = edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("heard"))
        spread = labels.join(heard.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.least("label", F.coalesce("heard", "label")).alias("label")
        )
        parents = labels.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = spread.join(parents, "label", "left").select("node", F.least("label", F.coalesce("grand", "label")).alias("label"))
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").filter(F.col("label") != F.col("old"))
        labels = jumped
        if changed.isEmpty():
            return labels
