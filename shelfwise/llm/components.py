"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``: the smallest node reachable.

    Each pass takes the smallest label among a node's neighbours and then the
    label of that label, so long chains shrink by half.  Labels are minima, so
    a hub's neighbours are combined before the shuffle.  Every pass is
    stored in the shared folder.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                    .select("node", F.least("node", "m").alias("component")))
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a")
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.least("component", "near").alias("via"), F.col("component").alias("old"))
        jump = labels.select(F.col("node").alias("at"), F.col("component").alias("on"))
        new = stored(lower.join(jump, lower["via"] == jump["at"], "left")
                     .select("node", F.least("via", "on").alias("component"), "old"))
        labels = new.select("node", "component")
        if new.where(F.col("component") < F.col("old")).isEmpty():
            return labels


def merged_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels(node, component)`` after joining the components that ``links(a, b)`` connect.

    Only links between different components are followed, with each
    component as a single node.
    """
    left = labels.select(F.col("node").alias("a"), F.col("component").alias("ca"))
    right = labels.select(F.col("node").alias("b"), F.col("component").alias("cb"))
    between = stored(links.join(left, "a").join(right, "b").where("ca != cb")
                     .select(F.col("ca").alias("a"), F.col("cb").alias("b")).distinct())
    joined = connected_components(between).select(
        F.col("node").alias("component"), F.col("component").alias("lowest"))
    return stored(labels.join(joined, "component", "left")
                  .select("node", F.coalesce("lowest", "component").alias("component")))
