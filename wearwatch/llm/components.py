"""Connected components of a table of links, by passing on the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """From links (a, b) to (node, component): the smallest node that links can reach.

    Each round takes the smallest label among a node's neighbours and then that label's own label,
    so long chains shrink by more than half per round. Nodes without links don't appear.
    """
    links = stored(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct())
    labels = stored(links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        near = (links.join(labels, links.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        lower = (labels.join(near, labels.node == near.a)
                 .select("node", F.col("component").alias("old"), F.least("component", "near").alias("component")))
        ahead = labels.select(F.col("node").alias("component"), F.col("component").alias("ahead"))
        moved = stored(lower.join(ahead, "component", "left")
                       .select("node", "old", F.least("component", "ahead").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
