"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import stage


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Every pass takes the smallest label among a node's neighbours and then the
    label of that label, so long chains close in few passes. Labels and links
    stay in tables; the driver only learns how many labels have changed.
    """
    both = stage(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("other"))
                   .select("node", F.least("node", "other").alias("component")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near")))
        lower = (labels.join(near, labels["node"] == near["a"])
                 .select("node", "component", F.least("component", "near").alias("target")))
        roots = labels.select(F.col("node").alias("target"), F.col("component").alias("root"))
        moved = stage(lower.join(roots, "target").select(
            "node", F.least("target", "root").alias("component"),
            (F.least("target", "root") < F.col("component")).alias("changed")), "labels")
        labels = moved.select("node", "component")
        if moved.where("changed").isEmpty():
            return labels
