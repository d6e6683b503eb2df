"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.session import materialize


def component_labels(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is its smallest node.

    Each pass takes the smallest label among a node's neighbours and then that
    label's own label, so the distance to the smallest node shrinks by half or
    more. Labels are written to the checkpoint folder after each pass.
    """
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(links.select(F.inline(ways)).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node"))
                             .agg(F.least(F.min("b"), F.min("a")).alias("component")))
    while True:
        nearby = (both.join(labels, both["b"] == labels["node"])
                      .groupBy("a").agg(F.min("component").alias("near")))
        lower = labels.join(nearby, labels["node"] == nearby["a"]).select(
            "node", F.col("component").alias("before"),
            F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        step = materialize(lower.join(jump, "component").select(
            "node", "before", F.least("component", "next").alias("component")))
        changed = step.where("component <> before").limit(1).count()
        labels = step.select("node", "component")
        if not changed:
            return labels
