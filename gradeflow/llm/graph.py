"""Connected components over an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``.

    The component is the smallest node reachable. Each round gives every node
    the smallest label among its neighbours and then follows that label once;
    rounds end when no label changes. Rounds are checkpointed to the shared
    checkpoint folder, so a lost executor costs one round at most.
    """
    # Both directions come from one stored evaluation: a link known to one end only would be lost.
    edges = edges.select("a", "b").checkpoint()
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    labels = labels.select("node", F.least("node", "near").alias("component")).checkpoint()
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        hooked = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("hook")
        )
        jump = labels.select(F.col("node").alias("hook"), F.col("component").alias("far"))
        new = (
            hooked.join(jump, "hook")
            .select("node", "old", F.least("hook", "far").alias("component"))
            .checkpoint()
        )
        changed = new.filter(F.col("old") != F.col("component")).limit(1).count()
        labels = new.select("node", "component")
        if not changed:
            return labels
