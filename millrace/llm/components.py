"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    In each round every node takes the smallest name among its neighbours and
    then the name that this node has itself, so names travel fast along
    chains.  Minima are aggregated before the shuffle, so a node with very
    many neighbours costs one row per task.  Only counts reach the driver.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a != b")
    both = stored(both.distinct(), "component-edges")
    names = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component"))
    names = stored(names, "component-names")
    while True:
        near = both.join(names, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        hop = names.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = names.select(F.col("node").alias("via"), F.col("component").alias("far"))
        after = stored(hop.join(jump, "via").select("node", "old", F.least("via", "far").alias("component")),
                       "component-names")
        changed = after.where("component != old").limit(1).count()
        names = after.select("node", "component")
        if not changed:
            return names
