"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitwx.session import checkpoint_root


def component_labels(edges: DataFrame) -> DataFrame:
    """Each node of the edges (a, b) with the least node of its component: columns node, label.

    Each round merges every node into its least neighbour and goes on with the
    edges that are left between merged nodes, until there are none. The rounds
    are then followed back to name each node's last merge. ``checkpoint`` cuts
    the lineage in each.
    """
    checkpoint_root(edges.sparkSession)
    left = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    loops = left.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("label"))
    left = left.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    merges = []
    while left.limit(1).count():
        both = left.union(left.select("b", "a"))
        merge = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("label")).checkpoint()
        merges.append(merge)
        first = left.join(merge.select(F.col("node").alias("a"), F.col("label").alias("x")), "a")
        second = first.join(merge.select(F.col("node").alias("b"), F.col("label").alias("y")), "b").where("x <> y")
        left = second.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct().checkpoint()
    if not merges:
        return loops.distinct()
    labels = merges.pop()
    while merges:
        later = labels.select(F.col("node").alias("label"), F.col("label").alias("last"))
        labels = merges.pop().join(later, "label", "left").select("node", F.coalesce("last", "label").alias("label")).checkpoint()
    return labels.union(loops.join(labels, "node", "left_anti").distinct())
