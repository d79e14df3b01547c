"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.plans.common import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``.

    The component is its smallest node. Each pass takes the least label among
    a node's neighbours and then the label of that label, so a path of length d
    needs about log d passes. Labels are written to the shared folder after
    each pass; a node with very many neighbours is aggregated before the
    shuffle. No edges give no rows; loops and repeated edges change nothing.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = materialize(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        .select("node", F.least("node", "low").alias("component")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.node)
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lowered = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("low"))
        roots = labels.select(F.col("node").alias("low"), F.col("component").alias("root"))
        passed = materialize(
            lowered.join(roots, "low").select("node", "old", F.least("low", "root").alias("component")),
            "labels")
        labels = passed.select("node", "component")
        if passed.filter("component < old").isEmpty():
            return labels
