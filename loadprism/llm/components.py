"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadprism.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the (``a``, ``b``) edges; a component
    is named after its smallest node.

    Each round takes the smallest label among a node's neighbours, then the label
    of that label, so that long chains shorten quickly.  Labels stay on the cluster.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))).distinct()
    both = materialize(both, "component_edges")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        least = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next")
        )
        further = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = materialize(
            least.join(further, "next").select("node", "old", F.least("next", "further").alias("component")), "labels"
        )
        labels = moved.select("node", "component")
        if moved.filter("old != component").isEmpty():
            return labels
