"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``edges (a long, b long)``.

    ``component`` is the smallest node that can be reached.  In each round a node
    takes the smallest label among its neighbours, and then the label of its label,
    so long chains shrink quickly.  Labels are written to the shared folder after
    each round.  Rounds end when no label changes.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = materialize(both.groupBy(F.col("a").alias("node"))
                         .agg(F.min("b").alias("seen"))
                         .select("node", F.least("node", "seen").alias("component"), F.lit(True).alias("changed")),
                         "labels")
    while labels.where("changed").limit(1).count():
        nearest = (both.join(labels.select(F.col("node").alias("b"), F.col("component").alias("seen")), "b")
                   .groupBy(F.col("a").alias("node")).agg(F.min("seen").alias("seen")))
        lowered = labels.join(nearest, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "seen").alias("component"))
        onward = labels.select(F.col("node").alias("component"), F.col("component").alias("onward"))
        labels = materialize(lowered.join(onward, "component", "left").select(
            "node", F.least("component", "onward").alias("component"),
            (F.least("component", "onward") < F.col("before")).alias("changed")), "labels")
    return labels.select("node", "component")
