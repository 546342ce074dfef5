"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etlforge.session import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node each node can reach: ``node``, ``component``.

    ``edges`` has columns ``a`` and ``b`` in either direction; NULL ends are
    left out.  Each round takes the smallest label among a node's neighbours,
    then follows that label's own label, so long chains shorten by half.  The
    loop ends when no label changes.  Every round is written to the
    shared folder, so a lost executor costs one round at most.
    """
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select("a", "b")
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().transform(saved, "text-step")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")).transform(saved, "text-step")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = (lower.join(jump, "component", "left")
                 .select("node", "before", F.least("component", "next").alias("component")).transform(saved, "text-step"))
        labels = moved.select("node", "component")
        if moved.where("component < before").isEmpty():
            return labels
