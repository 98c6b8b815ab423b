"""Connected components of a link table, spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import discard, written


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component`` (its smallest node) for every node of the undirected links.

    Every round each node takes the smallest label among itself and its
    neighbours, then the label of that label, so paths shrink by halves. The
    labels of a round are written to the shared folder, which cuts the lineage.
    """
    both = written(links.select(F.col(a).alias("node"), F.col(b).alias("other"))
                   .union(links.select(F.col(b), F.col(a))).distinct(), "links")
    stored = labels = written(both.groupBy("node").agg(F.min("other").alias("other"))
                              .select("node", F.least("node", "other").alias("component")), "labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("other"), F.col("component").alias("theirs")), "other")
                .groupBy("node").agg(F.min("theirs").alias("theirs")))
        lower = labels.join(near, "node").select("node", F.col("component").alias("was"),
                                                 F.least("component", "theirs").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        step = written(lower.join(jump, "component")
                       .select("node", F.least("component", "further").alias("component"), "was"), "labels")
        discard(stored)
        stored, labels = step, step.select("node", "component")
        if step.filter("component <> was").isEmpty():
            discard(both)
            return labels
