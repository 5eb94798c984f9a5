"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.llm.common import stored


def _distinct(links: DataFrame) -> DataFrame:
    return stored(links.where("a != b").select(F.least("a", "b").alias("a"),
                                               F.greatest("a", "b").alias("b")).distinct(), "links")


def _roots(edges: DataFrame) -> DataFrame:
    """(node, root): each node points to its least neighbour, and pointers are followed to their
    end. Only two nodes can point at each other; the lesser one is then the root."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    ahead = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")), "pointers")
    follow = F.when((F.col("next") == F.col("node")) & (F.col("node") < F.col("root")),
                    F.col("node")).otherwise(F.col("root"))
    while True:
        further = ahead.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = stored(ahead.join(further, "root").select("node", F.col("root").alias("old"),
                                                          follow.alias("root")), "pointers")
        if moved.where("old != root").isEmpty():
            return moved.select("node", "root")
        ahead = moved.select("node", "root")
        follow = F.col("next")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of `links` (a, b) that has a link to another one; the label is
    one node of its component, the same for all of them.

    Each round merges every node with its least neighbour, which at least halves their number, and
    goes on with the links between merged nodes. So the many links inside a dense group are read
    in one or two rounds only. Every step's table is written, so a lost executor costs no earlier
    step.
    """
    edges = _distinct(links)
    labels = _roots(edges).withColumnRenamed("root", "label")
    roots = labels.select("node", F.col("label").alias("root"))
    while True:
        for end in ("a", "b"):
            edges = (edges.join(roots.withColumnRenamed("node", end), end)
                     .withColumn(end, F.col("root")).drop("root"))
        edges = _distinct(edges)
        if edges.isEmpty():
            return labels
        roots = _roots(edges)
        labels = stored(labels.join(roots.withColumnRenamed("node", "label"), "label", "left")
                        .select("node", F.coalesce("root", "label").alias("label")), "labels")
