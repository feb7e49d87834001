"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.frequent_keys import join_per_key


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of every node's component: ``node``, ``component``.

    ``edges`` has the columns ``a`` and ``b`` (long).  Nodes without edges to others are
    left out.  Large-star and small-star steps alternate until every node hangs on its
    smallest; each round's edges are checkpointed, so a lost executor costs one round.
    Nodes with very many neighbours don't gather these in one task.
    """
    def pointed(frame: DataFrame) -> DataFrame:
        """Edges from the larger to the smaller node, each once."""
        return frame.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    edges, before = pointed(edges).checkpoint(), None
    while (state := tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n")).select("a", F.least("a", "least").alias("least"), "n")
        large = pointed(join_per_key(both.where("b > a"), least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = pointed(small).checkpoint()
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.withColumn("component", F.col("node")))
