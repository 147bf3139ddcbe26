"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvwatch.llm.batches import written


def connected(links: DataFrame) -> DataFrame:
    """(`node`, `least`) for every end of the links (`a`, `b`): the least node that links lead to.

    Nodes turn to the least of their neighbours, larger ones and smaller ones in
    turn, until all of a component point to its least node. The number of turns
    grows with the logarithm of the longest chain; no node gathers its links.
    Links from a node to itself count for nothing.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        wide = written(wide.union(least.where("a > m")).distinct())
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        edges = wide.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = written(edges.union(least).distinct())
        # Done when every node has one link, to a node that has none.
        ends = edges.select("a", F.lit(1).alias("links")).union(edges.select("b", F.lit(0)))
        if ends.groupBy("a").agg(F.sum("links").alias("up"), F.count_if(F.col("links") == 0).alias("down")).where("up > 1 or up = 1 and down > 0").isEmpty():
            # The least node of a component is no end of a link to itself.
            return edges.select(F.col("a").alias("node"), F.col("b").alias("least")).union(edges.select("b", "b").distinct())
