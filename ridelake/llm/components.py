"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of (a, b) links, named by its smallest node.

    Links are rewired in turn to the smallest neighbour of their larger and of their smaller
    end until each points to its component's smallest node. Their number never grows, a
    node's neighbours are only ever reduced to a minimum, and each turn is a written table.
    """
    def ordered(df: DataFrame) -> DataFrame:
        """Distinct links from the larger node ``a`` to the smaller ``b``."""
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter(
            F.col("a") != F.col("b")).distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = saved(ordered(links), "links")
    before, now = None, state(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = saved(both.groupBy("a").agg(F.min("b").alias("m"))
                      .select("a", F.least("a", "m").alias("m")), "least")
        large = saved(ordered(both.join(least, "a").filter(F.col("b") > F.col("a"))
                              .select(F.col("b").alias("a"), F.col("m").alias("b"))
                              .unionByName(least.select("a", F.col("m").alias("b")))), "links")
        least = saved(large.groupBy("a").agg(F.min("b").alias("m")), "least")
        links = saved(ordered(large.join(least, "a").select("b", F.col("m").alias("a"))
                              .unionByName(least.select("a", F.col("m").alias("b")))), "links")
        before, now = now, state(links)
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
