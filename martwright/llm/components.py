"""Connected components of a graph whose edges Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """Each node that an edge (a, b) touches with the smallest node it can reach: (node, component).

    Every round hangs each node's neighbours on the smallest node around it,
    first the larger neighbours, then the smaller ones, until only stars are
    left. A node with very many neighbours is reduced to its smallest one
    before it meets them again, and joins split its rows if need be.
    """
    links, before = stored(_down(edges), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        up = _down(both.filter("b > a").join(least, "a").select("b", "least"))
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        hung = up.join(least, "a").select("b", "least").union(least)
        links = stored(_down(hung), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def _down(edges: DataFrame) -> DataFrame:
    """The distinct edges between two nodes, from the larger to the smaller."""
    a, b = edges.columns
    return edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct()
