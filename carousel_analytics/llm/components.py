"""Connected components of a graph given as links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carousel_analytics.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that a link (a, b) names; the component is its least node.

    In turns, each node hands its larger neighbours, then its smaller ones, to the least node it
    knows.  The number of turns follows the logarithm of the graph's size.  A node with very many
    neighbours is reduced to its minimum inside each task before anything is shuffled.
    """
    links = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links"
    )
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        # A node's larger neighbours, then the node itself and its smaller ones, go to the least.
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = larger.filter("a != b").distinct()
        small = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(small, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(small)
        links = stored(smaller.filter("a != b").distinct(), "links")
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    tops = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)
