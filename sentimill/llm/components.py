"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _pull_down(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours move to its smallest neighbour, then
    every node's smaller neighbours do."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("low")).select(
        F.col("high").alias("node"), F.least("high", "low").alias("root")
    )
    large = (
        links.join(smallest, links["low"] == smallest["node"])
        .select("high", F.col("root").alias("low"))
        .filter("high > low")
        .distinct()
    )
    lowest = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
    joined = large.join(lowest, large["high"] == lowest["node"])
    moved = joined.filter("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.unionByName(lowest.select(F.col("node").alias("high"), F.col("root").alias("low"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node that the links ``a, b`` touch; ``root``
    is the smallest node it can reach.

    Each pass pulls neighbours towards the smallest one seen, which needs
    about as many passes as the logarithm of the longest path. Links stay a
    table throughout; each node's minimum is a partial aggregate, so a node
    with very many links is no load for one task. Passes end when every link
    points at a root that has no lower neighbour.
    """
    a, b = F.col("a"), F.col("b")
    links = stored(links.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    while True:
        # Done when the links form stars: no node has two lower neighbours, or
        # both a lower and a higher one.
        ends = links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            links.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        )
        degrees = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if degrees.filter("up > 1 OR (up = 1 AND down = 1)").isEmpty():
            break
        links = stored(_pull_down(links), "links")
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return stars.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
