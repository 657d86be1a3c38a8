"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.runtime import Scratch


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """The smallest node reachable from each node that has a link: ``node``, ``component``.

    Every step hooks a node's neighbours to the smallest among them, first the larger
    neighbours, then the smaller ones, until all that is left are stars around each
    component's smallest node, which is checked before each step.  The number of steps grows with the logarithm of the
    graph's size.  Links with a null end or from a node to itself are left out.
    """
    scratch = Scratch(links.sparkSession, "components")
    u, v = F.col(left), F.col(right)
    stars = scratch.materialize(links.where(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct(), "links")
    while not _only_stars(stars):
        both = stars.union(stars.select("v", "u"))
        least = scratch.materialize(both.groupBy(F.col("u").alias("of")).agg(F.least(F.min("u"), F.min("v")).alias("m")), "least")
        larger = both.join(least, F.col("u") == F.col("of")).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = scratch.materialize(larger, "larger")
        least = scratch.materialize(larger.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("m")), "least")
        hooked = larger.join(least, F.col("u") == F.col("of"))
        smaller = hooked.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(hooked.select("u", F.col("m").alias("v")))
        stars = scratch.materialize(smaller.distinct(), "links")
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(stars.select("v", "v").distinct())


def _only_stars(links: DataFrame) -> bool:
    """Whether each node with a link to a smaller one has just that link."""
    ends = links.select("u", F.lit(1).alias("down"), F.lit(0).alias("up")).union(links.select("v", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("u").agg(F.sum("down").alias("down"), F.sum("up").alias("up"))
    return not nodes.agg(F.expr("count_if(down > 1 or down = 1 and up > 0)")).first()[0]
