"""Groups of families that are linked by rules in both directions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.runtime import Scratch


def mutual_links(rules: DataFrame, min_confidence: float) -> DataFrame:
    """Pairs ``a < b`` of families whose two rules both reach ``min_confidence`` percent."""
    strong = rules.where((F.col("k") == 2) & (F.col("confidence") >= min_confidence))
    both = strong.groupBy("itemset").agg(F.count_distinct("antecedent").alias("directions")).where("directions = 2")
    return both.select(F.col("itemset")[0].alias("a"), F.col("itemset")[1].alias("b"))


def bundles(links: DataFrame, scratch: Scratch) -> DataFrame:
    """For every linked family, the smallest one that it can reach, and how many share that: ``family, bundle, families``.

    In each step a family takes the smallest label around it, and then that label's own label, so
    the number of steps grows with the logarithm of a chain's length rather than with the length.
    """
    both = scratch.materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = scratch.materialize(both.groupBy(F.col("a").alias("family")).agg(F.least("family", F.min("b")).alias("bundle")), "labels")
    while True:
        around = both.join(labels.withColumnRenamed("family", "b"), "b").groupBy(F.col("a").alias("family")).agg(F.min("bundle").alias("near"))
        nearest = labels.join(around, "family").select("family", "bundle", F.least("bundle", "near").alias("next"))
        further = labels.select(F.col("family").alias("next"), F.col("bundle").alias("far"))
        moved = nearest.join(further, "next").select("family", F.least("next", "far").alias("bundle"), (F.least("next", "far") < F.col("bundle")).alias("moved"))
        moved = scratch.materialize(moved, "labels")
        labels = moved.select("family", "bundle")
        if moved.where("moved").isEmpty():
            return labels.join(labels.groupBy("bundle").agg(F.count(F.lit(1)).alias("families")), "bundle").select("family", "bundle", "families")
