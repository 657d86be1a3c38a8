"""Products that largely share their buyers, found without a support threshold.

Common buyers are counted by bringing together the products of each user.  A user who buys
thousands of products would bring them all together; such *wide* users do so only where it
could find a new pair.  A pair that qualifies has at least ``needed`` common buyers, so its
least wide one has ``needed - 1`` wider buyers of either product: for each product, its
``needed - 1`` widest buyers can be left out of the search.  Pairs that the wide users could
still lift over the bounds are then looked up among those users' purchases.  No qualifying
pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.runtime import Scratch

WIDE_USER = 1000
"""Users who bought more products than this are wide."""
_ROUNDING = 1e-9


def strong_pairs(buyers: DataFrame, min_similarity: float, min_common: int, scratch: Scratch, wide_user: int = WIDE_USER) -> DataFrame:
    """All pairs of products with enough ``common_buyers`` and ``similarity``, both exact.

    ``buyers`` has distinct rows of ``product`` and ``user_id``.
    """
    bought = scratch.materialize(buyers, "bought")
    sizes = bought.groupBy("product").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_common)
    known = scratch.materialize(bought.join(sizes, "product"), "buyers")
    widths = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("width")).where(F.col("width") > wide_user)
    widest_first = Window.partitionBy("product").orderBy(F.desc("width"), "user_id")
    wide = scratch.materialize(known.join(widths, "user_id").withColumn("place", F.row_number().over(widest_first)), "wide")
    reach = wide.groupBy("product").agg(F.count(F.lit(1)).alias("reach"))
    needed = F.greatest(F.lit(min_common), F.ceil(min_similarity * F.col("size") - _ROUNDING))
    searched = (
        known.join(widths, "user_id", "left_anti").select("product", "user_id", "size", F.lit(1).alias("counted"))
        .unionByName(wide.where(F.col("place") >= needed).select("product", "user_id", "size", F.lit(0).alias("counted")))
        .join(reach, "product", "left")
        .select("user_id", "product", "size", F.coalesce("reach", F.lit(0)).alias("reach"), "counted")
    )
    # Few rows make many pairs here, so the number of tasks must not follow the rows' size.
    tasks = int(bought.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    one = scratch.materialize(searched, "searched").repartition(tasks, "user_id")
    other = one.select("user_id", *[F.col(c).alias(f"other_{c}") for c in ("product", "size", "reach")])
    similar_sizes = F.least("size", "other_size") >= min_similarity * F.greatest("size", "other_size") - _ROUNDING
    pairs = (
        one.join(other.hint("merge"), "user_id").where((F.col("product") < F.col("other_product")) & similar_sizes)
        .groupBy(F.col("product").alias("product_a"), F.col("other_product").alias("product_b"))
        .agg(
            F.sum("counted").alias("common_buyers"),
            F.first(F.col("size") + F.col("other_size")).alias("sizes"),
            F.first(F.least("reach", "other_reach")).alias("reach"),
        )
    )

    def qualifies(common: Column) -> Column:
        return (common >= min_common) & (common / (F.col("sizes") - common) >= min_similarity)

    possible = scratch.materialize(pairs.where(qualifies(F.col("common_buyers") + F.col("reach"))), "possible")
    shared_wide = (
        possible.where("reach > 0")
        .join(wide.select(F.col("product").alias("product_a"), "user_id"), "product_a")
        .join(wide.select(F.col("product").alias("product_b"), "user_id"), ["product_b", "user_id"], "left_semi")
        .select("product_a", "product_b", "sizes", F.lit(1).cast("bigint").alias("common_buyers"))
    )
    counted = possible.select("product_a", "product_b", "sizes", "common_buyers").unionByName(shared_wide)
    totals = counted.groupBy("product_a", "product_b", "sizes").agg(F.sum("common_buyers").alias("common_buyers"))
    similarity = F.col("common_buyers") / (F.col("sizes") - F.col("common_buyers"))
    return totals.where(qualifies(F.col("common_buyers"))).select("product_a", "product_b", "common_buyers", similarity.alias("similarity"))
