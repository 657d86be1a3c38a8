"""Baskets for mining: per session, per user, and their k-item subsets.

Mining works on *bags*: a sorted ``array<struct<v: bigint, m: bigint>>`` of distinct
values ``v`` with their multiplicity ``m`` in the basket, plus a weight ``w`` counting
identical baskets.  Presence counting uses ``m = 1`` throughout.  Grouping identical
baskets first (a partial aggregation) shrinks the mining input and spreads hot baskets;
run-length form keeps a basket with many repeats (a reseller's product list) as small
as its number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.lists import numbers_from_labels, strip_prefix
from basketry.operators.validate import product_tokens

BAG_TYPE = "array<struct<v:bigint,m:bigint>>"


def session_baskets(sessions: DataFrame, prefix: str = "f-", distinct: bool = True) -> DataFrame:
    """One integer basket per session: ``basket_id`` and ascending item numbers."""
    return sessions.select(
        F.col("session_id").alias("basket_id"),
        numbers_from_labels(F.col("items"), prefix, distinct=distinct).alias("items"),
    )


def user_family_baskets(sessions: DataFrame, prefix: str = "f-") -> DataFrame:
    """One basket per user: the distinct families of all the user's sessions, as integers.

    The union is taken over exploded families, so the aggregation combines map-side and a
    user with many sessions costs one set of families, not one list per session.
    """
    per_user = sessions.select("user_id", F.explode("items").alias("item")).groupBy("user_id").agg(
        F.collect_set("item").alias("items")
    )
    return per_user.select(
        F.col("user_id").alias("basket_id"), numbers_from_labels(F.col("items"), prefix).alias("items")
    )


def user_product_bags(valid: DataFrame, prefix: str = "p-") -> DataFrame:
    """One run-length product bag per user from the parsed log, as product mining reads it.

    Distinct (user, raw product text) pairs are taken first, so re-sent lines and a list
    repeated in another session count once; within those, every token counts, so a
    product in two lists, or twice in one list, has multiplicity two.
    """
    pairs = valid.select("user_id", "products").distinct()
    tokens = pairs.select("user_id", F.explode(product_tokens(F.col("products"))).alias("token"))
    counted = tokens.select("user_id", strip_prefix(F.col("token"), prefix).cast("bigint").alias("v")).groupBy(
        "user_id", "v"
    ).agg(F.count(F.lit(1)).alias("m"))
    return counted.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("v", "m"))).alias("bag"))


def expand_bag(bag: str = "bag") -> F.Column:
    """A run-length bag back as a sorted array with repeats."""
    return F.flatten(F.transform(F.col(bag), lambda e: F.array_repeat(e["v"], e["m"].cast("int"))))


def user_product_baskets(valid: DataFrame, prefix: str = "p-") -> DataFrame:
    """One basket per user of product numbers, ascending, repeats kept."""
    return user_product_bags(valid, prefix).select("user_id", expand_bag().alias("items"))


def presence_bags(baskets: DataFrame, items: str = "items", group_col: str | None = None) -> DataFrame:
    """Weighted bags from baskets whose items count once each; empty baskets add nothing."""
    keys = ([group_col] if group_col else []) + [F.sort_array(F.array_distinct(items)).alias("_items")]
    grouped = baskets.where(F.size(items) > 0).groupBy(*keys).agg(F.count(F.lit(1)).alias("w"))
    cols = [group_col] if group_col else []
    bag = F.transform("_items", lambda x: F.struct(x.alias("v"), F.lit(1).cast("bigint").alias("m")))
    return grouped.select(*cols, bag.alias("bag"), "w")


def occurrence_bags(baskets: DataFrame, items: str = "items", group_col: str | None = None) -> DataFrame:
    """Weighted run-length bags from baskets that keep repeated items."""
    rle = F.transform(
        F.sort_array(F.array_distinct(items)),
        lambda x: F.struct(x.alias("v"), F.size(F.filter(items, lambda y: y == x)).cast("bigint").alias("m")),
    )
    keys = ([group_col] if group_col else []) + [rle.alias("bag")]
    return baskets.where(F.size(items) > 0).groupBy(*keys).agg(F.count(F.lit(1)).alias("w"))


def weighted_bags(bags: DataFrame, group_col: str | None = None, presence: bool = False) -> DataFrame:
    """Group identical run-length bags into one row with a weight.

    ``presence`` sets every multiplicity to one first, so each item counts once per basket.
    """
    bag = F.col("bag")
    if presence:
        bag = F.transform(bag, lambda e: F.struct(e["v"].alias("v"), F.lit(1).cast("bigint").alias("m")))
    keys = ([group_col] if group_col else []) + [bag.alias("bag")]
    return bags.where(F.size("bag") > 0).groupBy(*keys).agg(F.count(F.lit(1)).alias("w"))


def basket_subsets(
    baskets: DataFrame, k: int, items: str = "items", key: str = "basket_id", carry: tuple[str, ...] = ()
) -> DataFrame:
    """Every k-element subset of every basket, in ascending order, chosen by position.

    Built from ``k`` chained ``posexplode`` steps, each appending one item and keeping
    only the items after it; a branch is cut as soon as too few items remain, so a basket
    with fewer than ``k`` items gives no row and no wasted rows are produced.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    keep = [key, *carry]
    state = baskets.select(*keep, F.array().cast("array<bigint>").alias("subset"), F.col(items).alias("rest"))
    for step in range(1, k + 1):
        state = state.where(F.size("rest") >= k - step + 1).select(
            *keep, "subset", "rest", F.posexplode("rest").alias("pos", "x")
        ).select(
            *keep,
            F.concat("subset", F.array("x")).alias("subset"),
            F.slice("rest", F.col("pos") + 2, F.greatest(F.size("rest") - F.col("pos") - 1, F.lit(0))).alias("rest"),
        )
    return state.select(*keep, "subset")
