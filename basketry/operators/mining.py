"""Level-wise frequent itemset mining (Apriori) as Spark joins and aggregations.

Input is a table of weighted run-length bags (see ``basketry.operators.baskets``).  An
itemset is a sorted multiset of item numbers; its support is the number of ways to pick
its values from each basket, summed over baskets: ``prod C(m_basket(v), m_itemset(v))``.
With every multiplicity one, that is the number of baskets holding all its items.

Level ``k`` keeps an itemset when its support reaches ``min_support - step * (k // 2)``
and every itemset obtained by dropping one element was kept at level ``k - 1``.

1. Items below the threshold are taken out of every bag, and bags that became equal are
   merged and numbered.
2. Each bag is expanded into its pairs of items, which are counted.  A long bag is expanded
   in parts of ``PART_ITEMS`` first items, so its pairs are spread over many tasks.
3. The pairs that were kept, one row per bag holding them, are the *links* of all later
   levels: an itemset found in a bag grows by the links that start at its last value, an
   equi-join on bag number and value.  No row carries a basket, and a value that forms no
   kept pair with the last one is never tried.
4. Every level is written below the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.lists import drop_one_subsets
from basketry.runtime import Scratch

ITEMSET_COLUMNS = ["k", "itemset", "support"]
PART_ITEMS = 256
PAIRS_PER_TASK = 5_000_000


def level_threshold(min_support: int | Column, support_step: int, k: int) -> Column:
    """The support a size-``k`` itemset needs: ``min_support - support_step * floor(k / 2)``."""
    base = min_support if isinstance(min_support, Column) else F.lit(int(min_support)).cast("bigint")
    return base - F.lit(int(support_step) * (k // 2)).cast("bigint")


def frequent_itemsets(
    bags: DataFrame,
    min_support: int | Column,
    max_size: int,
    support_step: int = 0,
    group_col: str | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Frequent itemsets of sizes 1 to ``max_size`` with their support.

    ``bags`` has columns ``bag`` and ``w`` (and ``group_col`` when given, in which case
    every group is mined independently in the same jobs, with ``min_support`` possibly a
    column expression over the group).  It is read more than once, so pass a written table.
    Returns ``[group_col,] k, itemset, support``.
    """
    scratch = scratch or Scratch(bags.sparkSession, "mining")
    groups = [group_col] if group_col else []
    singles = bags.select(*groups, "w", F.explode("bag").alias("e")).groupBy(*groups, F.array("e.v").alias("itemset")).agg(
        F.sum(F.col("w") * F.col("e.m")).alias("support")
    )
    level = _kept_level(singles, min_support, support_step, groups, 1, scratch)
    levels = level if max_size >= 1 else level.limit(0)
    if max_size < 2 or level.isEmpty():
        return levels

    pairs = _item_pairs(_trimmed_bags(bags, level, groups, scratch), groups)
    level = _kept_level(_support(pairs, groups), min_support, support_step, groups, 2, scratch)
    levels = levels.unionByName(level)
    if max_size < 3 or level.isEmpty():
        return levels

    found = scratch.materialize(_in_level(pairs, level, groups), "links")
    links = found.select("id", F.col("prefix")[0].alias("last"), "v", F.col("m").alias("m_v"))
    for k in range(3, max_size + 1):
        candidates = _extend(found, links, groups)
        supports = _support(candidates, groups).where(F.col("support") >= level_threshold(min_support, support_step, k))
        level = _kept_level(prune(supports, level, groups), min_support, support_step, groups, k, scratch)
        if level.isEmpty():
            break
        levels = levels.unionByName(level)
        if k < max_size:
            found = scratch.materialize(_in_level(candidates, level, groups), f"found-{k}")
    return levels


def _kept_level(
    supports: DataFrame, min_support: int | Column, step: int, groups: list[str], k: int, scratch: Scratch
) -> DataFrame:
    """The itemsets of one size that reach its threshold, written."""
    kept = supports.where(F.col("support") >= level_threshold(min_support, step, k))
    return scratch.materialize(kept.select(*groups, F.lit(k).alias("k"), "itemset", "support"), f"level-{k}")


def _trimmed_bags(bags: DataFrame, singles: DataFrame, groups: list[str], scratch: Scratch) -> DataFrame:
    """Bags of frequent items only, equal ones merged, each with a number; written.

    Item rows carry a number for their bag, never the bag itself.
    """
    items = singles.select(*groups, F.col("itemset")[0].alias("v"))
    exploded = bags.select(*groups, "bag", "w", F.monotonically_increasing_id().alias("id")).select(
        *groups, "id", "w", F.inline("bag")
    )
    kept = exploded.join(items, [*groups, "v"], "left_semi")
    rebuilt = kept.groupBy(*groups, "id", "w").agg(F.sort_array(F.collect_list(F.struct("v", "m"))).alias("bag"))
    merged = rebuilt.groupBy(*groups, "bag").agg(F.sum("w").alias("w"))
    paired = merged.where((F.size("bag") > 1) | (F.col("bag")[0]["m"] > 1))
    return scratch.materialize(paired.withColumn("id", F.monotonically_increasing_id()), "trimmed-bags")


def _item_pairs(bags: DataFrame, groups: list[str]) -> DataFrame:
    """Every pair of items of every bag, as itemsets found in a bag.

    Such a row holds the itemset as ``prefix`` and last value ``v``, of which it takes ``c``
    copies out of the bag's ``m``; ``ways`` is what the bag adds to its support: the bag's
    weight times the ways to pick the values.  The number of tasks follows the number of pairs.
    """
    n = F.size("bag").cast("bigint")
    expected = bags.agg(F.sum(n * (n + 1) / 2)).collect()[0][0] or 0
    tasks = max(int(bags.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(expected / PAIRS_PER_TASK))
    parts = F.sequence(F.lit(0), F.floor((n - 1) / PART_ITEMS) * PART_ITEMS, F.lit(PART_ITEMS))
    spread = bags.withColumn("start", F.explode(parts)).repartition(tasks, "id", "start")
    first = spread.select(*groups, "id", "w", "bag", "start", F.posexplode(F.slice("bag", F.col("start") + 1, PART_ITEMS)).alias("pos", "a"))
    later = F.slice("bag", (F.col("start") + F.col("pos") + 1).cast("int"), F.size("bag"))
    both = first.select(*groups, "id", "w", "a", F.explode(later).alias("b")).where("a.v < b.v or a.m > 1")
    same = F.col("a.v") == F.col("b.v")
    return both.select(
        *groups,
        "id",
        F.array("a.v").alias("prefix"),
        F.col("b.v").alias("v"),
        F.when(same, F.expr("w * (a.m * (a.m - 1) div 2)")).otherwise(F.expr("w * a.m * b.m")).alias("ways"),
        F.when(same, 2).otherwise(1).alias("c"),
        F.col("b.m").alias("m"),
    )


def _extend(found: DataFrame, links: DataFrame, groups: list[str]) -> DataFrame:
    """Grow itemsets found in a bag by one value linked to their last one, or one more copy of it."""
    begun = found.select(
        *groups, "id", F.concat("prefix", F.array("v")).alias("prefix"), F.col("v").alias("last"), "ways", "c", "m"
    )
    same = F.col("last") == F.col("v")
    return begun.join(links, ["id", "last"]).where(~same | (F.col("c") < F.col("m"))).select(
        *groups,
        "id",
        "prefix",
        "v",
        # C(m, c + 1) = C(m, c) * (m - c) / (c + 1), a whole number.
        F.when(same, F.expr("ways * (m - c) div (c + 1)")).otherwise(F.col("ways") * F.col("m_v")).alias("ways"),
        F.when(same, F.col("c") + 1).otherwise(1).alias("c"),
        F.col("m_v").alias("m"),
    )


def _support(found: DataFrame, groups: list[str]) -> DataFrame:
    """The support of every itemset found in some bag."""
    counts = found.groupBy(*groups, "prefix", "v").agg(F.sum("ways").alias("support"))
    return counts.select(*groups, F.concat("prefix", F.array("v")).alias("itemset"), "support")


def _in_level(found: DataFrame, level: DataFrame, groups: list[str]) -> DataFrame:
    """Rows of ``found`` whose itemset was kept."""
    kept = level.select(
        *groups, F.slice("itemset", 1, F.col("k") - 1).alias("prefix"), F.element_at("itemset", -1).alias("v")
    )
    return found.join(kept, [*groups, "prefix", "v"], "left_semi")


def prune(supports: DataFrame, previous: DataFrame, groups: list[str]) -> DataFrame:
    """Keep itemsets all of whose drop-one subsets were kept at the previous level."""
    subsets = supports.withColumn("subs", drop_one_subsets(F.col("itemset"))).select(
        *groups, "itemset", "support", F.size("subs").alias("needed"), F.explode("subs").alias("sub")
    )
    hits = subsets.join(previous.select(*groups, F.col("itemset").alias("sub")), [*groups, "sub"], "left_semi")
    counted = hits.groupBy(*groups, "itemset", "support", "needed").agg(F.count(F.lit(1)).alias("hits"))
    return counted.where("hits = needed").select(*groups, "itemset", "support")


def negative_border(itemsets: DataFrame, items: DataFrame, max_size: int) -> DataFrame:
    """The smallest sets up to ``max_size`` that are not among ``itemsets``: ``k, itemset``.

    ``itemsets`` (``k, itemset``) holds every subset of its sets, and ``items`` every item ``v``.
    All smaller subsets of a border set are among the itemsets, so if none of the border
    is frequent, no other set is either.
    """
    singles = items.select(F.lit(1).alias("k"), F.array("v").alias("itemset"))
    border = singles.join(itemsets.where("k = 1"), "itemset", "left_anti").select("k", "itemset")
    for k in range(2, max_size + 1):
        level = itemsets.where(F.col("k") == k - 1)
        begun = level.select(F.slice("itemset", 1, k - 2).alias("prefix"), F.element_at("itemset", -1).alias("v"))
        joined = begun.join(begun.withColumnRenamed("v", "next"), "prefix").where("v < next")
        grown = joined.select(F.concat("prefix", F.array("v", "next")).alias("itemset"), F.lit(0).alias("support"))
        unknown = grown.join(itemsets.where(F.col("k") == k), "itemset", "left_anti")
        border = border.unionByName(prune(unknown, level, []).select(F.lit(k).alias("k"), "itemset"))
    return border
