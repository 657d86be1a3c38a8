"""Association rules from frequent itemsets, and rule-set filters.

A rule pairs a frequent itemset ``I`` of size ``k >= 2`` with a frequent antecedent
``A`` of size ``k - 1``; the rule's right side is the whole itemset, and its confidence
the percentage ``100 * (support(I) / support(A))``, unrounded.

Two pairings exist:

* *drop-one*: ``A`` is ``I`` with one element removed.  Each itemset explodes into its
  distinct drop-one subsets and equi-joins the previous level on the subset.
* *containment*: every distinct value of ``A`` occurs in ``I``, multiplicity ignored, as
  occurrence-counting rule sets pair them.  Each itemset explodes into the subsets of its
  distinct values and equi-joins the previous level on the antecedents' distinct values.
  Those subsets are frequent itemsets themselves, so they are no more than the miner found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.lists import drop_one_subsets, nonempty_subsets

RULE_COLUMNS = ["k", "antecedent", "itemset", "confidence"]


def _confidence() -> F.Column:
    return F.lit(100.0) * (F.col("itemset_support") / F.col("antecedent_support"))


def association_rules(
    itemsets: DataFrame,
    pairing: str = "drop_one",
    group_col: str | None = None,
    with_support: bool = False,
) -> DataFrame:
    """Rules from a table of ``k, itemset, support`` rows (one mining run, or one per group).

    Returns ``[group_col,] k, antecedent, itemset, confidence`` and, with
    ``with_support``, the two supports behind each confidence.
    """
    groups = [group_col] if group_col else []
    big = itemsets.where(F.col("k") >= 2)
    antecedents = itemsets.select(
        *groups,
        (F.col("k") + 1).alias("k"),
        F.col("itemset").alias("antecedent"),
        F.col("support").alias("antecedent_support"),
    )
    if pairing == "drop_one":
        keys = drop_one_subsets(F.col("itemset"))
        antecedents = antecedents.withColumn("key", F.col("antecedent"))
    elif pairing == "containment":
        keys = nonempty_subsets(F.array_distinct("itemset"))
        antecedents = antecedents.withColumn("key", F.array_distinct("antecedent"))
    else:
        raise ValueError(f"unknown pairing {pairing!r}")
    exploded = big.select(*groups, "k", "itemset", F.col("support").alias("itemset_support"), F.explode(keys).alias("key"))
    joined = exploded.join(antecedents, [*groups, "k", "key"])
    cols = groups + ["k", "antecedent", "itemset", _confidence().alias("confidence")]
    if with_support:
        cols += ["antecedent_support", "itemset_support"]
    return joined.select(*cols)


def min_confidence_filter(rules: DataFrame, min_confidence: float | None) -> DataFrame:
    """Rules whose confidence (in percent) reaches ``min_confidence``; all when None."""
    if min_confidence is None:
        return rules
    return rules.where(F.col("confidence") >= F.lit(float(min_confidence)))


def top_rules_per_antecedent(rules: DataFrame, n: int = 5) -> DataFrame:
    """For each antecedent, its ``n`` most confident rules, ties by itemset ascending.

    A window partitioned by antecedent ranks the rules; the partition for one antecedent
    holds only that antecedent's rules, which the itemset lattice bounds.
    """
    w = Window.partitionBy("antecedent").orderBy(F.col("confidence").desc(), F.col("itemset").asc())
    return (
        rules.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("antecedent", "rank", "itemset", "confidence")
    )
