"""Comparing two rule sets: shared rules, confidence differences and their total drift.

Rules are keyed by their sorted ``(antecedent, itemset)`` arrays, so a line written
unsorted matches its sorted twin.  Rule sets are bounded by the itemset lattice, not by
the log, and the joins below are plain equi-joins on those array keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULE_KEY = ["antecedent", "itemset"]


def distinct_rules(rules: DataFrame) -> DataFrame:
    """Rows equal in antecedent, itemset and confidence counted once."""
    return rules.select("antecedent", "itemset", "confidence").distinct()


def align_rule_sets(a: DataFrame, b: DataFrame) -> DataFrame:
    """Every pair of an ``a`` row and a ``b`` row for the same rule, with their difference."""
    left = distinct_rules(a).withColumnRenamed("confidence", "confidence_a")
    right = distinct_rules(b).withColumnRenamed("confidence", "confidence_b")
    return left.join(right, RULE_KEY).select(
        *RULE_KEY,
        "confidence_a",
        "confidence_b",
        F.abs(F.col("confidence_a") - F.col("confidence_b")).alias("abs_diff"),
    )


def confidence_drift(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row, ``total_abs_diff`` and ``pairs``, or no row when no rule is shared."""
    totals = align_rule_sets(a, b).agg(
        F.sum("abs_diff").alias("total_abs_diff"), F.count(F.lit(1)).alias("pairs")
    )
    return totals.where(F.col("pairs") > 0)


def rule_set_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Each rule of either set with both confidences (the largest per set) and a status."""
    best_a = a.groupBy(*RULE_KEY).agg(F.max("confidence").alias("confidence_a"))
    best_b = b.groupBy(*RULE_KEY).agg(F.max("confidence").alias("confidence_b"))
    both = best_a.join(best_b, RULE_KEY, "full_outer")
    status = (
        F.when(F.col("confidence_a").isNotNull() & F.col("confidence_b").isNotNull(), F.lit("both"))
        .when(F.col("confidence_a").isNotNull(), F.lit("only_a"))
        .otherwise(F.lit("only_b"))
    )
    return both.select(
        *RULE_KEY,
        "confidence_a",
        "confidence_b",
        status.alias("status"),
        F.abs(F.col("confidence_a") - F.col("confidence_b")).alias("abs_diff"),
    )


def windowed_drift(rules: DataFrame, window_col: str = "window") -> DataFrame:
    """Drift between consecutive windows of one table of per-window rules.

    Window ``j`` is compared with ``j - 1`` by an equi-join on the rule and the shifted
    window number, so all windows are aligned in one join instead of one job per pair.
    """
    cur = rules.select(F.col(window_col).alias("window"), *RULE_KEY, F.col("confidence").alias("confidence_b")).distinct()
    prev = rules.select(
        (F.col(window_col) + 1).alias("window"), *RULE_KEY, F.col("confidence").alias("confidence_a")
    ).distinct()
    joined = cur.join(prev, ["window", *RULE_KEY])
    return joined.groupBy("window").agg(
        F.sum(F.abs(F.col("confidence_a") - F.col("confidence_b"))).alias("total_abs_diff"),
        F.count(F.lit(1)).alias("pairs"),
    ).select(F.col("window").cast("int").alias("window"), "total_abs_diff", "pairs")
