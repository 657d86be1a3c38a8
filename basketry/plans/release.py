"""Releasing a freshly mined rule set in the place of a stored one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import baskets as B
from basketry.operators import compare as C
from basketry.operators import recommend as R
from basketry.operators.mining import frequent_itemsets
from basketry.operators.rules import RULE_COLUMNS, association_rules
from basketry.plans.common import DEFAULT_MAX_SIZE, JobContext, sessions_table, support_count, total_weight, valid_rules
from basketry.plans.recommend import DEFAULT_RULE_SET


def release_new_rules(
    spark: SparkSession,
    data_dir: str,
    rule_set: str = DEFAULT_RULE_SET,
    min_support: int | None = None,
    max_size: int = DEFAULT_MAX_SIZE,
    support_step: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Mine new rules and show how each user's recommendations would differ from the released ones.

    Sessions are built once, for the rules and for the histories alike.  Writes the new rules
    (``rules``, one folder for each itemset size), how far the confidences moved (``drift``) and
    the new recommendations (``recommendations``), replacing earlier output.  Returns the
    recommended families ``kept``, ``added`` and ``removed`` for every user with any.
    """
    ctx = JobContext(spark, "release_new_rules", out_dir)
    sessions = sessions_table(spark, data_dir, ctx, write=False)
    bags = ctx.scratch.materialize(B.presence_bags(B.session_baskets(sessions)), "bags")
    itemsets = frequent_itemsets(bags, support_count(total_weight(bags), min_support), max_size, support_step, scratch=ctx.scratch)
    new = ctx.write(association_rules(itemsets).select(*RULE_COLUMNS), "rules", partition_by="k")
    old = valid_rules(spark, data_dir, rule_set)
    ctx.write(C.confidence_drift(old, new), "drift")

    history = ctx.scratch.materialize(R.purchase_history(sessions), "history")
    now = ctx.write(R.recommend(history, R.labelled_rules(new, "f-"), False), "recommendations")
    before = R.recommend(history, R.labelled_rules(old, "f-"), False)
    both = before.select("user_id", F.col("items").alias("was")).join(now.select("user_id", F.col("items").alias("is")), "user_id", "full_outer")
    none = F.array().cast("array<string>")
    was, now_is = F.coalesce("was", none), F.coalesce("is", none)
    in_order = lambda labels: F.sort_array(F.array_distinct(labels))
    return both.select(
        "user_id",
        in_order(F.array_intersect(was, now_is)).alias("kept"),
        in_order(F.array_except(now_is, was)).alias("added"),
        in_order(F.array_except(was, now_is)).alias("removed"),
    )
