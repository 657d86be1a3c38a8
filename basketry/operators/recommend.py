"""Purchase histories, rule matching and per-user recommendations.

Matching is a containment join: a user matches a rule when every antecedent label is in
the user's history.  Each antecedent is first looked up by one *anchor*, its label held by
the fewest users, which keeps the join output close to the true match count even when a
few labels are held by almost every user.  Its other labels are then looked up as rows of
(user, label).  No row carries a history, so an account with a very long one is spread
over the shuffle like any other rows.  Joins with these rows are merge joins: the files of
histories are small for the rows they hold, which would be sent whole to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.lists import label_list, strip_prefix
from basketry.operators.validate import product_tokens


def purchase_history(sessions: DataFrame, event_type: str = "SALE") -> DataFrame:
    """Distinct families of each user's sessions whose merged type is exactly ``event_type``."""
    bought = sessions.where(F.col("event_type") == event_type).select("user_id", F.explode("items").alias("item"))
    return bought.groupBy("user_id").agg(F.sort_array(F.collect_set("item")).alias("items"))


def product_purchase_history(valid: DataFrame, prefix: str = "p-") -> DataFrame:
    """Distinct products of each user's sale rows, as digit text sorted by code point."""
    sales = valid.where(F.col("event_type") == "SALE").select(
        "user_id", F.explode(product_tokens(F.col("products"))).alias("token")
    )
    items = sales.select("user_id", strip_prefix(F.col("token"), prefix).alias("item"))
    return items.groupBy("user_id").agg(F.sort_array(F.collect_set("item")).alias("items"))


def user_item_purchases(sessions: DataFrame) -> DataFrame:
    """Per user and family, the number of the user's sale sessions holding the family."""
    bought = sessions.where(F.col("event_type") == "SALE").select("user_id", F.explode("items").alias("item"))
    return bought.groupBy("user_id", "item").agg(F.count(F.lit(1)).alias("sessions"))


def user_transactions(sessions: DataFrame) -> DataFrame:
    """Each user's sale sessions as a sorted list of family lists, boundaries kept."""
    sales = sessions.where(F.col("event_type") == "SALE")
    return sales.groupBy("user_id").agg(F.sort_array(F.collect_list("items")).alias("transactions"))


def labelled_rules(rules: DataFrame, prefix: str = "f-", keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct rules with every number turned into the label ``prefix + n``.

    Labels keep the ascending numeric order of their numbers.  ``keep`` names extra
    columns (such as ``confidence``) to carry along; they then take part in the distinct.
    """
    return rules.select(
        label_list(F.col("antecedent"), prefix).alias("antecedent"),
        label_list(F.col("itemset"), prefix).alias("itemset"),
        *keep,
    ).distinct()


def match_rules(history: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per user and rule whose whole antecedent is among the user's items.

    ``history`` has ``user_id, items``; ``rules`` has the label array ``antecedent`` and
    any other columns, which are returned with the user.
    """
    held = history.select("user_id", F.explode(F.array_distinct("items")).alias("label"))
    holders = held.groupBy("label").agg(F.count(F.lit(1)).alias("holders"))
    anchors = (
        rules.select("antecedent").distinct()
        .select("antecedent", F.explode(F.array_distinct("antecedent")).alias("label"))
        .join(holders, "label")
        .groupBy("antecedent")
        .agg(F.min(F.struct("holders", "label"))["label"].alias("label"))
    )
    begun = held.join(anchors, "label").select(
        "user_id", "antecedent", F.array_except("antecedent", F.array("label")).alias("others")
    )
    complete = begun.where(F.size("others") == 0).select("user_id", "antecedent")
    checked = (
        begun.select("user_id", "antecedent", F.size("others").alias("needed"), F.explode("others").alias("label"))
        .join(held.hint("merge"), ["user_id", "label"], "left_semi")
        .groupBy("user_id", "antecedent", "needed")
        .agg(F.count(F.lit(1)).alias("found"))
        .where("found = needed")
        .select("user_id", "antecedent")
    )
    return complete.unionByName(checked).join(rules, "antecedent").select("user_id", *rules.columns)


def collapse_matches(matches: DataFrame, purchased: DataFrame | None = None) -> DataFrame:
    """Per user, the distinct labels of all matched itemsets, sorted by code point.

    With the histories given as ``purchased``, the user's own items are removed, and a user
    left with nothing keeps an empty list.  The union is a partial ``collect_set`` over
    exploded labels, so a user with many matches is combined map-side.
    """
    labels = matches.select("user_id", F.explode("itemset").alias("label"))
    found = labels.groupBy("user_id").agg(F.sort_array(F.collect_set("label")).alias("items"))
    if purchased is None:
        return found
    own = purchased.select("user_id", F.col("items").alias("own"))
    return found.join(own, "user_id").select("user_id", F.array_except("items", "own").alias("items"))


def recommend(history: DataFrame, rules: DataFrame, exclude_purchased: bool = False) -> DataFrame:
    """Recommendations from labelled rules and histories in one plan.

    Rules with the same antecedent reach the same users, so their labels are joined first.
    """
    merged = rules.select("antecedent", F.explode("itemset").alias("label")).groupBy("antecedent").agg(
        F.collect_set("label").alias("itemset")
    )
    return collapse_matches(match_rules(history, merged), history if exclude_purchased else None)


def ranked_recommendations(history: DataFrame, rules: DataFrame, n: int) -> DataFrame:
    """Each user's ``n`` best labels not yet bought, by the highest confidence of a matched rule.

    ``rules`` are labelled rules with their ``confidence``; equal scores are ordered by label.
    """
    best = rules.select("antecedent", "confidence", F.explode("itemset").alias("item")).groupBy("antecedent", "item").agg(
        F.max("confidence").alias("score")
    )
    scored = match_rules(history, best).groupBy("user_id", "item").agg(F.max("score").alias("score"))
    bought = history.select("user_id", F.explode("items").alias("item"))
    fresh = scored.join(bought.hint("merge"), ["user_id", "item"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "item")
    return fresh.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("user_id", "rank", "item", "score")


def render_recommendation_line() -> F.Column:
    """``(user,item item)``: the tuple text line the published recommendations use."""
    return F.concat(F.lit("("), F.col("user_id"), F.lit(","), F.array_join("items", " "), F.lit(")"))
