"""Jobs from sessions and rules to purchase histories, matches and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import baskets as B
from basketry.operators import recommend as R
from basketry.operators.mining import frequent_itemsets
from basketry.operators.rules import association_rules, min_confidence_filter
from basketry.plans.compare import day_number
from basketry.plans.common import (
    DEFAULT_MAX_SIZE,
    JobContext,
    sessions_table,
    support_count,
    total_weight,
    valid_log,
    valid_rules,
)
from basketry.operators.sessions import remerge_sessions
from basketry.runtime import write_text_lines
from basketry.sources.tables import read_session_lines
from basketry.sources.text import read_history_csv, read_matches_text, write_history_csv, write_matches_text

DEFAULT_RULE_SET = "full_run"
# First day of the test period in the hold-out evaluation: about three quarters of the
# 120-day span trains the rules, the rest checks them.
DEFAULT_CUT_DAY = 90


def _sessions(spark: SparkSession, data_dir: str, ctx: JobContext) -> DataFrame:
    return sessions_table(spark, data_dir, ctx, write=False)


def _history(spark: SparkSession, data_dir: str, ctx: JobContext) -> DataFrame:
    return ctx.scratch.materialize(R.purchase_history(_sessions(spark, data_dir, ctx)), "history")


def _stored_rules(
    spark: SparkSession, data_dir: str, rule_set: str, min_confidence: float | None = None, prefix: str = "f-"
) -> DataFrame:
    rules = min_confidence_filter(valid_rules(spark, data_dir, rule_set), min_confidence)
    return R.labelled_rules(rules, prefix)


def build_purchase_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The purchase-history job: distinct families bought per user, written once per user."""
    ctx = JobContext(spark, "build_purchase_history", out_dir)
    return ctx.write(R.purchase_history(_sessions(spark, data_dir, ctx)), "history")


def product_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products bought per user, judged row by row without a session merge."""
    return R.product_purchase_history(valid_log(spark, data_dir))


def user_item_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and family, how many of the user's sale sessions hold the family."""
    ctx = JobContext(spark, "user_item_purchases")
    return R.user_item_purchases(_sessions(spark, data_dir, ctx))


def user_sale_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's purchases with one family list per sale session."""
    ctx = JobContext(spark, "user_sale_transactions")
    return R.user_transactions(_sessions(spark, data_dir, ctx))


def labelled_rules(spark: SparkSession, data_dir: str, rule_set: str = DEFAULT_RULE_SET, prefix: str = "f-") -> DataFrame:
    """A stored rule set as label arrays, ready to match against histories."""
    return _stored_rules(spark, data_dir, rule_set, prefix=prefix)


def match_rules_to_history(
    spark: SparkSession, data_dir: str, rule_set: str = DEFAULT_RULE_SET, out_dir: str | None = None
) -> DataFrame:
    """The rule-matching job: every stored rule whose antecedent a user has bought."""
    ctx = JobContext(spark, "match_rules_to_history", out_dir)
    matches = R.match_rules(_history(spark, data_dir, ctx), _stored_rules(spark, data_dir, rule_set))
    return ctx.write(matches.select("user_id", "antecedent", "itemset"), "matches")


def collapse_matches_to_recommendations(
    spark: SparkSession, data_dir: str, rule_set: str = DEFAULT_RULE_SET, out_dir: str | None = None
) -> DataFrame:
    """The final-processing job: each user's matched itemsets as one recommendation list.

    Runs the matching job, reads the matches it wrote, and writes the recommendations.
    """
    matches = match_rules_to_history(spark, data_dir, rule_set, out_dir)
    ctx = JobContext(spark, "collapse_matches_to_recommendations", out_dir)
    return ctx.write(R.collapse_matches(matches), "recommendations")


def recommend_from_saved_matches(
    spark: SparkSession, data_dir: str, rule_set: str = DEFAULT_RULE_SET, out_dir: str | None = None
) -> DataFrame:
    """Save each user's matched rules as text lines, then recommend from those lines alone."""
    ctx = JobContext(spark, "recommend_from_saved_matches", out_dir)
    write_matches_text(match_rules_to_history(spark, data_dir, rule_set, out_dir), ctx.path("matches"))
    return ctx.write(R.collapse_matches(read_matches_text(spark, ctx.path("matches"))), "recommendations")


def recommend_from_rules(
    spark: SparkSession,
    data_dir: str,
    rule_set: str = DEFAULT_RULE_SET,
    min_confidence: float | None = None,
    exclude_purchased: bool = False,
    prefix: str = "f-",
) -> DataFrame:
    """Stored rules and histories to recommendations in one job."""
    ctx = JobContext(spark, "recommend_from_rules")
    rules = _stored_rules(spark, data_dir, rule_set, min_confidence, prefix)
    return R.recommend(_history(spark, data_dir, ctx), rules, exclude_purchased)


def recommend_from_saved_history(
    spark: SparkSession,
    data_dir: str,
    rule_set: str = DEFAULT_RULE_SET,
    min_confidence: float | None = None,
    exclude_purchased: bool = False,
    prefix: str = "f-",
    out_dir: str | None = None,
) -> DataFrame:
    """Save the histories of an archived sessions file as text, then recommend from that file."""
    ctx = JobContext(spark, "recommend_from_saved_history", out_dir)
    write_history_csv(R.purchase_history(remerge_sessions(read_session_lines(spark, data_dir))), ctx.path("history"))
    history = read_history_csv(spark, ctx.path("history"))
    rules = _stored_rules(spark, data_dir, rule_set, min_confidence, prefix)
    return ctx.write(R.recommend(history, rules, exclude_purchased), "recommendations")


def ranked_recommendations(spark: SparkSession, data_dir: str, rule_set: str = DEFAULT_RULE_SET, n: int = 10) -> DataFrame:
    """Each user's ``n`` best families not yet bought, strongest rule first."""
    ctx = JobContext(spark, "ranked_recommendations")
    rules = R.labelled_rules(valid_rules(spark, data_dir, rule_set), keep=("confidence",))
    return R.ranked_recommendations(_history(spark, data_dir, ctx), rules, n)


def recommend_new_items(
    spark: SparkSession, data_dir: str, rule_set: str = DEFAULT_RULE_SET, min_confidence: float | None = None
) -> DataFrame:
    """Only families the user has not bought yet; a user left with none keeps an empty list."""
    return recommend_from_rules(spark, data_dir, rule_set, min_confidence, exclude_purchased=True)


def recommendation_coverage(
    spark: SparkSession,
    data_dir: str,
    rule_set: str = DEFAULT_RULE_SET,
    min_confidence: float | None = None,
    exclude_purchased: bool = False,
) -> DataFrame:
    """How many users with a history receive at least one recommended family."""
    ctx = JobContext(spark, "recommendation_coverage")
    history = _history(spark, data_dir, ctx)
    rules = _stored_rules(spark, data_dir, rule_set, min_confidence)
    recs = R.recommend(history, rules, exclude_purchased)
    with_recs = recs.where(F.size("items") > 0).select("user_id")
    counts = history.select("user_id", F.lit(1).alias("has")).join(
        with_recs.select("user_id", F.lit(1).alias("rec")), "user_id", "left"
    )
    totals = counts.agg(
        F.count(F.lit(1)).alias("users_with_history"), F.count("rec").alias("users_recommended")
    )
    return totals.select(
        "users_with_history",
        "users_recommended",
        F.when(F.col("users_with_history") > 0, F.col("users_recommended") / F.col("users_with_history")).alias("coverage"),
    )


def render_recommendation_lines(
    spark: SparkSession, data_dir: str, rule_set: str = DEFAULT_RULE_SET, out_dir: str | None = None
) -> DataFrame:
    """Recommendations as ``(user,f-1 f-2)`` lines, written as text."""
    recs = collapse_matches_to_recommendations(spark, data_dir, rule_set, out_dir)
    lines = recs.select(R.render_recommendation_line().alias("line"))
    ctx = JobContext(spark, "render_recommendation_lines", out_dir)
    write_text_lines(lines, "line", ctx.path("lines"))
    return spark.read.text(ctx.path("lines")).select(F.col("value").alias("line"))


def _mined_labelled_rules(
    ctx: JobContext, bags: DataFrame, min_support: int | None, max_size: int, support_step: int, min_confidence: float | None, prefix: str
) -> DataFrame:
    bags = ctx.scratch.materialize(bags, "bags")
    itemsets = frequent_itemsets(bags, support_count(total_weight(bags), min_support), max_size, support_step, scratch=ctx.scratch)
    rules = ctx.write(association_rules(itemsets), "rules", partition_by="k")
    return R.labelled_rules(min_confidence_filter(rules, min_confidence), prefix)


def log_to_recommendations(
    spark: SparkSession,
    data_dir: str,
    min_support: int | None = None,
    max_size: int = DEFAULT_MAX_SIZE,
    support_step: int = 0,
    min_confidence: float | None = None,
    exclude_purchased: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """The whole chain: log and catalog to sessions, rules, histories and recommendations.

    Each stage's output is written (sessions, rules per size, histories, recommendations,
    and the quarantined log rows) and the next stage reads what was written.
    """
    ctx = JobContext(spark, "log_to_recommendations", out_dir)
    sessions = sessions_table(spark, data_dir, ctx)
    rules = _mined_labelled_rules(
        ctx, B.presence_bags(B.session_baskets(sessions)), min_support, max_size, support_step, min_confidence, "f-"
    )
    history = ctx.write(R.purchase_history(sessions), "history")
    return ctx.write(R.recommend(history, rules, exclude_purchased), "recommendations")


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    min_support: int | None = None,
    max_size: int = DEFAULT_MAX_SIZE,
    support_step: int = 0,
    min_confidence: float | None = None,
    exclude_purchased: bool = False,
) -> DataFrame:
    """Product recommendations from product rules over user baskets and product histories."""
    ctx = JobContext(spark, "recommend_products")
    valid = ctx.scratch.materialize(valid_log(spark, data_dir, ctx), "valid-log")
    bags = B.weighted_bags(B.user_product_bags(valid), presence=True)
    rules = _mined_labelled_rules(ctx, bags, min_support, max_size, support_step, min_confidence, "")
    history = ctx.scratch.materialize(R.product_purchase_history(valid), "history")
    return R.recommend(history, rules, exclude_purchased)


def holdout_hit_rate(
    spark: SparkSession,
    data_dir: str,
    cut_day: int = DEFAULT_CUT_DAY,
    min_support: int | None = None,
    max_size: int = DEFAULT_MAX_SIZE,
    support_step: int = 0,
) -> DataFrame:
    """Mine and recommend on sessions before ``cut_day``; count users who later bought one.

    A user counts when they have a non-empty recommendation (owned families removed) and
    a sale session on or after the cut; a hit when the two share a family.
    """
    ctx = JobContext(spark, "holdout_hit_rate")
    sessions = _sessions(spark, data_dir, ctx)
    train = sessions.where(day_number() < cut_day)
    test = sessions.where(day_number() >= cut_day)
    rules = _mined_labelled_rules(ctx, B.presence_bags(B.session_baskets(train)), min_support, max_size, support_step, None, "f-")
    recs = R.recommend(ctx.scratch.materialize(R.purchase_history(train), "train-history"), rules, exclude_purchased=True)
    later = R.purchase_history(test).withColumnRenamed("items", "later")
    judged = recs.where(F.size("items") > 0).join(later, "user_id")
    totals = judged.agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.arrays_overlap("items", "later"), F.lit(1))).alias("hits"),
    )
    return totals.select(
        "users", "hits", F.when(F.col("users") > 0, F.col("hits") / F.col("users")).alias("hit_rate")
    )
