"""Jobs that learn from sessions: tastes, which sessions end in a purchase, and products with the same buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import tastes as T
from basketry.operators.affinity import strong_pairs
from basketry.operators.conversion import score_conversion, viewed_sessions
from basketry.operators.sessions import log_family_lists
from basketry.operators.validate import product_tokens
from basketry.plans.common import JobContext, catalog_pairs, sessions_table, valid_log
from basketry.plans.compare import day_number
from basketry.plans.recommend import DEFAULT_CUT_DAY


def learned_family_recommendations(spark: SparkSession, data_dir: str, cut_day: int = DEFAULT_CUT_DAY, n: int = 10) -> DataFrame:
    """The ``n`` new families that suit each user best, also for users whom no rule reaches.

    Learns from the sale sessions before ``cut_day`` alone, so later purchases can judge the
    result.  Every user with such a session gets a list.  Families that the user has bought by
    then are left out, as are those that nobody has.
    """
    ctx = JobContext(spark, "learned_family_recommendations")
    sales = sessions_table(spark, data_dir, ctx, event_type=None, write=False).where("event_type = 'SALE'")
    bought = sales.where(day_number() < cut_day).select("user_id", F.explode("items").alias("family"))
    counted = ctx.scratch.materialize(bought.groupBy("user_id", "family").agg(F.count(F.lit(1)).alias("times")), "purchases")
    if counted.isEmpty():
        return spark.createDataFrame([], "user_id string, rank int, item string, score double")
    users = T.numbered(counted, "user_id", "user", ctx.scratch)
    families = T.numbered(counted, "family", "item", ctx.scratch)
    purchases = ctx.scratch.materialize(counted.join(users, "user_id").join(families, "family"), "numbered")
    user_factors, family_factors = T.with_popularity(*T.learn_tastes(purchases), purchases)
    owned = purchases.groupBy("user", "user_id").agg(F.collect_list("item").alias("owned"))
    rows = owned.join(user_factors.withColumnRenamed("id", "user"), "user")
    best = T.best_new_items(rows, ctx.scratch.materialize(family_factors, "family-factors"), n)
    return best.join(families, "item").select("user_id", "rank", F.col("family").alias("item"), "score")


def session_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every session with a view by its chance to end in a purchase.

    The score comes from the viewed families alone.  ``held_out`` marks the tenth of the sessions
    that the model did not learn from; compare ``score`` with ``converted`` there to judge it.
    """
    ctx = JobContext(spark, "session_conversion_model")
    events = log_family_lists(valid_log(spark, data_dir), catalog_pairs(spark, data_dir))
    sessions = ctx.scratch.materialize(viewed_sessions(events), "viewed")
    return score_conversion(sessions).select("session_id", F.size("viewed").alias("n_viewed"), "held_out", "converted", "score")


def strong_product_pairs(spark: SparkSession, data_dir: str, min_similarity: float = 0.1, min_common: int = 3) -> DataFrame:
    """Products that largely share their buyers, rarely bought ones included.

    ``similarity`` is the share of both products' buyers that bought both.  Values are exact, and
    every pair that reaches both bounds is found.
    """
    ctx = JobContext(spark, "strong_product_pairs")
    sales = valid_log(spark, data_dir).where("event_type = 'SALE'")
    buyers = sales.select("user_id", F.explode(product_tokens(F.col("products"))).alias("product")).distinct()
    return strong_pairs(buyers, min_similarity, min_common, ctx.scratch)
