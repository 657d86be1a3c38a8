"""Report jobs: rule lines as text, and data-quality and activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.lists import render_double, render_int_list
from basketry.operators import baskets as B
from basketry.operators import reports as P
from basketry.operators import sessions as S
from basketry.operators.rules import association_rules
from basketry.plans.common import (
    DEFAULT_MAX_SIZE,
    JobContext,
    catalog_pairs,
    sessions_table,
    valid_log,
)
from basketry.plans.mine import family_itemsets
from basketry.runtime import write_text_lines
from basketry.sources.tables import read_catalog, read_shop_log

DEFAULT_TOP_USERS = 10
DEFAULT_LATENESS_HOURS = 24


def rule_line() -> F.Column:
    """``[1];[1, 2];75.0``: the stored rule line format that rule readers parse back."""
    return F.concat(
        render_int_list(F.col("antecedent")), F.lit(";"), render_int_list(F.col("itemset")), F.lit(";"), render_double(F.col("confidence"))
    )


def render_rule_lines(
    spark: SparkSession,
    data_dir: str,
    min_support: int | None = None,
    max_size: int = DEFAULT_MAX_SIZE,
    support_step: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Mined family rules as text lines, one text folder per itemset size."""
    ctx = JobContext(spark, "render_rule_lines", out_dir)
    itemsets = family_itemsets(spark, data_dir, ctx, min_support, max_size, support_step)
    lines = association_rules(itemsets).select("k", rule_line().alias("line"))
    write_text_lines(lines, "line", ctx.path("lines"), partition_by="k")
    written = spark.read.text(ctx.path("lines"))
    if "k" not in written.columns:  # no rule, so no folder for any size
        return spark.createDataFrame([], "k int, line string")
    return written.select("k", F.col("value").alias("line"))


def mixed_sessions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions mixing sale and view events, which a merged type hides."""
    return P.mixed_sessions(S.distinct_events(valid_log(spark, data_dir), with_arrival=False)).select(
        "session_id", "sale_events", "view_events", "days", "users"
    )


def unknown_products_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids of the log that the catalog lacks, with the rows and users naming them."""
    return P.unknown_products(valid_log(spark, data_dir), catalog_pairs(spark, data_dir))


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products listed under more than one family."""
    return P.catalog_conflicts(read_catalog(spark, data_dir))


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of basket sizes for session and user baskets."""
    valid = valid_log(spark, data_dir)
    sessions = S.family_sessions(valid, catalog_pairs(spark, data_dir))
    return P.basket_size_histogram(B.session_baskets(sessions), B.user_product_bags(valid))


def family_user_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family: users, buyers and sessions."""
    ctx = JobContext(spark, "family_user_reach")
    return P.family_user_reach(sessions_table(spark, data_dir, ctx, write=False))


def top_users_by_events(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_USERS) -> DataFrame:
    """The most active users by distinct events and their share of all events."""
    ctx = JobContext(spark, "top_users_by_events")
    events = ctx.scratch.materialize(S.distinct_events(valid_log(spark, data_dir), with_arrival=False), "events")
    return P.top_users(events, n, events.count())


def daily_family_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, family and event type: distinct events and users."""
    # A digest stands for the product text, so the rows of a long order's products stay small.
    events = valid_log(spark, data_dir).withColumn("digest", F.unhex(F.md5("products")))
    key = ["day", "user_id", "session_id", "event_type", "digest"]
    return P.daily_family_activity(S.event_product_families(events, catalog_pairs(spark, data_dir), key), key)


def late_log_rows(spark: SparkSession, data_dir: str, allowed_hours: float = DEFAULT_LATENESS_HOURS) -> DataFrame:
    """Log rows that arrived later than their day's end plus the allowed lateness."""
    log = read_shop_log(spark, data_dir)
    flagged = P.with_lateness(log, allowed_hours)
    return flagged.where("late").select(*log.columns, "late_seconds")
