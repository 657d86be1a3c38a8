"""Data-quality and activity reports over the log, the catalog and the sessions.

These explain what the basket jobs see: rows they drop (unknown products, late rows),
rows that fan out (products under two families), and accounts or baskets whose size
dominates every shuffle.  Each report is one or two aggregations with partial
combining; distinct counts use Spark's expand-based rewrite, which is also partial.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.sessions import EVENT_KEY
from basketry.operators.validate import product_tokens

# Day d-0 starts at 2026-03-02 00:00 UTC, in seconds since the Unix epoch.
DAY_ZERO_EPOCH_SECONDS = 1772409600
SECONDS_PER_DAY = 86400


def mixed_sessions(events: DataFrame) -> DataFrame:
    """Sessions with at least one sale and one view event, with their counts."""
    per_session = events.groupBy("session_id").agg(
        F.count(F.when(F.col("event_type") == "SALE", F.lit(1))).alias("sale_events"),
        F.count(F.when(F.col("event_type") == "VIEW", F.lit(1))).alias("view_events"),
        F.countDistinct("day").alias("days"),
        F.countDistinct("user_id").alias("users"),
    )
    return per_session.where((F.col("sale_events") > 0) & (F.col("view_events") > 0))


def unknown_products(valid: DataFrame, catalog_pairs: DataFrame) -> DataFrame:
    """Product tokens of valid rows that the catalog lacks, with rows and users naming them."""
    tokens = valid.select("user_id", F.explode(F.array_distinct(product_tokens(F.col("products")))).alias("product_id"))
    known = catalog_pairs.select("product_id").distinct()
    missing = tokens.join(known, "product_id", "left_anti")
    return missing.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("log_rows"), F.countDistinct("user_id").alias("users")
    )


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Products the catalog assigns to two or more families, with their line count."""
    cleaned = catalog.select("product_id", F.regexp_replace("family_id", " ", "").alias("family_id"))
    per_product = cleaned.groupBy("product_id").agg(
        F.sort_array(F.collect_set("family_id")).alias("families"), F.count(F.lit(1)).alias("lines")
    )
    return per_product.where(F.size("families") >= 2)


def basket_size_histogram(session_baskets: DataFrame, user_bags: DataFrame) -> DataFrame:
    """How many baskets of each level have each number of distinct items."""
    sizes = session_baskets.select(F.lit("session").alias("level"), F.size("items").alias("size")).unionByName(
        user_bags.select(F.lit("user").alias("level"), F.size("bag").alias("size"))
    )
    return sizes.where(F.col("size") > 0).groupBy("level", F.col("size").cast("int").alias("size")).agg(
        F.count(F.lit(1)).alias("baskets")
    )


def family_user_reach(sessions: DataFrame) -> DataFrame:
    """Per family: users reached, users who bought it, and sessions holding it."""
    rows = sessions.select("user_id", "event_type", F.explode("items").alias("family_id"))
    per_user = rows.groupBy("family_id", "user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("event_type") == "SALE").alias("sales")
    )
    return per_user.groupBy("family_id").agg(
        F.count("user_id").alias("users"),
        F.count(F.when(F.col("sales") > 0, F.col("user_id"))).alias("buyers"),
        F.sum("sessions").alias("sessions"),
    )


def top_users(events: DataFrame, n: int, total_events: int) -> DataFrame:
    """The ``n`` users with the most distinct events, ties by user id, with their share.

    The ordering is a top-k (per-partition heaps, then a merge of ``n`` rows per
    partition), never a global sort; ``rank`` is numbered over those ``n`` rows only.
    """
    per_user = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    top = per_user.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("user_id").asc())))
    share = F.col("events") / F.lit(float(total_events)) if total_events else F.lit(None).cast("double")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "user_id", "events", share.alias("share"))


def daily_family_activity(product_families: DataFrame, event_key: list[str] = EVENT_KEY) -> DataFrame:
    """Per day, family and event type: distinct events and distinct users touching it."""
    groups = ["day", "family_id", "event_type"]
    events = product_families.select(*event_key, "family_id").distinct()
    per_user = events.groupBy(*groups, "user_id").agg(F.count(F.lit(1)).alias("events"))
    return per_user.groupBy(*groups).agg(F.sum("events").alias("events"), F.count("user_id").alias("users"))


def day_end_micros() -> F.Column:
    """End of a row's ``d-N`` day in microseconds since the epoch; null for other labels."""
    n = F.regexp_extract("day", r"^d-([0-9]+)$", 1)
    days = F.when(F.col("day").rlike(r"^d-[0-9]+\z"), n.try_cast("bigint"))
    return (F.lit(DAY_ZERO_EPOCH_SECONDS).cast("bigint") + (days + 1) * SECONDS_PER_DAY) * 1_000_000


def with_lateness(log: DataFrame, allowed_hours: float) -> DataFrame:
    """Each row with ``late`` (beyond its day's end plus the allowance, or an unreadable
    day) and ``late_seconds``, whole seconds from the day's end to its arrival."""
    end = day_end_micros()
    delta = F.unix_micros("arrived_at") - end
    late = F.when(end.isNull(), F.lit(True)).otherwise(delta > F.lit(int(allowed_hours * 3600 * 1_000_000)))
    seconds = F.floor(delta / F.lit(1_000_000)).cast("bigint")
    return log.withColumn("late", F.coalesce(late, F.lit(False))).withColumn("late_seconds", seconds)
