"""Jobs from the raw log to sessions, baskets, frequent itemsets and association rules.

Every job takes the Spark session and the folder holding the shop's tables, plus its
own parameters, and returns a DataFrame.  Jobs that the shop runs as pipeline steps also
write their outputs (sessions, itemsets or rules, one folder per itemset size) to the
job's output folder, replacing earlier output, and read later steps from what they wrote.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.lists import numbers_from_labels
from basketry.operators import baskets as B
from basketry.operators import sessions as S
from basketry.operators.bundles import bundles, mutual_links
from basketry.operators.mining import frequent_itemsets
from basketry.operators.rules import RULE_COLUMNS, association_rules, min_confidence_filter, top_rules_per_antecedent
from basketry.plans.common import (
    DEFAULT_MAX_SIZE,
    JobContext,
    catalog_pairs,
    sessions_table,
    support_count,
    total_weight,
    valid_log,
)
from basketry.plans.compare import day_number, group_thresholds
from basketry.sources.tables import read_session_lines
from basketry.streaming.replay import rules_after_each_batch

ITEMSET_COLUMNS = ["k", "itemset", "support"]


# ---------------------------------------------------------------- parsing and sessions


def parse_shop_log_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed log rows with split product lists; malformed rows go to the quarantine."""
    ctx = JobContext(spark, "parse_shop_log", out_dir)
    valid = valid_log(spark, data_dir, ctx)
    return valid.select("day", "user_id", "session_id", "items", "event_type", "arrived_at")


def parse_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean product-to-family pairs from the catalog lines."""
    return catalog_pairs(spark, data_dir)


def dedupe_shop_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct event with its earliest arrival."""
    events = S.distinct_events(valid_log(spark, data_dir))
    return events.select(*S.EVENT_KEY, "arrived_at")


def event_product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event's products with the families the catalog gives them."""
    events = S.distinct_events(valid_log(spark, data_dir), with_arrival=False)
    return S.event_product_families(events, catalog_pairs(spark, data_dir))


def event_family_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event's sorted family list, one family per product."""
    events = S.distinct_events(valid_log(spark, data_dir), with_arrival=False)
    return S.event_family_lists(S.event_product_families(events, catalog_pairs(spark, data_dir)))


def build_family_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, event_type: str | None = None
) -> DataFrame:
    """The preprocessing job: raw log and catalog to one family basket per session."""
    ctx = JobContext(spark, "build_family_sessions", out_dir)
    return sessions_table(spark, data_dir, ctx, event_type=event_type)


def remerge_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the archived session lines into one row per session and write them."""
    ctx = JobContext(spark, "remerge_sessions", out_dir)
    return ctx.write(S.remerge_sessions(read_session_lines(spark, data_dir)), "sessions")


# ---------------------------------------------------------------- baskets


def _sessions(spark: SparkSession, data_dir: str, ctx: JobContext, event_type: str | None = None, keep_repeats: bool = False) -> DataFrame:
    return sessions_table(spark, data_dir, ctx, event_type=event_type, keep_repeats=keep_repeats, write=False)


def session_family_baskets(spark: SparkSession, data_dir: str, event_type: str | None = None) -> DataFrame:
    """Integer family baskets per session, optionally from one event type only."""
    sessions = S.family_sessions(valid_log(spark, data_dir), catalog_pairs(spark, data_dir), event_type)
    return B.session_baskets(sessions)


def user_product_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One product basket per user from the raw log, repeats kept."""
    return B.user_product_baskets(valid_log(spark, data_dir))


def basket_k_subsets(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Every k-item combination of every session family basket."""
    return B.basket_subsets(session_family_baskets(spark, data_dir), k)


def itemset_counts_at_size(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """How many session baskets hold each k-itemset, with no threshold.

    Identical baskets are grouped first, so a popular basket is expanded once and its
    subsets carry its weight into the count.
    """
    baskets = session_family_baskets(spark, data_dir)
    weighted = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("w"))
    subsets = B.basket_subsets(weighted, k, key="w")
    return subsets.groupBy(F.col("subset").alias("itemset")).agg(F.sum("w").alias("support"))


# ---------------------------------------------------------------- mining


def _mine(
    ctx: JobContext,
    bags: DataFrame,
    min_support: int | None,
    max_size: int,
    support_step: int,
) -> DataFrame:
    bags = ctx.scratch.materialize(bags, "bags")
    s = support_count(total_weight(bags), min_support)
    return frequent_itemsets(bags, s, max_size, support_step, scratch=ctx.scratch)


def _session_bags(spark: SparkSession, data_dir: str, ctx: JobContext, event_type: str | None = None) -> DataFrame:
    return B.presence_bags(B.session_baskets(_sessions(spark, data_dir, ctx, event_type)))


def family_itemsets(
    spark: SparkSession,
    data_dir: str,
    ctx: JobContext,
    min_support: int | None,
    max_size: int,
    support_step: int,
    event_type: str | None = None,
) -> DataFrame:
    return _mine(ctx, _session_bags(spark, data_dir, ctx, event_type), min_support, max_size, support_step)


def frequent_family_itemsets(
    spark: SparkSession,
    data_dir: str,
    min_support: int | None = None,
    max_size: int = DEFAULT_MAX_SIZE,
    out_dir: str | None = None,
) -> DataFrame:
    """Frequent family itemsets up to ``max_size`` with their support, saved per size."""
    ctx = JobContext(spark, "frequent_family_itemsets", out_dir)
    itemsets = family_itemsets(spark, data_dir, ctx, min_support, max_size, 0)
    return ctx.write(itemsets, "itemsets", partition_by="k").select(*ITEMSET_COLUMNS)


def frequent_itemsets_with_decay(
    spark: SparkSession,
    data_dir: str,
    min_support: int | None = None,
    max_size: int = DEFAULT_MAX_SIZE,
    support_step: int = 1,
) -> DataFrame:
    """Frequent family itemsets whose threshold drops by ``support_step`` every two sizes."""
    ctx = JobContext(spark, "frequent_itemsets_with_decay")
    return family_itemsets(spark, data_dir, ctx, min_support, max_size, support_step)


def frequent_itemsets_occurrence(
    spark: SparkSession,
    data_dir: str,
    min_support: int | None = None,
    max_size: int = 2,
    support_step: int = 0,
) -> DataFrame:
    """Frequent product multisets over user baskets with repeats, counting occurrences.

    Pairs by default: an account with thousands of repeated products lifts nearly every set
    of them over the threshold, so the listing itself grows with the power of ``max_size``.
    """
    ctx = JobContext(spark, "frequent_itemsets_occurrence")
    bags = B.weighted_bags(B.user_product_bags(valid_log(spark, data_dir, ctx)))
    return _mine(ctx, bags, min_support, max_size, support_step)


def frequent_itemsets_unbounded(spark: SparkSession, data_dir: str, min_support: int | None = None) -> DataFrame:
    """Every frequent family itemset of any size at one constant threshold."""
    ctx = JobContext(spark, "frequent_itemsets_unbounded")
    bags = ctx.scratch.materialize(_session_bags(spark, data_dir, ctx), "bags")
    largest = bags.agg(F.max(F.size("bag")).alias("n")).collect()[0]["n"] or 0
    s = support_count(total_weight(bags), min_support)
    return frequent_itemsets(bags, s, int(largest), 0, scratch=ctx.scratch)


def _write_rules(ctx: JobContext, rules: DataFrame, part: str = "rules") -> DataFrame:
    return ctx.write(rules, part, partition_by="k").select(*rules.columns)


def mine_family_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: int | None = None,
    max_size: int = DEFAULT_MAX_SIZE,
    support_step: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """The flagship job: session family baskets to association rules with confidence."""
    ctx = JobContext(spark, "mine_family_rules", out_dir)
    itemsets = family_itemsets(spark, data_dir, ctx, min_support, max_size, support_step)
    return _write_rules(ctx, association_rules(itemsets).select(*RULE_COLUMNS))


def rules_from_itemsets(
    spark: SparkSession,
    data_dir: str,
    min_support: int | None = None,
    max_size: int = DEFAULT_MAX_SIZE,
    out_dir: str | None = None,
) -> DataFrame:
    """Rules derived from the saved itemsets of ``frequent_family_itemsets``."""
    frequent_family_itemsets(spark, data_dir, min_support, max_size, out_dir)
    saved = JobContext(spark, "frequent_family_itemsets", out_dir).path("itemsets")
    itemsets = spark.read.parquet(saved).select(*ITEMSET_COLUMNS)
    ctx = JobContext(spark, "rules_from_itemsets", out_dir)
    return _write_rules(ctx, association_rules(itemsets).select(*RULE_COLUMNS))


def mine_saved_sessions(
    spark: SparkSession,
    data_dir: str,
    min_support: int | None = None,
    max_size: int = DEFAULT_MAX_SIZE,
    support_step: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Family rules from an archived sessions file, without the raw log or the catalog."""
    ctx = JobContext(spark, "mine_saved_sessions", out_dir)
    bags = B.presence_bags(B.session_baskets(S.remerge_sessions(read_session_lines(spark, data_dir))))
    itemsets = _mine(ctx, bags, min_support, max_size, support_step)
    return _write_rules(ctx, association_rules(itemsets).select(*RULE_COLUMNS))


def frequent_purchase_sequences(
    spark: SparkSession, data_dir: str, min_support: int | None = None, max_items: int = DEFAULT_MAX_SIZE
) -> DataFrame:
    """Which families users buy after which others: frequent sequences of purchase days.

    A user's sequence holds the distinct families of each day's sale sessions, in day order.
    A pattern's sets must lie in later and later days, with any days between; ``users`` is
    the number of users holding it.  Patterns have up to ``max_items`` families in all.
    """
    ctx = JobContext(spark, "frequent_purchase_sequences")
    bought = _sessions(spark, data_dir, ctx).where("event_type = 'SALE'").select("user_id", day_number().alias("day"), F.explode("items").alias("item"))
    days = bought.groupBy("user_id", "day").agg(F.collect_set("item").alias("items")).select(
        "user_id", "day", numbers_from_labels(F.col("items"), "f-").alias("items")
    )
    steps = F.sort_array(F.collect_list(F.struct("day", "items")))["items"]
    users = ctx.scratch.materialize(days.groupBy("user_id").agg(steps.alias("sequence")), "sequences")
    n = users.count()
    if n == 0:
        return spark.createDataFrame([], "pattern array<array<bigint>>, users bigint")
    # The share lies half a user below the threshold, so rounding up gives the threshold itself.
    share = (support_count(n, min_support) - 0.5) / n
    found = PrefixSpan(minSupport=share, maxPatternLength=max_items).findFrequentSequentialPatterns(users)
    return found.select(F.transform("sequence", lambda s: F.sort_array(s)).alias("pattern"), F.col("freq").alias("users"))


def confident_family_rules(
    spark: SparkSession,
    data_dir: str,
    min_confidence: float = 50.0,
    min_support: int | None = None,
    max_size: int = DEFAULT_MAX_SIZE,
    support_step: int = 0,
) -> DataFrame:
    """Mined family rules whose confidence reaches ``min_confidence`` percent."""
    ctx = JobContext(spark, "confident_family_rules")
    itemsets = family_itemsets(spark, data_dir, ctx, min_support, max_size, support_step)
    return min_confidence_filter(association_rules(itemsets), min_confidence).select(*RULE_COLUMNS)


def family_rules_by_event_type(
    spark: SparkSession,
    data_dir: str,
    event_type: str = "SALE",
    min_support: int | None = None,
    max_size: int = DEFAULT_MAX_SIZE,
    support_step: int = 0,
) -> DataFrame:
    """Family rules mined from the rows of one event type only."""
    ctx = JobContext(spark, f"family_rules_by_event_type-{event_type}")
    itemsets = family_itemsets(spark, data_dir, ctx, min_support, max_size, support_step, event_type=event_type)
    return association_rules(itemsets).select(*RULE_COLUMNS)


def user_level_family_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: int | None = None,
    max_size: int = DEFAULT_MAX_SIZE,
    support_step: int = 0,
) -> DataFrame:
    """Family rules over one basket per user: all families of the user's sessions."""
    ctx = JobContext(spark, "user_level_family_rules")
    bags = B.presence_bags(B.user_family_baskets(_sessions(spark, data_dir, ctx)))
    itemsets = _mine(ctx, bags, min_support, max_size, support_step)
    return association_rules(itemsets).select(*RULE_COLUMNS)


def top_rules(
    spark: SparkSession,
    data_dir: str,
    n: int = 5,
    min_support: int | None = None,
    max_size: int = DEFAULT_MAX_SIZE,
    support_step: int = 0,
) -> DataFrame:
    """For each antecedent, its ``n`` most confident mined family rules."""
    ctx = JobContext(spark, "top_rules_per_antecedent")
    itemsets = family_itemsets(spark, data_dir, ctx, min_support, max_size, support_step)
    return top_rules_per_antecedent(association_rules(itemsets), n)


def family_bundles(spark: SparkSession, data_dir: str, min_support: int | None = None, min_confidence: float = 30.0) -> DataFrame:
    """Families that customers take together, grouped into bundles for shared pages and offers.

    Two families are linked if the rules in both directions reach ``min_confidence`` percent; a
    bundle is all that can be reached over links, and is named after its smallest family.
    """
    ctx = JobContext(spark, "family_bundles")
    rules = association_rules(family_itemsets(spark, data_dir, ctx, min_support, 2, 0))
    return bundles(mutual_links(rules, min_confidence), ctx.scratch)


def rules_with_support(
    spark: SparkSession,
    data_dir: str,
    min_support: int | None = None,
    max_size: int = DEFAULT_MAX_SIZE,
    support_step: int = 0,
) -> DataFrame:
    """Mined family rules with the supports behind each confidence and the basket count."""
    ctx = JobContext(spark, "rules_with_support")
    bags = ctx.scratch.materialize(_session_bags(spark, data_dir, ctx), "bags")
    n = total_weight(bags)
    itemsets = frequent_itemsets(bags, support_count(n, min_support), max_size, support_step, scratch=ctx.scratch)
    rules = association_rules(itemsets, with_support=True)
    return rules.select(*RULE_COLUMNS, "antecedent_support", "itemset_support", F.lit(n).cast("bigint").alias("baskets"))


def mine_product_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: int | None = None,
    max_size: int = DEFAULT_MAX_SIZE,
    support_step: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Product rules over one basket per user built straight from the raw log."""
    ctx = JobContext(spark, "mine_product_rules", out_dir)
    bags = B.weighted_bags(B.user_product_bags(valid_log(spark, data_dir, ctx)), presence=True)
    itemsets = _mine(ctx, bags, min_support, max_size, support_step)
    return _write_rules(ctx, association_rules(itemsets).select(*RULE_COLUMNS))


def family_rules_reference_mode(
    spark: SparkSession,
    data_dir: str,
    min_support: int | None = None,
    max_iterations: int = 4,
    out_dir: str | None = None,
) -> DataFrame:
    """Family rules counted as the original miner does.

    Session baskets keep the least row's repeated families; supports count occurrences;
    the threshold drops by one every two sizes; rules pair itemsets by containment of
    distinct values.  ``max_iterations`` bounds sizes exclusively, as the original
    argument did, so sizes run to ``max_iterations - 1``.
    """
    ctx = JobContext(spark, "family_rules_reference_mode", out_dir)
    sessions = _sessions(spark, data_dir, ctx, keep_repeats=True)
    bags = B.occurrence_bags(B.session_baskets(sessions, distinct=False))
    itemsets = _mine(ctx, bags, min_support, max_iterations - 1, 1)
    return _write_rules(ctx, association_rules(itemsets, pairing="containment").select(*RULE_COLUMNS))


def incremental_family_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: int | None = None,
    max_size: int = DEFAULT_MAX_SIZE,
    support_step: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Family rules as they stand after each UTC day of arriving log rows; returns the latest.

    All days are mined in one run, and each day's rules are written to a folder of its own
    (``batch=<n>``, days counted in order), so a run that was stopped can simply be repeated.
    """
    ctx = JobContext(spark, "incremental_family_rules", out_dir)
    valid = valid_log(spark, data_dir, ctx).withColumn("date", F.floor(F.unix_seconds("arrived_at") / 86_400))
    order = Window.orderBy("date")
    days = ctx.scratch.materialize(
        valid.select("date").distinct().select("date", (F.dense_rank().over(order) - 1).alias("batch")), "days"
    )
    last = days.agg(F.max("batch")).collect()[0][0] or 0
    rules = rules_after_each_batch(
        valid.join(days, "date"),
        catalog_pairs(spark, data_dir),
        last,
        lambda bags: group_thresholds(bags, "grp", min_support),
        max_size,
        support_step,
        ctx.scratch,
    )
    written = ctx.write(rules.withColumnRenamed("grp", "batch"), "rules", partition_by="batch")
    return written.where(F.col("batch") == last).select(*RULE_COLUMNS)
