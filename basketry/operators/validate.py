"""Row validation: split raw tables into typed rows and a quarantine of malformed ones.

Each function returns ``(valid, quarantine)``.  Both come from one projection of the
input with a validity flag, so the rules for "valid" live in one place and the two sides
always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.lists import parse_decimal, parse_int_list

EVENT_TYPES = ("SALE", "VIEW")

# A whole product list whose every comma-separated token, once spaces around it are
# trimmed, is empty or "p-" followed by ASCII digits.  Possessive quantifiers keep the
# match linear on the longest lines.
PRODUCT_LIST_PATTERN = r"^ *+(p-[0-9]++ *+)?+(, *+(p-[0-9]++ *+)?+)*+\z"


def product_tokens(products: Column) -> Column:
    """Tokens of a raw product list: split on ',', spaces trimmed, empty tokens dropped.

    Built from native functions only (trim, a regex split that swallows the spaces
    around each comma, and ``array_remove``), so it runs in generated code even on
    lines with hundreds of products.
    """
    return F.array_remove(F.split(F.trim(products), " *, *", -1), "")


def valid_log_flag(df: DataFrame) -> Column:
    """True for log rows whose session, type and every product token are well formed."""
    ok = (
        F.col("session_id").isNotNull()
        & F.col("products").isNotNull()
        & F.col("event_type").isin(*EVENT_TYPES)
        & F.col("products").rlike(PRODUCT_LIST_PATTERN)
    )
    return F.coalesce(ok, F.lit(False))


def parse_shop_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw log into parsed rows and quarantined rows.

    Valid rows keep day, user, session, type and, if the log has it, arrival time, and gain ``items``: the
    product tokens in their original order with repeats.  The raw ``products`` text is
    kept as well, because event identity is defined on the text.  Quarantined rows keep
    exactly the input columns.
    """
    flagged = log.withColumn("_valid", valid_log_flag(log))
    valid = flagged.where(F.col("_valid")).select(
        "day",
        "user_id",
        "session_id",
        "products",
        product_tokens(F.col("products")).alias("items"),
        "event_type",
        *[c for c in log.columns if c == "arrived_at"],
    )
    quarantine = flagged.where(~F.col("_valid")).select(*log.columns)
    return valid, quarantine


def parse_catalog(catalog: DataFrame) -> DataFrame:
    """Distinct (product_id, family_id) pairs, with every space removed from the family.

    A product listed under two families keeps both pairs; exact repeats collapse.
    """
    return catalog.select(
        "product_id", F.regexp_replace("family_id", " ", "").alias("family_id")
    ).distinct()


def _is_sub_multiset(smaller: Column, larger: Column) -> Column:
    """For sorted arrays where ``larger`` has one element more: dropping one element of
    ``larger`` gives ``smaller`` exactly, i.e. every value occurs in it at least as often."""
    n = F.size(larger)
    return F.exists(
        F.sequence(F.lit(0), n - 1),
        lambda j: F.concat(F.slice(larger, 1, j), F.slice(larger, j + 2, n)) == smaller,
    )


def parse_rule_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored rule lines into typed rules and quarantined lines.

    A valid line has two integer lists, a finite confidence, an itemset one element longer
    than the antecedent that holds every antecedent value at least as often, and ``k``
    equal to the itemset's size.  Lists come back sorted ascending with repeats kept.
    """
    parsed = lines.select(
        "*",
        parse_int_list(F.col("antecedent")).alias("_a"),
        parse_int_list(F.col("itemset")).alias("_i"),
        parse_decimal(F.col("confidence")).alias("_c"),
    )
    ok = (
        F.col("_a").isNotNull()
        & F.col("_i").isNotNull()
        & F.col("_c").isNotNull()
        & F.col("k").isNotNull()
        & F.col("rule_set").isNotNull()
        & (F.size("_i") == F.size("_a") + 1)
        & (F.col("k") == F.size("_i"))
    )
    flagged = parsed.withColumn(
        "_valid", F.coalesce(ok & F.when(ok, _is_sub_multiset(F.col("_a"), F.col("_i"))), F.lit(False))
    )
    valid = flagged.where("_valid").select(
        "rule_set",
        "k",
        F.col("_a").alias("antecedent"),
        F.col("_i").alias("itemset"),
        F.col("_c").alias("confidence"),
    )
    quarantine = flagged.where(~F.col("_valid")).select(*lines.columns)
    return valid, quarantine
