"""Readers and writers for the shop's text formats.

Older jobs exchange data as text: a tab-separated log, ``product;family`` catalog lines,
comma-separated session files with ``;``-joined families, ``;``-separated rule lines in
one folder per itemset size, ``user,items`` histories with space-joined items, and
``(a,b,...)`` tuple lines for matches, recommendations and drift.  These functions map
each format to and from the typed DataFrames the operators use.  Readers that parse
free text return ``(rows, malformed)`` so bad lines are set aside, not guessed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.lists import render_double, render_int_list, split_tokens
from basketry.operators.validate import parse_rule_lines


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines as ``value``, exactly as written; only a newline ends a line."""
    return spark.read.schema("value string").option("lineSep", "\n").text(path)


def plain_line(sep: str, *cols: str) -> F.Column:
    """Fields joined by ``sep`` as they are; a null ends the line, so later fields go unwritten."""
    fields, going = [], F.lit(True)
    for c in cols:
        fields.append(F.when(going, F.col(c)))
        going = going & F.col(c).isNotNull()
    return F.concat_ws(sep, *fields)


def read_shop_events_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Tab-separated log lines ``day, user, session, products, type``; others set aside."""
    lines = read_lines(spark, path)
    parts = F.split("value", "\t", -1)
    fields = lines.select("value", parts.alias("f"))
    ok = F.size("f") == 5
    rows = fields.where(ok).select(*[F.col("f")[i].alias(c) for i, c in enumerate(["day", "user_id", "session_id", "products", "event_type"])])
    return rows, fields.where(~ok).select("value")


def write_shop_events_text(events: DataFrame, path: str) -> None:
    line = plain_line("\t", "day", "user_id", "session_id", "products", "event_type")
    events.select(line.alias("value")).write.mode("overwrite").text(path)


def write_catalog_text(catalog: DataFrame, path: str) -> None:
    """Catalog rows as ``product;family;more`` lines."""
    catalog.select(plain_line(";", "product_id", "family_id", "extra").alias("value")).write.mode("overwrite").text(path)


def read_catalog_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``product;family[;more]`` lines; the family loses every space, later fields are kept whole."""
    fields = read_lines(spark, path).select("value", F.split("value", ";", 3).alias("f"))
    ok = F.size("f") >= 2
    rows = fields.where(ok).select(
        F.col("f")[0].alias("product_id"),
        F.regexp_replace(F.col("f")[1], " ", "").alias("family_id"),
        F.when(F.size("f") == 3, F.col("f")[2]).alias("extra"),
    )
    return rows, fields.where(~ok).select("value")


# Values are written and read exactly as they are: nothing is quoted, trimmed or replaced.
_AS_IS = {"quote": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": ""}


def write_sessions_csv(sessions: DataFrame, path: str) -> None:
    """Sessions as ``day,user,session,f-1;f-2,type`` lines, replacing earlier output."""
    sessions.select("day", "user_id", "session_id", F.array_join("items", ";").alias("items"), "event_type").write.mode(
        "overwrite"
    ).options(**_AS_IS).csv(path)


def read_sessions_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.schema("day string, user_id string, session_id string, items string, event_type string").options(mode="FAILFAST", **_AS_IS).csv(path)
    return raw.select("day", "user_id", "session_id", split_tokens(F.coalesce("items", F.lit("")), ";").alias("items"), "event_type")


def write_history_csv(history: DataFrame, path: str) -> None:
    """Histories as ``user,item item`` lines."""
    history.select("user_id", F.array_join("items", " ").alias("items")).write.mode("overwrite").options(**_AS_IS).csv(path)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.schema("user_id string, items string").options(mode="FAILFAST", **_AS_IS).csv(path)
    return raw.select("user_id", split_tokens(F.coalesce("items", F.lit("")), " ").alias("items"))


def write_rules_text(rules: DataFrame, path: str) -> None:
    """Rules as ``[1];[1, 2];75.0`` lines in one folder per itemset size (``k=<n>``)."""
    line = F.concat(
        render_int_list(F.col("antecedent")), F.lit(";"), render_int_list(F.col("itemset")), F.lit(";"), render_double(F.col("confidence"))
    )
    rules.select(line.alias("value"), "k").write.mode("overwrite").partitionBy("k").text(path)


def read_rules_text(spark: SparkSession, path: str, rule_set: str = "rules") -> tuple[DataFrame, DataFrame]:
    """Rule lines from a folder of ``k=<n>`` subfolders, parsed and checked as stored rules.

    A line that has not exactly three fields gets no confidence, and so is set aside.
    """
    fields = spark.read.schema("value string, k int").text(path).select("k", F.split("value", ";", -1).alias("f"))
    lines = fields.select(F.lit(rule_set).alias("rule_set"), "k", F.col("f")[0].alias("antecedent"), F.get("f", F.lit(1)).alias("itemset"),
                          F.when(F.size("f") == 3, F.get("f", F.lit(2))).alias("confidence"))
    return parse_rule_lines(lines)


def tuple_line(*cols: str) -> F.Column:
    """``(a,b,...)``: fields joined by commas in parentheses, nothing quoted."""
    return F.concat(F.lit("("), F.concat_ws(",", *[F.col(c).cast("string") for c in cols]), F.lit(")"))


def write_tuple_text(df: DataFrame, cols: list[str], path: str) -> None:
    df.select(tuple_line(*cols).alias("value")).write.mode("overwrite").text(path)


def write_matches_text(matches: DataFrame, path: str) -> None:
    """Matches as ``(user,f-1,f-1 f-2)`` lines: antecedent and itemset space-joined."""
    shaped = matches.select("user_id", F.array_join("antecedent", " ").alias("a"), F.array_join("itemset", " ").alias("i"))
    write_tuple_text(shaped, ["user_id", "a", "i"], path)


def read_matches_text(spark: SparkSession, path: str) -> DataFrame:
    """``(user,antecedent,itemset)`` lines back to label arrays."""
    fields = spark.read.text(path).select(F.split(F.translate("value", "()", ""), ",", -1).alias("f"))
    return fields.select(
        F.col("f")[0].alias("user_id"),
        split_tokens(F.col("f")[1], " ").alias("antecedent"),
        split_tokens(F.col("f")[2], " ").alias("itemset"),
    )
