"""Jobs over the shop's text files: sessions from text logs, and round trips of every format."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.lists import split_tokens
from basketry.operators.sessions import family_sessions
from basketry.operators.validate import parse_catalog, parse_shop_log
from basketry.plans.common import JobContext
from basketry.plans.recommend import DEFAULT_RULE_SET, render_recommendation_lines
from basketry.runtime import write_text_lines
from basketry.sources import tables, text


def session_file_from_text(spark: SparkSession, log_path: str, catalog_path: str, out_dir: str | None = None) -> DataFrame:
    """Build the sessions file from a five-column text log and catalog lines.

    Writes lines ``day,user,session,f-1;f-2,type``, and log lines that are malformed to a
    quarantine as they are.  Returns each session's id and line.
    """
    ctx = JobContext(spark, "session_file_from_text", out_dir)
    log, misshapen = text.read_shop_events_text(spark, log_path)
    valid, malformed = parse_shop_log(log)
    unread = misshapen.unionByName(malformed.select(text.plain_line("\t", *log.columns).alias("value")))
    write_text_lines(unread, "value", ctx.path("quarantine"))
    catalog, _ = text.read_catalog_text(spark, catalog_path)
    sessions = family_sessions(valid, parse_catalog(catalog)).withColumn("items", F.array_join("items", ";"))
    lines = ctx.scratch.materialize(
        sessions.select("session_id", text.plain_line(",", *sessions.columns).alias("line")), "lines"
    )
    write_text_lines(lines, "line", ctx.path("sessions"))
    return lines


def text_format_round_trips(
    spark: SparkSession, data_dir: str, rule_set: str = DEFAULT_RULE_SET, out_dir: str | None = None
) -> DataFrame:
    """Write log, catalog, sessions, rules and recommendations as text, and read them back.

    One row per line read: its format, the line, its fields and the items of its list.
    Lines with a wrong number of fields go to the format's quarantine.
    """
    ctx = JobContext(spark, "text_format_round_trips", out_dir)
    log, catalog, sessions, rules = (tables.read_table(spark, data_dir, t) for t in ("shop_log", "catalog", "session_lines", "rule_lines"))
    recommendations = render_recommendation_lines(spark, data_dir, rule_set, out_dir)
    second, fourth = F.col("fields")[1], F.col("fields")[3]
    # Format: lines to write, separator, fewest and most fields, items.
    formats = {
        "log": (log.select(text.plain_line("\t", *log.columns[:5])), "\t", 5, 5, split_tokens(fourth, ",")),
        "catalog": (catalog.select(text.plain_line(";", *catalog.columns)), ";", 2, None, F.array_remove(F.array(F.replace(second, F.lit(" "), F.lit(""))), "")),
        "session": (sessions.select(text.plain_line(",", *sessions.columns)), ",", 5, 5, split_tokens(fourth, ";")),
        "rule": (rules.select(text.plain_line(";", "antecedent", "itemset", "confidence")), ";", 3, 3, split_tokens(F.translate(second, "[]", ""), ",")),
        "tuple": (recommendations, ",", 2, 2, split_tokens(second, " ")),
    }
    read = []
    for name, (lines, sep, least, most, items) in formats.items():
        write_text_lines(lines.toDF("line"), "line", ctx.path(name))
        bare = F.regexp_replace("line", r"^\(|\)\z", "") if name == "tuple" else F.col("line")
        found = text.read_lines(spark, ctx.path(name)).select(F.col("value").alias("line")).withColumn("fields", F.split(bare, sep, -1))
        whole = F.size("fields").between(least, most) if most else F.size("fields") >= least
        write_text_lines(found.where(~whole), "line", ctx.path(f"{name}-quarantine"))
        read.append(found.where(whole).select(F.lit(name).alias("format"), "line", F.slice("fields", 1, most or least).alias("fields"), items.alias("items")))
    return reduce(DataFrame.unionByName, read)
