"""Shared steps of the jobs: reading and validating inputs, thresholds, writing outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.sessions import family_sessions
from basketry.operators.validate import parse_catalog, parse_rule_lines, parse_shop_log
from basketry.runtime import Scratch, output_dir, write_table
from basketry.sources.tables import read_catalog, read_rule_lines, read_shop_log

# Default relative support, in basis points of the basket count: an itemset must occur in
# at least 2% of baskets.  Absolute thresholds do not carry across data sizes, so jobs
# derive one from the basket count unless the caller passes ``min_support``.  Integer
# arithmetic keeps the rounding exact.
DEFAULT_SUPPORT_BASIS_POINTS = 200
DEFAULT_MAX_SIZE = 3


class JobContext:
    """Where one job run writes: its output folder and a private scratch folder."""

    def __init__(self, spark: SparkSession, name: str, out_dir: str | None = None):
        self.spark = spark
        self.name = name
        self.out = output_dir(spark, name, out_dir)
        self.scratch = Scratch(spark, name)

    def path(self, part: str) -> str:
        return f"{self.out}/{part}"

    def write(self, df: DataFrame, part: str, partition_by: str | None = None) -> DataFrame:
        return write_table(df, self.path(part), partition_by=partition_by)


def valid_log(spark: SparkSession, data_dir: str, ctx: JobContext | None = None) -> DataFrame:
    """Parsed log rows; with a context, the malformed rows are written to its quarantine."""
    valid, quarantine = parse_shop_log(read_shop_log(spark, data_dir))
    if ctx is not None:
        quarantine.write.mode("overwrite").parquet(ctx.path("quarantine"))
    return valid


def catalog_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_catalog(read_catalog(spark, data_dir))


def valid_rules(spark: SparkSession, data_dir: str, rule_set: str | None = None, ctx: JobContext | None = None) -> DataFrame:
    """Typed rules of one stored set (or all sets); quarantined lines go to the context."""
    lines = read_rule_lines(spark, data_dir)
    valid, quarantine = parse_rule_lines(lines)
    if ctx is not None:
        quarantine.write.mode("overwrite").parquet(ctx.path("quarantine"))
    if rule_set is not None:
        valid = valid.where(F.col("rule_set") == rule_set)
    return valid


def sessions_table(
    spark: SparkSession,
    data_dir: str,
    ctx: JobContext,
    event_type: str | None = None,
    keep_repeats: bool = False,
    write: bool = True,
) -> DataFrame:
    """Build the family sessions and write them once, so later steps read the written table."""
    sessions = family_sessions(valid_log(spark, data_dir, ctx if write else None), catalog_pairs(spark, data_dir), event_type, keep_repeats)
    if write:
        return ctx.write(sessions, "sessions")
    return ctx.scratch.materialize(sessions, "sessions")


def support_count(n_baskets: int, min_support: int | None, basis_points: int = DEFAULT_SUPPORT_BASIS_POINTS) -> int:
    """An absolute support: the given count, or ``ceil(n_baskets * basis_points / 10000)``, at least 1."""
    if min_support is not None:
        return int(min_support)
    return max(1, (n_baskets * basis_points + 9999) // 10000)


def total_weight(bags: DataFrame) -> int:
    """Number of baskets behind a weighted bag table."""
    row = bags.agg(F.sum("w").alias("n")).collect()[0]
    return int(row["n"] or 0)
