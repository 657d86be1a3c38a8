"""Readers for the shop's Parquet tables, always with an explicit schema.

Each table lives at ``<data_dir>/<name>.parquet``.  Reading with a fixed schema means a
file whose columns drift fails loudly instead of being inferred differently, and lets the
scan prune columns and push filters down before any row reaches an operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHOP_LOG_SCHEMA = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("products", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("family_id", T.StringType()),
        T.StructField("extra", T.StringType()),
    ]
)

SESSION_LINES_SCHEMA = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("families", T.StringType()),
        T.StructField("event_type", T.StringType()),
    ]
)

RULE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("rule_set", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("antecedent", T.StringType()),
        T.StructField("itemset", T.StringType()),
        T.StructField("confidence", T.StringType()),
    ]
)

SCHEMAS = {
    "shop_log": SHOP_LOG_SCHEMA,
    "catalog": CATALOG_SCHEMA,
    "session_lines": SESSION_LINES_SCHEMA,
    "rule_lines": RULE_LINES_SCHEMA,
}

# The tables a job reads once built: merged sessions and purchase histories.
SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("event_type", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the shop's tables with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_shop_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_log")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog")


def read_session_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_lines")


def read_rule_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rule_lines")


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read a sessions table written by the session build, with its fixed schema."""
    return spark.read.schema(SESSIONS_SCHEMA).parquet(path)
