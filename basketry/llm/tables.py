"""Readers for the corpus tables, each ``<dir>/<name>.parquet``, and the sampling rule of the folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """Fold 0 to ``folds - 1`` of a row: CRC-32 of the key's text; a null key is read as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds
