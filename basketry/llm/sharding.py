"""Sharding of records by weighted rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from basketry.llm import tables
from basketry.runtime import Scratch


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, with the highest score for the key.

    Each shard draws a uniform number from the hash of key and shard, and scores
    ``weight / -ln(draw)``.  A key's draws do not depend on the other shards, so a new
    shard takes keys only into itself, and a share of them in proportion to its weight.
    A shard of weight 0 gets nothing.  All null keys fall into one shard.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must be 0 or more, and one of them more than 0")
    text = F.coalesce(key.cast("string"), F.lit("\0null"))

    def score(shard: int) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.lit(float(weights[shard])) / -F.log(draw)).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(i) for i, w in enumerate(weights) if w > 0]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def shard_slots(df: DataFrame, shard: str = "shard", order: Sequence[str] = ()) -> DataFrame:
    """Add ``slot``, numbering the rows of each shard from 0 without gaps.

    Rows are numbered within the part of the input they were read with, and each part
    starts where the parts before it end.  So no shard, key or group of equal rows is
    ever gathered into one task.  Parts are fixed by writing the rows once; give this
    function narrow rows.  An empty input stays empty.
    """
    part, start, base = "_slot_part", "_slot_start", "_slot_base"
    rows = Scratch(df.sparkSession, "slots").materialize(df.withColumn(part, F.spark_partition_id()), "rows")
    before = Window.partitionBy(base).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(F.col(shard).alias(base), part).agg(F.count("*").alias("_slot_n"))
              .select(base, F.col(part).alias("_slot_of"),
                      F.coalesce(F.sum("_slot_n").over(before.orderBy(part)), F.lit(0)).alias(start)))
    within = Window.partitionBy(shard, part).orderBy(*(order or [F.lit(0)]))
    numbered = rows.withColumn("_slot_row", F.row_number().over(within) - 1)
    joined = numbered.join(starts, (F.col(shard) == F.col(base)) & (F.col(part) == F.col("_slot_of")))
    return joined.withColumn("slot", F.col(start) + F.col("_slot_row")).drop(part, start, base, "_slot_of", "_slot_row")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` equal shards by its id.

    ``grown_shard`` is where the document lies once one more shard has been added.  The
    size counts the text's UTF-8 bytes and one more; a null text has none.  Documents
    that repeat an id share its shard and get slots of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = tables.read(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    out = shard_slots(placed, "shard", ["doc_id", "text_crc32"])
    return out.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
