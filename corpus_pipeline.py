"""Prepares the documents of a corpus for training, stage by stage.

Each stage takes the documents that the one before it kept and returns documents with the
same columns; the last one adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import decontamination, language_id, line_dedup, near_dup, sentencepiece_codec, tables
from basketry.runtime import Scratch


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts that have a language; a missing language is filled in.  Null texts and texts without letters go."""
    found = language_id.identify(docs, language_id.learn_profiles(docs), lang_column="_lang", score_column="_score")
    return found.where("not (_lang <=> 'und')").withColumn("lang", F.coalesce("lang", "_lang")).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out later copies of long runs of lines; a document of which nothing is left goes."""
    found = line_dedup.drop_later_copies(docs, removed="_removed")
    return (found.where(r"_removed = 0 or text rlike '\\S'")
            .withColumn("n_chars", F.when(F.col("_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
            .select(docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dup.keep_one_of_each_class(docs).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out documents that hold an item of the benchmark."""
    found = decontamination.benchmark_hits(docs, tables.read(spark, sf_dir, "benchmark"), hits="_items")
    return found.where(F.size("_items") == 0).select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text, and put the text that its pieces decode to in its place."""
    codec = sentencepiece_codec.load_codec()
    return sentencepiece_codec.decode(sentencepiece_codec.encode(docs, codec), codec, text="text")


STAGES = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark_items),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each one's result before the next reads it."""
    scratch = Scratch(spark, "corpus")
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = scratch.materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
