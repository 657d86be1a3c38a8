"""Removes runs of lines that an earlier place of the corpus already has.

The lines of all documents form one long sequence of line ids.  Prefix doubling names
every run of 1, 2, 4, 8, ... lines, from the names of its two halves.  The suffixes with
one name for their first lines form an interval of the corpus' suffix array; going from
long runs down to short ones, each suffix descends to the smallest interval in which
another suffix comes before it.  That interval's common prefix is the longest run from
there that is a later copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm import tables
from basketry.runtime import Scratch

MIN_WORDS = 50


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _document(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.col(text))


def repeated_stretches(docs: DataFrame, doc_id: str, text: str, min_words: int) -> DataFrame:
    """Lines whose content occurs more than once, where such lines next to each other hold enough words.

    Any repeated run lies within one such stretch, so nothing else needs to be looked at.
    """
    lines = docs.select(F.col(doc_id).alias("id"), _document(doc_id, text).alias("doc"), F.posexplode(_lines(F.col(text))).alias("pos", "line"))
    lines = lines.select("id", "doc", "pos", F.xxhash64(F.rtrim("line")).alias("name"),
                         F.size(F.expr("regexp_extract_all(line, '\\\\S+', 0)")).alias("words"))
    repeated = lines.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    of_doc = Window.partitionBy("doc").orderBy("pos")
    stretch = Window.partitionBy("doc", "stretch")
    return (lines.join(repeated, "name", "left_semi")
            .withColumn("again", F.lag("pos").over(of_doc).eqNullSafe(F.col("pos"))).where("not again").drop("again")
            .withColumn("stretch", F.col("pos") - F.row_number().over(of_doc))
            .withColumn("in_stretch", F.sum("words").over(stretch)).where(F.col("in_stretch") >= min_words)
            .withColumn("length", F.count("*").over(stretch)).drop("in_stretch"))


def later_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The longest run from each line that also begins earlier: ``doc``, ``pos``, ``end`` (exclusive).

    Earlier means a smaller document id, or the same document further up.  Runs of fewer
    than ``min_words`` words are left out, and so are runs within another one.
    """
    scratch = Scratch(docs.sparkSession, "line-runs")
    lines = scratch.materialize(repeated_stretches(docs, doc_id, text, min_words), "lines")
    longest = lines.agg(F.max("length")).first()[0] or 0
    levels = max(0, longest.bit_length() - 1)
    after = Window.partitionBy("doc", "stretch").orderBy("pos")
    named = lines.withColumnsRenamed({"name": "name0", "words": "words0"})
    for k in range(levels):
        half = 1 << k
        named = named.withColumn(f"name{k + 1}", F.when(F.lead(f"name{k}", half).over(after).isNotNull(), F.xxhash64(f"name{k}", F.lead(f"name{k}", half).over(after))))
        named = named.withColumn(f"words{k + 1}", F.col(f"words{k}") + F.lead(f"words{k}", half).over(after))
    named = scratch.materialize(named, "names") if levels else named

    place = F.struct("id", "pos", "doc")
    state = lines.select("id", "doc", "pos", F.lit(0).cast("long").alias("interval"), F.lit(0).alias("run"),
                         F.lit(0).cast("long").alias("run_words"), F.lit(True).alias("open"))
    for k in range(levels, -1, -1):
        # An interval splits by the name of the next 2**k lines.  A part's first suffix stays where
        # it is, for it has nothing before it in the part, and also stands for the part from now on.
        names = named.where(f"name{k} is not null").select(F.col("doc").alias("of"), F.col("pos").alias("at"), F.col(f"name{k}").alias("next"), F.col(f"words{k}").alias("more"))
        longer = (state.join(names, (F.col("doc") == F.col("of")) & (F.col("pos") + F.col("run") == F.col("at")), "left")
                  .withColumn("part", F.when(F.col("next").isNotNull(), F.xxhash64("interval", "next", F.lit(k))).otherwise(F.xxhash64("doc", "pos", "interval"))))
        longer = scratch.materialize(longer.drop("of", "at"), f"longer{k}")
        firsts = (longer.where("next is not null").groupBy("part").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                  .where("n > 1").select(F.col("part").alias("of"), "first"))
        stay = F.struct("interval", "run", "run_words", "open")
        go = lambda is_open: F.struct(F.col("part").alias("interval"), (F.col("run") + (1 << k)).alias("run"), (F.col("run_words") + F.col("more")).alias("run_words"), is_open.alias("open"))
        state = (longer.join(firsts, F.col("part") == F.col("of"), "left")
                 .withColumn("to", F.when(F.col("first").isNull(), F.array(stay))
                             .when(F.col("first") == place, F.array(stay, go(F.lit(False))))
                             .otherwise(F.array(go(F.col("open")))))
                 .select("id", "doc", "pos", F.explode("to").alias("to")).select("id", "doc", "pos", "to.*"))
    found = (state.where(F.col("open") & (F.col("run") > 0) & (F.col("run_words") >= min_words))
             .select("doc", "pos", (F.col("pos") + F.col("run")).alias("end")))
    before = Window.partitionBy("doc").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    return found.withColumn("reached", F.max("end").over(before)).where("reached is null or end > reached").drop("reached")


def drop_later_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                      removed: str = "removed_lines") -> DataFrame:
    """Take out of each text the lines that belong to a later copy of a run, and count them.

    Every run keeps its first copy.  Lines are compared without trailing white space.  A
    text that is all later copies becomes empty; a null text stays null.  Rows that repeat
    both id and text are one document and are treated alike.
    """
    runs = (later_copies(docs.select(doc_id, text), doc_id, text, min_words).groupBy(F.col("doc").alias("_doc"))
            .agg(F.collect_list(F.struct("pos", "end")).alias("_runs")))
    copied = lambda i: F.exists("_runs", lambda r: (i >= r["pos"]) & (i < r["end"]))
    kept = F.filter(_lines(F.col(text)), lambda _, i: ~copied(i))
    joined = docs.withColumn("_key", _document(doc_id, text)).join(runs, F.col("_key") == F.col("_doc"), "left")
    left = joined.withColumn("_kept", F.when(F.col("_runs").isNotNull(), kept))
    return left.withColumns({
        removed: F.when(F.col("_runs").isNull(), 0).otherwise(F.size(_lines(F.col(text))) - F.size("_kept")),
        text: F.when(F.col("_runs").isNull(), F.col(text)).otherwise(F.array_join("_kept", "\n")),
    }).drop("_key", "_doc", "_runs", "_kept")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its later copies of runs of 50 words or more."""
    return drop_later_copies(tables.read(spark, data_dir, "documents").select("doc_id", "text"))
