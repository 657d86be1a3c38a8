"""Finds personal data, by form and by the words that usually stand before it.

Addresses, card numbers and phone numbers of a plain form are found by pattern.  They are
the seeds: words that stand before them, and hardly before anything else, become
contexts.  A context reveals identifiers of other forms, whose further occurrences reveal
further contexts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm import tables
from basketry.runtime import Scratch

KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
"""The plain form of each kind.  Runs are possessive, so that matching takes linear time."""
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){15}", "phone": r"\+[0-9]"}
"""What a text must have for a kind to be looked for."""
IDENTIFIER = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"

MIN_SEEDS = 3
MIN_CONFIDENCE = 0.9
STEPS = 3


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "card":
        twice = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        digit = lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        luhn = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + F.when(i % 2 == 0, twice(digit(i))).otherwise(digit(i)))
        return F.when(F.length(digits).between(16, 19), luhn % 10 == 0).otherwise(False)
    return F.lit(True)


def _matches(texts: DataFrame, pattern: str, hint: str) -> DataFrame:
    """Each match from left to right: ``row``, ``start``, ``end``, ``found`` and the 60 characters ``before``."""
    # Matches are taken together with the text between them, which tells where they are.
    whole = r"(?s)\G(.*?)(" + pattern + ")"
    gaps, found = (F.regexp_extract_all("text", F.lit(whole), F.lit(i)) for i in (1, 2))
    parts = texts.where(F.col("text").rlike(hint)).select("row", F.posexplode(F.arrays_zip(
        F.transform(gaps, lambda g: F.struct(F.length(g).alias("length"), F.right(g, F.lit(60)).alias("before"))).alias("gap"), found.alias("found"))))
    so_far = Window.partitionBy("row").orderBy("pos")
    parts = parts.select("row", "pos", "col.gap.length", "col.gap.before", "col.found").where(F.col("found").isNotNull())
    again = F.lag("pos").over(so_far).eqNullSafe(F.col("pos"))
    return (parts.withColumn("again", again).where("not again")
            .withColumn("end", F.sum(F.col("length") + F.length("found")).over(so_far).cast("int"))
            .select("row", (F.col("end") - F.length("found")).alias("start"), "end", "found", "before"))


def plain_spans(texts: DataFrame) -> DataFrame:
    """Spans of a plain form, leftmost and without overlap in a kind; matches that fail their check are dropped."""
    kinds = [_matches(texts, pattern, HINTS[kind]).where(_valid(kind, F.col("found"))).withColumn("kind", F.lit(kind)) for kind, pattern in KINDS.items()]
    return reduce(DataFrame.unionByName, kinds)


def _context(before: Column) -> Column:
    """The last two words before a place, in lower case; null if there are not two."""
    words = F.regexp_extract_all(F.lower(before), F.lit(r"[^\s]+"), F.lit(0))
    return F.when(F.size(words) > 1, F.array_join(F.slice(words, -2, 2), " "))


def learned_spans(texts: DataFrame, seeds: DataFrame, scratch: Scratch) -> DataFrame:
    """Spans that contexts reveal.

    A context counts if at least 3 different identifiers of one kind stand after it, and
    at least 90 % of all identifiers after it are of that kind.  An identifier that it
    reveals counts wherever it occurs, and so may make further contexts count.
    """
    others = _matches(texts, IDENTIFIER, "[0-9]").withColumn("kind", F.lit(None).cast("string"))
    ordered = Window.partitionBy("row").orderBy("start", F.col("kind").isNull())
    before, behind = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(1, 1)
    seed_end, next_seed = F.when(F.col("kind").isNotNull(), F.col("end")), F.when(F.col("kind").isNotNull(), F.col("start"))
    free = (F.coalesce(F.max(seed_end).over(before), F.lit(0)) <= F.col("start")) & (F.coalesce(F.min(next_seed).over(behind), F.col("end")) >= F.col("end"))
    graph = (seeds.unionByName(others).withColumn("free", F.col("kind").isNotNull() | free).where("free")
             .select("row", "start", "end", F.col("kind").isNotNull().alias("seed"), "kind", F.xxhash64("found").alias("item"), _context(F.col("before")).alias("context")))
    graph = scratch.materialize(graph, "graph")
    for step in range(STEPS):
        after = graph.where("context is not null").groupBy("context", "item").agg(F.max("kind").alias("kind"))
        scores = after.groupBy("context").agg(F.count("*").alias("items"), *(F.count_if(F.col("kind") == k).alias(k) for k in KINDS))
        best = F.greatest(*(F.struct(F.col(k).alias("n"), F.lit(k).alias("kind")) for k in KINDS))
        trusted = (scores.withColumn("best", best).where((F.col("best.n") >= MIN_SEEDS) & (F.col("best.n") >= MIN_CONFIDENCE * F.col("items")))
                   .select(F.col("context").alias("of"), F.col("best.kind").alias("revealed")))
        items = (graph.where("kind is null").join(trusted, F.col("context") == F.col("of"))
                 .groupBy(F.col("item").alias("known")).agg(F.min("revealed").alias("revealed")))
        items = scratch.materialize(items, f"items{step}")
        if items.isEmpty():
            break
        graph = graph.join(items, F.col("item") == F.col("known"), "left").withColumn("kind", F.coalesce("kind", "revealed")).drop("known", "revealed")
        graph = scratch.materialize(graph, f"graph{step}")
    return graph.where("not seed and kind is not null").select("row", "start", "end", "kind")


def personal_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document its id, and the arrays ``plain`` and ``learned`` of (order, start, end, kind).

    Places count code points, the end is exclusive, and spans are ordered by kind and
    start.  A null or empty text has none.  Rows that repeat id and text get the same spans.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    plain = scratch.materialize(plain_spans(texts), "plain")
    spans = plain.select("row", "start", "end", "kind", F.lit(True).alias("plain")).unionByName(
        learned_spans(texts, plain, scratch).withColumn("plain", F.lit(False)))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    span = F.struct(order.alias("order"), "start", "end", "kind")
    of_row = spans.groupBy(F.col("row").alias("of")).agg(
        F.array_sort(F.collect_list(F.when(F.col("plain"), span))).alias("plain"),
        F.array_sort(F.collect_list(F.when(~F.col("plain"), span))).alias("learned"))
    none = F.array().cast("array<struct<order:int,start:int,end:int,kind:string>>")
    return (texts.select("doc_id", "row").join(of_row, F.col("row") == F.col("of"), "left")
            .select("doc_id", F.coalesce("plain", none).alias("plain"), F.coalesce("learned", none).alias("learned")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the plain spans, and all spans as text."""
    found = personal_spans(tables.read(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS),
                        F.sha2(listed(F.col("plain")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("plain", "learned"))).alias("spans"))
