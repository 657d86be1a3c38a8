"""Phrases whose words occur together far more often than apart, for every language.

A phrase of count ``a`` that is cut into a first part of count ``l`` and a rest of count ``r``
scores ``floor(1000 * a * n / (l * r))``, ``n`` being the language's number of words; its
lowest-scoring cut counts.  As ``a`` is never above ``r``, no phrase that grows from a first
word of count ``f`` scores above ``1000 * n / f``.  Growth therefore starts from the words with
the highest bounds, and ends when no word left could reach the last place of the ranking.

Texts are read once for each step, and phrases are told apart by 64-bit hashes of their
language and words.  Which phrases a step looks for is sent to the tasks as a bit table of
fixed size: a wrong hit there costs work only, since every count is checked afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm import tables
from basketry.llm.words import LOWER, U64, hashes, mix, slices, spans
from basketry.llm.workers import send_code
from basketry.runtime import Scratch

TOP = 2000
MIN_COUNT = 100
MAX_WORDS = 5
FIRST_SHARE = 10_000
"""Growth starts from words that make up at most this fraction of their language."""

_BITS = 1 << 26
_SLICE = 1 << 20
_STEP = U64(0x9E3779B97F4A7C15)
_ENDS = np.zeros(256, bool)
_ENDS[[10, 11, 12, 13, *b".,;:!?"]] = True
"""Bytes that end a piece of text; phrases lie within pieces."""
_CLASSES = np.where(_ENDS, 0, 1).astype(np.uint8)
_CLASSES[[9, 32]] = 0


class _Words:
    """The words of a slice of texts, with the keys of the phrases that start at each."""

    def __init__(self, langs: np.ndarray, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.starts, self.ends = spans(data, offsets, _CLASSES)
        first = np.searchsorted(self.starts, offsets)
        self.own = hashes(data, self.starts, self.ends)
        self.lang = np.repeat(langs, np.diff(first))
        new = np.zeros(len(self.starts) + 1, bool)
        new[first] = True
        pieces = np.cumsum(_ENDS[data])[self.starts] if len(data) else np.zeros(0, np.int64)
        new[1:-1] |= pieces[1:] != pieces[:-1]
        new[-1] = True
        begins = np.flatnonzero(new)
        begins = begins if begins[0] == 0 else np.append(0, begins)
        self.room = np.repeat(begins[1:], np.diff(begins)) - np.arange(len(self.starts))
        self.keys = [self.lang]

    def key(self, n: int) -> np.ndarray:
        """Keys of the phrases of ``n`` words; those that leave their piece are to be left out by ``room``."""
        while len(self.keys) <= n:
            last = np.zeros(len(self.own), U64)
            last[:len(self.own) - len(self.keys) + 1] = self.own[len(self.keys) - 1:]
            self.keys.append(mix(self.keys[-1] * _STEP + last))
        return self.keys[n]

    def phrase(self, at: int, n: int) -> str:
        return b" ".join(LOWER[self.data[i:j]].tobytes() for i, j in zip(self.starts[at:at + n], self.ends[at:at + n], strict=True)).decode()


def _lang_keys(langs: pa.Array) -> np.ndarray:
    coded = langs.dictionary_encode()
    names = [s.encode() for s in coded.dictionary.to_pylist()]
    ends = np.cumsum([0, *map(len, names)])
    return hashes(np.frombuffer(b"".join(names), np.uint8), ends[:-1], ends[1:], np.arange(256, dtype=np.uint8))[coded.indices.to_numpy()]


def _each_slice(work: Callable[[_Words, list[str]], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = _lang_keys(batch.column("lang"))
            for row, data, offsets in slices(batch.column("text"), _SLICE):
                rows = slice(row, row + len(offsets) - 1)
                yield work(_Words(langs[rows], data, offsets), batch.column("lang").slice(row, len(offsets) - 1))

    return run


def _in(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = (keys % U64(_BITS)).astype(np.int64)
    return (table[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0


def _bit_table(keys: DataFrame):
    """The column ``key`` as a broadcast bit table."""
    at = F.expr(f"(key & {_BITS - 1}) + 1")
    parts = keys.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    table = np.zeros(_BITS // 8, np.uint8)
    for part, bits in parts.collect():
        table[(part - 1) * 4096:part * 4096] = np.frombuffer(bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(table)


def _counts(texts: DataFrame, chosen: Callable[[_Words], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """Count phrases: ``lang`` (a key), ``key`` and ``f``.  ``chosen`` gives their keys and first words."""

    def work(found: _Words, _: pa.Array) -> pa.RecordBatch:
        parts = []
        for keys, at in chosen(found):
            key, where, times = np.unique(keys[at], return_index=True, return_counts=True)
            parts.append((found.lang[at[where]], key, times))
        lang, key, times = (np.concatenate(x) for x in zip(*parts, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(lang.view(np.int64)), pa.array(key.view(np.int64)), pa.array(times.astype(np.int64))], names=["lang", "key", "f"])

    counted = texts.mapInArrow(_each_slice(work), "lang long, key long, f long")
    return counted.groupBy("lang", "key").agg(F.sum("f").alias("f"))


def _described(texts: DataFrame, wanted, max_words: int) -> DataFrame:
    """Phrases of two words or more that a bit table names: their text, parts and neighbours.

    ``firsts`` and ``rests`` are the keys on both sides of every cut.  ``inside`` tells that one
    and the same word stands before, or after, every occurrence.
    """

    def work(found: _Words, langs: pa.Array) -> pa.RecordBatch:
        out: dict[str, list] = {n: [] for n in ("lang", "key", "phrase", "firsts", "rests", "f", "b0", "b1", "a0", "a1")}
        names = dict(zip(_lang_keys(langs).tolist(), langs.to_pylist(), strict=True))
        begins = np.ones(len(found.own), bool)
        begins[1:] = found.room[1:] >= found.room[:-1]
        before, after = (np.zeros(len(found.own) + max_words + 1, np.int64) for _ in range(2))
        own = found.own.view(np.int64)
        before[1:len(own)] = np.where(begins[1:], 0, own[:-1])
        after[:len(own)] = own
        for n in range(2, max_words + 1):
            at = np.flatnonzero(found.room >= n)
            at = at[_in(wanted.value, found.key(n)[at])]
            at = at[np.argsort(found.key(n)[at], kind="stable")]
            if not len(at):
                continue
            keys = found.key(n)[at]
            new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            first = at[new]
            ahead = np.where(found.room[at] > n, after[at + n], 0)
            out["lang"] += map(names.__getitem__, found.lang[first].tolist())
            out["key"] += keys[new].view(np.int64).tolist()
            out["phrase"] += [found.phrase(i, n) for i in first.tolist()]
            out["firsts"] += np.stack([found.key(k)[first] for k in range(1, n)], 1).view(np.int64).tolist()
            out["rests"] += np.stack([found.key(n - k)[first + k] for k in range(1, n)], 1).view(np.int64).tolist()
            out["f"] += np.diff(np.append(new, len(at))).tolist()
            for name, of, side in (("b0", np.minimum, before[at]), ("b1", np.maximum, before[at]), ("a0", np.minimum, ahead), ("a1", np.maximum, ahead)):
                out[name] += of.reduceat(side, new).tolist()
        types = {"lang": pa.string(), "phrase": pa.string(), "firsts": pa.list_(pa.int64()), "rests": pa.list_(pa.int64())}
        return pa.RecordBatch.from_arrays([pa.array(v, types.get(k, pa.int64())) for k, v in out.items()], names=list(out))

    schema = "lang string, key long, phrase string, firsts array<long>, rests array<long>, f long, b0 long, b1 long, a0 long, a1 long"
    found = texts.mapInArrow(_each_slice(work), schema).groupBy("lang", "key", "phrase", "firsts", "rests").agg(
        F.sum("f").alias("a"), F.min("b0").alias("b0"), F.max("b1").alias("b1"), F.min("a0").alias("a0"), F.max("a1").alias("a1")
    )
    same = (F.col("b0") == F.col("b1")) & (F.col("b0") != 0) | (F.col("a0") == F.col("a1")) & (F.col("a0") != 0)
    return found.select("lang", "key", "phrase", "firsts", "rests", "a", (same & (F.size("firsts") < max_words - 1)).alias("inside"))


def _scored(phrases: DataFrame, counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each phrase's lowest-scoring cut, in whole numbers of up to 38 digits."""
    cuts = phrases.select("lang", "key", "phrase", "a", F.posexplode(F.arrays_zip("firsts", "rests")).alias("k", "cut"))
    with_l = cuts.join(counts.select(F.col("key").alias("first"), F.col("f").alias("l")), F.col("cut.firsts") == F.col("first"))
    with_r = with_l.join(counts.select(F.col("key").alias("rest"), F.col("f").alias("r")), F.col("cut.rests") == F.col("rest"))
    score = F.expr("(cast(1000 * a as decimal(19)) * cast(n as decimal(18))) div (cast(l as decimal(19)) * cast(r as decimal(18)))")
    best = with_r.join(sizes, "lang").groupBy("lang", "key", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("c"))
    return best.select("lang", "key", "phrase", "a", "c.l", "c.r", "n", "c.score")


def _first(scored: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language with their rank, chosen in parts before they meet."""
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part = F.row_number().over(Window.partitionBy("lang", F.expr("key & 63")).orderBy(*order))
    some = scored.withColumn("rank", part).where(F.col("rank") <= top)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)


def top_phrases(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                text: str = "text", lang: str = "lang", first_share: int = FIRST_SHARE) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of each language, by falling score.

    Phrases occur at least ``min_count`` times.  One that always stands inside the same longer
    phrase of at most ``max_words`` words is left out.  Ties go by count, then by text.  Null
    texts are empty; a null language is ``und``.  Returns ``lang, rank, phrase, a, l, r, n, score``.
    """
    send_code(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text")).where("text <> ''")

    def words(found: _Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        every = np.arange(len(found.own))
        yield from ((found.key(n), every) for n in (0, 1))

    # A language's own key, of the phrase without words, counts all of its words.
    counts = scratch.materialize(_counts(texts, words).where((F.col("f") >= min_count) | (F.col("key") == F.col("lang"))), "words")
    sizes = counts.where("key = lang").select("lang", F.col("f").alias("n"))
    bounds = scratch.materialize(counts.where("key <> lang").join(sizes, "lang"), "bounds")
    frequent = _bit_table(bounds)
    names = texts.select("lang").distinct()
    named = scratch.materialize(names.mapInArrow(_named_keys, "name string, lang long").join(sizes, "lang"), "languages")

    found, best = None, None
    grown = F.lit(False)
    reach: Column = F.col("f") * first_share <= F.col("n")
    while True:
        words_now = bounds.where(reach & ~grown)
        phrases, counts = _grow(texts, words_now, counts, frequent, min_count, max_words, scratch)
        found = phrases if found is None else found.unionByName(phrases)
        by_name = named.select(F.col("name").alias("lang"), "n")
        scored = scratch.materialize(_scored(found.where(~F.col("inside")), counts, by_name), "scored")
        best = scratch.materialize(_first(scored, top), "best")
        last = {r.lang: r.score for r in best.where(F.col("rank") == top).join(named.select(F.col("name").alias("lang"), F.col("lang").alias("id")), "lang").select(F.col("id").alias("lang"), "score").collect()}
        grown = grown | reach
        # Words that could still begin a phrase of at least the last score, ties included.
        least = F.coalesce(F.create_map(*[F.lit(x) for pair in last.items() for x in pair])[F.col("lang")], F.lit(0)) if last else F.lit(0)
        reach = F.expr("1000 * n div f") >= least
        if bounds.where(reach & ~grown).isEmpty():
            return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _named_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.column(0)
        yield pa.RecordBatch.from_arrays([names, pa.array(_lang_keys(names).view(np.int64))], names=["name", "lang"])


def _grow(texts: DataFrame, begin: DataFrame, counts: DataFrame, frequent, min_count: int, max_words: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """All frequent phrases that begin with given words, and the counts with those of all their parts."""
    found, level = None, begin.select("key")
    for n in range(2, max_words + 1):
        if level.isEmpty():
            break
        prefixes = _bit_table(level)

        def longer(words: _Words, n: int = n, prefixes=prefixes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            at = np.flatnonzero(words.room >= n)
            at = at[_in(prefixes.value, words.key(n - 1)[at])]
            yield words.key(n), at[_in(frequent.value, words.key(1)[at + n - 1])]

        level = scratch.materialize(_counts(texts, longer).where(F.col("f") >= min_count), f"phrases-{n}")
        found = level if found is None else found.unionByName(level)
    if found is None:
        found = counts.limit(0)
    phrases = _described(texts, _bit_table(found), max_words).where(F.col("a") >= min_count)
    phrases = scratch.materialize(phrases.join(found.select("key"), "key", "left_semi"), "described")
    known = counts.unionByName(found)
    rests = phrases.select(F.explode("rests").alias("key")).distinct().join(known, "key", "left_anti")
    missing = _bit_table(scratch.materialize(rests, "rests"))

    def parts(words: _Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for n in range(2, max_words):
            at = np.flatnonzero(words.room >= n)
            yield words.key(n), at[_in(missing.value, words.key(n)[at])]

    others = _counts(texts, parts).join(rests, "key", "left_semi").select("lang", "key", "f")
    return phrases, scratch.materialize(known.unionByName(others), "counts")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return top_phrases(tables.read(spark, data_dir, "documents"))
