"""Near-duplicate documents by consistent weighted sampling.

A text is its set of five-word shingles, each weighted by how often the text has it and
how rare its words are.  Improved consistent weighted sampling draws shingles so that two
texts draw the same one with the probability of their weighted Jaccard similarity.
Each text that agrees with others in a whole band of draws is compared with one of them, the
one most like the rest.  Texts of a band that this leaves apart, as they may only share a
passage, are then compared across a sample of their shingles, again each with one text a
shingle.  These two steps connect most texts at a cost in proportion to their number.  Texts
of a band that are still in different components are then compared each with each by their
draws, so no similar pair of a band stays apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm import tables
from basketry.llm.components import connected_components
from basketry.llm.words import U64, mix, slices, words
from basketry.llm.workers import send_code
from basketry.runtime import Scratch

SIMILARITY = 0.8
SHINGLE_WORDS = 5
BANDS, DRAWS = 12, 4
"""Two texts with similarity 0.8 agree in one of 12 bands of 4 draws with a probability of 0.998."""

_CELL_BITS = 14
"""Document frequencies are kept by hash cell of the word, so their size does not follow the corpus."""
_KEY = U64((1 << 44) - 1)
_SAMPLE = 48
"""About so many shingles of a text lead to further comparisons, all of them if it has no more."""
_BLOCK = 4096
"""Texts of one bucket are compared each with each in blocks of about so many, one pair of blocks at a time."""
_DEVIATIONS = 4
"""Pairs go unverified if they agree in fewer draws than similar texts do, by so many standard deviations."""


def word_rarity(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequency of each word cell, in sixteenths, over all texts."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(1 << _CELL_BITS, np.int64), 0
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                hashes, first = words(data, offsets)
                doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                pairs = np.unique(doc << _CELL_BITS | (hashes >> U64(64 - _CELL_BITS)).astype(np.int64))
                found += np.bincount(pairs & ((1 << _CELL_BITS) - 1), minlength=len(found))
                n += len(offsets) - 1
        cells = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(cells, -1)), pa.array(np.append(found[cells], n))], ["cell", "n"])

    send_code(docs.sparkSession)
    summed = docs.select(text).mapInArrow(counts, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros((1 << _CELL_BITS) + 1)
    frequency[summed.cell.to_numpy()] = summed.n.to_numpy()
    return np.rint(16 * (1 + np.log((frequency[-1] + 1) / (frequency[:-1] + 1)))).astype(np.int64)


def shingles(data: np.ndarray, offsets: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a slice: text number, 44-bit key, log of the weight.

    A text of fewer than five words is one shingle; a text without words has none.  Logs
    are rounded, so that equal shingles have equal weights in all texts.
    """
    hashes, first = words(data, offsets)
    sizes = np.diff(first)
    doc, left = np.repeat(np.arange(len(sizes)), sizes), np.repeat(first[1:], sizes) - np.arange(len(hashes))
    rare = rarity[(hashes >> U64(64 - _CELL_BITS)).astype(np.int64)]
    key, weight = np.zeros(len(hashes), U64), np.zeros(len(hashes), np.int64)
    for j in range(SHINGLE_WORDS):
        here = slice(0, max(0, len(hashes) - j))
        inside = left[here] > j
        key[here] += np.where(inside, hashes[j:], U64(0)) * U64(0x9E3779B97F4A7C15 + 2 * j * j + 4 * j)
        weight[here] += np.where(inside, rare[j:], 0)
    starts = left >= SHINGLE_WORDS
    starts[first[:-1][sizes > 0]] = True
    found, at, times = np.unique(doc[starts].astype(U64) << U64(44) | mix(key[starts]) & _KEY, return_index=True, return_counts=True)
    return (found >> U64(44)).astype(np.int64), found & _KEY, np.rint(16 * np.log(weight[starts][at] * times)) / 16


@cache
def _draw_tables() -> tuple[np.ndarray, ...]:
    rng = np.random.default_rng(11)
    scale = rng.gamma(2, 1, 4096).astype(np.float32)
    level = np.log(rng.gamma(2, 1, 65536)).astype(np.float32)
    return scale, 1 / scale, rng.random(4096, np.float32), level, rng.integers(1, 1 << 63, BANDS * DRAWS, np.uint64) * U64(2) + U64(1)


def band_keys(doc: np.ndarray, key: np.ndarray, log_weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts that have shingles, and for each the hash of its draws in every band and one byte of each draw."""
    scales, inverse, shifts, levels, seeds = _draw_tables()
    starts = np.flatnonzero(np.diff(doc, prepend=-1))
    log_weight = log_weight.astype(np.float32)
    out, sketch = np.zeros((len(starts), BANDS), U64), np.zeros((len(starts), BANDS * DRAWS), np.uint8)
    place = np.arange(len(doc))
    for k, seed in enumerate(seeds):
        bits = mix(key * seed) if k == 0 else (key ^ (key >> U64(23))) * seed
        a, b = (bits >> U64(52)).astype(np.int64), (bits >> U64(40)).astype(np.int64) & 4095
        scale, shift = scales[a], shifts[b]
        step = np.floor(log_weight * inverse[a] + shift)
        value = levels[(bits >> U64(24)).astype(np.int64) & 65535] - scale * (step - shift) - scale
        order = value.view(np.int32)
        order = order ^ ((order >> 31) & 0x7FFFFFFF)
        drawn = np.minimum.reduceat((order.astype(np.int64) << 32) | place, starts) & 0xFFFFFFFF
        draw = key[drawn] * U64(31) + step[drawn].astype(np.int64).astype(U64) + U64(k + 1)
        out[:, k // DRAWS] = mix(out[:, k // DRAWS] + draw)
        sketch[:, k] = mix(draw) >> U64(56)
    return doc[starts], out, sketch


def _profiles(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """Each distinct text (key) with its buckets, one byte of each draw, and a sample of its shingles.

    Similar texts sample the same shingles: those with the smallest hashes, in proportion to the text's size.
    """

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for row, data, offsets in slices(batch.column(1)):
                of, key, weight = shingles(data, offsets, rarity)
                if not len(of):
                    continue
                doc, buckets, sketch = band_keys(of, key, weight)
                chosen = key.astype(np.float64) * np.bincount(of)[of] < _SAMPLE * float(1 << 44)
                cuts = np.searchsorted(of[chosen], np.append(doc, len(offsets))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[row + doc]),
                    pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, BANDS, dtype=np.int32), pa.array(buckets.ravel().view(np.int64))),
                    pa.array([r.tobytes() for r in sketch], pa.binary()),
                    pa.ListArray.from_arrays(cuts, pa.array(key[chosen].view(np.int64)))], ["key", "buckets", "sketch", "sample"])

    found = docs.select("key", "text").mapInArrow(profiles, "key bigint, buckets array<bigint>, sketch binary, sample array<bigint>")
    return found.groupBy("key").agg(*(F.first(c).alias(c) for c in ("buckets", "sketch", "sample")))


def _least_draws(similarity: float) -> float:
    """In how many draws texts of this similarity agree at least, but for very few."""
    draws = BANDS * DRAWS
    return draws * similarity - _DEVIATIONS * (draws * similarity * (1 - similarity)) ** 0.5


def _likely(pairs: DataFrame, profiles: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) that agree in about as many draws as similar texts do."""
    draws, least = BANDS * DRAWS, _least_draws(similarity)

    def agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, draws) for c in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((a == b).sum(1) >= least))

    side = lambda name: profiles.select(F.col("key").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "sketch_a", "sketch_b").mapInArrow(agreeing, "a bigint, b bigint")


def _similar(pairs: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """The pairs (a, b, text_a, text_b) whose weighted Jaccard similarity is high enough."""

    def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, data, offsets in slices(texts):
            doc, key, weight = shingles(data, offsets, rarity)
            cuts = np.searchsorted(doc, np.arange(len(offsets)))
            weight = np.exp(weight)
            for a, b in zip(cuts, cuts[1:], strict=False):
                yield key[a:b], weight[a:b]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for (a, wa), (b, wb) in zip(features(batch.column(2)), features(batch.column(3)), strict=True):
                _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                both = np.minimum(wa[i], wb[j]).sum()
                near.append(bool(both >= similarity * (wa.sum() + wb.sum() - both)))
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compared, "a bigint, b bigint")


def _verified(pairs: DataFrame, texts: DataFrame, profiles: DataFrame, rarity: np.ndarray, similarity: float, scratch: Scratch) -> DataFrame:
    """The pairs (a, b) that are similar.  Only texts of pairs that are likely to be are read."""
    likely = scratch.materialize(_likely(pairs, profiles, similarity), "likely")
    wanted = scratch.materialize(likely.select(F.col("a").alias("of")).union(likely.select("b")).distinct(), "wanted")
    sources = scratch.materialize(texts.select("key", "text").join(wanted, F.col("key") == F.col("of"), "left_semi").dropDuplicates(["key"]), "texts")
    side = lambda name: sources.select(F.col("key").alias(name), F.col("text").alias(f"text_{name}"))
    return scratch.materialize(_similar(likely.join(side("b"), "b").join(side("a"), "a"), rarity, similarity), "links")


def _pair(one: str, other: str) -> list[Column]:
    return [F.greatest(one, other).alias("a"), F.least(one, other).alias("b")]


def _bucket_pairs(shared: DataFrame) -> DataFrame:
    """Each text of a bucket with the one that meets the most texts over all its buckets."""
    met = shared.groupBy("key").agg(F.sum("n").alias("met"))
    leaders = shared.join(met, "key").groupBy("bucket").agg(F.max(F.struct("met", "key")).getField("key").alias("leader"))
    return shared.join(leaders, "bucket").where("key <> leader").select(*_pair("key", "leader")).distinct()


def _mixed_buckets(shared: DataFrame, found: DataFrame, scratch: Scratch) -> DataFrame:
    """The texts of buckets with several components: ``key``, ``bucket``, ``component`` and the bucket's ``size``.

    The two texts of a smaller bucket have been compared already.
    """
    members = (shared.where("n > 2").join(found, F.col("key") == F.col("node"), "left")
               .select("key", "bucket", F.coalesce("component", "key").alias("component")))
    members = scratch.materialize(members, "bucket-members")
    mixed = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size")).where("low <> high")
    return members.join(mixed.select("bucket", "size"), "bucket")


def _remaining_pairs(shared: DataFrame, found: DataFrame, profiles: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """All pairs of a bucket's texts in different components that agree in enough draws to be similar."""
    least = _least_draws(similarity)
    rows = (_mixed_buckets(shared, found, scratch).join(profiles.select("key", "sketch"), "key")
            .withColumn("blocks", F.ceil(F.col("size") / _BLOCK))
            .withColumn("block", F.expr("pmod(xxhash64(key), blocks)"))
            .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
            .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "key", "component", "sketch"))

    def compared(group: pa.Table) -> pa.Table:
        low, high, block, key, component = (group.column(c).to_numpy() for c in ("low", "high", "block", "key", "component"))
        sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(len(key), -1)
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        draws = np.ascontiguousarray(sketch[right].T)
        found = []
        for start in range(0, len(left), 256):
            some = left[start:start + 256]
            agree = np.zeros((len(some), len(right)), np.uint8)
            for mine, theirs in zip(sketch[some].T, draws, strict=True):
                agree += mine[:, None] == theirs
            i, j = np.nonzero((agree >= least) & (component[some][:, None] != component[right]))
            found.append(np.stack([key[some[i]], key[right[j]]]))
        one, other = np.concatenate(found, 1) if found else np.zeros((2, 0), np.int64)
        pairs = np.unique(np.stack([np.maximum(one, other), np.minimum(one, other)]), axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return rows.groupBy("bucket", "low", "high").applyInArrow(compared, "a bigint, b bigint").distinct()


def _shingle_pairs(shared: DataFrame, found: DataFrame, profiles: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs of texts that no chain of links connects yet, from buckets with several components.

    For each sampled shingle, one text that has it is drawn, and all others are paired with it.  Similar texts
    share many shingles, and where others share a passage with them, also some that those lack.
    """
    apart = _mixed_buckets(shared, found, scratch).select("key", "component").distinct()
    places = scratch.materialize(profiles.join(apart, "key").select("key", "component", F.explode("sample").alias("shingle")), "sampled-shingles")
    turn = F.col("key").bitwiseXOR(F.xxhash64("shingle"))
    drawn = (places.groupBy("shingle").agg(F.min(turn).alias("least"), F.min_by("component", turn).alias("of"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("shingle", "of", F.col("least").bitwiseXOR(F.xxhash64("shingle")).alias("leader")))
    return places.join(drawn, "shingle").where("component <> of").select(*_pair("key", "leader")).distinct()


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row for each document: its id, ``row`` (hash of id and text), ``component``, ``class_id`` and ``kept``.

    A class holds what chains of similar texts connect, and has the smallest id in it; the
    document with that id is kept.  Where ids are missing or repeat, only ``component`` tells
    classes apart.  Equal texts are always in one class.  A null text is
    like no other.
    """
    send_code(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "near-dup")
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(doc_id), F.col(text)).alias("row"), F.xxhash64(F.col(text)).alias("key"), F.col(text).alias("text"))
    some = texts.where("text is not null")
    rarity = word_rarity(some)
    profiles = scratch.materialize(_profiles(some, rarity), "profiles")
    banded = profiles.select("key", F.explode("buckets").alias("bucket"))
    shared = scratch.materialize(banded.join(banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket"), "shared-buckets")
    verified = lambda pairs: _verified(pairs, some, profiles, rarity, similarity, scratch)
    links = verified(_bucket_pairs(shared))
    found = connected_components(links)
    for pairs in (lambda: _shingle_pairs(shared, found, profiles, scratch), lambda: _remaining_pairs(shared, found, profiles, similarity, scratch)):
        more = verified(pairs())
        if not more.isEmpty():
            found = connected_components(found.union(more), "node", "component")
    members = (texts.select("doc_id", "row", "key", F.col("text").isNull().alias("alone")).join(found, F.col("key") == F.col("node"), "left")
               .select("doc_id", "row", "alone", F.coalesce("component", "key").alias("component")))
    members = scratch.materialize(members, "members")
    firsts = scratch.materialize(members.where("not alone").groupBy(F.col("component").alias("of")).agg(F.min("doc_id").alias("first")), "firsts")
    return (members.join(firsts, (F.col("component") == F.col("of")) & ~F.col("alone"), "left")
            .select("doc_id", "row", F.when(F.col("alone"), F.xxhash64("row")).otherwise(F.col("component")).alias("component"), F.coalesce("first", "doc_id").alias("class_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id"))))


def keep_one_of_each_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The documents without near duplicates: of each class, one row with the smallest id.

    Of rows that repeat an id, one stays if they are alike, and each if they are not.
    """
    classes = near_duplicate_classes(docs.select(doc_id, text), doc_id, text, similarity)
    chosen = classes.where("kept").groupBy("component").agg(F.min("row").alias("_chosen")).select("_chosen").distinct()
    kept = docs.withColumn("_row", F.xxhash64(F.col(doc_id), F.col(text))).join(chosen, F.col("_row") == F.col("_chosen"), "left_semi")
    same = Window.partitionBy("_row").orderBy("_row")
    return kept.withColumn("_copy", F.row_number().over(same)).where("_copy = 1").drop("_row", "_copy")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(tables.read(spark, data_dir, "documents")).select("doc_id", "class_id", "kept")
