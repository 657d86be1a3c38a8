"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Unit vectors that are close stay close on every line they are projected onto.  So a
vector's partners lie within a window around it on almost all lines, while other vectors
miss many windows.  Vectors are sorted and cut into blocks along the first line; within
blocks whose windows meet, the windows shared on the other lines are counted, and pairs
with enough of them are checked by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import tables
from basketry.llm.components import connected_components
from basketry.llm.workers import send_code
from basketry.runtime import Scratch

SIMILARITY = 0.95
LINES, MISSES = 16, 3
WIDTH, FIRST_WIDTH = 2.5, 5.0
"""Half windows in standard deviations of a linked pair's distance on a line.

A pair at the least similarity misses a window with a probability of 0.0124, so more than
3 of 16 with 0.00004; it misses the first line's wider window with 0.0000006.
"""
BLOCK = 8192
_ROWS = 512


def _lines(size: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((size, LINES + 1))


def _unit_vectors(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and unit vector of each row that has one."""
    for i, v in enumerate(vectors):
        if v.is_valid and v.values.null_count == 0 and len(v.values):
            x = v.values.to_numpy().astype(np.float64)
            largest = np.abs(x).max()
            if np.isfinite(largest) and largest > 0:
                x = x / largest
                yield i, x / np.linalg.norm(x)


def _placed(vectors: DataFrame) -> DataFrame:
    """Place of each usable vector on the first line, with its number of components."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            rows, at, sizes = [], [], []
            for i, x in _unit_vectors(batch.column(2)):
                rows.append(i)
                at.append(float(x @ lines.setdefault(len(x), _lines(len(x))[:, 0])))
                sizes.append(len(x))
            some = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(sizes, pa.int32()), pa.array(at, pa.float64())],
                                             ["key", "copies", "vector", "size", "at"])

    return vectors.mapInArrow(place, "key bigint, copies bigint, vector array<double>, size int, at double")


def _blocks(placed: DataFrame, scratch: Scratch) -> DataFrame:
    """Blocks of vectors next to each other on the first line, each in one row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []

        def rows(some: list[tuple]) -> Iterator[pa.RecordBatch]:
            for size in {r[3] for r in some}:
                part = [r for r in some if r[3] == size]
                at = [r[4] for r in part]
                blob = [np.array([r[0] for r in part]).tobytes(), np.array([r[1] for r in part]).tobytes(), np.concatenate([r[2] for r in part]).tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([min(at)]), pa.array([max(at)]), *(pa.array([b], pa.binary()) for b in blob)],
                                                 ["size", "low", "high", "keys", "copies", "vectors"])

        for batch in batches:
            units = dict(_unit_vectors(batch.column(2)))
            keys, copies, sizes, at = (batch.column(i).to_pylist() for i in (0, 1, 3, 4))
            waiting += [(keys[i], copies[i], x, sizes[i], at[i]) for i, x in units.items()]
            while len(waiting) >= BLOCK:
                yield from rows(waiting[:BLOCK])
                waiting = waiting[BLOCK:]
        if waiting:
            yield from rows(waiting)

    parts = placed.count() // BLOCK + 1
    packed = placed.repartitionByRange(parts, "size", "at").sortWithinPartitions("size", "at").mapInArrow(
        pack, "size int, low double, high double, keys binary, copies binary, vectors binary")
    return scratch.materialize(packed.withColumn("block", F.xxhash64("keys")), "blocks")


def _linked(pairs: DataFrame, similarity: float) -> DataFrame:
    """Within pairs of blocks: how many vectors each vector links with, and a link towards its component."""
    half = WIDTH * sqrt(2 - 2 * similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                size, same = r["size"], r["block_a"] == r["block_b"]
                keys, copies, x = zip(*((np.frombuffer(r[f"keys_{s}"], np.int64), np.frombuffer(r[f"copies_{s}"], np.int64),
                                         np.frombuffer(r[f"vectors_{s}"]).reshape(-1, size)) for s in "ab"), strict=True)
                # Places as 16-bit steps; a difference within the window is a small unsigned number.
                steps = 4000 / max(1.0, half)
                place = [np.ascontiguousarray(np.clip(np.rint(v @ _lines(size)[:, 1:] * steps), -16000, 16000).astype(np.int16).T) for v in x]
                window = int(np.ceil(half * steps)) + 1
                found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
                for i in range(0, len(x[0]), _ROWS):
                    j = i if same else 0
                    hits = np.zeros((min(_ROWS, len(x[0]) - i), len(x[1]) - j), np.uint8)
                    for a, b in zip(*place, strict=True):
                        gap = (a[i:i + _ROWS, None] + np.int16(window)) - b[None, j:]
                        hits += gap.view(np.uint16) <= 2 * window
                    p, q = np.nonzero(hits >= LINES - MISSES)
                    p, q = p + i, q + j
                    if same:
                        p, q = p[p < q], q[p < q]
                    for k in range(0, len(p), 1 << 16):
                        u, v = p[k:k + (1 << 16)], q[k:k + (1 << 16)]
                        near = np.einsum("ij,ij->i", x[0][u], x[1][v]) >= similarity
                        found.append((u[near], v[near]))
                u, v = (np.concatenate(s) for s in zip(*found, strict=True))
                if not len(u):
                    continue
                v = v if same else v + len(x[0])
                keys, copies = (keys[0], copies[0]) if same else (np.concatenate(keys), np.concatenate(copies))
                links = np.bincount(u, copies[v], len(keys)) + np.bincount(v, copies[u], len(keys))
                root, before = np.arange(len(keys)), None
                while before is None or (root != before).any():
                    before = root.copy()
                    np.minimum.at(root, u, root[v])
                    np.minimum.at(root, v, root[u])
                    root = root[root]
                some = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(keys[some]), pa.array(links[some].astype(np.int64)), pa.array(keys[root[some]])], ["key", "links", "other"])

    return pairs.mapInArrow(compare, "key bigint, links bigint, other bigint")


def linked_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", similarity: float = SIMILARITY) -> DataFrame:
    """For each vector: how many others have at least this cosine with it, and the smallest id that links lead to.

    Vectors that are null, empty or zero, or hold null or non-finite components, link with
    nothing, and neither do vectors of different length.  Equal vectors are compared once
    and counted in full.
    """
    send_code(vectors.sparkSession)
    scratch = Scratch(vectors.sparkSession, "vectors")
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).withColumn("key", F.xxhash64("vector"))
    distinct = rows.groupBy("key").agg(F.count("*").alias("copies"), F.first("vector").alias("vector"))
    placed = scratch.materialize(_placed(distinct.select("key", "copies", "vector")), "placed")
    blocks = _blocks(placed, scratch)

    wide = FIRST_WIDTH * sqrt(2 - 2 * similarity)
    cells = blocks.select("block", "size", "low", "high", F.explode(F.sequence(F.floor(F.col("low") / wide), F.floor(F.col("high") / wide) + 1)).alias("cell"))
    a, b = (cells.select("size", "cell", *(F.col(c).alias(f"{c}_{s}") for c in ("block", "low", "high"))) for s in "ab")
    pairs = (a.join(b, ["size", "cell"]).where((F.col("low_b") <= F.col("high_a") + wide) & (F.col("low_a") <= F.col("high_b") + wide))
             .select("size", F.least("block_a", "block_b").alias("block_a"), F.greatest("block_a", "block_b").alias("block_b")).distinct())
    pairs = scratch.materialize(pairs, "pairs")
    side = lambda s: blocks.select(*(F.col(c).alias(f"{c}_{s}") for c in ("block", "keys", "copies", "vectors")))
    # Partitioned for the second join and the comparison alike, so that the blocks are shuffled once.
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = pairs.join(side("a"), "block_a").repartition(parts, "block_b").join(side("b"), "block_b")
    linked = scratch.materialize(_linked(both, similarity), "linked")

    found = connected_components(linked, "key", "other")
    counts = linked.groupBy(F.col("key").alias("of")).agg(F.sum("links").alias("links"))
    known = (placed.select(F.col("key").alias("known"), "copies").join(counts, F.col("known") == F.col("of"), "left")
             .join(found, F.col("known") == F.col("node"), "left")
             .select("known", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "known").alias("component")))
    members = scratch.materialize(rows.select("vec_id", "key").join(known, F.col("key") == F.col("known"), "left").select("vec_id", "n_links", "component"), "members")
    firsts = scratch.materialize(members.groupBy(F.col("component").alias("of")).agg(F.min("vec_id").alias("first")), "firsts")
    return (members.join(firsts, F.col("component") == F.col("of"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("first", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.95 or more."""
    return linked_vectors(tables.read(spark, data_dir, "embeddings"))
