"""Quality scores from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector, and its meaning is the sum of the random
vectors around it.  A text is the mean over its words, and the mean product of each word with the
next, which tells how much it repeats itself.  A network with one hidden layer
turns that into a probability, which a temperature fits to held-back labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import tables
from basketry.llm.words import RUNS, U64, slices, words
from basketry.llm.workers import send_code

TRAIN_ROWS = 6000
"""About so many labelled texts are learned from, drawn by a hash of their id and text."""
SIZE, HIDDEN = 32, 24
INPUTS = 2 * SIZE
_CELL_BITS = 15
_AS_WRITTEN = np.arange(256, dtype=np.uint8)


def _index_vectors() -> np.ndarray:
    rng = np.random.default_rng(3)
    out = np.zeros((1 << _CELL_BITS, SIZE), np.float32)
    out[np.arange(len(out))[:, None], rng.integers(0, SIZE, (len(out), 4))] = rng.choice(np.float32([-1, 1]), (len(out), 4))
    return out


def _cells(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word cells of slices of texts, and each text's first word.  Words, numbers and runs of signs count, as written."""
    for _, data, offsets in slices(texts):
        hashes, first = words(data, offsets, RUNS, _AS_WRITTEN)
        yield (hashes >> U64(64 - _CELL_BITS)).astype(np.int64), first


def learn_word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit vectors of all word cells, from each word itself and the two on either side in its text."""
    names = [f"v{i}" for i in range(SIZE)]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = np.concatenate([_index_vectors(), np.zeros((1, SIZE), np.float32)])
        total = np.zeros(index.shape)
        for batch in batches:
            for cells, first in _cells(batch.column(0)):
                cells = np.insert(cells, np.repeat(first[1:], 2), len(index) - 1)  # two empty places keep texts apart
                near = index[cells]
                around = near.copy()
                for far in (1, 2):
                    around[far:] += near[:-far]
                    around[:-far] += near[far:]
                order = np.argsort(cells.astype(np.uint16), kind="stable")
                starts = np.flatnonzero(np.diff(cells[order], prepend=-1))
                total[cells[order[starts]]] += np.add.reduceat(around[order], starts, axis=0)
        some = np.flatnonzero(total[:-1].any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(v) for v in total[some].T.copy())], ["cell", *names])

    send_code(docs.sparkSession)
    parts = docs.select(text).mapInArrow(summed, ", ".join(["cell bigint", *(f"{v} double" for v in names)]))
    sums = parts.groupBy("cell").agg(*(F.sum(v).alias(v) for v in names)).toPandas()
    total = np.zeros((1 << _CELL_BITS, SIZE), np.float32)
    total[sums.cell.to_numpy()] = sums[names].to_numpy()
    total = total + _index_vectors() * (np.abs(total).sum(axis=1, keepdims=True) == 0)
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)


def text_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text and the mean product of neighbours; zeros for a text without words."""
    out = [np.zeros((0, INPUTS), np.float32)]
    for cells, first in _cells(texts):
        sizes = np.diff(first)
        mean = np.zeros((len(sizes), INPUTS), np.float32)
        if len(cells):
            some = sizes > 0
            found = np.empty((len(cells), INPUTS), np.float32)
            found[:, :SIZE] = vectors[cells]
            np.multiply(found[:-1, :SIZE], found[1:, :SIZE], out=found[:-1, SIZE:])
            found[first[1:][some] - 1, SIZE:] = 0  # the last word has no neighbour in its text
            mean[some] = np.add.reduceat(found, first[:-1][some], axis=0) / sizes[some, None]
        out.append(mean)
    return np.concatenate(out)


@dataclass
class Network:
    """One hidden layer; the output is divided by the temperature before it becomes a probability."""

    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.tanh((x - self.mean) / self.spread @ w + b) @ v + c[0]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -500, 500)))


def train_network(x: np.ndarray, label: np.ndarray, steps: int = 600, rate: float = 0.02, decay: float = 1e-3) -> Network:
    """Fit the network to four fifths of the rows by Adam, and the temperature to the rest.

    Without rows, or with one label only, every text gets the same score: the share of
    label 1, or 0.5.
    """
    rng = np.random.default_rng(5)
    if len(set(label)) < 2:
        share = np.clip(label.mean(), 1e-6, 1 - 1e-6) if len(label) else 0.5
        flat = [np.zeros((INPUTS, 1)), np.zeros(1), np.zeros(1), np.array([np.log(share / (1 - share))])]
        return Network(np.zeros(INPUTS), np.ones(INPUTS), flat)
    order = rng.permutation(len(x))
    held, fit = order[:len(x) // 5], order[len(x) // 5:]
    net = Network(x[fit].mean(axis=0), x[fit].std(axis=0) + 1e-6,
                  [rng.normal(0, INPUTS**-0.5, (INPUTS, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)])
    inputs, first, second = (x[fit] - net.mean) / net.spread, [0.0] * 4, [0.0] * 4
    for step in range(1, steps + 1):
        w, b, v, c = net.layers
        hidden = np.tanh(inputs @ w + b)
        miss = (1 / (1 + np.exp(-np.clip(hidden @ v + c[0], -500, 500))) - label[fit]) / len(fit)
        back = np.outer(miss, v) * (1 - hidden**2)
        slopes = [inputs.T @ back + decay * w, back.sum(axis=0), hidden.T @ miss + decay * v, np.array([miss.sum()])]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            net.layers[i] = net.layers[i] - rate * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits = np.where(label[held] > 0, 1, -1) * net.logits(x[held])
        net.temperature = min(np.geomspace(0.25, 8, 41), key=lambda t: np.logaddexp(0, -logits / t).mean())
    return net


def score_quality(docs: DataFrame, labelled: DataFrame, text: str = "text", label: str = "quality", score: str = "score",
                  train_rows: int = TRAIN_ROWS) -> DataFrame:
    """Add a probability of label 1 to every text, learned from the texts and labels of ``labelled``.

    What words mean is learned from all texts of ``docs``, with or without a label.  Rows without text or label teach nothing.  A null text is scored like an empty one.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).dropna()
    share = min(1.0, train_rows / max(1, rows.count()))
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    vectors = learn_word_vectors(docs, text)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [v.tobytes() for v in text_vectors(batch.column(0), vectors)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()), batch.column(1)], ["x", "label"])

    found = sorted((r.x, r.label) for r in rows.mapInArrow(pooled, "x binary, label int").toLocalIterator())
    x = np.array([np.frombuffer(v, np.float32) for v, _ in found], np.float64).reshape(-1, INPUTS)
    network = train_network(x, np.array([y for _, y in found], np.float64))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(network.scores(text_vectors(texts, vectors).astype(np.float64)), pa.float64())

    return docs.withColumn(score, scored(F.col(text)))


def few_labels(labels: DataFrame, doc_id: str, most: int) -> DataFrame:
    """About ``most`` different labels, drawn by a hash of the id, so that joining them needs no shuffle of texts."""
    labels = labels.dropna().distinct()
    share = min(1.0, most / max(1, labels.count()))
    return F.broadcast(labels.where(F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) < int(share * 1_000_000)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; one in four is held out of the learning.  A score of 0.7 or more is good quality."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", tables.fold("doc_id", 4) == 2)
    labels = tables.read(spark, data_dir, "labels").select("doc_id", "quality").where(tables.fold("doc_id", 4) != 2)
    scored = score_quality(docs, docs.where("not held_out").join(few_labels(labels, "doc_id", TRAIN_ROWS), "doc_id"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
