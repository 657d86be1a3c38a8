"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is the product of
their vectors, each shifted by its place; a text is the sum over its runs, and a language
the sum over its texts.  A text gets the language whose vector has the highest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import tables
from basketry.llm.workers import send_code

DIMENSIONS = 512
TRAIN_ROWS = 20_000
"""About so many labelled texts are learned from, drawn by a hash of their content."""

_SLOTS = 4096
_letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (_SLOTS, DIMENSIONS))
_PLACES = [_letters, np.roll(_letters, 1, axis=1), np.roll(_letters, 2, axis=1)]
_WINDOW = 1 << 18


def letters(text: str) -> np.ndarray:
    """Letter slots of a text, 0 for each gap between words."""
    lower = text.lower()
    points = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32)
    known, where = np.unique(points, return_inverse=True)
    slots = np.array([1 + int(p) % (_SLOTS - 1) if chr(p).isalpha() else 0 for p in known], np.int64)[where]
    return slots[np.concatenate([[True], (slots[1:] != 0) | (slots[:-1] != 0)])] if len(slots) else slots


def text_vector(text: str | None) -> np.ndarray | None:
    """The sum of the text's letter-run vectors; none if it has no letter.  The whole text counts."""
    slots = letters(text or "")
    if not slots.any():
        return None
    slots = np.concatenate([[0], slots, [0]])
    total = np.zeros(DIMENSIONS)
    for at in range(0, len(slots) - 2, _WINDOW):
        s = slots[at:at + _WINDOW + 2]
        runs, counts = np.unique((s[:-2] * _SLOTS + s[1:-1]) * _SLOTS + s[2:], return_counts=True)
        for k in range(0, len(runs), 2048):
            r = runs[k:k + 2048]
            vectors = _PLACES[2][r // _SLOTS**2] * _PLACES[1][r // _SLOTS % _SLOTS] * _PLACES[0][r % _SLOTS]
            total += counts[k:k + 2048].astype(np.float32) @ vectors.astype(np.float32)
    return total


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang",
                   train_rows: int = TRAIN_ROWS) -> dict[str, np.ndarray]:
    """A unit vector for each language, from rows with a text and a language.

    Texts count alike whatever their length.  What all languages share is taken out of
    the vectors.  Without labelled rows the result is empty.
    """
    send_code(labelled.sparkSession)
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    share = min(1.0, train_rows / max(1, rows.count()))
    rows = rows.where((F.xxhash64("text") % 1_000_000 + 1_000_000) % 1_000_000 < int(share * 1_000_000))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for t, name in zip(batch.text, batch.lang, strict=True):
                if (v := text_vector(t)) is not None:
                    found[name] = found.get(name, 0) + v / max(np.linalg.norm(v), 1e-9)
        yield pd.DataFrame([(k, i, x) for k, v in found.items() for i, x in enumerate(v)], columns=["lang", "i", "x"])

    added = rows.mapInPandas(sums, "lang string, i int, x double").groupBy("lang", "i").agg(F.sum("x").alias("x"))
    profiles: dict[str, np.ndarray] = {}
    for r in added.toLocalIterator():
        profiles.setdefault(r.lang, np.zeros(DIMENSIONS))[r.i] = r.x
    return {k: v / max(np.linalg.norm(v), 1e-9) for k, v in sorted(profiles.items())}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text",
             lang_column: str = "lang_pred", score_column: str = "score") -> DataFrame:
    """Add the closest language and its cosine, from 0 to 1, to every row.

    A text that is null or has no letter gets ``und`` and 0.  If no language has been
    learned, the other texts get null and 0.
    """
    send_code(docs.sparkSession)
    names, matrix = list(profiles), np.array(list(profiles.values())).reshape(len(profiles), DIMENSIONS)

    @F.pandas_udf("lang string, score double")
    def closest(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            v = text_vector(t)
            if v is None or not names:
                out.append(("und" if v is None else None, 0.0))
                continue
            cosines = matrix @ v / max(np.linalg.norm(v), 1e-9)
            best = int(cosines.argmax())
            out.append((names[best], float(min(1.0, max(0.0, cosines[best])))))
        return pd.DataFrame(out, columns=["lang", "score"])

    found = docs.withColumn("_closest", closest(F.col(text)))
    return found.withColumns({lang_column: F.col("_closest.lang"), score_column: F.col("_closest.score")}).drop("_closest")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; one document in five is held out of the learning."""
    docs = tables.read(spark, data_dir, "documents").withColumn("held_out", tables.fold("doc_id", 5) == 0)
    profiles = learn_profiles(docs.where("not held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), profiles).drop("text")
