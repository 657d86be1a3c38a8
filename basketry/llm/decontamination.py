"""Finds documents that hold benchmark items, up to a number of edits.

An item of which k characters may differ is cut into k + 1 pieces, so any copy of it
holds at least one piece unchanged.  With the pieces in pairs, some pair even has one
edit at most, or the piece without a partner has none.  One automaton finds all pieces in
a text, the partner beside each hit is looked at, and Myers' bit-parallel edit distance
decides about the text around the hits that are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import tables
from basketry.llm.workers import send_code

ERROR_RATE = 0.1
MIN_WORDS = 5
BLOCK_CHARS = 4_000_000
"""Items are matched in blocks of about this many characters, which bounds a worker's memory."""


def normalized(text: str) -> str:
    """Lower case, with single spaces for all white space."""
    return " ".join(text.lower().split())


def distance_within(item: str, text: str, masks: dict[str, int], most: int) -> int | None:
    """The least edit distance of ``item`` to any part of ``text``, if at most ``most``.

    ``masks`` has a bit for each place of a character in the item.
    """
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score, least = full, 0, size, size
    for c in text:
        eq = masks.get(c, 0)
        across = (((eq & plus) + plus) ^ plus) | eq
        down = eq | minus
        up_h = minus | (~(across | plus) & full)
        low_h = plus & across
        if up_h & top:
            score += 1
        elif low_h & top:
            score -= 1
            if score < least:
                least = score
        up_h = (up_h << 1) & full
        low_h = (low_h << 1) & full
        plus = low_h | (~(down | up_h) & full)
        minus = up_h & down
    return least if least <= most else None


def nearly_follows(partner: str, text: str, at: int) -> bool:
    """Whether a half of ``partner`` stands where it must if ``partner`` begins at ``at`` with one edit at most."""
    half = len(partner) // 2
    return text.startswith(partner[:half], at) or any(text.startswith(partner[half:], at + half + d) for d in (0, -1, 1))


def nearly_precedes(partner: str, text: str, end: int) -> bool:
    """The same for a ``partner`` that ends before ``end``."""
    half = len(partner) // 2
    return text.endswith(partner[half:], 0, end) or any(
        text.endswith(partner[:half], 0, max(0, end - len(partner) + half + d)) for d in (0, -1, 1))


class Matcher:
    """Pieces of a block of items, and how to check a hit."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = []
        pieces: dict[str, list[tuple[int, int, int, str, str]]] = {}
        for item_id, text in items:
            most = int(len(text) * error_rate)
            masks: dict[str, int] = {}
            for i, c in enumerate(text):
                masks[c] = masks.get(c, 0) | 1 << i
            cuts = [len(text) * i // (most + 1) for i in range(most + 2)]
            parts = [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
            for i, part in enumerate(parts):
                before = parts[i - 1] if i % 2 else ""
                after = parts[i + 1] if i % 2 == 0 and i + 1 < len(parts) else ""
                pieces.setdefault(part, []).append((len(self.items), cuts[i + 1], len(part), before, after))
            self.items.append((item_id, text, masks, most))
        self.automaton = ahocorasick.Automaton()
        for piece, where in pieces.items():
            self.automaton.add_word(piece, where)
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[int]:
        """Ids of the items that the text holds, in order."""
        text = normalized(text or "")
        found: set[int] = set()
        tried: dict[int, int] = {}
        for last, where in self.automaton.iter(text):
            for n, end, size, before, after in where:
                if after and not nearly_follows(after, text, last + 1):
                    continue
                if before and not nearly_precedes(before, text, last + 1 - size):
                    continue
                item_id, item, masks, most = self.items[n]
                start = last + 1 - end
                if item_id in found or tried.get(n) == start:
                    continue
                tried[n] = start
                around = text[max(0, start - most):max(0, start + len(item) + most)]
                if len(around) >= len(item) - most and distance_within(item, around, masks, most) is not None:
                    found.add(item_id)
        return sorted(found)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", error_rate: float = ERROR_RATE, min_words: int = MIN_WORDS,
                   hits: str = "item_ids") -> DataFrame:
    """Add the sorted ids of the benchmark items that each text holds with few enough edits.

    Case and white space do not count.  Items without id, or with fewer than
    ``min_words`` words, say too little to show a leak and match nothing.  A null or
    empty text holds no item.  Every further block of items is one more pass over the texts.
    """
    send_code(docs.sparkSession)
    blocks: list[list[tuple[int, str]]] = []
    room = 0
    for row in benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).dropna().distinct().toLocalIterator():
        item = normalized(row.text)
        if len(item.split()) < min_words:
            continue
        if not blocks or room < len(item):
            blocks.append([])
            room = BLOCK_CHARS
        blocks[-1].append((row.id, item))
        room -= len(item)

    def matching(block: list[tuple[int, str]]):
        @F.pandas_udf("array<bigint>")
        def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            matcher = Matcher(block, error_rate)
            for texts in batches:
                yield pd.Series([matcher.find(t) for t in texts], dtype=object)

        return found(F.col(text))

    none = F.array().cast("array<bigint>")
    return docs.withColumn(hits, F.array_sort(F.array_distinct(F.concat(none, *map(matching, blocks)))))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: which benchmark items it holds, and whether it holds any."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_hits(docs, tables.read(spark, data_dir, "benchmark")).drop("text")
    return found.select("doc_id", (F.size("item_ids") > 0).alias("contaminated"), "item_ids")
