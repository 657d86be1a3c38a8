"""Alignment of the tokens that two tokenizers make of the same texts.

Both sides cut a text's bytes into tokens.  In every batch, an as-of join finds for each
token start the token of the other side that covers it; both directions together give all
overlaps.  Where two overlapping tokens end at the same byte, a group ends: the smallest
stretch of text that both sides cut into whole tokens.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm import tables
from basketry.llm.words import slices
from basketry.llm.workers import send_code
from basketry.runtime import Scratch

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_STRETCH = re.compile(rf"[{_WHITE}]*[^{_WHITE}]+(?:(?![ \n])[{_WHITE}]+[^{_WHITE}]*)*|[{_WHITE}]+")
"""Runs of text that start with a space or a line feed after another sign.  Both tokenizers cut there."""
_KEPT_STRETCHES = 300_000
_BATCH_BYTES = 1 << 19

FREQUENT = 100_000
"""A pair of ids that makes up at least this fraction of all rows is frequent, so no more than this many are."""


def _byte_signs() -> dict[str, int]:
    """The characters by which byte-level vocabularies write the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _stretches(text: str) -> list[str]:
    """Cut a text, with a space put before it; one that starts with a single space is given without it."""
    if " ".join(text.split()) == text.replace("\n", " "):
        return text.replace("\n", " \n").split(" ")
    return _STRETCH.findall(" " + text)


def load_bytes(vocabulary: str | None, name: str) -> bytes:
    """A vocabulary file's content; by default of the file ``name`` in the folder that TOKENIZER_DIR names."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_tokenizer(vocabulary: bytes) -> tuple[Tokenizer, list[bytes]]:
    """A byte-level tokenizer that reads strings of special tokens as plain text, and the bytes of each of its tokens."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side already.
    made = Tokenizer.from_str(vocabulary.decode())
    made.encode_special_tokens = True
    signs = _byte_signs()
    entries = [made.id_to_token(i) or "" for i in range(made.get_vocab_size())]
    return made, [bytes(map(signs.__getitem__, t)) if signs.keys() >= set(t) else t.encode() for t in entries]


class Alignment(NamedTuple):
    """Tokens of consecutive texts on sides a and b; numbers count on from text to text."""

    ids: tuple[np.ndarray, np.ndarray]
    rows: tuple[np.ndarray, np.ndarray]
    """Each text's first token; one more entry ends the last text."""
    cover: tuple[np.ndarray, np.ndarray]
    """For each token, the token of the other side that holds its first byte."""
    groups: tuple[np.ndarray, np.ndarray]
    """The group of each token."""
    group_rows: np.ndarray
    """Each text's first group; one more entry ends the last text."""


class Aligner:
    """Encodes texts on both sides and aligns them.

    Side a is a byte-level vocabulary of the ``tokenizers`` library, side b a SentencePiece
    model.  A space is put before each text.  Strings of special tokens are plain text.
    Texts that are null or empty, or that one side does not keep byte for byte, have no tokens.
    """

    def __init__(self, byte_vocabulary: bytes, piece_vocabulary: bytes):
        self.a, entries = byte_tokenizer(byte_vocabulary)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_vocabulary)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.texts = (
            entries,
            [bytes([int(t[3:5], 16)]) if self.b.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(pieces)],
        )
        self.sizes = tuple(np.array([len(t) for t in side], np.int64) for side in self.texts)
        self.known: tuple[dict[str, bytes], dict[str, bytes]] = ({}, {})
        self.changed: set[str] = set()

    def _learn(self, new: list[str]) -> None:
        """Encode new stretches of text, each of which starts with a space or a line feed."""
        stretches = [s if s[0] in " \n" else " " + s for s in new]
        found = (
            [e.ids for e in self.a.encode_batch_fast(stretches, add_special_tokens=False)],
            # The model puts a space before its input: it stands for the stretch's own, or is taken off.
            [self.b.encode(s[1:]) if s[0] == " " != s else self.b.encode("\n" + s)[2:] if s == " " else self.b.encode(s)[1:] for s in stretches],
        )
        for side, ids in enumerate(found):
            parts = self.texts[side]
            self.known[side].update((key, np.array(i, np.int32).tobytes()) for key, i in zip(new, ids, strict=True))
            self.changed.update(key for key, s, i in zip(new, stretches, ids, strict=True) if b"".join(map(parts.__getitem__, i)) != s.encode())

    def encode(self, texts: Iterable[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids on both sides, and each text's first one."""
        cut = [_stretches(t) if t else [] for t in texts]
        if len(self.known[0]) > _KEPT_STRETCHES:
            self.known, self.changed = ({}, {}), set()
        if new := set().union(*cut).difference(self.known[0]):
            self._learn(list(new))
        if self.changed:
            cut = [c if self.changed.isdisjoint(c) else [] for c in cut]
        out = []
        for known in self.known:
            ids = [b"".join(map(known.__getitem__, c)) for c in cut]
            out.append((np.frombuffer(b"".join(ids), np.int32), np.cumsum([0, *map(len, ids)]) // 4))
        return out

    def align(self, texts: Iterable[str | None]) -> Alignment:
        (a, a_rows), (b, b_rows) = self.encode(texts)
        # Both sides hold the same bytes, so a place in the batch also names the document.
        ends = [np.cumsum(size[ids]) for size, ids in zip(self.sizes, (a, b), strict=True)]
        starts = [pd.DataFrame({"at": end - size[ids], "token": np.arange(len(ids))}) for end, size, ids in zip(ends, self.sizes, (a, b), strict=True)]
        over_a = pd.merge_asof(starts[0], starts[1], on="at", suffixes=("", "_over")).token_over.to_numpy(np.int64)
        over_b = pd.merge_asof(starts[1], starts[0], on="at", suffixes=("", "_over")).token_over.to_numpy(np.int64)
        last_a, last_b = ends[0] == ends[1][over_a], ends[1] == ends[0][over_b]
        closing_a, closing_b = over_b[last_b], over_a[last_a]
        last_a[closing_a] = True
        last_b[closing_b] = True
        groups = [np.cumsum(last) - last for last in (last_a, last_b)]
        group_rows = np.concatenate([[0], np.cumsum(last_a)])[a_rows]
        return Alignment((a, b), (a_rows, b_rows), (over_a, over_b), tuple(groups), group_rows)


def _in_batches(aligner: Callable[[], Aligner], text: str, columns: Callable[[Aligner, Alignment], dict[str, pa.Array]]):
    """A function for ``mapInArrow`` that adds columns made from the alignment to small runs of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = None
        for batch in batches:
            both = both or aligner()
            texts = batch.column(text)
            for row, _, offsets in slices(texts, _BATCH_BYTES):
                part = batch.slice(row, len(offsets) - 1)
                made = columns(both, both.align(texts.slice(row, len(offsets) - 1).to_pylist()))
                kept = [n for n in part.schema.names if n != text]
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), *made.values()], names=[*kept, *made])

    return run


def load_aligner(byte_vocabulary: str | None = None, piece_vocabulary: str | None = None) -> Callable[[], Aligner]:
    """Read both vocabularies here, and make the aligner wherever the returned function runs.

    By default they are those in the folder that TOKENIZER_DIR names.
    """
    files = load_bytes(byte_vocabulary, BYTE_VOCABULARY), load_bytes(piece_vocabulary, PIECE_VOCABULARY)
    return lambda: Aligner(*files)


def _lists(values: np.ndarray, rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(values, pa.int32()))


def align_tokens(docs: DataFrame, aligner: Callable[[], Aligner], text: str = "text", out: str = "tokens") -> DataFrame:
    """Put a struct of both sides' tokens in the place of the text; all other columns stay.

    ``a`` and ``b`` are the token ids, ``a_over`` and ``b_over`` the place of the other side's
    token that covers each token's start, ``a_group`` and ``b_group`` the groups, all from 0.
    A column named like ``out`` is replaced.
    """
    send_code(docs.sparkSession)
    names = ["a", "b", "a_over", "b_over", "a_group", "b_group"]

    def columns(_: Aligner, found: Alignment) -> dict[str, pa.Array]:
        a, b = found.rows
        own = lambda side, values, first: values - np.repeat(first[:-1], np.diff(found.rows[side]))
        made = [
            _lists(found.ids[0], a), _lists(found.ids[1], b),
            _lists(own(0, found.cover[0], b), a), _lists(own(1, found.cover[1], a), b),
            _lists(own(0, found.groups[0], found.group_rows), a), _lists(own(1, found.groups[1], found.group_rows), b),
        ]
        return {out: pa.StructArray.from_arrays(made, names=names)}

    kept = docs.drop(out) if out != text else docs
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != text),
                        f"`{out}` struct<{', '.join(f'{n}: array<int>' for n in names)}>"])
    return kept.mapInArrow(_in_batches(aligner, text, columns), schema)


def _digests(found: Alignment, written: list[str], ids: int) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    first = [np.diff(g, prepend=-1) > 0 for g in found.groups]
    starts = [np.flatnonzero(f) for f in first]
    mark = [np.where(f, sign, 2) for f, sign in zip(first, (1, 3), strict=True)]
    opening = found.group_rows[:-1][np.diff(found.group_rows) > 0]
    mark[0][starts[0][opening]] = 0
    order = np.empty(sum(map(len, found.ids)), np.int64)
    before_b = np.append(starts[1], len(found.ids[1]))[found.groups[0]]
    before_a = np.append(starts[0], len(found.ids[0]))[found.groups[1] + 1]
    order[np.arange(len(before_b)) + before_b] = mark[0] * ids + found.ids[0]
    order[np.arange(len(before_a)) + before_a] = mark[1] * ids + found.ids[1]
    parts, ends = order.tolist(), (found.rows[0] + found.rows[1]).tolist()
    return [hashlib.sha256("".join(map(written.__getitem__, parts[i:j])).encode()).hexdigest() if j > i else ""
            for i, j in zip(ends, ends[1:], strict=False)]


def _id_pairs(found: Alignment, sizes: tuple[int, int]) -> tuple[np.ndarray, ...]:
    """Pairs of ids that share a group, one row per text and pair: text, id a, id b, occurrences.

    Repeated ids of a group are counted before they are paired.
    """
    sides = [np.unique(g * n + i, return_counts=True) for g, n, i in zip(found.groups, sizes, found.ids, strict=True)]
    (a, times_a), (b, times_b) = sides
    group = a // sizes[0]
    per_group = np.bincount(b // sizes[1], minlength=int(found.group_rows[-1]))
    begin = np.cumsum(per_group) - per_group
    many = per_group[group]
    left = np.repeat(np.arange(len(a)), many)
    right = np.arange(len(left)) + np.repeat(begin[group] - np.cumsum(many) + many, many)
    text = np.searchsorted(found.group_rows, group, "right")[left] - 1
    key = (text * sizes[0] + a[left] % sizes[0]) * sizes[1] + b[right] % sizes[1]
    order = np.argsort(key)
    key, times = key[order], (times_a[left] * times_b[right])[order]
    new = np.flatnonzero(np.diff(key, prepend=-1))
    text, pair = np.divmod(key[new], sizes[0] * sizes[1])
    return text, *np.divmod(pair, sizes[1]), np.add.reduceat(times, new) if len(new) else times


def summarize(docs: DataFrame, aligner: Callable[[], Aligner], text: str = "text") -> DataFrame:
    """Put numbers, a digest and the linked id pairs of each text in the text's place.

    Tokens are linked if they share a group.  ``pairs`` has each pair of linked ids once, as
    parallel lists, with the number of linked occurrences.  Columns named like the new ones are replaced.
    """
    send_code(docs.sparkSession)
    made = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string",
            "pairs_a": "array<int>", "pairs_b": "array<int>", "pairs_links": "array<int>"}
    written: list[str] = []

    def columns(both: Aligner, found: Alignment) -> dict[str, pa.Array]:
        sizes = tuple(len(t) for t in both.texts)
        if not written:
            written.extend(sign + str(i) for sign in ("", ";", ",", "|") for i in range(max(sizes)))
        row, a, b, links = _id_pairs(found, sizes)
        ends = np.searchsorted(row, np.arange(len(found.group_rows)))
        total = np.concatenate([[0], np.cumsum(links)])
        values = [*map(np.diff, (*found.rows, found.group_rows, total[ends])), _digests(found, written, max(sizes))]
        return dict(zip(made, [*map(pa.array, values), *(_lists(x, ends) for x in (a, b, links))], strict=True))

    kept = docs.drop(*made)
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != text] + [f"{n} {t}" for n, t in made.items()]
    return kept.mapInArrow(_in_batches(aligner, text, columns), ", ".join(schema))


def with_pair_counts(summaries: DataFrame) -> DataFrame:
    """Add, from in how many texts each pair of ids is linked, ``count_sum`` and ``n_best``.

    ``count_sum`` adds that number up over a text's links; ``n_best`` counts the links whose
    number is the highest of their id on side a.  Pairs that make up a large part of all rows
    are looked up without a shuffle, so no task meets all texts of a frequent pair.
    """
    scratch = Scratch(summaries.sparkSession, "alignment")
    texts = scratch.materialize(summaries.withColumn("_row", F.monotonically_increasing_id()), "texts")
    pairs = texts.select("_row", F.inline(F.arrays_zip("pairs_a", "pairs_b", "pairs_links")).alias("a", "b", "links"))
    counted = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("texts"))
    # The highest number of an id is found among its pairs, of which there are no more than ids on side b.
    best = F.max("texts").over(Window.partitionBy("a"))
    counts = scratch.materialize(counted.select("a", "b", "texts", (F.col("texts") == best).alias("best")), "counts")
    rows = counts.agg(F.sum("texts")).first()[0] or 0
    frequent = F.col("texts") * FREQUENT >= rows
    looked_up = pairs.join(F.broadcast(counts.where(frequent)), ["a", "b"], "left")
    others = looked_up.where("texts is null").select("_row", "a", "b", "links").join(counts.where(~frequent), ["a", "b"])
    both = looked_up.where("texts is not null").unionByName(others)
    sums = both.groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("texts") * F.col("links")).alias("count_sum")
    )
    kept = texts.drop("pairs_a", "pairs_b", "pairs_links", "n_best", "count_sum")
    return kept.join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])


def document_alignment(spark: SparkSession, data_dir: str, byte_vocabulary: str | None = None, piece_vocabulary: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    found = with_pair_counts(summarize(docs, load_aligner(byte_vocabulary, piece_vocabulary)))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
