"""Conversations as token streams in which shared first turns stand once.

Conversations are sorted by their turns, so those that begin alike are neighbours: reading
them in order walks a prefix tree depth-first.  Each one adds only the tokens of the turns
that it does not share with the one before.  It names the stretches of the stream that its
tokens attend to besides themselves, and their position ids go on from there.

Every task writes a stream of its own.  A tree that reaches into the next task's range begins
again there, so a first turn that a large part of all conversations share is no hot spot.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.token_alignment import BYTE_VOCABULARY, byte_tokenizer, load_bytes
from basketry.llm.workers import send_code

ROLE, TEXT, END = "[INST]", "[/INST]", "</s>"
"""A turn is written as ``[INST]role[/INST]text</s>``."""

_MARK = re.compile(r"([\[<])(\\*/?(?:INST\]|s>))")
_ESCAPED = re.compile(r"([\[<])\\(\\*/?(?:INST\]|s>))")
_TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)

_SPAN = pa.struct([("from", pa.int64()), ("to", pa.int64())])
_SPANS = "array<struct<`from`: long, `to`: long>>"


def escape(text: str) -> str:
    """Put a backslash into every control string, also into those that hold backslashes already."""
    return _MARK.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2", text)


def _spans(rows: list[list[tuple[int, int]]]) -> pa.Array:
    return pa.array([[{"from": a, "to": b} for a, b in row] for row in rows], pa.list_(_SPAN))


def format_conversations(turns: DataFrame, vocabulary: str | None = None, loss_role: str = "assistant") -> DataFrame:
    """One row for each conversation, in the order of its stream.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read.  Rows
    of the same turn go by role, then text, and all stay.  Null roles and texts are empty.

    ``token_ids`` are the tokens that the conversation adds at place ``start`` of stream
    ``stream``.  ``position`` is the position id of the first one.  ``ancestors`` are the earlier
    stretches of the stream that they attend to, in order.  ``loss`` are the stretches of
    ``token_ids``, counted from 0, that are text of ``loss_role``: what a model learns to write.
    """
    send_code(turns.sparkSession)
    file = load_bytes(vocabulary, BYTE_VOCABULARY)
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    ordered = whole.withColumn("path", path).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(file)[0]
        stream, place = TaskContext.get().partitionId(), 0
        shown: list[tuple[tuple[str, str], int, int]] = []  # the turns of the conversation before, and where they stand
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                talks = [[(t["role"], t["text"]) for t in talk] for talk in part.column("turns").to_pylist()]
                shared = []
                for before, talk in zip([[t for t, _, _ in shown], *talks], talks, strict=False):
                    same = next((i for i, (x, y) in enumerate(zip(before, talk, strict=False)) if x != y), min(len(before), len(talk)))
                    shared.append(same)
                new = [(r, t) for talk, same in zip(talks, shared, strict=True) for r, t in talk[same:]]
                texts = [s for r, t in new for s in (ROLE + escape(r) + TEXT, escape(t), END)]
                ids = iter([e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
                out = []
                for talk, same in zip(talks, shared, strict=True):
                    shown, begin, tokens, loss = shown[:same], place, [], []
                    above: list[tuple[int, int]] = []
                    for _, a, b in shown:
                        above = [*above[:-1], (above[-1][0], b)] if above and above[-1][1] == a else [*above, (a, b)]
                    for role, text in talk[same:]:
                        head, body, end = next(ids), next(ids), next(ids)
                        if role == loss_role:
                            loss.append((len(tokens) + len(head), len(tokens) + len(head) + len(body)))
                        tokens += [*head, *body, *end]
                        shown.append(((role, text), place, begin + len(tokens)))
                        place = begin + len(tokens)
                    out.append((begin, tokens, sum(b - a for a, b in above), above, loss))
                start, tokens, position, above, loss = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array([stream] * len(out), pa.int64()), pa.array(start, pa.int64()), pa.array(tokens, pa.list_(pa.int32())),
                     pa.array(position, pa.int64()), _spans(above), _spans(loss)],
                    names=["conv_id", "stream", "start", "token_ids", "position", "ancestors", "loss"])

    conv = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "turns").mapInArrow(
        write, f"conv_id {conv}, stream long, start long, token_ids array<int>, position long, ancestors {_SPANS}, loss {_SPANS}")


def read_conversations(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Put every conversation together again from its stream alone, and digest it.

    ``formatted`` must have each stream's rows in order in one partition, as
    ``format_conversations`` returns them; sort stored ones by ``start`` and ``position`` first.
    ``turns_sha256`` is over role, line feed, text and line feed of every turn; ``loss_sha256``
    over the text to be learned, and ``loss_chars`` its length.  ``formatted_chars`` counts the
    characters with all control strings.
    """
    send_code(formatted.sparkSession)
    file = load_bytes(vocabulary, BYTE_VOCABULARY)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = byte_tokenizer(file)[1]
        decode = lambda ids: b"".join(map(parts.__getitem__, ids.tolist())).decode()
        now, places, learned = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int32)
        stream = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["stream"] != stream:
                    now, places, learned, stream = now[:0], places[:0], learned[:0], row["stream"]
                seen = np.zeros(len(now), bool)
                for span in row["ancestors"]:
                    seen |= (places >= span["from"]) & (places < span["to"])
                own = np.zeros(len(row["token_ids"]), np.int32)
                for i, span in enumerate(row["loss"]):
                    own[span["from"]:span["to"]] = row["position"] + i + 1  # another number for every text
                now = np.append(now[seen], np.array(row["token_ids"], np.int32))
                places = np.append(places[seen], row["start"] + np.arange(len(own)))
                learned = np.append(learned[seen], own)
                text = decode(now)
                turns = "".join(f"{unescape(r)}\n{unescape(t)}\n" for r, t in _TURN.findall(text))
                cuts = np.flatnonzero(np.diff(learned)) + 1
                loss = "".join(unescape(decode(x)) for x, mask in zip(np.split(now, cuts), np.split(learned, cuts), strict=True) if mask.any())
                out.append((len(_TURN.findall(text)), hashlib.sha256(turns.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            columns = [pa.array(x) for x in zip(*out, strict=True)] if out else [pa.array([], t) for t in (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names=["conv_id", *names])

    conv = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(read, f"conv_id {conv}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
