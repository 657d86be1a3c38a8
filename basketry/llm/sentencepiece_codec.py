"""SentencePiece encoding and decoding with a given vocabulary.

A text is cut into words, each with the spaces before it, and every distinct word is
split into the pieces with the highest total score.  Words of equal length advance
together: hashes of all their substrings are looked up among the sorted hashes of the
pieces, and the best way to each place is a maximum over arrays.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import tables
from basketry.llm.words import U64, _powers, mix
from basketry.llm.workers import send_code

VOCABULARY = "piece_bpe_32k.model"

_SPACE, _SPACE_SIGN = 0x20, 0x2581
_SIGN_IN_TEXT = 0x110000
"""Stands for a space sign that the text itself holds, so that no piece matches it."""
_WORD = re.compile(r" *[^ \n]+| +|\n+")
_KEPT_WORDS = 150_000
_TOGETHER = 2_000_000
"""About so many characters of texts are encoded at once, since their new words are split together."""
_CELLS = 1 << 20
_FILTER = 1 << 20


class Codec:
    """A vocabulary's pieces, ready to encode and decode.

    Scores of a unigram model are used as they are.  A merge model ranks its pieces
    instead (0, -1, -2, ...); they get the log-probabilities of a Zipf law over the ranks.
    Characters outside the vocabulary become byte pieces, at a cost above any piece's.
    """

    def __init__(self, pieces: list[tuple[str, float, str]]):
        """``pieces``: text, score and kind (``normal``, ``byte`` or ``control``) by id."""
        self.bytes = np.zeros(256, np.int32)
        self.texts: list[bytes] = []
        normal = []
        for i, (text, score, kind) in enumerate(pieces):
            if kind == "byte":
                self.bytes[int(text[3:5], 16)] = i
                self.texts.append(bytes([int(text[3:5], 16)]))
            elif kind == "control":
                self.texts.append(b"")
            else:
                normal.append((text, score, i))
                self.texts.append(text.replace("▁", " ").encode())
        scores = np.array([s for _, s, _ in normal])
        if len(scores) > 1 and np.array_equal(np.sort(-scores), np.arange(len(scores)) - scores.max()):
            scores = -np.log(scores.max() - scores + 2)
        codes = [np.frombuffer(t.encode("utf-32-le"), np.uint32) for t, _, _ in normal]
        self.longest = max(map(len, codes), default=1)
        keys = np.array([self._sums(c[None])[0, -1] for c in codes], U64)
        order = np.argsort(keys)
        self.keys, self.scores = keys[order], scores[order].astype(np.float32)
        self.ids = np.array([i for _, _, i in normal], np.int32)[order]
        self.present = np.zeros(_FILTER, bool)
        self.present[self.keys % U64(_FILTER)] = True
        self.fallback = np.float32(scores.min() - 10 if len(scores) else -10)
        self.known: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> Codec:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        kind = lambda i: "byte" if model.is_byte(i) else "control" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) else "normal"
        return cls([(model.id_to_piece(i), model.get_score(i), kind(i)) for i in range(model.get_piece_size())])

    @staticmethod
    def _sums(codes: np.ndarray) -> np.ndarray:
        """Running sums from which the hash of any substring follows; one row for each word."""
        up, _ = _powers(max(12, int(codes.shape[1]).bit_length()))
        out = np.zeros((codes.shape[0], codes.shape[1] + 1), U64)
        np.cumsum(mix(codes.astype(U64) + U64(1)) * up[:codes.shape[1]], axis=1, out=out[:, 1:])
        return out

    def _split(self, codes: np.ndarray) -> np.ndarray:
        """For words of one length: the piece id where a chosen piece ends, -1 inside pieces, -2 for bytes."""
        words, length = codes.shape
        width = min(self.longest, length)
        sums, down = self._sums(codes), _powers(max(12, int(length).bit_length()))[1]
        score = np.full((words, length, width), -np.inf, np.float32)  # last axis: from the longest piece to one character
        piece = np.full((words, length, width), -2, np.int32)
        for n in range(1, width + 1):
            key = (sums[:, n:] - sums[:, :-n]) * down[:length - n + 1]
            word, end = np.nonzero(self.present[key % U64(_FILTER)])
            key = key[word, end]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[at] == key
            word, end, at = word[hit], end[hit] + n - 1, at[hit]
            if n == 1:
                score[:, :, width - 1] = self.fallback
            score[word, end, width - n] = self.scores[at]
            piece[word, end, width - n] = self.ids[at]
        best = np.full((words, width + length), -np.inf, np.float32)
        best[:, width - 1] = 0
        back = np.empty((words, length), np.int32)
        rows = np.arange(words)
        for end in range(length):
            ways = best[:, end:end + width] + score[:, end]
            back[:, end] = way = ways.argmax(axis=1)
            best[:, end + width] = ways[rows, way]
        chosen = np.full((words, length), -1, np.int32)
        end = np.full(words, length - 1)
        while len(rows):
            way = back[rows, end]
            chosen[rows, end] = piece[rows, end, way]
            end = end - (width - way)
            rows, end = rows[end >= 0], end[end >= 0]
        return chosen

    def _learn(self, words: Iterable[str]) -> None:
        by_length: dict[int, list[str]] = {}
        for w in words:
            by_length.setdefault(len(w), []).append(w)
        for length, group in by_length.items():
            step = max(1, _CELLS // (length * min(length, self.longest)))
            for i in range(0, len(group), step):
                part = group[i:i + step]
                codes = np.frombuffer("".join(part).encode("utf-32-le"), np.uint32).reshape(len(part), length).copy()
                codes[codes == _SPACE_SIGN] = _SIGN_IN_TEXT
                codes[codes == _SPACE] = _SPACE_SIGN
                chosen = self._split(codes)
                ids, ends = chosen[chosen >= 0].tobytes(), 4 * np.cumsum((chosen >= 0).sum(axis=1))
                self.known.update(zip(part, map(ids.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist())), strict=True))
                for k in np.flatnonzero((chosen == -2).any(axis=1)):
                    pairs = zip(part[k], chosen[k].tolist(), strict=True)
                    with_bytes = [x for c, i in pairs if i != -1 for x in ([i] if i >= 0 else self.bytes[list(c.encode())])]
                    self.known[part[k]] = np.array(with_bytes, np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Piece ids of whole texts; none for a null text.

        A space is put before each text, as the vocabulary expects, but not before an empty one.
        """
        words = [_WORD.findall(" " + t) if t else [] for t in texts]
        if len(self.known) > _KEPT_WORDS:
            self.known.clear()
        if new := set().union(*words).difference(self.known):
            self._learn(new)
        return [None if t is None else np.frombuffer(b"".join(map(self.known.__getitem__, w)), np.int32)
                for t, w in zip(texts, words, strict=True)]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids; bytes that are no valid UTF-8 are replaced."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def batch_ends(texts: pa.Array) -> list[int]:
    """Where to cut a batch into runs of about ``_TOGETHER`` bytes of text."""
    if not len(texts):
        return []
    size = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)) // _TOGETHER
    return [*(np.flatnonzero(np.diff(size)) + 1).tolist(), len(texts)]


def encode(docs: DataFrame, codec: Codec, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the piece ids of every text; null for a null text."""
    send_code(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        found, ends, row = bytearray(), [0], 0
        for end in batch_ends(texts):
            for ids in codec.encode(texts[row:end].to_pylist()):
                found += b"" if ids is None else ids.data
                ends.append(len(found) // 4)
            row = end
        values = pa.array(np.frombuffer(found, np.int32))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=texts.is_null())

    # Spark repeats a deterministic function for each column that builds on its result.
    return docs.withColumn(ids, encoded.asNondeterministic()(F.col(text)))


def decode(docs: DataFrame, codec: Codec, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of every list of piece ids; null for a null list."""
    send_code(docs.sparkSession)

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        ends, values = lists.offsets.to_pylist(), lists.values.fill_null(0).to_numpy()
        some = lists.is_valid().to_pylist()
        return pa.array([codec.decode(values[a:b].tolist()) if ok else None
                         for a, b, ok in zip(ends, ends[1:], some, strict=False)], pa.string())

    return docs.withColumn(text, decoded(F.col(ids)))


def load_codec(vocabulary: str | None = None) -> Codec:
    """The codec of a SentencePiece model file; by default the one in the folder that TOKENIZER_DIR names."""
    return Codec.load(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def document_pieces(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document and decode it again: ids, their number, and the text they give."""
    codec = load_codec(vocabulary)
    docs = encode(tables.read(spark, data_dir, "documents").select("doc_id", "text"), codec).drop("text")
    return decode(docs, codec).withColumn("n_tokens", F.size("token_ids")).select("doc_id", "n_tokens", "token_ids", "decoded")
