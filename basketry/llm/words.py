"""Vectorised word hashing over whole Arrow batches of texts.

Texts are read as one UTF-8 buffer.  A word is a maximal run of bytes of one class; its
64-bit hash is a polynomial over per-byte random values, taken from a running sum, so no
Python code runs per text or per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
"""Texts are worked on in slices of about this size, so memory does not follow the batch size."""

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U64(29))) * U64(0xA0761D6478BD642F)
    return h ^ (h >> U64(32))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for 2**bits positions."""
    n = 1 << bits
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.ones(1, U64)
        while len(p) < n:
            p = np.concatenate([p, p * U64(pow(base, len(p), 1 << 64))])
        out.append(p)
    return out[0], out[1]


@cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=U64) * U64(_BASE))


def _fold_case() -> np.ndarray:
    t = np.arange(256, dtype=np.uint8)
    t[65:91] += 32
    return t


LOWER = _fold_case()
"""Byte table that lower-cases A to Z."""

_space = np.ones(256, np.uint8)
_space[[9, 10, 11, 12, 13, 32]] = 0
SPACED = _space
"""Byte classes under which words are runs of anything but ASCII white space."""


def _runs() -> np.ndarray:
    t = np.full(256, 3, np.uint8)
    t[48:58] = 2
    t[65:91] = t[97:123] = t[128:] = 1
    t[[9, 10, 11, 12, 13, 32]] = 0
    return t


RUNS = _runs()
"""Byte classes under which letters, digits and other signs form separate runs."""


def slices(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for consecutive rows holding about ``size`` bytes.

    Null texts are read as empty; a text longer than ``size`` is a slice of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def spans(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end bytes of all words of a slice, in order."""
    kind = classes[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    full = kind[starts] != 0 if len(starts) else np.zeros(0, bool)
    return starts[full], ends[full]


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = LOWER) -> np.ndarray:
    """64-bit hashes of stretches of bytes."""
    up, down = _powers(max(20, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, U64)
    np.cumsum(_byte_values()[fold[data]] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = SPACED,
          fold: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice in order, and each text's first word (one more entry ends the last)."""
    starts, ends = spans(data, offsets, classes)
    return hashes(data, starts, ends, fold), np.searchsorted(starts, offsets)
