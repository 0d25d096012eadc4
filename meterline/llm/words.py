"""Vectorised word and shingle hashing over batches of whole texts.

Texts are handled as one UTF-8 buffer per batch, so a batch of documents costs
a few numpy passes over its bytes instead of a Python call per word. Words are
maximal runs of characters other than ASCII white space, with A-Z lower-cased;
every other character is left as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWERED = _BYTE_CODES.copy()
_LOWERED[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]


def byte_class(pattern: bytes) -> np.ndarray:
    """Which of the 256 bytes match a regular expression for one byte."""
    return np.array([re.fullmatch(pattern, bytes([b]), re.DOTALL) is not None for b in range(256)])


WORD_BYTES = byte_class(rb"[^\x20\x09-\x0D]")

# Texts are hashed in slices of about this many bytes to bound a task's memory.
SLICE_BYTES = 1 << 19


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array and the offsets of its rows.
    A null row is an empty one."""
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) else b"")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array into runs of rows of about ``most`` bytes (a longer text
    stands alone), with the index of each run's first row."""
    lengths = np.diff(text_buffer(texts)[1])
    start, held = 0, 0
    for i, length in enumerate(lengths):
        if i > start and held + length > most:
            yield start, texts.slice(start, i - start)
            start, held = i, 0
        held += length
    if len(texts) > start:
        yield start, texts.slice(start)


class Fingerprints:
    """Hashes of any byte ranges of a buffer, from one pass over it."""

    def __init__(self, data: np.ndarray, codes: np.ndarray | None = None):
        codes = _BYTE_CODES if codes is None else codes
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * _powers(_BASE, len(data)), out=self._sums[1:])
        self._inverse = _powers(_INVERSE, len(data) + 1)

    def of(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[begins]) * self._inverse[begins])

    def every(self, width: int) -> np.ndarray:
        """The hash of every range of ``width`` bytes."""
        return mix((self._sums[width:] - self._sums[:-width]) * self._inverse[:len(self._sums) - width])


def word_hashes(texts: pa.Array, members: np.ndarray = WORD_BYTES,
                fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of every row: their hashes, first bytes and ends in the row's
    buffer, and per row the index of its first word (one more entry at the
    end).

    A word is a maximal run of the bytes in ``members``; without ``fold`` upper
    and lower case differ."""
    data, offsets = text_buffer(texts)
    if not len(data):
        empty = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), empty, empty, np.zeros(len(texts) + 1, np.int64)
    inside = members[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = Fingerprints(data, _LOWERED if fold else None).of(begins, ends)
    return hashes, begins, ends, np.searchsorted(begins, offsets)


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` neighbouring words."""
    count = len(hashes) - width + 1
    out = np.zeros(max(count, 0), np.uint64)
    for k in range(width if count > 0 else 0):
        out = mix(out * np.uint64(3) + hashes[k:k + count])
    return out


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every row, ascending within the row, and the
    offsets of the rows.

    A row with fewer words than ``width`` has its whole word sequence as its
    only shingle; a row without words has none.
    """
    hashes, _, _, rows = word_hashes(texts)
    counts = np.diff(rows)
    runs = combine(hashes, width)
    full = np.maximum(counts - width + 1, 0)
    owner = np.repeat(np.arange(len(counts)), full)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(full) - full, full)
    values = runs[rows[:-1][owner] + within] if len(owner) else np.zeros(0, np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = [combine(hashes[rows[i]:rows[i + 1]], int(counts[i]))[0] for i in short]
        values = np.concatenate([values, np.array(whole, np.uint64)])
        owner = np.concatenate([owner, short])
    if len(short):
        order = np.argsort(owner, kind="stable")
        values, owner = values[order], owner[order]
    bounds = np.searchsorted(owner, np.arange(len(counts) + 1))
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[begin:end].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[keep], owner[keep]
    return values, np.searchsorted(owner, np.arange(len(counts) + 1))
