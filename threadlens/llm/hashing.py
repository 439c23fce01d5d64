"""Words and word windows of Arrow string columns, hashed a whole column at a time.

Words are runs of bytes outside a set of ASCII delimiters, so they are found on the
UTF-8 bytes directly.  Each word gets a 64-bit polynomial hash taken from prefix sums over
the bytes; a window of ``k`` words combines its words' hashes in order.  Equal words and
windows have equal hashes in every process, and two different ones collide with a
probability of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
WINDOW = np.uint64(0xD6E8FEB86659FD93)
SECOND_WINDOW = np.uint64(0xA0761D6478BD642F)

WHITE_SPACE = bytes([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * BASE)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(which: str, step: np.uint64, size: int) -> np.ndarray:
    if len(_powers[which]) < size:
        steps = np.full(size, step, np.uint64)
        steps[0] = 1
        _powers[which] = np.multiply.accumulate(steps)
    return _powers[which][:size]


@dataclass
class Words:
    """Words of several texts in reading order; ``text`` is the index of each word's text."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    """Index of each text's first word; one more entry than there are texts."""

    def windows(self, size: int, factor: np.uint64 = WINDOW) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words that lies within one text.

        Hashes by another odd ``factor`` are independent ones of the same runs.
        """
        count = len(self.hash) - size + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text[:count] == self.text[size - 1:])
        total = self.hash[:count].copy()
        for step in range(1, size):
            total *= factor
            total += self.hash[step:step + count]
        return at, mixed(total[at])


def texts_in_slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of a string column of about ``most_bytes``, with their first row.

    A longer text makes a slice of its own, whole.
    """
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    total, begin = np.cumsum(sizes), 0
    while begin < len(texts):
        before = total[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(total, before + most_bytes, side="right")))
        yield begin, texts.slice(begin, stop - begin)
        begin = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each text's offset in them; null reads as empty."""
    column = pc.fill_null(texts, "").cast(pa.large_string())
    column = pa.concat_arrays([column])
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, delimiters: bytes = WHITE_SPACE, lower: bool = False) -> Words:
    """Find and hash the words of a string column; ``lower`` folds A-Z first."""
    data, offsets = utf8(texts)
    within = np.ones(256, bool)
    within[list(delimiters)] = False
    inside = np.concatenate([[False], within[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    sums = np.zeros(len(data) + 1, np.uint64)
    values = (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
    values *= _power("up", BASE, len(data))
    np.cumsum(values, out=sums[1:])
    hashed = mixed((sums[end] - sums[start]) * _power("down", INVERSE, len(data) + 1)[start])
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(text, start, end, hashed, first)
