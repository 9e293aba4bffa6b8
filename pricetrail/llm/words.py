"""Words of whole Arrow text columns as numpy arrays.

A word is a maximal run of characters other than the space and U+0009 to U+000D.
Words are found on the UTF-8 bytes of many texts at once and named by 64-bit
hashes, so no Python object is made per word. Texts are taken in slices of a few
megabytes, which bounds the memory of a task; one longer text forms its own slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]


class _Powers:
    """Powers of an odd number and of its inverse modulo 2^64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, b in (("up", self.base), ("down", self.inverse)):
                p = np.full(n, b, np.uint64)
                p[0] = 1
                setattr(self, name, np.multiply.accumulate(p))
        return self.up[:n], self.down[:n]


_CHAR_POWERS = _Powers(0x5851F42D4C957F2D)
_WORD_POWERS = _Powers(0xD1342543DE82EF95)


@dataclass
class Words:
    """The words of consecutive texts. Text `i` owns words `first[i]:first[i + 1]`."""

    rows: slice  # rows of the batch
    data: np.ndarray  # UTF-8 bytes of the texts, one after the other
    text_at: np.ndarray  # where each text starts in `data`, and the end
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray
    hash: np.ndarray  # uint64 name of each word

    def windows(self, k: int) -> np.ndarray:
        """A hash for the `k` words from each word on; those crossing a text's end mean nothing."""
        return windows(self.hash, k)

    def room(self) -> np.ndarray:
        """How many words of its text are left from each word on, itself included."""
        ends = np.repeat(self.first[1:], np.diff(self.first))
        return ends - np.arange(len(self.hash))


def windows(hashes: np.ndarray, k: int) -> np.ndarray:
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _WORD_POWERS.to(len(hashes))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up)])
    return mix((total[k:] - total[:-k]) * down[:n] + np.uint64(k))


def passages(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash for the words from each start up to its end."""
    up, down = _WORD_POWERS.to(len(hashes) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:-1])])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offset; nulls count as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), at


def text_slices(at: np.ndarray, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of rows holding about `slice_bytes` of text, at least one row each."""
    i, n = 0, len(at) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + slice_bytes, side="right")) - 1)
        yield slice(i, j)
        i = j


def find_words(column: pa.Array, lower: bool = False, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of a string column, a slice of rows at a time.

    `lower` names words as if A-Z were lower-case; the bytes stay as they are.
    """
    buffer, offsets = text_bytes(column)
    for rows in text_slices(offsets, slice_bytes):
        at = offsets[rows.start : rows.stop + 1]
        data, at = buffer[at[0] : at[-1]], at - at[0]
        inside = np.concatenate([[False], ~_IS_SPACE[data], [False]])
        begins = inside[1:] & ~inside[:-1]
        stops = inside[:-1] & ~inside[1:]  # position after a word's last byte
        cut = at[:-1][at[:-1] < len(data)]  # a text's first byte starts a word of its own
        begins[cut] = inside[1:][cut]
        stops[at[1:]] = inside[:-1][at[1:]]
        start, end = np.flatnonzero(begins), np.flatnonzero(stops)
        up, down = _CHAR_POWERS.to(len(data) + 1)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((_BYTE_LOWER if lower else _BYTE)[data] * up[:-1])])
        names = mix((total[end] - total[start]) * down[start])
        yield Words(rows, data, at, start, end, np.searchsorted(start, at), names)


def lookup(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value stands in a sorted array, -1 if nowhere."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.searchsorted(table, values)
    at[at == len(table)] = 0
    return np.where(table[at] == values, at, -1)


def per_text(first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of word values over each text."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def signed(names: np.ndarray) -> np.ndarray:
    """Hashes as Spark's bigint."""
    return names.view(np.int64)
