"""Words, hashes and n-grams of many texts at once, as numpy arrays.

Text columns arrive in tasks as Arrow arrays.  Working on their UTF-8 buffer
directly keeps per-word work inside numpy.  Pieces are bounded by bytes, so
memory does not depend on how long the documents are or how many rows Arrow
puts into a batch; only a single text longer than a piece is held on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

#: Space and the control characters tab to carriage return part words.
SPACES = b" \t\n\x0b\x0c\r"
PIECE_BYTES = 1 << 20
PIECE_ROWS = 1 << 15
_LONG_WORD = 256
_K1 = np.uint64(0x9E3779B97F4A7C15)
_K2 = np.uint64(0xD6E8FEB86659FD93)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


def byte_class(members: bytes) -> np.ndarray:
    """A 256-entry table that is true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


WORD_BYTES = ~byte_class(SPACES)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text begins; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """An order-dependent 64-bit combination of two hashes."""
    x = a * _K1 + (b ^ (b >> np.uint64(31))) * _K2
    x ^= x >> np.uint64(29)
    return x


@dataclass
class Words:
    """The words of several texts: byte ranges in ``data`` and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def owner(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        padded = np.zeros(len(self.data) + 8, np.uint8)
        padded[: len(self.data)] = self.data
        eight = np.ndarray((len(self.data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
        length = self.ends - self.starts
        out = mix(eight[self.starts] & _KEEP[np.minimum(length, 8)], length.astype(np.uint64))
        at, rest = self.starts, length
        todo = np.flatnonzero((length > 8) & (length <= _LONG_WORD))
        done = 8
        while len(todo):
            left = rest[todo] - done
            out[todo] = mix(out[todo], eight[at[todo] + done] & _KEEP[np.minimum(left, 8)])
            done += 8
            todo = todo[left > 8]
        for i in np.flatnonzero(length > _LONG_WORD):
            digest = hashlib.blake2b(self.data[self.starts[i] : self.ends[i]].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
        return out

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words inside one text."""
        total = len(self.starts)
        if total < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        hashes = run_hashes(self.hashes, n)
        ends = np.repeat(self.first[1:], self.counts)[: len(hashes)]
        at = np.flatnonzero(np.arange(n, n + len(hashes)) <= ends)
        return at, hashes[at]


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive entries, by doubling."""
    out, power, size, offset = None, hashes, 1, 0
    while True:
        if n & 1:
            part = power[offset:]
            out = part if out is None else mix(out[: len(part)], part[: len(out)])
            offset += size
        n >>= 1
        if not n:
            return out
        power = mix(power[:-size], power[size:])
        size *= 2


def find_words(data: np.ndarray, bounds: np.ndarray, members: np.ndarray = WORD_BYTES) -> Words:
    """Maximal runs of ``members`` bytes that stay inside one text."""
    inside = members[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``size`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = utf8(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(lengths, lengths[at] + size, side="right")) - 1
            end = min(max(end, at + 1), at + PIECE_ROWS, batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, end to end."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


def covered(starts: np.ndarray, width: int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a window of ``width`` that begins at one of ``starts``."""
    delta = np.zeros(total + 1, np.int32)
    np.add.at(delta, starts, 1)
    np.add.at(delta, np.minimum(starts + width, total), -1)
    return np.cumsum(delta[:-1]) > 0
