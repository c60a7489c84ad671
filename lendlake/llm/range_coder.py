"""A range coder for token ids that mixes predictions of order 0 to 2.

Ids are coded in blocks of ``BLOCK``.  Each block starts afresh, so it can be
read without the others.  For each id there are three predictions:

- order 2: the id that last followed the two ids before it,
- order 1: the id that last followed the id before it,
- order 0: how frequent each id is in the segment that the block belongs to.

The first two get weights from how often they have been right in the block so
far.  The mixed probabilities drive a range coder with a 64-bit range.

All blocks of a segment are coded side by side, one id of each block at a time,
so that the work is done on whole arrays.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

BLOCK = 2048
_BASE = 1 << 16
_TABLE = 1 << 11
_MOST = np.int64(1 << 20)
_LOW = np.uint64(1 << 32)
_WORD = np.uint64(32)


@dataclass
class Frequencies:
    """How the range of order 0 is shared out: ``base`` parts among the ids of a segment."""

    ids: np.ndarray
    counts: np.ndarray

    def __post_init__(self) -> None:
        self.base = int(self.counts.sum())
        self.begins = np.cumsum(self.counts) - self.counts
        self.at_slot = np.repeat(np.arange(len(self.ids)), self.counts)

    @staticmethod
    def stored_as(n: int) -> str:
        """The type that holds the counts of ``n`` ids."""
        return "<u2" if 1 < n < _BASE else "<u4"

    @classmethod
    def of(cls, ids: np.ndarray) -> Frequencies:
        times = np.bincount(ids)
        names = np.flatnonzero(times)
        times = times[names]
        base = _BASE if len(names) < _BASE else 16 << len(names).bit_length()
        counts = 1 + times * (base - len(names)) // len(ids)
        counts[times.argmax()] += base - counts.sum()
        return cls(names.astype(np.int64), counts.astype(np.int64))


class _Model:
    """What every block has seen so far; ids are their places in the segment's list."""

    def __init__(self, lanes: int):
        self.rows = np.arange(lanes) * _TABLE
        self.after_two = np.zeros(lanes * _TABLE, np.int32)
        self.after_one = np.zeros(lanes * _TABLE, np.int32)
        self.last = np.zeros(lanes, np.int64)
        self.before = np.zeros(lanes, np.int64)
        self.right = np.ones((2, lanes), np.int64)
        self.wrong = np.full(lanes, 8, np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of order 2 and 1, and the share each gets beside the parts of order 0."""
        self.two = self.rows + ((self.last * 40503 + self.before * 30011 >> 3) & _TABLE - 1)
        self.one = self.rows + (self.last & _TABLE - 1)
        shares = np.minimum(self.right * _BASE // self.wrong, _MOST)
        return self.after_two[self.two], self.after_one[self.one], shares[0], shares[1]

    def learn(self, ids: np.ndarray, two: np.ndarray, one: np.ndarray) -> None:
        self.right[0] += two
        self.right[1] += one
        self.wrong += ~(two | one)
        self.after_two[self.two] = ids
        self.after_one[self.one] = ids
        self.before, self.last = self.last, ids


def encode(ids: np.ndarray, table: Frequencies) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code words of all blocks end to end, the number of words and the checksum of each block."""
    lanes = -(-len(ids) // BLOCK)
    steps = min(BLOCK, len(ids))
    place = np.zeros(table.ids[-1] + 1, np.int32)
    place[table.ids] = np.arange(len(table.ids))
    padded = np.zeros(lanes * BLOCK, np.int32)
    padded[: len(ids)] = place[ids]
    columns = padded.reshape(lanes, BLOCK).T
    model, used = _Model(lanes), np.zeros(lanes, np.int64)
    out = np.zeros((lanes, BLOCK + 4), np.uint32)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    every = np.arange(lanes)
    for step in range(steps):
        now = columns[step].astype(np.int64)
        guess2, guess1, share2, share1 = model.predict()
        two = now == guess2
        one = (now == guess1) & ~two
        other = ~(two | one)
        begin = np.where(two, 0, np.where(one, share2, share2 + share1 + table.begins[now]))
        width = np.where(two, share2, np.where(one, share1, table.counts[now]))
        part = size // (share2 + share1 + table.base).astype(np.uint64)
        add = part * begin.astype(np.uint64)
        low += add
        _carry(out, used, np.flatnonzero(low < add))
        size = part * width.astype(np.uint64)
        small = np.flatnonzero(size < _LOW)
        out[small, used[small]] = low[small] >> _WORD
        used[small] += 1
        low[small] <<= _WORD
        size[small] <<= _WORD
        model.learn(now, two, one)
    out[every, used], out[every, used + 1] = low >> _WORD, low & np.uint64(2**32 - 1)
    used += 2
    sums = np.array([zlib.crc32(ids[i * BLOCK : (i + 1) * BLOCK].astype("<u4").tobytes()) for i in range(lanes)], np.uint32)
    return out[np.arange(BLOCK + 4) < used[:, None]], used, sums


def _carry(out: np.ndarray, used: np.ndarray, lanes: np.ndarray) -> None:
    """Add one to the number that the words written so far stand for, in the given blocks."""
    at = used[lanes]
    while len(lanes):
        at = at - 1
        out[lanes, at] += np.uint32(1)
        on = out[lanes, at] == 0
        lanes, at = lanes[on], at[on]


def decode(words: np.ndarray, used: np.ndarray, sums: np.ndarray, total: int, table: Frequencies) -> np.ndarray:
    """The ids that :func:`encode` was given; raises if a block's checksum differs."""
    lanes, steps = len(used), min(BLOCK, total)
    model = _Model(lanes)
    at = np.cumsum(used) - used
    words = np.concatenate([words, np.zeros(BLOCK + 4, np.uint32)]).astype(np.uint64)
    code = words[at] << _WORD | words[at + 1]
    at = at + 2
    size = np.full(lanes, 2**64 - 1, np.uint64)
    columns = np.zeros((BLOCK, lanes), np.int32)
    for step in range(steps):
        guess2, guess1, share2, share1 = model.predict()
        both = share2 + share1
        part = size // (both + table.base).astype(np.uint64)
        slot = np.minimum((code // part).astype(np.int64), both + table.base - 1)
        two = slot < share2
        one = (slot < both) & ~two
        now = table.at_slot[np.maximum(slot - both, 0)]
        begin = np.where(two, 0, np.where(one, share2, both + table.begins[now]))
        width = np.where(two, share2, np.where(one, share1, table.counts[now]))
        now = np.where(two, guess2, np.where(one, guess1, now))
        code -= part * begin.astype(np.uint64)
        size = part * width.astype(np.uint64)
        small = np.flatnonzero(size < _LOW)
        code[small] = code[small] << _WORD | words[np.minimum(at[small], len(words) - 1)]
        at[small] += 1
        size[small] <<= _WORD
        columns[step] = now
        model.learn(now, two, one)
    ids = table.ids[columns.T.reshape(-1)[:total]]
    for i in range(lanes):
        if zlib.crc32(ids[i * BLOCK : (i + 1) * BLOCK].astype("<u4").tobytes()) != sums[i]:
            raise ValueError(f"block {i} is damaged: its checksum differs")
    return ids
