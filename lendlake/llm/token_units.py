"""Tokenising many texts with a byte-level BPE, each distinct word once.

The tokenizer never joins text across the border between a word and the white
space after it.  Cutting there leaves pieces whose ids do not depend on their
neighbours, so each distinct piece is encoded once and its ids are reused.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lendlake.llm.text_arrays import Words, byte_class, spread, utf8

#: Distinct pieces a worker remembers before it starts afresh.
REMEMBER = 1_500_000
#: Pieces that are joined into one text for the tokenizer, which slows down on longer ones.
ROW = 40
#: Rows whose results are held as objects at a time.
ROWS = 400
_BLANK = byte_class(b" \t\n\r")
_INK = byte_class(bytes(range(0x21, 0x7F)))
#: First bytes of two-byte letters; no white space begins with them.
_LEAD = byte_class(bytes(range(0xC3, 0xE0)))


class UnitEncoder:
    """Token ids of texts, equal to encoding each text on its own."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.token_bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)], np.int64)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begins, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _learn(self, keys: np.ndarray, texts: list[bytes], joinable: np.ndarray) -> None:
        """Encode new pieces; those that can stand next to each other go in rows, which is faster."""
        order = np.argsort(~joinable, kind="stable")
        texts, n = [texts[i] for i in order], int(joinable.sum())
        rows = [b"".join(texts[a : min(a + ROW, n)]) for a in range(0, n, ROW)] + texts[n:]
        ids = np.concatenate([
            np.array(e.ids, np.uint32) for a in range(0, len(rows), ROWS)
            for e in self.tokenizer.encode_batch_fast([r.decode() for r in rows[a : a + ROWS]], add_special_tokens=False)])
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum([len(t) for t in texts])) + 1
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(ids), len(self.ids)), np.uint32)])
        self.ids[self.used : self.used + len(ids)] = ids
        sizes = np.diff(ends, prepend=0)
        at = np.searchsorted(self.known, keys[order])
        rank = np.argsort(keys[order])
        at = at[rank]
        self.known = np.insert(self.known, at, keys[order][rank])
        self.begins = np.insert(self.begins, at, (self.used + ends - sizes)[rank])
        self.sizes = np.insert(self.sizes, at, sizes[rank])
        self.used += len(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and each text's first; nulls are empty."""
        data, bounds = utf8(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        cut = np.zeros(len(data) + 1, bool)
        closed = _INK[data[:-1]]
        closed[1:] |= (data[1:-1] >= 0x80) & _LEAD[data[:-2]]
        cut[1:-1] = _BLANK[data[1:]] & closed
        cut[bounds] = True
        edges = np.flatnonzero(cut)
        units = Words(data, edges[:-1], edges[1:], np.searchsorted(edges, bounds))
        keys, at, back = np.unique(units.hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBER:
            self._forget()
        place = np.searchsorted(self.known, keys)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[place] != keys) if len(self.known) else np.arange(len(keys))
        if len(new):
            raw, begin, end = data.tobytes(), edges[at[new]], edges[at[new] + 1]
            joinable = _BLANK[data[begin]] & np.append(closed, _INK[data[-1]])[end - 1]
            self._learn(keys[new], [raw[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)], joinable)
            place = np.searchsorted(self.known, keys)
        unit = place[back]
        sizes = self.sizes[unit]
        return self.ids[spread(self.begins[unit], sizes)], np.concatenate([[0], np.cumsum(sizes)])[units.first]


@functools.cache
def encoder(tokenizer_file: str) -> UnitEncoder:
    """One encoder for each worker process, which keeps what it has learnt between tasks.

    A task has one core, so the tokenizer's own threads are turned off unless the caller has set them.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return UnitEncoder(tokenizer_file)
