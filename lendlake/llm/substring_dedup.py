"""Removal of passages that occur more than once in a corpus.

A passage counts as repeated when a run of ``window`` words also starts
anywhere else, in another document or in the same one.  The search uses
fixed-block anchors:

1. Every document is cut into non-overlapping reference blocks of
   ``(window + 1) // 2`` words.  Any window of ``window`` words holds a whole
   block of its own document.
2. Every rolling run of that length is a probe.  A block that a probe from
   elsewhere hits is an anchor.
3. Anchors are extended: each window that holds an anchor is compared as a
   whole, and neighbouring windows that repeat join into maximal repeats.

Probes carry no document, only sorted hashes, each once per piece of input.
Runs that already repeat inside a piece are settled there.  So a passage that
a large part of the corpus shares costs one entry per piece, not one per copy.

Nulls and empty texts have no words and lose none.  Repeated rows count as
repeats of each other.  Words are compared as they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.packing import pack, pack_sorted, unpack, unpack_sorted
from lendlake.llm.text_arrays import Words, covered, find_words, pieces, spread, utf8
from lendlake.session import stage

#: Text that one hash bucket stands for; the number of buckets grows with the corpus.
BUCKET_BYTES = 4 << 20
#: Text that one map step gathers before it sends its hashes.
GATHER_BYTES = 24 << 20
SENT = "bucket long, hashes binary, twice binary, own binary, keys binary, places binary"
SLICED = "slice long, keys binary, places binary"
FOUND = "key long, places binary"


def _send(hashes: list, own: list, keys: list, places: list, bits: int, piece: int) -> Iterator[dict]:
    """Hashes of one map step by bucket; ``own`` hashes ask whether they occur elsewhere."""
    seen, times = np.unique(np.concatenate(hashes), return_counts=True)
    own, keys, places = np.concatenate(own), np.concatenate(keys), np.concatenate(places)
    known = times[np.minimum(np.searchsorted(seen, own), len(seen) - 1)] > 1 if len(seen) else np.zeros(0, bool)
    empty = b""
    if known.any():
        yield {"bucket": -1 - piece, "hashes": empty, "twice": empty, "own": empty,
               "keys": pack(keys[known]), "places": pack(places[known])}
    own, keys, places = own[~known], keys[~known], places[~known]
    bucket, of_own = _bucket(seen, bits), _bucket(own, bits)
    order = np.argsort(of_own, kind="stable")
    names, cuts = np.unique(bucket, return_index=True)
    first, last = np.searchsorted(of_own[order], names), np.searchsorted(of_own[order], names, side="right")
    for i, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(seen)], strict=True)):
        ask = order[first[i] : last[i]]
        yield {"bucket": int(names[i]), "hashes": pack_sorted(seen[a:b]), "twice": np.packbits(times[a:b] > 1).tobytes(),
               "own": pack(own[ask]), "keys": pack(keys[ask]), "places": pack(places[ask])}


def _bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


def _table(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"bucket": pa.int64()}
    names = ["bucket", "hashes", "twice", "own", "keys", "places"]
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds.get(n, pa.binary())) for n in names], names=names)


def _gathered(batches: Iterator[pa.RecordBatch], hashes_of, bits: int, width: int) -> Iterator[pa.RecordBatch]:
    """Send what ``hashes_of`` finds in each piece; hashes drop to the bits that ``width`` leaves."""
    held, size = ([], [], [], []), 0

    def flush():
        piece = int(held[2][0][0]) & 0xFFFFFFFF if len(held[2][0]) else 0
        return [_table([row]) for row in _send(*held, bits, piece)]

    cut = np.uint64((2**64 - 1) ^ ((1 << (64 - bits - width)) - 1)) if bits + width < 64 else np.uint64(2**64 - 1)
    for piece in pieces(batches):
        hashes, own, keys, places = hashes_of(piece)
        for have, new in zip(held, (hashes & cut, own & cut, keys, places), strict=True):
            have.append(new)
        size += len(hashes)
        if size >= GATHER_BYTES // 6:
            yield from flush()
            held, size = ([], [], [], []), 0
    if held[0]:
        yield from flush()


def _joined(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    return tuple(_unpack_all(rows, name, kind) for name, kind in (("keys", "<i8"), ("places", "<i4")))


def _unpack_all(rows: list[dict], name: str, kind: str) -> np.ndarray:
    return np.concatenate([unpack(r[name], kind) for r in rows])


def _repeated(group: pa.Table, bits: int) -> pa.Table:
    """The askers of one bucket whose hash was seen at two places or more, by slices of their keys."""
    rows = group.to_pylist()
    keys, places = _joined(rows)
    if rows[0]["bucket"] >= 0:
        seen, twice = [], []
        for r in rows:
            hashes = unpack_sorted(r["hashes"])
            seen.append(hashes)
            twice.append(hashes[np.unpackbits(np.frombuffer(r["twice"], np.uint8), count=len(hashes)).astype(bool)])
        every = np.sort(np.concatenate(seen + twice))
        again = np.append(every[1:][every[1:] == every[:-1]], np.uint64(2**64 - 1))
        own = _unpack_all(rows, "own", "<u8")
        hit = again[np.minimum(np.searchsorted(again, own), len(again) - 1)] == own
        keys, places = keys[hit], places[hit]
    slices = _bucket(keys.view(np.uint64), bits)
    order = np.argsort(slices, kind="stable")
    names, cuts = np.unique(slices[order], return_index=True)
    parts = np.split(order, cuts[1:]) if len(names) else []
    return pa.table({
        "slice": pa.array(names, pa.int64()), "keys": pa.array([pack(keys[p]) for p in parts], pa.binary()),
        "places": pa.array([pack(places[p]) for p in parts], pa.binary())})


def _by_document(group: pa.Table) -> pa.Table:
    keys, places = _joined(group.to_pylist())
    order = np.argsort(keys, kind="stable")
    names, cuts = np.unique(keys[order], return_index=True)
    parts = np.split(places[order], cuts[1:])
    return pa.table({"key": pa.array(names, pa.int64()), "places": pa.array([p.tobytes() for p in parts], pa.binary())})


def _found_per_document(sent: DataFrame, bits: int) -> DataFrame:
    found = sent.groupBy("bucket").applyInArrow(lambda group: _repeated(group, bits), SLICED)
    return found.groupBy("slice").applyInArrow(_by_document, FOUND)


def _marked(column: pa.Array, words: Words) -> np.ndarray:
    """Word positions, over all texts of a piece, that a document's list of places names."""
    out = []
    for i, places in enumerate(column.to_pylist()):
        if places:
            out.append(np.frombuffer(places, "<i4").astype(np.int64) + words.first[i])
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def _kept(words: Words, gone: np.ndarray) -> list[str]:
    """Each text's remaining words, joined by single spaces."""
    data, stay = words.data, np.flatnonzero(~gone)
    lengths = words.ends[stay] - words.starts[stay] + 1
    flat = spread(words.starts[stay], lengths)
    ends = np.cumsum(lengths)
    joined = data[np.minimum(flat, len(data) - 1)] if len(data) else data
    joined[ends - 1] = 32
    cuts = np.concatenate([[0], ends])[np.searchsorted(stay, words.first)]
    raw = joined.tobytes()
    return [raw[a : max(a, b - 1)].decode() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def remove_repeated_passages(docs: DataFrame, *, window: int = 35) -> DataFrame:
    """Each row's ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``.

    Every word that lies in a repeated window is removed, in all of its
    copies; windows are judged on the input, not on what is left of it.
    """
    block = (window + 1) // 2
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, int(total // BUCKET_BYTES).bit_length())

    def blocks(piece: pa.RecordBatch):
        words = find_words(*utf8(piece.column("text")))
        at, hashes = words.ngrams(block)
        place = at - words.first[words.owner[at]]
        own = place % block == 0
        keys = piece.column("key").to_numpy()[words.owner[at[own]]]
        return hashes, hashes[own], keys, place[own].astype("<i4")

    probes = rows.select("key", "text").mapInArrow(lambda it: _gathered(it, blocks, bits, 32), SENT)
    anchors = _found_per_document(probes, bits)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents without an anchor are done; the others keep their text and anchored windows."""
        for piece in pieces(batches):
            words = find_words(*utf8(piece.column("text")))
            anchored = np.unique(_marked(piece.column("places"), words))
            has = np.zeros(piece.num_rows, bool)
            has[words.owner[anchored]] = True
            out = {"key": piece.column("key"), "doc_id": piece.column("doc_id"), "n_words": pa.array(words.counts, pa.int64())}
            out["text"] = piece.column("text")
            out["anchors"] = pa.array(
                [(anchored[a:b] - f).astype("<i4").tobytes() if h else None for a, b, f, h in zip(
                    np.searchsorted(anchored, words.first[:-1]), np.searchsorted(anchored, words.first[1:]), words.first[:-1], has, strict=True)],
                pa.binary())
            yield pa.RecordBatch.from_pydict(out)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    held = stage(
        rows.join(anchors, "key", "left").select("key", "doc_id", "text", "places")
        .mapInArrow(settle, f"key long, doc_id {doc_id}, n_words long, text string, anchors binary"),
        "anchored",
    )

    def windows(piece: pa.RecordBatch):
        words = find_words(*utf8(piece.column("text")))
        at, hashes = words.ngrams(window)
        anchored = _marked(piece.column("anchors"), words)
        near = covered(np.maximum(anchored + block - window, 0), window - block + 1, len(words.starts))
        near = near[at]
        at, hashes = at[near], hashes[near]
        return hashes, hashes, piece.column("key").to_numpy()[words.owner[at]], (at - words.first[words.owner[at]]).astype("<i4")

    candidates = held.where("anchors is not null")
    repeats = _found_per_document(
        candidates.select("key", "text", "anchors").mapInArrow(lambda it: _gathered(it, windows, bits, 64), SENT), bits
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = find_words(*utf8(piece.column("text")))
            gone = covered(_marked(piece.column("places"), words), window, len(words.starts))
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece.column("doc_id"), "n_words": pa.array(words.counts, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(_kept(words, gone), pa.string())})

    shape = f"doc_id {doc_id}, n_words long, n_removed long, kept_text string"
    whole = held.where("anchors is null").select("doc_id", "text", F.lit(None).cast("binary").alias("places"))
    partly = candidates.select("key", "doc_id", "text").join(repeats, "key", "left").select("doc_id", "text", "places")
    return whole.mapInArrow(cut, shape).unionByName(partly.mapInArrow(cut, shape))


