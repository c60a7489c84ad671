"""Benchmark passages in documents, found by greedy string tiling.

Seeds are runs of ``SEED`` words that a document shares with a benchmark item.
A document with seeds is tiled against the item: the longest match that no
tile covers yet is marked, again and again, until none of ``SEED`` words is
left.  Matches come from rolling hashes of word runs (Karp-Rabin).  An item
leaks if tiles cover ``coverage`` of its words, in whatever order its parts
appear in the document, or if a single tile has ``passage`` words: so many in a
row are a copy, however long the item is.

Words are runs of letters, digits and multi-byte characters, with A-Z in
lower case, so case, punctuation and line breaks do not hide a passage.  Items
of fewer than ``SEED`` words can't be told from ordinary text and never match.
Null and empty texts match nothing.

The benchmark is sent to the tasks in blocks of bounded size.  One reading of
the documents meets ``AT_ONCE`` blocks, so neither side has to fit into memory.

A phrase that many items share, such as the wording of a question, meets each
item once for a text, however often the text repeats it.  Only items of which
enough words are found that way are tiled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lendlake.llm.text_arrays import LOWER, byte_class, find_words, pieces, spread, utf8

SEED = 5
BLOCK_BYTES = 8 << 20
#: Blocks that a task holds at a time.
AT_ONCE = 8
_FILTER_BITS = 22
_TEXT = byte_class(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()))


@dataclass
class BenchmarkBlock:
    """Items of a benchmark with their seeds in the order of their hashes."""

    items: list
    lengths: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    likely: np.ndarray


def index_items(items: list, texts: list[str | None]) -> BenchmarkBlock:
    data, bounds = utf8(pa.array(texts, pa.string()))
    words = find_words(LOWER[data], bounds, _TEXT)
    at, hashes = words.ngrams(SEED)
    order = np.argsort(hashes, kind="stable")
    item = words.owner[at]
    likely = np.zeros(1 << _FILTER_BITS, bool)
    likely[hashes >> np.uint64(64 - _FILTER_BITS)] = True
    return BenchmarkBlock(items, words.counts, hashes[order], item[order], (at - words.first[item])[order], likely)


def tiled_words(place: np.ndarray, match: np.ndarray) -> tuple[int, int]:
    """Item words that greedy tiling covers, and those of the longest tile, from seeds at ``place`` of the document and ``match`` of the item."""
    order = np.lexsort((place, place - match))
    place, match = place[order], match[order]
    breaks = np.flatnonzero((np.diff(place) != 1) | (np.diff(match) != 1)) + 1
    firsts, lasts = np.append(0, breaks), np.append(breaks, len(place)) - 1
    heap = [(-(int(place[b] - place[a]) + SEED), int(place[a]), int(match[a])) for a, b in zip(firsts, lasts, strict=True)]
    heapq.heapify(heap)
    longest = -heap[0][0]
    used_text, used_item, total = set(), set(), 0
    while heap:
        length, p, q = heapq.heappop(heap)
        free = [p + i not in used_text and q + i not in used_item for i in range(-length)]
        if all(free):
            used_text.update(range(p, p - length))
            used_item.update(range(q, q - length))
            total -= length
            continue
        start = None
        for i, ok in enumerate([*free, False]):
            if ok and start is None:
                start = i
            elif not ok and start is not None:
                if i - start >= SEED:
                    heapq.heappush(heap, (start - i, p + start, q + start))
                start = None
    return total, longest


def _likely_items(hashes: np.ndarray, block: BenchmarkBlock, coverage: float, passage: int) -> np.ndarray:
    """Items of which the different seeds of one text touch enough words."""
    low, high = (np.searchsorted(block.seeds, hashes, side=side) for side in ("left", "right"))
    seeds = spread(low, high - low)
    item, place = block.item[seeds], block.place[seeds]
    order = np.lexsort((place, item))
    item, place = item[order], place[order]
    # A seed adds the words since the seed before it in the same item, at most its own.
    new = np.minimum(np.diff(place, prepend=0), SEED)
    new[np.diff(item, prepend=-1) != 0] = SEED
    names = np.unique(item)
    touched = np.bincount(np.searchsorted(names, item), new, len(names))
    return names[touched >= np.minimum(coverage * block.lengths[names], passage)]


def _matches(hashes: np.ndarray, items: np.ndarray, block: BenchmarkBlock) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each of ``items`` with the text's seeds that it shares, by number, and their places in the item."""
    names, back = np.unique(hashes, return_inverse=True)
    order, times = np.argsort(back, kind="stable"), np.bincount(back)
    begins = np.cumsum(times) - times
    low, high = (np.searchsorted(block.seeds, names, side=side) for side in ("left", "right"))
    seeds, name = spread(low, high - low), np.repeat(np.arange(len(names)), high - low)
    chosen = np.isin(block.item[seeds], items)
    seeds, name = seeds[chosen], name[chosen]
    by_item = np.argsort(block.item[seeds], kind="stable")
    seeds, name = seeds[by_item], name[by_item]
    cuts = np.searchsorted(block.item[seeds], np.append(items, items[-1] + 1))
    for item, a, b in zip(items.tolist(), cuts[:-1], cuts[1:], strict=True):
        n = times[name[a:b]]
        yield item, order[spread(begins[name[a:b]], n)], np.repeat(block.place[seeds[a:b]], n)


def leaks(texts: pa.Array, block: BenchmarkBlock, coverage: float, passage: int) -> list[tuple[int, int, float]]:
    """Text, item and covered share for every item of the block that leaks into one of the texts."""
    data, bounds = utf8(texts)
    words = find_words(LOWER[data], bounds, _TEXT)
    at, hashes = words.ngrams(SEED)
    maybe = block.likely[hashes >> np.uint64(64 - _FILTER_BITS)]
    at, hashes = at[maybe], hashes[maybe]
    shared = np.searchsorted(block.seeds, hashes, side="left") < np.searchsorted(block.seeds, hashes, side="right")
    at, hashes = at[shared], hashes[shared]
    owner = words.owner[at]
    cuts = np.append(np.flatnonzero(np.diff(owner, prepend=-1)), len(owner))
    found = []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        items = _likely_items(np.unique(hashes[a:b]), block, coverage, passage)
        if not len(items):
            continue
        for item, seed, place in _matches(hashes[a:b], items, block):
            length = int(block.lengths[item])
            total, longest = tiled_words(at[a:b][seed], place)
            if total >= coverage * length or longest >= passage:
                found.append((int(owner[a]), item, total / length))
    return found


def benchmark_blocks(benchmark: DataFrame) -> Iterator[BenchmarkBlock]:
    """The benchmark's ``item_id`` and ``text`` in blocks of about ``BLOCK_BYTES``."""
    items = benchmark.where("text is not null").select("item_id", "text")
    n = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    for i in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).collect()
        yield index_items([r["item_id"] for r in rows], [r["text"] for r in rows])


def _held_blocks(benchmark: DataFrame) -> Iterator[list[Broadcast]]:
    """The blocks as the tasks get them, ``AT_ONCE`` at a time."""
    context = benchmark.sparkSession.sparkContext
    held = map(context.broadcast, benchmark_blocks(benchmark))
    while some := list(islice(held, AT_ONCE)):
        yield some


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, coverage: float = 0.8, passage: int = 50) -> DataFrame:
    """``doc_id``, ``item_id`` and ``coverage`` of every benchmark item that a document holds; repeated rows are reported one by one."""
    names = [docs.schema["doc_id"], benchmark.schema["item_id"]]
    shape = f"doc_id {names[0].dataType.simpleString()}, item_id {names[1].dataType.simpleString()}, coverage double"
    item_type = to_arrow_type(names[1].dataType)
    out = None
    for held in _held_blocks(benchmark):

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches):
                for block in held:
                    found = leaks(piece.column("text"), block.value, coverage, passage)
                    ids = piece.column("doc_id").take(pa.array([t for t, _, _ in found], pa.int64()))
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": ids, "item_id": pa.array([block.value.items[i] for _, i, _ in found]).cast(item_type),
                        "coverage": pa.array([c for _, _, c in found], pa.float64())})

        part = docs.select("doc_id", "text").mapInArrow(search, shape)
        out = part if out is None else out.unionByName(part)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, *, coverage: float = 0.8, passage: int = 50) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    for held in _held_blocks(benchmark):

        def keep(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches):
                clean = np.ones(piece.num_rows, bool)
                for block in held:
                    clean[[t for t, _, _ in leaks(piece.column("text"), block.value, coverage, passage)]] = False
                yield piece.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
