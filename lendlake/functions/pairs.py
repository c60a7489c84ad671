"""Counting which pairs of items stand together in many lists.

The pairs of a list grow with the square of its length, so a few long lists
make most of the work.  Long lists are cut into slices with a bounded number
of pairs.  A pair is one 64-bit number; each task counts its own pairs first and
sends them sorted, so the shuffle holds a few bytes for a pair and not a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.packing import pack, pack_sorted, unpack, unpack_sorted
from lendlake.session import stage

#: Pairs that a task holds at once, and that one bucket stands for.
HELD_PAIRS = 1 << 22


def slice_pairs(items: np.ndarray, own: int, slices: int) -> np.ndarray:
    """The pairs of a sorted list whose first item stands at ``own``, ``own + slices`` and so on."""
    at = np.arange(own, len(items), slices)
    lengths = len(items) - 1 - at
    begins = np.cumsum(lengths) - lengths
    second = np.arange(lengths.sum()) + np.repeat(at + 1 - begins, lengths)
    return np.repeat(items[at], lengths) << np.uint64(32) | items[second]


def _counted(codes: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """Distinct pairs with their counts, one row for each bucket."""
    seen, times = np.unique(np.concatenate(codes), return_counts=True)
    bucket = ((seen * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) % np.uint64(buckets)
    bucket = bucket.astype(np.min_scalar_type(buckets))  # short numbers are sorted faster
    order = np.argsort(bucket, kind="stable")
    names, cuts = np.unique(bucket[order], return_index=True)
    parts = np.split(order, cuts[1:])
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array(names.astype(np.int64)), "pairs": pa.array([pack_sorted(seen[p]) for p in parts], pa.binary()),
        "times": pa.array([pack(times[p].astype("<u4")) for p in parts], pa.binary())})


def frequent_pairs(lists: DataFrame, least: int, *, held: int = HELD_PAIRS) -> DataFrame:
    """``first``, ``second`` and ``n`` of all pairs that stand together in ``least`` lists or more.

    ``lists`` has one column ``items``: sorted arrays of distinct whole numbers from 0 to 2^31 - 1.
    """
    length = F.size("items").cast("long")
    lists = stage(lists.where(length > 1).select("items", (length * (length - 1) / 2).cast("long").alias("pairs")), "lists")
    total = lists.agg(F.sum("pairs")).first()[0] or 0
    buckets = total // held + 1
    slices = F.ceil(F.col("pairs") / held).cast("int")
    sliced = lists.select("items", slices.alias("slices"), F.explode(F.sequence(F.lit(0), slices - 1)).alias("own"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, size = [], 0
        for batch in batches:
            items = batch.column("items")
            flat, ends = items.flatten().to_numpy().astype(np.uint64), np.cumsum(items.value_lengths().to_numpy())
            for end, begin, slices, own in zip(ends, [0, *ends], batch.column("slices").to_pylist(), batch.column("own").to_pylist(), strict=False):
                codes.append(slice_pairs(flat[begin:end], own, slices))
                size += len(codes[-1])
                if size >= held:
                    yield _counted(codes, buckets)
                    codes, size = [], 0
        if size:
            yield _counted(codes, buckets)

    def add_up(group: pa.Table) -> pa.Table:
        pairs = np.concatenate([unpack_sorted(x) for x in group.column("pairs").to_pylist()])
        times = np.concatenate([unpack(x, "<u4") for x in group.column("times").to_pylist()]).astype(np.int64)
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
        begins = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        n = np.add.reduceat(times[order], begins)
        often = pairs[begins][n >= least]
        return pa.table({
            "first": (often >> np.uint64(32)).astype(np.int32), "second": (often & np.uint64(2**32 - 1)).astype(np.int32), "n": n[n >= least]})

    # Slices of one list are dealt out, so that no task makes all the pairs of a long one.
    dealt = sliced.repartition(int(total // (4 * held)) + 8)
    return dealt.mapInArrow(count, "bucket long, pairs binary, times binary").groupBy("bucket").applyInArrow(add_up, "first int, second int, n long")


def number_keys(keys: DataFrame, key: str) -> DataFrame:
    """The distinct ``keys`` with whole numbers ``number`` from 0 without gaps, stored once."""
    placed = stage(keys.select(key, F.monotonically_increasing_id().alias("place")), "keys")
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = dict(placed.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0, *[sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)]]).tolist()
    return placed.select(key, (F.get(F.lit(before), part.cast("int")) + row).cast("int").alias("number"))
