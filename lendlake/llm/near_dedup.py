"""Groups of near-duplicate documents by MinHash with tensored bands.

Two documents are linked when the sets of their five-word shingles overlap by
at least ``similarity``.  Groups are the connected components of these links.

Plain banding with ``m * m`` tables needs a fresh set of minhashes for each
table.  Here ``m`` left and ``m`` right collections of minhashes are drawn,
and every (left, right) pair is a table key, so the number of minhashes grows
with the square root of the number of tables.  Two documents meet if one left
and one right collection agree, which a linked pair misses with a probability
below 0.002 at any similarity.

Texts with equal shingle sets are collapsed first.  Documents that meet in a
table belong to one family.  Inside a family all links are then confirmed on
the full sets, so no link depends on an estimate.  Large families are cut into
parts of about ``TILE`` documents or ``TILE_BYTES`` of text.  Each part is compared in
itself and with one document that all parts share, which joins most copies of
one text to a single group.  Only documents outside the largest group of their
family are then compared with the other parts, so the work on a family of
copies grows with its size and not with its square.  A comparison returns a spanning
forest of its links, not the pairs.

Words are split at white space and compared with A-Z in lower case.  A text of
fewer than five words counts as one shingle.  Nulls and texts without words
have an empty set and are linked with nothing.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.components import connected_components
from lendlake.llm.text_arrays import LOWER, find_words, mix, pieces, utf8
from lendlake.session import stage

SHINGLE = 5
#: Collections of minhashes on each side.
SIDES = 14
#: Least chance that two linked documents agree in one collection; it sets how many minhashes a collection has.
AGREE = 0.4
#: Documents of one family, and bytes of their texts, in one part.
TILE = 1024
TILE_BYTES = 8 << 20
#: Bytes of text that one call compares; it takes whole parts.
BIN_BYTES = 1 << 20
#: Bits of the filter that keeps texts outside all families from being shuffled; more documents only let more texts pass.
FILTER_BITS = 26
#: Shingle identities keep 48 bits, so that a document's number fits beside them in one sortable word.
_ID_BITS = 16


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingles end to end, sorted within each text, and each text's first."""
    data, bounds = utf8(texts)
    words = find_words(LOWER[data], bounds)
    at, hashes = words.ngrams(SHINGLE)
    owners, values = [words.owner[at]], [hashes]
    for n in range(1, SHINGLE):
        if (words.counts == n).any():
            at, hashes = words.ngrams(n)
            short = words.counts[words.owner[at]] == n
            owners.append(words.owner[at][short])
            values.append(hashes[short])
    shift = np.uint64(_ID_BITS)
    keys = np.sort((np.concatenate(owners).astype(np.uint64) << np.uint64(64 - _ID_BITS)) | (np.concatenate(values) >> shift))
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    first = np.searchsorted(keys >> np.uint64(64 - _ID_BITS), np.arange(len(texts) + 1, dtype=np.uint64))
    return keys & np.uint64(2 ** (64 - _ID_BITS) - 1), first


def collection_depth(similarity: float) -> int:
    """How many minhashes a collection may combine if documents of this similarity are to meet."""
    return max(1, int(math.log(AGREE) / math.log(similarity))) if similarity < 1 else 8


def minhash_keys(values: np.ndarray, first: np.ndarray, depth: int) -> np.ndarray:
    """One key for each text (none of them empty) and collection: left ones, then right ones."""
    spots = first[:-1]
    factors = np.random.default_rng(20240501).integers(1, 2**63, (2 * SIDES, depth), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(spots), 2 * SIDES), np.uint64)
    for c in range(2 * SIDES):
        key = np.full(len(spots), c, np.uint64)
        for factor in factors[c]:
            key = mix(key, np.minimum.reduceat(values * factor, spots))
        out[:, c] = key
    return out


def _sketch(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        values, first = shingle_sets(piece.column("text"))
        sizes = np.diff(first)
        full = np.flatnonzero(sizes)
        node = np.zeros(piece.num_rows, np.int64)
        for i in full:
            digest = hashlib.blake2b(values[first[i] : first[i + 1]].tobytes(), digest_size=8).digest()
            node[i] = int.from_bytes(digest, "little", signed=True)
        left, right = [None] * piece.num_rows, [None] * piece.num_rows
        if len(full):
            keys = minhash_keys(values, np.append(first[full], len(values)), depth)
            for i, a, b in zip(full, keys[:, :SIDES].astype("<i8"), (keys[:, SIDES:] >> np.uint64(32)).astype("<u4").view("<i4"), strict=True):
                left[i], right[i] = a, b
        yield pa.RecordBatch.from_pydict({
            "doc_id": piece.column("doc_id"), "row": piece.column("row"), "n_shingles": pa.array(sizes, pa.int64()),
            "size": pa.array(np.diff(utf8(piece.column("text"))[1]), pa.int64()),
            "node": pa.array(node, pa.int64(), mask=sizes == 0),
            "left": pa.array(left, pa.list_(pa.int64())), "right": pa.array(right, pa.list_(pa.int32()))})


def _families(nodes: DataFrame) -> DataFrame:
    """Components of documents that share a table key: a left and a right collection."""
    by_left = Window.partitionBy("a")
    met = (
        nodes.select("node", F.explode("left").alias("a"), "right")
        .withColumn("n", F.count("*").over(by_left)).where("n > 1")
        .select("a", "node", F.posexplode("right").alias("j", "b"))
        .withColumn("first", F.min("node").over(Window.partitionBy("a", "j", "b")))
        .where("first <> node")
    )
    return connected_components(met.select(F.col("node").alias("a"), F.col("first").alias("b")))


def _likely_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    """The ``rows`` that may be among ``members``, by a bit map of bounded size; no member is missed."""
    slot = F.pmod("row", F.lit(1 << FILTER_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    words = members.groupBy(F.floor(slot / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    found = words.toPandas()
    table[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    held = rows.sparkSession.sparkContext.broadcast(table)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("row").to_numpy() % (1 << FILTER_BITS)
            yield batch.filter(pa.array((held.value[slots >> 6] >> (slots & 63) & 1).astype(bool)))

    return rows.mapInArrow(select, rows.schema)


def _forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join each component of a boolean link matrix to its first member."""
    left = np.ones(len(linked), bool)
    for root in range(len(linked)):
        if not left[root]:
            continue
        left[root], front = False, np.array([root])
        while len(front):
            new = linked[front].any(axis=0) & left
            left &= ~new
            front = np.flatnonzero(new)
            yield from ((i, root) for i in front)


def linked_sets(values: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets have ``100 * intersection >= percent * union``."""
    n, sizes = len(first) - 1, np.diff(first)
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    shared = times[column] > 1
    rank = np.cumsum(times > 1) - 1
    column, owner = rank[column[shared]], owner[shared]
    common, width = np.zeros((n, n), np.float64), max(1, (4 << 20) // n)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((n, min(width, int(column[-1]) + 1 - start)), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held @ held.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _confirm(group: pa.Table, percent: int) -> pa.Table:
    """Links that join the documents of each tile; those of a tile come from its texts alone."""
    group = group.combine_chunks().sort_by([("tile", "ascending"), ("node", "ascending")])
    tiles, nodes = group.column("tile").to_numpy(), group.column("node").to_numpy()
    new = np.append(True, (np.diff(tiles) != 0) | (np.diff(nodes) != 0))
    group, tiles, nodes = group.filter(pa.array(new)), tiles[new], nodes[new]
    found: list[tuple[int, int]] = []
    cuts = [*np.flatnonzero(np.diff(tiles, prepend=~tiles[:1])), len(tiles)]
    texts = group.column("text").combine_chunks()
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if b - a > 1:
            linked = linked_sets(*shingle_sets(texts.slice(a, b - a)), percent)
            found += [(nodes[a + i], nodes[a + j]) for i, j in _forest(linked)]
    return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})


def _links(texts: DataFrame, tiles: DataFrame, percent: int) -> DataFrame:
    """Confirmed links inside ``tiles``, which name the ``row`` of each text that they compare."""
    tiles = stage(tiles, "tiles")
    bins = max(1, (tiles.agg(F.sum("size")).first()[0] or 0) // BIN_BYTES)

    def confirm(group: pa.Table) -> pa.Table:
        return _confirm(group, percent)

    return stage(
        _likely_members(texts, tiles).join(tiles.drop("size"), "row").select("tile", "node", "text")
        .groupBy(F.pmod("tile", F.lit(bins)).alias("bin")).applyInArrow(confirm, "a long, b long"), "confirmed")


def _parts(size: Column, count: Column) -> Column:
    return F.greatest(F.ceil(count / TILE), F.ceil(size / TILE_BYTES)).cast("int")


def _part_of(parts: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(parts)).cast("int")


def _own_parts(placed: DataFrame) -> DataFrame:
    """One tile for each part of a family; the family's first document is in all of them."""
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    part = F.explode(F.when(F.col("node") == F.col("component"), everywhere).otherwise(F.array(_part_of("parts"))))
    return placed.withColumn("part", part).select(F.xxhash64("component", "part").alias("tile"), "node", "row", "size")


def _other_parts(placed: DataFrame, groups: DataFrame) -> DataFrame:
    """Tiles that compare all documents outside the largest group of a large family with the whole family."""
    large = placed.where("parts > 1").join(groups.withColumnRenamed("component", "group"), "node", "left").withColumn("group", F.coalesce("group", "node"))
    largest = large.groupBy("component", "group").agg(F.count("*").alias("n")).groupBy("component").agg(F.max_by("group", F.struct("n", "group")).alias("largest"))
    large = stage(large.join(largest, "component").withColumn("rest", F.col("group") != F.col("largest")), "large")
    rest = large.where("rest").groupBy("component").agg(_parts(F.sum("size"), F.count("*")).alias("rest_parts"))
    large = large.join(rest, "component")
    every, others = F.sequence(F.lit(0), F.col("parts") - 1), F.sequence(F.lit(0), F.col("rest_parts") - 1)
    # Each part of the rest meets each part of the family, where the rest has its place too.
    as_member = large.withColumn("part", _part_of("parts")).withColumn("other", F.explode(others))
    as_rest = large.where("rest").withColumn("other", _part_of("rest_parts")).withColumn("part", F.explode(every))
    return as_member.unionByName(as_rest).select(F.xxhash64("component", "part", "other").alias("tile"), "node", "row", "size").distinct()


def near_duplicate_groups(docs: DataFrame, *, similarity: float = 0.85) -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of its group.

    ``row`` is a hash of its id and text, and ``first_row`` is true for the row
    that stands for its group.  Null ids come before all others.
    """
    percent = round(100 * similarity)
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    sketches = stage(
        rows.mapInArrow(partial(_sketch, depth=collection_depth(similarity)),
                        f"doc_id {doc_id}, row long, n_shingles long, size long, node long, left array<long>, right array<int>"), "sketches"
    )
    nodes = sketches.where("node is not null").groupBy("node").agg(F.any_value("left").alias("left"), F.any_value("right").alias("right"))
    spots = sketches.groupBy("node").agg(F.min(F.struct("row", "size")).alias("spot")).select("node", "spot.*")
    families = stage(_families(nodes).join(spots, "node"), "families")
    parts = families.groupBy("component").agg(_parts(F.sum("size"), F.count("*")).alias("parts"))
    placed = stage(families.join(parts, "component"), "placed")
    texts = rows.select("row", "text")
    links = _links(texts, _own_parts(placed), percent)
    groups = connected_components(links)
    if not placed.where("parts > 1").isEmpty():
        groups = stage(groups, "groups")
        links = links.unionByName(_links(texts, _other_parts(placed, groups), percent))
        groups = connected_components(links)
    joined = sketches.select("doc_id", "row", "n_shingles", "node").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    first = joined.where("group is not null").groupBy("group").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    return (
        joined.join(first, "group", "left")
        .select("doc_id", "row", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"),
                F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("first_row"))
    )


def keep_one_of_each_group(docs: DataFrame, *, similarity: float = 0.85) -> DataFrame:
    """The rows of ``docs`` without near-duplicates; rows of equal id and text count as one."""
    kept = near_duplicate_groups(docs, similarity=similarity).where("first_row").select(F.col("row").alias("kept_row")).distinct()
    rows = docs.select(F.xxhash64("doc_id", "text").alias("own_row"), F.struct(*docs.columns).alias("own"))
    found = rows.join(kept, F.col("own_row") == F.col("kept_row"))
    nth = F.row_number().over(Window.partitionBy("own_row").orderBy("own_row"))
    return found.withColumn("nth", nth).where("nth = 1").select("own.*")
