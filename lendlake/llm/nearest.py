"""The vectors with the highest inner products for many queries, found exactly in an M-tree.

A distance is needed, so every vector gets one more component that brings all
of them to the same length; queries have 0 there.  The nearest vectors are then
those with the highest inner products.

The tree has three levels.  Its root lists at most ``PIVOTS`` centres, drawn by
hash.  Each centre has as many pages as its vectors fill, and a page is one
row of a table: nodes with a centre, a covering radius and the distance to the
page's centre, and the vectors of each node with their distance to the node's
centre.  A query goes to the centres in order of the least distance that their
radius allows.  The nearest centre comes first and gives a bound; then only
those centres are visited that can hold something nearer.  Inside a page, nodes are
visited in the same order, and the stored distances rule out nodes and vectors by
the triangle inequality before their own distance is worked out.

Queries travel in blocks.  Equal queries are asked once, and of equal vectors
only the first ``k + 1`` ids can matter, so copies don't fill pages.

Components are scaled and rounded down to whole numbers, and scores are exact;
products of scaled vectors must fit 64 bits.  Vectors that are null or hold a null or
non-finite component take no part, nor do rows without an id.  Of rows with
one id, the least vector counts.  A shorter vector is filled up with zeros.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.session import stage

#: Vectors of one page.
PAGE = 4096
#: Vectors of one node.
NODE = 128
#: Centres in the root, at most.
PIVOTS = 1024
_PAGE = "pivot int, radius double, ids binary, vectors binary, begins binary, centres binary, radii binary, to_page binary, to_node binary"
_BLOCK = "pivot int, asked binary, vectors binary, bounds binary"


@dataclass
class Space:
    """What turns inner products into distances."""

    size: int
    longest: float

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """Stored vectors with the component that makes all equally long."""
        plain = vectors.astype(np.float64)
        rest = np.sqrt(np.maximum(self.longest - (plain**2).sum(axis=1), 0))
        return np.column_stack([plain, rest])

    @property
    def kind(self) -> np.dtype:
        """The smallest kind of whole number that holds every component."""
        most = np.sqrt(self.longest) + 1
        return np.dtype(next((k for k in ("<i2", "<i4") if most < np.iinfo(k).max), "<i8"))

    @property
    def slack(self) -> float:
        """More than rounding can add to a distance."""
        return 1e-6 * (1 + np.sqrt(self.longest))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between all rows of ``a`` and all rows of ``b``."""
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    out = np.zeros((len(column), size), np.int64)
    lengths = column.value_lengths().to_numpy()
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def build_page(ids: np.ndarray, vectors: np.ndarray, pivot: np.ndarray, space: Space) -> dict[str, np.ndarray]:
    """One page: its vectors dealt to nodes by the nearest of some of them."""
    points = space.parts(vectors)
    nodes = -(-len(points) // NODE)
    centres = points[np.linspace(0, len(points) - 1, nodes).astype(int)]
    own = distances(points, centres).argmin(axis=1)
    order = np.argsort(own, kind="stable")
    used, begins = np.unique(own[order], return_index=True)
    begins, centres = np.append(begins, len(own)), centres[used]
    to_node = np.sqrt(((points[order] - np.repeat(centres, np.diff(begins), axis=0)) ** 2).sum(axis=1))
    return {
        "ids": ids[order], "vectors": vectors[order], "begins": begins, "centres": centres, "radii": np.maximum.reduceat(to_node, begins[:-1]),
        "to_page": distances(centres, pivot[None])[:, 0], "to_node": to_node}


def search_page(page: dict[str, np.ndarray], pivot: np.ndarray, query: np.ndarray, bound: float, k: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the page's ``k`` best vectors for one query that are no further than ``bound``."""
    point = np.append(query.astype(np.float64), 0)
    from_page = np.sqrt(((point - pivot) ** 2).sum())
    near = np.flatnonzero(np.abs(from_page - page["to_page"]) - page["radii"] <= bound)
    from_node = np.sqrt(((page["centres"][near] - point) ** 2).sum(axis=1))
    least = from_node - page["radii"][near]
    ids, scores, length = np.zeros(0, np.int64), np.zeros(0, np.int64), (point**2).sum() + page["longest"]
    for i in np.argsort(least):
        if least[i] > bound:
            break
        a, b = page["begins"][near[i]], page["begins"][near[i] + 1]
        left = a + np.flatnonzero(np.abs(page["to_node"][a:b] - from_node[i]) <= bound)
        ids, scores = np.append(ids, page["ids"][left]), np.append(scores, page["vectors"][left] @ query)
        if len(ids) >= k:
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            bound = min(bound, np.sqrt(max(length - 2.0 * scores[-1], 0)) + slack)
    return ids, scores


def _read(batch: pa.RecordBatch, i: int, kinds: dict[str, str]) -> dict[str, np.ndarray]:
    return {name: np.frombuffer(batch.column(name)[i].as_buffer(), kind) for name, kind in kinds.items()}


def pages_then_queries(pages: DataFrame, blocks: DataFrame, parts: int) -> DataFrame:
    """Each page and each block of queries once, by centre, pages first.

    The number of ``parts`` is fixed, as the work of a search says little about its bytes.
    """
    sent = pages.withColumnRenamed("vectors", "page").unionByName(blocks, allowMissingColumns=True)
    return sent.repartition(parts, "pivot").sortWithinPartitions("pivot", F.col("page").isNull())


def _search(blocks: DataFrame, pages: DataFrame, pivots: Broadcast, space: Space, k: int) -> DataFrame:
    """The ``k`` best vectors of every page for each query sent to its centre.

    The pages of a centre come first and its queries after them, so each travels
    once and a task reads no more than was sent to it.
    """
    page_kinds = {"ids": "<i8", "page": space.kind, "begins": "<i8", "centres": "<f8", "radii": "<f8", "to_page": "<f8", "to_node": "<f8"}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held = None, []
        for batch in batches:
            for i, pivot in enumerate(batch.column("pivot").to_pylist()):
                if pivot != own:
                    own, held = pivot, []
                if batch.column("page")[i].is_valid:
                    # A copy, as a view would keep the whole batch.
                    page = {name: x.copy() for name, x in _read(batch, i, page_kinds).items()}
                    page["vectors"] = page.pop("page").reshape(-1, space.size)
                    page["centres"] = page["centres"].reshape(-1, space.size + 1)
                    held.append(page | {"longest": space.longest})
                    continue
                asked = _read(batch, i, {"asked": "<i8", "vectors": space.kind, "bounds": "<f8"})
                queries = asked["vectors"].reshape(-1, space.size).astype(np.int64)
                for page in held:
                    found = [search_page(page, pivots.value[pivot], query, bound, k, space.slack)
                             for query, bound in zip(queries, asked["bounds"], strict=True)]
                    yield pa.RecordBatch.from_pydict({
                        "asked": np.repeat(asked["asked"], [len(ids) for ids, _ in found]), "vec_id": np.concatenate([ids for ids, _ in found]),
                        "score": np.concatenate([scores for _, scores in found])})

    return best_rows(pages_then_queries(pages, blocks, len(pivots.value)).mapInArrow(search, "asked long, vec_id long, score long"), k)


def best_rows(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rows of each query by score, then id."""
    nth = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("nth", nth).where(F.col("nth") <= k).drop("nth")


def _send(queries: DataFrame, pivots: Broadcast, radii: np.ndarray, space: Space, *, first: bool) -> DataFrame:
    """Queries in blocks, each for a centre: the nearest one, or all others within the query's bound."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, asked = _matrix(batch.column("vector"), space.size), batch.column("asked").to_numpy()
            points = np.column_stack([vectors.astype(np.float64), np.zeros(len(vectors))])
            away = distances(points, pivots.value)
            home = np.where(np.isfinite(radii), away, np.inf).argmin(axis=1)[:, None] == np.arange(len(radii))
            bounds = np.full(len(asked), np.inf)
            if not first:
                scores = batch.column("worst").to_numpy(zero_copy_only=False).astype(np.float64)
                known = np.isfinite(scores)
                squares = (points[known] ** 2).sum(axis=1) + space.longest - 2 * scores[known]
                bounds[known] = np.sqrt(np.maximum(squares, 0)) + space.slack
            goes = home if first else ~home & (away - radii <= bounds[:, None])
            for pivot in np.flatnonzero(goes.any(axis=0) & np.isfinite(radii)):
                own = goes[:, pivot]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([pivot], pa.int32()), *(pa.array([x[own].tobytes()], pa.binary()) for x in (asked, vectors.astype(space.kind), bounds))],
                    names=["pivot", "asked", "vectors", "bounds"])

    return queries.mapInArrow(send, _BLOCK)


def _whole(vector: str, scale: float) -> Column:
    """The vector in whole numbers, or null if it takes no part."""
    fine = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_matches(rows: DataFrame, asks: Column, *, k: int = 5, scale: float = 256.0) -> DataFrame:
    """For the rows where ``asks`` is true, the ``k`` other rows of highest inner product.

    ``rows`` have a whole number ``vec_id`` and the numbers ``embedding``.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.
    """
    spark = rows.sparkSession
    named = rows.select(F.col("vec_id").cast("long").alias("vec_id"), _whole("embedding", scale).alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
    vectors = stage(named.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(
        F.min("vector").alias("vector"), F.max("asks").alias("asks")), "vectors")
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    kept = stage(vectors.select("vec_id", "vector").withColumn("nth", nth).where(F.col("nth") <= k + 1).drop("nth"), "kept")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    total, size, longest = kept.agg(F.count("*"), F.max(F.size("vector")), F.max(squares)).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    space = Space(size, longest)
    drawn = kept.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(PIVOTS, -(-total // PAGE))).select("vector").toArrow()
    pivots = spark.sparkContext.broadcast(space.parts(_matrix(drawn.column("vector").combine_chunks(), size)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = distances(space.parts(_matrix(batch.column("vector"), size)), pivots.value).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own.astype(np.int32))], names=[*batch.schema.names, "pivot"])

    placed = stage(kept.mapInArrow(place, "vec_id long, vector array<long>, pivot int"), "placed")
    pages_of = np.ones(len(pivots.value), np.int64)
    for pivot, n in placed.groupBy("pivot").count().collect():
        pages_of[pivot] = -(-n // PAGE)
    page = F.pmod(F.xxhash64("vec_id"), F.get(F.lit(pages_of.tolist()), F.col("pivot")))

    def build(group: pa.Table) -> pa.Table:
        pivot = group.column("pivot")[0].as_py()
        made = build_page(group.column("vec_id").to_numpy(), _matrix(group.column("vector").combine_chunks(), size), pivots.value[pivot], space)
        made["vectors"] = made["vectors"].astype(space.kind)
        radius = (made["to_page"] + made["radii"]).max()
        return pa.table({"pivot": pa.array([pivot], pa.int32()), "radius": [radius]} | {name: pa.array([x.tobytes()], pa.binary()) for name, x in made.items()})

    pages = stage(placed.withColumn("page", page).groupBy("pivot", "page").applyInArrow(build, _PAGE), "pages")
    radii = np.full(len(pivots.value), -np.inf)
    for pivot, radius in pages.groupBy("pivot").agg(F.max("radius")).collect():
        radii[pivot] = radius
    pages = pages.drop("radius")

    asking = vectors.where("asks")
    queries = stage(asking.groupBy("vector").agg(F.min("vec_id").alias("asked")), "queries")
    near = stage(_search(_send(queries, pivots, radii, space, first=True), pages, pivots, space, k + 1), "near")
    worst = near.groupBy("asked").agg(F.when(F.count("*") > k, F.min("score")).alias("worst"))
    far = _search(_send(queries.join(worst, "asked", "left"), pivots, radii, space, first=False), pages, pivots, space, k + 1)
    best = best_rows(near.unionByName(far), k + 1)
    members = asking.select(F.col("vec_id").alias("query_id"), "vector").join(queries, "vector").select("query_id", "asked")
    others = members.join(best, "asked").where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
