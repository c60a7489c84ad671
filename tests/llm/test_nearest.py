"""Highest inner products against a comparison with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlake.llm import nearest
from lendlake.llm.nearest import top_matches


def plain_matches(rows, k, step):
    whole = {}
    for vec_id, vector in rows:
        if vec_id is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            own = [math.floor(256 * x) for x in vector]
            whole[vec_id] = min(own, whole.get(vec_id, own))
    out = []
    for query, vector in whole.items():
        if query % step == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, other, strict=False)), i) for i, other in whole.items() if i != query)
            out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.05, 5.0])
def test_matches_equal_a_comparison_with_every_row(spark, spread):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + spread * draw.normal(size=8)).astype(np.float32).tolist()) for i in range(9000)]
    rows += [(9000 + i, rows[7][1]) for i in range(400)]  # copies
    rows += [(-50, [0.0] * 8), (9500, None), (9550, [1.0, None]), (9600, [float("nan")] * 8), (None, [1.0] * 8), (9650, [2.0]), (9700, [])]
    rows += [(100, [0.5] * 8), rows[50], rows[50]]
    made = spark.createDataFrame([(*row, 3) for row in rows], "vec_id long, embedding array<float>, rank int").repartition(6)
    got = top_matches(made, F.col("vec_id") % 50 == 0, k=5)
    assert got.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, got.collect())) == plain_matches(rows, 5, 50)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, top_matches(few, F.col("vec_id") == 0).collect())) == [(0, 1, 1, 131072), (0, 2, 2, -65536)]
    assert top_matches(few.limit(0), F.lit(True)).collect() == []


def test_stored_distances_rule_out_most_of_a_page():
    draw = np.random.default_rng(4)
    vectors = np.floor(256 * (np.repeat(draw.normal(size=(40, 16)), 50, axis=0) + 0.01 * draw.normal(size=(2000, 16)))).astype(np.int64)
    space = nearest.Space(16, float((vectors**2).sum(axis=1).max()))
    page = nearest.build_page(np.arange(2000), vectors, space.parts(vectors[:1])[0], space)

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, item):
            found = super().__getitem__(item)
            Counted.read += len(found) if np.ndim(found) == 2 else 0
            return np.asarray(found)

    page |= {"vectors": page["vectors"].view(Counted), "longest": space.longest}
    longest = vectors[(vectors**2).sum(axis=1).argmax()]
    ids, scores = nearest.search_page(page, space.parts(vectors[:1])[0], longest, np.inf, 5, space.slack)
    plain = vectors @ longest
    assert list(scores) == sorted(plain, reverse=True)[:5] and list(plain[ids]) == list(scores)
    assert 0 < Counted.read < 1000


def test_a_page_is_sent_once_for_all_blocks_of_queries(spark):
    pages = spark.createDataFrame([(p, bytes([p, n])) for p in range(3) for n in range(2)], "pivot int, vectors binary")
    blocks = spark.createDataFrame([(p, bytes([b])) for b in range(40) for p in range(3)], "pivot int, vectors binary")
    parts = nearest.pages_then_queries(pages, blocks, 3).rdd.glom().collect()
    for pivot in range(3):
        (own,) = [rows for part in parts if (rows := [r.page is not None for r in part if r.pivot == pivot])]
        assert own == [True] * 2 + [False] * 40


def test_components_take_the_smallest_kind_that_holds_them():
    assert [nearest.Space(4, longest).kind.itemsize for longest in (1e4, 1e9, 1e12, 4e18)] == [2, 2, 4, 4]
    assert nearest.Space(4, 1e19).kind.itemsize == 8
