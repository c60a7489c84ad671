"""Counting pairs, against counting them one by one."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from lendlake.functions.pairs import frequent_pairs, number_keys, slice_pairs


def test_slices_hold_each_pair_of_a_list_once():
    items = np.array([2, 3, 5, 8, 13, 21, 34], np.uint64)
    codes = np.concatenate([slice_pairs(items, own, 3) for own in range(3)])
    assert sorted((int(c) >> 32, int(c) & 0xFFFFFFFF) for c in codes) == list(combinations(items.tolist(), 2))


def test_long_lists_are_counted_in_parts_of_bounded_size(spark):
    draw = np.random.default_rng(3)
    lists = [sorted(draw.choice(90, n, replace=False).tolist()) for n in (80, 60, 9, 1, 7, 30, 2, 45)]
    want = Counter(pair for items in lists for pair in combinations(items, 2))
    made = spark.createDataFrame([(items,) for items in lists], "items array<int>")
    got = frequent_pairs(made, 3, held=200).collect()
    assert {(r.first, r.second): r.n for r in got} == {pair: n for pair, n in want.items() if n >= 3} and len(got) > 100
    assert frequent_pairs(made.limit(0), 3).collect() == []


def test_numbers_have_no_gaps(spark):
    keys = spark.range(1000).repartition(7).select(F.concat(F.lit("k"), "id").alias("key"))
    assert sorted(r.number for r in number_keys(keys, "key").collect()) == list(range(1000))
