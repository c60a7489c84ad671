"""Skew-safe ranking and ordered scans against plain window functions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lendlake.functions.grouping import likely_matches, top_k_per_group, with_next_in_sequence
from lendlake.plans.circulation import last_before


def _rows(n_hot=400, seed=7):
    # made-up rows: one group holds most of the data, values tie often
    rnd = random.Random(seed)
    rows = []
    for i in range(n_hot + 60):
        group = "hot" if i < n_hot else rnd.choice(["a", "b", None])
        rows.append((group, f"k{i:05d}", rnd.randint(0, 9), dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 5))))
    return rows


def test_top_k_per_group_equals_plain_window(spark):
    df = spark.createDataFrame(_rows(), "g string, key string, v int, d date")
    order = [F.desc("v"), F.asc("key")]
    got = top_k_per_group(df, ["g"], order, 7, split_col="key", spread=5)
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("rank <= 7")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_next_in_sequence_equals_lead(spark):
    df = spark.createDataFrame(_rows(), "g string, key string, v int, d date").where("g is not null")
    got = with_next_in_sequence(df, "g", "d", "key", ["v"]).select("key", "next_key", "next_v")
    w = Window.partitionBy("g").orderBy("d", "key")
    plain = df.select("key", F.lead("key").over(w).alias("next_key"), F.lead("v").over(w).alias("next_v"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))


def test_last_before_equals_running_max(spark):
    rnd = random.Random(3)
    rows = [("hot" if i % 4 else "cold", i * 3 + 1, rnd.random() < 0.3) for i in range(500)]
    df = spark.createDataFrame(rows, "isbn string, seq bigint, valid boolean")
    got = last_before(df, "isbn", "seq", F.when(F.col("valid"), F.col("seq")), "prev", width=64)
    w = Window.partitionBy("isbn").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    plain = df.withColumn("prev", F.max(F.when(F.col("valid"), F.col("seq"))).over(w))
    assert sorted(map(tuple, got.select("isbn", "seq", "prev").collect()), key=repr) == sorted(
        map(tuple, plain.select("isbn", "seq", "prev").collect()), key=repr
    )


def test_key_filter_of_many_keys_passes_few_other_rows(spark):
    keys = spark.range(500_000).select(F.concat(F.lit("IS"), "id").alias("key"))
    rows = spark.range(499_000, 600_000).select(F.concat(F.lit("IS"), "id").alias("key"), "id")
    passed = likely_matches(rows, "key", keys)
    assert passed.where("id < 500000").count() == 1_000
    assert passed.where("id >= 500000").count() < 2_000


def test_key_filter_loses_no_match_when_its_places_are_full(spark):
    keys = spark.createDataFrame([(i,) for i in range(0, 3_000, 3)] + [(None,)], "seq bigint")
    rows = spark.range(-10, 3_000).withColumnRenamed("id", "seq")
    passed = {r.seq for r in likely_matches(rows, "seq", keys, slots=256).collect()}
    assert passed >= set(range(0, 3_000, 3))
