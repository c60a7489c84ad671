"""Session settings that follow the size of the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lendlake import session


def test_shuffles_begin_with_more_partitions_for_larger_tables(spark, sf0001, monkeypatch):
    names = ("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.files.maxPartitionBytes",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = {name: spark.conf.getAll.get(name) for name in names}
    for name in names:
        spark.conf.unset(name)
    try:
        spark.conf.set(names[1], "5m")
        session.fit_partitions(spark, sf0001, ["books"])
        given = spark.conf.getAll
        assert names[0] not in given and given[names[1]] == "5m" and given[names[2]] == str(session.SHUFFLED_BYTES)
        monkeypatch.setattr(session, "STORED_BYTES", 100)
        session.fit_partitions(spark, sf0001, ["books", "no such table"])
        assert int(spark.conf.get(names[0])) == os.path.getsize(f"{sf0001}/books.parquet") // 100
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_large_shuffles_are_not_joined_to_a_few_partitions(spark, sf0001, monkeypatch):
    names = ("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.adaptive.coalescePartitions.minPartitionNum")
    before = {name: spark.conf.getAll.get(name) for name in names}
    for name in names:
        spark.conf.unset(name)
    try:
        monkeypatch.setattr(session, "STORED_BYTES", os.path.getsize(f"{sf0001}/books.parquet") // 30)
        session.fit_partitions(spark, sf0001, ["books"])
        # Ids in order take few bytes: joined by their bytes they would make one partition for each core.
        counted = spark.range(0, 3_000_000, 1, 4).groupBy(F.concat(F.lit("IS"), "id")).count()
        assert counted.rdd.getNumPartitions() > 2 * spark.sparkContext.defaultParallelism
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
