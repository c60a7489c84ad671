"""Invariants that tie operators together, independent of any expected output."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from lendlake.operators import integrity
from lendlake.plans import circulation
from lendlake.sources.tables import load_library


def _bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_orphans_and_survivors_partition_returns(spark, odd):
    lib = load_library(spark, odd)
    orphans = _bag(integrity.find_orphan_returns(lib))
    kept = _bag(integrity.delete_orphan_returns(lib))
    assert orphans + kept == _bag(lib.return_status)
    assert not (set(orphans) & set(kept))


def test_mixed_log_agrees_with_single_operation_logs(spark, sf0001):
    lib = load_library(spark, sf0001)
    requests = spark.read.parquet(f"{sf0001}/desk_requests.parquet")
    op = F.lower(F.trim("op"))
    cols = ["seq", "issued_id", "isbn", "outcome", "message"]
    for kind, single in (("issue", circulation.issue_books), ("return", circulation.return_books)):
        only = requests.where(op == F.lit(kind))
        mixed = circulation.apply_desk_requests(lib, only).outcomes.select(*cols)
        alone = single(lib, only).outcomes.select(*cols)
        assert _bag(mixed) == _bag(alone) and sum(_bag(alone).values()) > 0
