"""Cleaned tables of the load-and-constrain job."""

from __future__ import annotations

from collections import Counter

from lendlake.operators import integrity
from lendlake.sources.tables import load_library


def test_constrained_tables_are_clean(spark, odd):
    lib = load_library(spark, odd)
    _, clean, _ = integrity.constrain_library(lib)
    for name, df in clean.as_dict().items():
        key = df.columns[0]
        counts = Counter(r[0] for r in df.select(key).collect())
        assert all(k is not None and len(k) <= 50 and n == 1 for k, n in counts.items()), name
    loan_ids = {r.issued_id for r in lib.issued_status.select("issued_id").collect()}
    kept = clean.return_status.collect()
    assert all(r.issued_id is None or r.issued_id in loan_ids for r in kept)
    raw_good_returns = {r.return_id for r in lib.return_status.collect()
                        if r.issued_id is None or r.issued_id in loan_ids}
    assert {r.return_id for r in kept} <= raw_good_returns
