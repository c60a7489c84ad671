"""Late-return model: held-out accuracy and scores for every open loan."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from lendlake import jobs
from lendlake.operators import risk
from lendlake.sources.tables import load_library


def test_holdout_auc_and_open_loan_scores(spark, sf001):
    # An observed DataFrame leaves something in the session that can't be sent to executors.
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3

    lib = load_library(spark, sf001)
    trained = risk.train_late_return_model(lib)
    assert trained.holdout_loans >= 1000
    assert trained.holdout_auc is not None and trained.holdout_auc >= 0.60
    scores = jobs.late_return_risk_scores(spark, sf001)
    rows = scores.collect()
    open_ids = {r.issued_id for r in lib.loans.join(
        lib.returns.select("issued_id").where("issued_id is not null"), "issued_id", "left_anti").collect()}
    assert {r.issued_id for r in rows} == open_ids and len(rows) == len(open_ids)
    assert all(0.0 <= r.late_probability <= 1.0 for r in rows)
