"""Late-return risk: learn from past loans which ones come back late, then
score every open loan.

A loan with a dated return is *late* when the days from issue to its
earliest non-null return date exceed the loan period.  Features are what the
library knows when a loan is made:

* the member's record: smoothed share of late returns and number of dated
  returns among the member's training-period loans (for a training loan its
  own label is left out, so the model never sees the answer in a feature);
* whether the self-service kiosk issued it;
* the book's rental price.

Every feature is a grouped aggregate or a join; the model is Spark MLlib's
logistic regression, trained on the executors.  Loans issued before
``train_before`` train the model; loans issued from ``train_before`` to
``holdout_until`` with a dated return measure it (area under the ROC curve).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.dates import LOAN_DAYS, as_date
from lendlake.operators.analytics import first_returns, single_row_lookup
from lendlake.session import new_output_dir, stage
from lendlake.sources.tables import Library

KIOSK = "E00000000"
FEATURES = ["member_late_rate", "member_history", "kiosk", "price"]
#: Weight of the overall late rate when smoothing a member's own rate.
PRIOR_WEIGHT = 5.0


@dataclass(frozen=True)
class RiskModel:
    model: PipelineModel
    history: DataFrame
    prior: float
    holdout_auc: float | None
    holdout_loans: int


def labelled_loans(lib: Library, loan_days: int = LOAN_DAYS) -> DataFrame:
    """Distinct loans with a dated return, labelled late (1.0) or not (0.0)."""
    firsts = first_returns(lib).where(F.col("first_return_date").isNotNull())
    return lib.loans.join(firsts.select("issued_id", "first_return_date"), "issued_id").withColumn(
        "label", (F.datediff("first_return_date", "issued_date") > loan_days).cast("double")
    )


def _features(loans: DataFrame, history: DataFrame, prices: DataFrame, prior: float, *, leave_out: bool) -> DataFrame:
    joined = loans.join(history, "issued_member_id", "left").join(prices, "issued_book_isbn", "left")
    # A training loan of a known member is part of that member's history:
    # take it out again so its own label is not a feature.
    in_history = F.col("h_n").isNotNull()
    own = F.when(in_history, F.col("label")).otherwise(F.lit(0.0)) if leave_out else F.lit(0.0)
    counted = F.when(in_history, F.lit(1.0)).otherwise(F.lit(0.0)) if leave_out else F.lit(0.0)
    n = F.coalesce(F.col("h_n"), F.lit(0.0)) - counted
    late = F.coalesce(F.col("h_late"), F.lit(0.0)) - own
    return joined.select(
        "*",
        ((late + F.lit(prior * PRIOR_WEIGHT)) / (n + F.lit(PRIOR_WEIGHT))).alias("member_late_rate"),
        F.log1p(n).alias("member_history"),
        (F.col("issued_emp_id") == F.lit(KIOSK)).cast("double").alias("kiosk_raw"),
        F.coalesce(F.col("rental_price").cast("double"), F.lit(0.0)).alias("price"),
    ).withColumn("kiosk", F.coalesce(F.col("kiosk_raw"), F.lit(0.0))).drop("kiosk_raw")


def train_late_return_model(
    lib: Library,
    train_before: dt.date | str = dt.date(2024, 1, 1),
    holdout_until: dt.date | str = dt.date(2024, 3, 31),
    *,
    save_to: str | None = None,
) -> RiskModel:
    """Fit the model on loans issued before ``train_before``; measure it on the
    holdout quarter.

    The model is saved to the new folder ``save_to`` and used as read back from
    there: a freshly fitted one keeps its training summary, which holds the
    session and can't be sent to executors once a DataFrame was observed.
    """
    start, end = F.lit(as_date(train_before)), F.lit(as_date(holdout_until))
    in_train = F.col("issued_date") < start
    in_holdout = (F.col("issued_date") >= start) & (F.col("issued_date") <= end)
    labelled = stage(
        labelled_loans(lib).where(in_train | in_holdout).select(
            "issued_id", "issued_member_id", "issued_book_isbn", "issued_emp_id", "issued_date", "label"
        ),
        "labelled_loans",
    )
    train, holdout = labelled.where(in_train), labelled.where(in_holdout)
    prior, holdout_n, holdout_classes = labelled.agg(
        F.avg(F.when(in_train, F.col("label"))),
        F.count(F.when(in_holdout, F.lit(1))),
        F.countDistinct(F.when(in_holdout, F.col("label"))),
    ).first()
    prior = prior or 0.0
    history = stage(
        train.where(F.col("issued_member_id").isNotNull())
        .groupBy("issued_member_id")
        .agg(F.count(F.lit(1)).cast("double").alias("h_n"), F.sum("label").alias("h_late")),
        "member_history",
    )
    prices = stage(
        single_row_lookup(lib.books, "isbn", ["rental_price"]).withColumnRenamed("isbn", "issued_book_isbn"), "prices")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])
    path = save_to or new_output_dir(labelled.sparkSession, "late_return_model")
    pipeline.fit(_features(train, history, prices, prior, leave_out=True)).write().save(path)
    model = PipelineModel.load(path)
    scored = model.transform(_features(holdout, history, prices, prior, leave_out=False))
    auc = None
    if holdout_n > 0 and holdout_classes == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    return RiskModel(model=model, history=history, prior=prior, holdout_auc=auc, holdout_loans=holdout_n)


def score_open_loans(lib: Library, risk: RiskModel) -> DataFrame:
    """Every distinct open loan (no return row) with its late-return probability."""
    returned = lib.returns.select("issued_id").where(F.col("issued_id").isNotNull())
    open_loans = lib.loans.join(returned, "issued_id", "left_anti")
    prices = single_row_lookup(lib.books, "isbn", ["rental_price"]).withColumnRenamed("isbn", "issued_book_isbn")
    scored = risk.model.transform(_features(open_loans, risk.history, prices, risk.prior, leave_out=False))
    return scored.select("issued_id", vector_to_array("probability")[1].alias("late_probability"))
