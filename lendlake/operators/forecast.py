"""How often each book will be borrowed in the next quarter.

A book's loans in the last quarter, in the three quarters before it and
earlier are weighed to predict the coming quarter.  The weights are learnt one
quarter back, where the outcome is known, so growth of the library is in
them too.  Counts of busy books vary more, so their squared errors weigh less,
as they would in a Poisson model.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.dates import as_date
from lendlake.session import stage
from lendlake.sources.tables import Library

FEATURES = ["last_quarter", "year_before", "earlier"]


@dataclass(frozen=True)
class ForecastErrors:
    """Errors over all books, as shares of the actual loans: absolute ones summed, and of the total."""

    absolute: float | None
    total: float | None
    loans: int


def loans_around(lib: Library, start: dt.date) -> DataFrame:
    """For each ISBN its distinct loans in the periods before ``start``, and ``actual`` ones in the quarter from it on."""
    day = F.lit(start)
    back = F.months_between(F.trunc(day, "month"), F.trunc("issued_date", "month"))
    periods = {
        "actual": (back <= 0) & (back > -3), "last_quarter": (back > 0) & (back <= 3),
        "year_before": (back > 3) & (back <= 12), "earlier": back > 12}
    counted = lib.loans.where("issued_book_isbn is not null").groupBy(F.col("issued_book_isbn").alias("isbn")).agg(
        *[F.count(F.when(inside, F.lit(1))).cast("double").alias(name) for name, inside in periods.items()])
    return lib.books.select("isbn").where("isbn is not null").distinct().join(counted, "isbn", "left").fillna(0.0, list(periods))


def forecast_loans(lib: Library, start: dt.date | str) -> DataFrame:
    """``isbn``, ``expected_loans`` and ``actual`` of the quarter that begins on ``start``; only earlier loans are learnt from."""
    start = as_date(start)
    month = start.year * 12 + start.month - 1 - 3
    known = loans_around(lib, dt.date(month // 12, month % 12 + 1, 1))
    weighed = known.withColumn("weight", 1 / (1 + F.col("last_quarter") + F.col("year_before")))
    rows = stage(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(weighed).select("features", "weight", "actual"), "known_quarter")
    if rows.where("actual > 0").isEmpty():
        weights = [1.0, 0.0, 0.0]  # nothing to learn from: as many as last quarter
    else:
        fitted = LinearRegression(labelCol="actual", weightCol="weight", fitIntercept=False, regParam=1e-6).fit(rows)
        weights = [float(x) for x in fitted.coefficients]
    expected = sum((F.col(name) * weight for name, weight in zip(FEATURES, weights, strict=True)), F.lit(0.0))
    return loans_around(lib, start).select("isbn", F.greatest(expected, F.lit(0.0)).alias("expected_loans"), "actual")


def forecast_errors(forecast: DataFrame) -> ForecastErrors:
    """How far a forecast was from what happened."""
    off, expected, actual = forecast.agg(
        F.sum(F.abs(F.col("expected_loans") - F.col("actual"))), F.sum("expected_loans"), F.sum("actual")).first()
    if not actual:
        return ForecastErrors(None, None, 0)
    return ForecastErrors(off / actual, expected / actual - 1, int(actual))
