"""Chart datasets: the aggregates behind the library's dashboard charts.

Each chart is computed from a report's (small) aggregate, never by carrying
loan rows further than the report already does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.operators import reports
from lendlake.sources.tables import Library


def category_revenue_share(lib: Library) -> DataFrame:
    """Rental revenue per category, per loan, and as a percentage of the total."""
    per_cat = reports.rental_income_by_category(lib).select(
        "category", F.col("total_rental_income").alias("revenue"), "loan_count"
    )
    # One row per category: a total over the whole aggregate stays tiny.
    total = F.sum("revenue").over(Window.partitionBy()).cast("double")
    revenue = F.col("revenue").cast("double")
    return per_cat.select(
        "category",
        "revenue",
        "loan_count",
        F.try_divide(revenue, F.col("loan_count").cast("double")).alias("revenue_per_loan"),
        F.try_divide(F.lit(100.0) * revenue, F.when(total != 0, total)).alias("revenue_pct"),
    )


def branch_issue_return_series(lib: Library) -> DataFrame:
    """Loans issued and returns per branch, long form (series ``issued`` and
    ``returned``), from the active-branch report."""
    per_branch = (
        reports.branch_report_active(lib)
        .groupBy("branch_id")
        .agg(
            F.sum("number_book_issued").cast("bigint").alias("issued"),
            F.sum("number_of_book_return").cast("bigint").alias("returned"),
        )
    )
    return per_branch.unpivot("branch_id", ["issued", "returned"], "series", "books")
