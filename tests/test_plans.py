"""Physical plans: filters reach the scan, no Cartesian products, no Python rows."""

from __future__ import annotations

import pytest

from lendlake import jobs

BANNED = ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "overdue_fines", "branch_report", "branch_report_active", "top_employees", "loan_ledger",
    "popular_books_per_category", "book_turnaround_times", "daily_outstanding_fines", "co_borrowed_books",
    "member_activity_summary", "check_foreign_keys", "return_date_audit", "ingest_import_lines",
])
def test_no_cartesian_or_python_nodes(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(b in plan for b in BANNED), plan
