"""Approximate and pair-producing analytics against exact brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

from conftest import duck

from lendlake import jobs
from lendlake.operators import analytics
from lendlake.sources.tables import Library, load_library


def test_approx_distinct_borrowers_within_tolerance(spark, sf001):
    got = {(r.branch_id, r.month): (r.loans, r.borrowers) for r in jobs.approx_distinct_borrowers(spark, sf001).collect()}
    exact = duck(sf001).execute(
        """
        SELECT e.branch_id, CAST(date_trunc('month', l.issued_date) AS DATE), COUNT(*),
               COUNT(DISTINCT l.issued_member_id)
        FROM (SELECT DISTINCT * FROM issued_status) l LEFT JOIN employees e ON e.emp_id = l.issued_emp_id
        GROUP BY 1, 2
        """
    ).fetchall()
    assert len(got) == len(exact) > 0
    within5 = 0
    for branch, month, loans, distinct in exact:
        est_loans, est = got[(branch, month)]
        assert est_loans == loans
        err = abs(est - distinct) / max(distinct, 1)
        within5 += err <= 0.05
        if distinct >= 1000:
            assert err <= 0.10
    assert within5 >= 0.95 * len(exact)


def test_approx_loan_duration_quantiles_rank_error(spark, sf001):
    got = {r.branch_id: r for r in jobs.approx_loan_duration_quantiles(spark, sf001).collect()}
    rows = duck(sf001).execute(
        """
        SELECT e.branch_id, CAST(r.d - l.issued_date AS INT)
        FROM (SELECT DISTINCT * FROM issued_status) l
        JOIN (SELECT issued_id, MIN(return_date) AS d FROM return_status GROUP BY issued_id) r
          ON r.issued_id = l.issued_id
        LEFT JOIN employees e ON e.emp_id = l.issued_emp_id
        WHERE r.d IS NOT NULL
        """
    ).fetchall()
    values = defaultdict(list)
    for branch, days in rows:
        values[branch].append(days)
    assert set(got) == set(values)
    for branch, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[branch]
        assert row.loans == n
        for q, v in ((0.25, row.q25_days), (0.5, row.q50_days), (0.75, row.q75_days), (0.99, row.q99_days)):
            assert v in vals
            target = max(1, math.ceil(q * n))
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            # some rank of the returned value lies within 1% of n of the exact rank
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def _norm(text: str) -> str:
    return " ".join(text.split()).lower()


def test_possible_duplicate_members_brute_force(spark, sf001):
    members = load_library(spark, sf001).members.collect()
    groups = defaultdict(set)
    for m in members:
        if m.member_name is not None and m.member_address is not None:
            groups[(_norm(m.member_name), _norm(m.member_address))].add(m.member_id)
    expected = set()
    for ids in groups.values():
        ids = sorted(ids)
        expected |= {(ids[0], other) for other in ids[1:]}
    got = {(r.member_id, r.other_member_id) for r in jobs.possible_duplicate_members(spark, sf001).collect()}
    assert got == expected and len(got) > 0


def test_possible_duplicate_members_normal_form(spark):
    rows = [
        ("C1", "Anna  Łukasz ", "1 Main St", None),
        ("C2", "anna łukasz", "1  main st", None),
        ("C3", "Anna Lukasz", "1 Main St", None),  # accents matter: not a duplicate
        ("C4", "Bo", None, None),
        ("C5", "Bo", None, None),  # null address: never grouped
    ]
    members = spark.createDataFrame(rows, "member_id string, member_name string, member_address string, reg_date date")
    lib = Library(
        books=None, branch=None, employees=None, members=members, issued_status=None, return_status=None
    )
    got = {(r.member_id, r.other_member_id) for r in analytics.possible_duplicate_members(lib).collect()}
    assert got == {("C1", "C2")}
