"""Merged registrations and the demand forecast."""

from __future__ import annotations

from collections import Counter

import pytest
from conftest import assert_same_rows, duck

from lendlake import jobs
from lendlake.operators import members
from lendlake.session import new_output_dir
from lendlake.sources.tables import load_library


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_merged_members_keep_all_loans(spark, request, folder):
    tables_dir, out = request.getfixturevalue(folder), new_output_dir(spark, "merge-test")
    report = jobs.merge_duplicate_members(spark, tables_dir, out)
    assert_same_rows(report, duck(tables_dir), members.MERGE_DUPLICATE_MEMBERS_SQL)
    survivors = {r.member_id: r.surviving_id for r in report.collect()}
    lib = load_library(spark, tables_dir)
    after = lib.replace(members=spark.read.parquet(f"{out}/members"), issued_status=spark.read.parquet(f"{out}/issued_status"))
    moved = Counter((r[0], survivors.get(r[1], r[1]), *r[2:]) for r in lib.issued_status.collect())
    assert Counter(map(tuple, after.issued_status.collect())) == moved
    assert Counter(map(tuple, after.members.collect())) == Counter(tuple(r) for r in lib.members.collect() if r.member_id not in survivors)
    assert members.retired_members(after).isEmpty()


def test_forecast_is_close_to_a_known_quarter(spark, sf001):
    out = new_output_dir(spark, "forecast-test")
    rows = jobs.book_demand_forecast(spark, sf001, out).collect()
    errors = spark.read.parquet(f"{out}/errors").first()
    assert errors.loans >= 1000 and errors.absolute_error <= 0.65 and abs(errors.total_error) <= 0.15, errors
    books = {r.isbn for r in load_library(spark, sf001).books.select("isbn").collect()}
    assert len(rows) == len(books) and {r.isbn for r in rows} == books and all(r.expected_loans >= 0 for r in rows)
