"""Inserts of all upload layouts, overdue episodes and desk load, against plain-Python models."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from lendlake import jobs
from lendlake.operators import imports
from lendlake.plans import circulation
from lendlake.session import new_output_dir
from lendlake.sources import csv_export, csv_files, csv_lines, tables
from lendlake.sources.tables import CSV_LAYOUTS, FOREIGN_KEYS, LIBRARY_SCHEMAS, PRIMARY_KEYS, load_library, read_table


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, sf0001, odd):
    return odd if request.param == "odd" else sf0001


def inserted_one_by_one(lib, parsed) -> set[tuple]:
    """What a loop over all uploaded rows, one insert at a time, reports."""
    keys = {name: {r[0] for r in getattr(lib, name).select(key).collect()} for name, key in PRIMARY_KEYS.items()}
    found = set()
    for name in imports.INSERT_ORDER:
        rows = csv_lines.typed_rows(parsed, name, with_origin=True).collect()
        for row in sorted(rows, key=lambda r: (r.source_file, r.line_no)):
            key, broken = row[PRIMARY_KEYS[name]], None
            for fk in FOREIGN_KEYS:
                if fk.child == name and row[fk.child_col] is not None and row[fk.child_col] not in keys[fk.parent]:
                    broken = broken or fk.name
            outcome = "duplicate_key" if key in keys[name] else "unknown_reference" if broken else "inserted"
            if outcome == "inserted":
                keys[name].add(key)
            found.add((row.source_file, row.line_no, name, key, outcome, broken if outcome == "unknown_reference" else None))
    return found


def test_uploads_are_inserted_as_one_by_one(spark, tables_dir):
    lib, parsed = load_library(spark, tables_dir), csv_lines.parse_lines(read_table(spark, tables_dir, "import_lines"))
    outcomes, after = imports.insert_uploads(lib, parsed)
    got = [tuple(r) for r in outcomes.collect()]
    assert set(got) == inserted_one_by_one(lib, parsed)
    assert len(got) == len(set(got)) > 0
    new = Counter(r[2] for r in got if r[4] == "inserted")
    for name in LIBRARY_SCHEMAS:
        assert getattr(after, name).count() == getattr(lib, name).count() + new[name]


def test_refused_parent_leaves_its_key_free(spark):
    # Made-up uploads: the first E1 names an unknown branch, so the second one is inserted.
    lib = tables.Library(**{name: spark.createDataFrame([], schema) for name, schema in LIBRARY_SCHEMAS.items()})
    lines = [
        ("employees_000001.csv", 2, '"E1","Ann","Clerk","1.00","B9"'), ("employees_000001.csv", 3, '"E1","Ann","Clerk","1.00",NULL'),
        ("employees_000001.csv", 4, '"E1","Ann","Clerk","1.00","B9"'), ("employees_000001.csv", 5, '"E2","Bo","Clerk","1.00","B9"'),
        ("issued_status_000001.csv", 2, '"L1",NULL,NULL,"2024-01-01",NULL,"E2"'),
        ("issued_status_000001.csv", 3, '"L2",NULL,NULL,"2024-01-01",NULL,"E1"'),
    ]
    parsed = csv_lines.parse_lines(spark.createDataFrame(lines, "source_file string, line_no bigint, line string"))
    outcomes, _ = imports.insert_uploads(lib, parsed)
    assert {(r.target, r.line_no): r.outcome for r in outcomes.collect()} == {
        ("employees", 2): "unknown_reference", ("employees", 3): "inserted", ("employees", 4): "duplicate_key",
        ("employees", 5): "unknown_reference", ("issued_status", 2): "unknown_reference", ("issued_status", 3): "inserted"}


def test_overdue_episodes_match_days(spark, tables_dir):
    lib = load_library(spark, tables_dir)
    members = {r.member_id for r in lib.members.collect()}
    returns = defaultdict(list)
    for r in lib.return_status.collect():
        returns[r.issued_id].append(r.return_date)
    days = defaultdict(Counter)
    for loan in lib.loans.collect():
        if loan.issued_member_id is None or loan.issued_member_id not in members or loan.issued_date is None:
            continue
        dated = [d for d in returns.get(loan.issued_id, []) if d]
        if loan.issued_id in returns and not dated:
            continue
        end = min(dated) if dated else dt.date(2024, 7, 1)
        for n in range(31, (end - loan.issued_date).days + 1):
            days[loan.issued_member_id][loan.issued_date + dt.timedelta(n)] += 1
    want = set()
    for member, own in days.items():
        for day in own:
            if day - dt.timedelta(1) not in own:
                end, fine = day, 0
                while end in own:
                    fine, end = fine + own[end], end + dt.timedelta(1)
                want.add((member, day, end - dt.timedelta(1), (end - day).days, Decimal(fine) / 2))
    got = [tuple(r) for r in jobs.member_overdue_history(spark, tables_dir).collect()]
    assert set(got) == want
    assert len(got) == len(want) > 0


def test_desk_load_counts_each_request_once(spark, tables_dir):
    lib, log = load_library(spark, tables_dir), read_table(spark, tables_dir, "desk_requests")
    outcomes = circulation.apply_desk_requests(lib, log).outcomes
    employee = {r.seq: r.issued_emp_id for r in log.collect()}
    branch = {r.emp_id: r.branch_id for r in lib.employees.collect()}
    loans = {r.issued_id: r.issued_emp_id for r in lib.issued_status.collect()}
    want = Counter()
    for r in outcomes.orderBy("seq").collect():
        emp = loans.get(r.issued_id) if r.op == "return" else employee[r.seq]
        if r.outcome == "issued":
            loans[r.issued_id] = emp
        want[branch.get(emp), r.requested_at.strftime("%Y-%m-%d"), r.requested_at.hour, r.outcome] += 1
    got = {(r.branch_id, str(r.day), r.hour, r.outcome): r.requests for r in circulation.branch_desk_load(lib, log, outcomes).collect()}
    assert got == dict(want)


def test_original_returns_layout_loads(spark, sf0001):
    returns, path = load_library(spark, sf0001).return_status, f"{new_output_dir(spark, 'returns')}/csv"
    csv_export.write_csv(returns.drop("book_quality"), CSV_LAYOUTS["return_status"], path)
    rows = csv_files.load_csv(spark, path, "return_status")
    assert rows.columns == returns.columns and rows.where("book_quality is not null").isEmpty()
    assert Counter(tuple(r)[:5] for r in rows.collect()) == Counter(tuple(r)[:5] for r in returns.collect())
    with pytest.raises(ValueError, match="fits no layout"):
        csv_files.load_csv(spark, path, "members")


def test_checksum_depends_on_every_value(spark, sf0001):
    found = {r.table_name: r.checksum for r in tables.scan_tables(spark, sf0001, ["branch"]).collect()}
    plan = tables.scan_tables(spark, sf0001, ["branch"])._jdf.queryExecution().executedPlan().toString()
    assert found["branch"] is not None and all(c in plan for c in LIBRARY_SCHEMAS["branch"].fieldNames())
