"""Reports over a small made-up library, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from test_fines import small_library

from lendlake import jobs
from lendlake.operators import  integrity
from lendlake.sources.csv_lines import parse_lines

d = dt.date

#: One loan returned twice, one with an undated return, one stored twice, unknown
#: and missing members, books, staff and managers.
ROWS = {
    "branch": [("B1", "E1", "1 Main St", "+1"), ("B2", "E9", "2 Side St", None), ("B3", None, "3 Far St", "+3")],
    "employees": [("E1", "Ada", "Manager", D("50.00"), "B1"), ("E2", "Bo", "Clerk", None, "B1"),
                  ("E3", "Cy", "Clerk", D("40.00"), "B2"), ("E4", "Di", "Clerk", D("30.00"), None)],
    "members": [("C1", "Ann", None, None), ("C2", "Ben", "9 Elm St", None)],
    "books": [("I1", "Red", "Art", D("5.00"), "damaged", None, None), ("I2", "Blue", "Art", None, "yes", None, None)],
    "issued_status": [
        ("L1", "C1", "Red", d(2024, 1, 1), "I1", "E1"), ("L2", "C1", "Red", d(2024, 1, 2), "I1", "E2"),
        ("L3", "C1", "Red", d(2024, 5, 31), "I1", "E2"), ("L3", "C1", "Red", d(2024, 5, 31), "I1", "E2"),
        ("L4", "C2", None, d(2024, 6, 1), "I2", "E3"), ("L5", "C2", "Gone", d(2024, 1, 1), "I9", "E3"),
        ("L6", None, "Blue", d(2024, 1, 1), "I2", None)],
    "return_status": [
        ("R1", "L1", None, d(2024, 1, 31), None, None), ("R2", "L1", None, d(2024, 2, 1), None, None),
        ("R3", "L2", None, None, None, "Damaged"), ("R4", "L9", None, d(2024, 3, 1), None, None),
        ("R5", None, None, d(2024, 3, 1), None, None), ("R6", "L5", None, d(2024, 2, 1), None, None)],
}

#: Each loan once, and the two books.
LOANS = {row[0]: row for row in ROWS["issued_status"]}
RED, BLUE = ROWS["books"]


def test_keys_outside_their_bound_are_listed(spark):
    long_id, edge = "K" * 51, "é" * 50
    lib = small_library(
        spark, books=[(key, "t", None, None, None, None, None) for key in (None, None, long_id, edge, "")],
        issued_status=[("L1", long_id, None, d(2024, 1, 1), None, edge), ("L2", long_id, None, d(2024, 1, 1), long_id, None)])
    assert sorted(map(tuple, integrity.conform_key_columns(lib).collect()), key=repr) == sorted([
        ("books", "isbn", None, "null", 2), ("books", "isbn", long_id, "too_long", 1),
        ("issued_status", "issued_member_id", long_id, "too_long", 2), ("issued_status", "issued_book_isbn", long_id, "too_long", 1)], key=repr)


def test_no_row_is_lost_by_cleaning(spark):
    long_id, edge = "K" * 51, "é" * 50
    rows = dict(ROWS, books=[*ROWS["books"], ("I2", "Other", None, None, None, None, None), (None, "x", None, None, None, None, None),
                             (long_id, "y", None, None, None, None, None), (edge, "z", None, None, None, None, None)],
                issued_status=[*ROWS["issued_status"], ("L7", "C1", None, d(2024, 1, 1), long_id, None)])
    lib = small_library(spark, **rows)
    _, clean, kept_back = integrity.constrain_library(lib)
    for name, table in lib.as_dict().items():
        parts = [*map(tuple, clean.as_dict()[name].collect()), *(tuple(r)[:-1] for r in kept_back[name].collect())]
        if name == "return_status":
            parts += map(tuple, integrity.find_orphan_returns(lib).collect())
        assert sorted(parts, key=repr) == sorted(map(tuple, table.distinct().collect()), key=repr), name
    assert sorted((r.isbn or "", r.reason) for r in kept_back["books"].collect()) == [
        ("", "null_key"), ("I2", "duplicate_key"), ("I2", "duplicate_key"), (long_id, "long_key")]
    assert [(r.issued_id, r.reason) for r in kept_back["issued_status"].collect()] == [("L7", "long_key")]


def test_fields_of_any_length_and_line_ends(spark):
    # The lines are made up; the last ones are damaged on purpose.
    texts = {2: f'"E1","{"a" * 100_000}","x","1.00","B1"', 3: f'"E2","{chr(34) * 100_000}","x","1.00","B1"\r', 4: ',"a","b","1.00","c"',
             5: '"E3","a"b,"x","1.00","B1"', 6: '"E4","a","x","1.00\r","B1"', 7: '"E5","a","x","1.00","B1"\r\r'}
    lines = spark.createDataFrame([("employees_000001.csv", n, t) for n, t in texts.items()], "source_file string, line_no long, line string")
    found = {r.line_no: r for r in parse_lines(lines).collect()}
    assert [found[n].reason for n in texts] == [None, None, "bad_key", "malformed", "bad_money", "malformed"]
    assert len(found[2].fields[1]) == 100_000 and found[3].fields[1] == '"' * 50_000


def test_a_second_save_of_a_table_fails(spark, sf0001, tmp_path):
    jobs.expensive_books(spark, sf0001, f"{tmp_path}/reports")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        jobs.expensive_books(spark, sf0001, f"{tmp_path}/reports")


def test_streams_read_a_folder_of_part_files(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/desk_requests.parquet").repartition(3).write.parquet(f"{tmp_path}/desk_requests.parquet")
    want = sorted(map(tuple, jobs.desk_request_hourly_counts(spark, sf0001).collect()), key=repr)
    assert sorted(map(tuple, jobs.desk_request_hourly_counts(spark, str(tmp_path)).collect()), key=repr) == want != []
    with pytest.raises(Exception, match="FileNotFound"):
        jobs.desk_request_hourly_counts(spark, f"{tmp_path}/none")
