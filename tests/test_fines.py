from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lendlake import jobs
from lendlake.operators import fines
from lendlake.sources.tables import Library, LIBRARY_SCHEMAS


def small_library(spark, **rows) -> Library:
    tables = {
        name: spark.createDataFrame(rows.get(name, []), schema)
        for name, schema in LIBRARY_SCHEMAS.items()
    }
    return Library(**tables)


def test_overdue_fines_job_saves_table(spark, sf0001):
    df = jobs.overdue_fines(spark, sf0001)
    assert df.columns == ["member_id", "number_of_overdue_books", "total_fines"]
    assert str(df.schema["total_fines"].dataType) == "DecimalType(38,2)"
    assert df.count() > 0


def test_overdue_fines_edges(spark):
    d = dt.date
    lib = small_library(
        spark,
        members=[("C1", "Ann", None, None), ("C2", "Bo", None, None)],
        issued_status=[
            # day 30 owes nothing, day 31 owes 0.50
            ("L1", "C1", "t", d(2024, 6, 1), "B1", "E1"),
            ("L2", "C1", "t", d(2024, 5, 31), "B1", "E1"),
            ("L2", "C1", "t", d(2024, 5, 31), "B1", "E1"),  # repeated row counts once
            ("L3", "C1", None, d(2024, 5, 1), None, None),  # no book still counts
            ("L4", "C2", "t", d(2024, 1, 1), "B2", "E1"),  # undated return: not open
            ("L5", "C9", "t", d(2024, 1, 1), "B2", "E1"),  # unknown member
            ("L6", None, "t", d(2024, 1, 1), "B2", "E1"),
        ],
        return_status=[("R1", "L4", None, None, None, None), ("R2", None, None, None, None, None)],
    )
    got = {r.member_id: (r.number_of_overdue_books, r.total_fines) for r in fines.overdue_fines(lib).collect()}
    assert got == {"C1": (2, Decimal("0.50") + Decimal("15.50"))}
