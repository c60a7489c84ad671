"""CSV upload parsing, upserts, appends and export against a plain-Python model."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from lendlake import jobs
from lendlake.operators import imports
from lendlake.sources import csv_export, csv_lines
from lendlake.sources.tables import CSV_LAYOUTS, LIBRARY_SCHEMAS, load_library
from pyspark.sql import types as T

FIELD = re.compile(r'"(?:[^"]|"")*"|[^,"]*')


def split_record(text: str) -> list[str] | None:
    """Tokens of a record, or None when the quoting is malformed."""
    tokens, pos = [], 0
    while True:
        m = FIELD.match(text, pos)
        tokens.append(m.group(0))
        pos = m.end()
        if pos == len(text):
            return tokens
        if text[pos] != ",":
            return None
        pos += 1


def value_of(token: str):
    if token == "NULL":
        return None
    if token.startswith('"'):
        return token[1:-1].replace('""', '"')
    return token


def date_ok(v) -> bool:
    if v is None:
        return True
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return False
    try:
        dt.date.fromisoformat(v)
        return True
    except ValueError:
        return False


def money_ok(v) -> bool:
    if v is None:
        return True
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", v):
        return False
    try:
        return abs(Decimal(v)) < Decimal("100000000")
    except InvalidOperation:
        return False


def model_parse(rows: list[dict], layouts=CSV_LAYOUTS) -> dict[tuple, tuple]:
    """(source_file, line_no) -> (layout, outcome, values)."""
    out = {}
    for r in rows:
        key = (r["source_file"], r["line_no"])
        if key in out:
            continue
        layout = r["source_file"].rsplit("_", 1)[0]
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if r["line_no"] == 1:
            out[key] = (layout, "header", None)
            continue
        schema = layouts.get(layout)
        tokens = split_record(text) if text else None
        values = [value_of(t) for t in tokens] if tokens is not None else None
        ok = (
            schema is not None and text != "" and tokens is not None and len(tokens) == len(schema.fields)
            and values[0] not in (None, "") and len(values[0]) <= 50
            and all(date_ok(v) for v, f in zip(values, schema.fields) if isinstance(f.dataType, T.DateType))
            and all(money_ok(v) for v, f in zip(values, schema.fields) if isinstance(f.dataType, T.DecimalType))
        )
        out[key] = (layout, "loaded" if ok else "rejected", values if ok else None)
    return out


def typed(values, schema):
    res = []
    for v, f in zip(values, schema.fields):
        if v is None:
            res.append(None)
        elif isinstance(f.dataType, T.DateType):
            res.append(dt.date.fromisoformat(v))
        elif isinstance(f.dataType, T.DecimalType):
            res.append(Decimal(v).quantize(Decimal("0.01")))
        else:
            res.append(v)
    return tuple(res)


def _rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_model(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    model = model_parse(_rows(tables_dir, "import_lines"))
    got = {(r.source_file, r.line_no): (r.layout, r.outcome) for r in jobs.ingest_import_lines(spark, tables_dir).collect()}
    assert got == {k: v[:2] for k, v in model.items()}
    outcomes = Counter(v[1] for v in model.values())
    if scale != "odd":
        assert outcomes["loaded"] > 0 and outcomes["rejected"] > 0


def test_parse_edge_lines(spark):
    # made-up upload lines with dirty quoting, counts, dates and prices
    lines = [
        ("books_1.csv", 1, '"isbn","book_title","category","rental_price","status","author","publisher"\r'),
        ("books_1.csv", 2, '"978-1","A ""quoted"", title","Classic","6.50","yes",NULL,"X, Y & Co."\r'),
        ("books_1.csv", 3, '"978-2","T","C","6,50","yes","a","p"'),
        ("books_1.csv", 4, '"978-3","T","C","6.5","yes","a"'),
        ("books_1.csv", 5, ""),
        ("books_1.csv", 6, '"978-4","T"x,"C","1","yes","a","p"'),
        ("books_1.csv", 7, 'NULL,"T","C","1","yes","a","p"'),
        ("books_1.csv", 8, '"978-5","T","C","123456789.00","yes","a","p"'),
        ("members_2.csv", 2, '"C1","N","A","15/03/2024"'),
        ("members_2.csv", 3, '"C2","N","A","2023-02-29"'),
        ("members_2.csv", 4, '"C3","N",NULL,"2024-02-29"\r'),
        ("members_2.csv", 4, '"C3","N",NULL,"2024-02-29"\r'),
    ]
    df = spark.createDataFrame(lines, "source_file string, line_no bigint, line string")
    parsed = {(r.source_file, r.line_no): (r.outcome, r.reason) for r in csv_lines.parse_lines(df).collect()}
    assert parsed == {
        ("books_1.csv", 1): ("header", None),
        ("books_1.csv", 2): ("loaded", None),
        ("books_1.csv", 3): ("rejected", "bad_money"),
        ("books_1.csv", 4): ("rejected", "field_count"),
        ("books_1.csv", 5): ("rejected", "empty"),
        ("books_1.csv", 6): ("rejected", "malformed"),
        ("books_1.csv", 7): ("rejected", "bad_key"),
        ("books_1.csv", 8): ("rejected", "bad_money"),
        ("members_2.csv", 2): ("rejected", "bad_date"),
        ("members_2.csv", 3): ("rejected", "bad_date"),
        ("members_2.csv", 4): ("loaded", None),
    }
    book = csv_lines.typed_rows(csv_lines.parse_lines(df), "books").collect()[0]
    assert book.book_title == 'A "quoted", title' and book.author is None
    assert book.publisher == "X, Y & Co." and book.rental_price == Decimal("6.50")


def _uploads(tables_dir, layout):
    model = model_parse(_rows(tables_dir, "import_lines"))
    return sorted(
        (k, typed(v[2], CSV_LAYOUTS[layout])) for k, v in model.items() if v[0] == layout and v[1] == "loaded"
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_and_insert_books(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    books = [tuple(r.values()) for r in _rows(tables_dir, "books")]
    uploads = _uploads(tables_dir, "books")
    latest = {}
    for _, row in uploads:
        latest[row[0]] = row
    want_merge = Counter([b for b in set(books) if b[0] not in latest] + list(latest.values()))
    got_merge = Counter(tuple(r) for r in jobs.merge_book_imports(spark, tables_dir).collect())
    assert got_merge == want_merge

    known, seen, want_insert = {b[0] for b in books}, set(), {}
    for (f, n), row in uploads:
        isbn = row[0]
        want_insert[(f, n)] = "rejected" if (len(isbn) > 50 or isbn in known or isbn in seen) else "inserted"
        seen.add(isbn)
    got_insert = {(r.source_file, r.line_no): r.outcome for r in jobs.insert_books(spark, tables_dir).collect()}
    assert got_insert == want_insert


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_members_and_append_circulation(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    members = {r["member_id"]: tuple(r.values()) for r in _rows(tables_dir, "members")}
    for _, row in _uploads(tables_dir, "members"):
        members[row[0]] = row
    got = Counter(tuple(r) for r in jobs.merge_member_imports(spark, tables_dir).collect())
    assert got == Counter(members.values())

    want = {}
    for target, key in (("issued_status", "issued_id"), ("return_status", "return_id")):
        present = {r[key] for r in _rows(tables_dir, target)}
        for (f, n), row in _uploads(tables_dir, target):
            want[(f, n)] = (target, row[0], "duplicate_key" if row[0] in present else "appended")
            present.add(row[0])
    got = {(r.source_file, r.line_no): (r.target, r.key_value, r.outcome)
           for r in jobs.append_circulation_imports(spark, tables_dir).collect()}
    assert got == want


def test_add_book_quality_column(spark, sf001):
    want = Counter(row + (None,) for _, row in _uploads(sf001, "return_status"))
    got = Counter(tuple(r) for r in jobs.add_book_quality_column(spark, sf001).collect())
    assert got == want and len(want) > 0


def test_export_round_trip(spark, odd):
    from lendlake.session import new_output_dir

    lib = load_library(spark, odd)
    out = new_output_dir(spark, "export-test")
    for name, schema in LIBRARY_SCHEMAS.items():
        csv_export.write_csv(getattr(lib, name), schema, f"{out}/{name}")
        local = f"{out}/{name}".removeprefix("file:")
        files = [f"{local}/{p}" for p in os.listdir(local) if p.endswith(".csv")]
        lines = []
        for i, path in enumerate(sorted(files)):
            with open(path, newline="") as fh:
                text = fh.read()
            assert text.endswith("\r\n")
            for n, line in enumerate(text[:-2].split("\r\n"), start=1):
                lines.append((f"{name}_{i:06d}.csv", n, line))
        df = spark.createDataFrame(lines, "source_file string, line_no bigint, line string")
        parsed = csv_lines.parse_lines(df, {name: schema})
        assert parsed.where("outcome = 'rejected'").count() == 0
        back = Counter(tuple(r) for r in csv_lines.typed_rows(parsed, name, schema=schema).collect())
        assert back == Counter(tuple(r) for r in getattr(lib, name).collect())


def test_scan_tables(spark, sf0001):
    got = {r.table_name: (r.rows, r.columns) for r in jobs.scan_tables(spark, sf0001).collect()}
    assert len(got) == 8
    assert got["books"][1] == 7 and got["return_status"][1] == 6
    assert got["issued_status"][0] == pq.read_metadata(f"{sf0001}/issued_status.parquet").num_rows


def test_append_shuffles_only_stored_keys_that_may_be_uploaded(spark, sf0001, monkeypatch):
    plans = []

    def stage(df, label):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df

    monkeypatch.setattr(imports, "stage", stage)
    parsed = csv_lines.parse_lines(spark.read.parquet(f"{sf0001}/import_lines.parquet"))
    imports.append_circulation_imports(load_library(spark, sf0001), parsed)
    assert len(plans) == 2 and all("LeftSemi" in plan for plan in plans)
