"""Generic operators: keyed insert, key lookup and the CSV file reader."""

from __future__ import annotations

from collections import Counter

from lendlake.operators import mutations
from lendlake.session import new_output_dir
from lendlake.sources import csv_export, csv_files
from lendlake.sources.tables import BOOKS, load_library


def test_insert_rows_rejects_bad_keys(spark):
    table = spark.createDataFrame([("978-1", "T")], "isbn string, book_title string")
    rows = spark.createDataFrame(
        [("978-1", "dup of stored"), ("978-2", "new"), ("978-3", "twice"), ("978-3", "twice b"), (None, "no key"),
         ("9" * 51, "too long")],
        "isbn string, book_title string",
    )
    nxt, rejected = mutations.insert_rows(table, rows, "isbn")
    assert sorted(r.isbn for r in nxt.collect()) == ["978-1", "978-2"]
    assert rejected.count() == 5


def test_csv_files_round_trip(spark, sf0001):
    lib = load_library(spark, sf0001)
    path = f"{new_output_dir(spark, 'csv-files-test')}/books"
    csv_export.write_csv(lib.books, BOOKS, path)
    rows, rejects = csv_files.load_csv_with_rejects(spark, path, "books")
    assert rejects.count() == 0
    assert Counter(tuple(r) for r in rows.collect()) == Counter(tuple(r) for r in lib.books.collect())
    assert csv_files.load_csv(spark, path, "books").count() == lib.books.count()
